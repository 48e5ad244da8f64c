from collections import Counter
from pathlib import Path

import pytest

from marketloom.errors import VerificationError
from marketloom.plans.labels.backfill import chosen_labels, with_filled_labels
from marketloom.plans.labels.corrections import rule_history_append
from marketloom.plans.labels.dictionaries import get_latest_entries
from marketloom.plans.labels.relabel import apply_label_dictionaries
from marketloom.plans.search.indexes import read_documents
from marketloom.plans.summary.refresh import MonthlyRefresh, monthly_summary_refresh
from marketloom.runtime.scratch import materialize
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table
from tests.support import (
    at,
    create_landed_files_df,
    rows,
    stopping_after,
    table,
    values,
)


def test_refresh_recovers_from_failure_after_each_step(spark, place):
    landing_df = create_landed_files_df(
        spark,
        rules_brand={
            "a.tsv": [
                "条件_brandname\t结果_brand_cnen\t结果_brand_cn",
                "Acme\tACME\t顶点",
            ]
        },
    )
    item = {"item_id": "1", "channel": "京东", "pt_ym": "202601"}
    summary_df = table(
        spark,
        "market_summary",
        item | {"a_brand": "acme"},
        item | {"category_1": "食品"},
    )
    refresh = MonthlyRefresh(
        landing_df, summary_df, place("history"), place("cycle"), at("2026-02-01")
    )
    for step in (
        "record_sheets",
        "rebuild_dictionaries",
        "relabel",
        "backfill",
        "publish",
    ):
        with stopping_after(MonthlyRefresh, step):
            refresh.run()
    assert rows(refresh.run()) == [("食品", 2, 2, 0, "match")]
    assert (
        values(
            read_documents(
                spark, place("cycle/indexes"), place("cycle/index_metadata")
            ),
            "brand",
        )
        == ["ACME"] * 2
    )
    assert StoredTable(spark, place("history")).read().count() == 1

    # Inject a synthetic extra document into the index so that verification fails.
    (
        next(Path(place("cycle/indexes")).glob("*/*/index_name=*")) / "stray.json"
    ).write_text('{"index_category": "x"}')
    with pytest.raises(VerificationError, match="index_more"):
        refresh.run()
    assert values(refresh.run(), "status") == ["match"]


def test_index_counts_match_running_steps_individually(spark, warehouse):
    entries_df = materialize(get_latest_entries(rule_history_append(spark, warehouse)))
    labelled_df = materialize(
        apply_label_dictionaries(
            load_table(spark, warehouse, "market_summary"), entries_df
        )
    )
    counts = Counter(
        values(
            with_filled_labels(labelled_df, chosen_labels(labelled_df)), "category_1"
        )
    )
    expected = {
        name: count
        for name, count in counts.items()
        if name and not name.startswith("NULL-")
    }
    assert (
        dict(
            rows(
                monthly_summary_refresh(spark, warehouse),
                "index_category",
                "index_count",
            )
        )
        == expected
    )
