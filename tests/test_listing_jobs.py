import random
import re
from pathlib import Path

import duckdb
import pytest

from marketloom.plans.listings.exports import export_query
from marketloom.plans.listings.extracts import deliver_extract
from marketloom.plans.listings.month_clone import (
    CloneStep,
    clone_missing_items,
    backfill_months,
    read_clone_steps,
)
from marketloom.plans.listings.query_check import (
    DELIVERY_TABLES,
    configured_query_check,
)
from marketloom.sources.stored import StoredTable
from tests.brute_force.basics import read
from tests.support import list_data_files, rows, stored, table, values


def test_delivery_overwrites_only_its_month_and_platform(spark, place):
    listings_df = table(
        spark,
        "o2o_listings",
        *({"mark": mark, "pt_ym": "202601", "goods_name": "tea"} for mark in "ab"),
    )

    def deliver(mark, keyword):
        rules_df = table(
            spark, "keyword_rules", {"category": "drinks", "keyword1": keyword}
        )
        deliver_extract(listings_df, rules_df, place("t"), month="202601", mark=mark)
        return values(StoredTable(spark, place("t")).read(), "mark")

    assert [deliver("a", "tea"), deliver("b", "tea"), deliver("b", "tea")] == [
        ["a"],
        ["a", "b"],
        ["a", "b"],
    ]
    assert deliver("a", "coffee") == ["b"]


def test_export_query_previews_and_appends_without_replacing_temp_views(
    spark, place, capsys
):
    spark.range(50).createOrReplaceTempView("result")
    query = "WITH doubled AS (SELECT id * 21 AS n FROM result) SELECT n FROM doubled WHERE n > 21 -- {remark}"
    export_query(spark.range(3), query, place("t"))
    assert "42" in capsys.readouterr().out
    assert values(
        export_query(spark.range(3), f"{query}\n;", place("t"), preview_rows=0), "n"
    ) == [42, 42]
    assert spark.table("result").count() == 50
    spark.catalog.dropTempView("result")


def test_delivery_query_statuses_match_duckdb(spark, warehouse):
    def get_expected_status(query):
        try:
            if not (query or "").strip():
                return "empty"
            if len(connection.extract_statements(query)) != 1 or re.search(
                "^(SHOW|DROP|CREATE)|INSERT INTO", query
            ):
                return "failed"
            return "has_rows" if connection.execute(query).fetchall() else "empty"
        except duckdb.Error:
            return "failed"

    with duckdb.connect() as connection:
        for name in DELIVERY_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{warehouse}/{name}.parquet'"
            )
        expected = {
            row["query_id"]: get_expected_status(row["query_text"])
            for row in read(warehouse, "delivery_queries")
        }
    results = rows(configured_query_check(spark, warehouse))
    assert {query_id: status for query_id, _, status, _ in results} == expected
    assert all(bool(error) == (status == "failed") for *_, status, error in results)


def test_large_control_file_is_supported(spark, place):
    Path(place("control.csv")).write_text(
        "header,,\n" + "2020/1,2020/2,1\n" * 1000 + "2025/10,2025/9,2\n"
    )
    listings_df = table(
        spark,
        "o2o_listings",
        {"mark": "a", "pt_ym": "202509", "goods_id": "g", "month_qty": 2.0},
    )
    assert values(
        clone_missing_items(listings_df, read_clone_steps(spark, place("control.csv"))),
        "month_qty",
    ) == [4.0]


def test_control_files_are_read_in_order_and_validated(spark, place):
    control_path = Path(place("control.csv"))
    control_path.write_bytes(
        b"target,source,coefficient\r\n2025/10,2025/9,1.1\r\n2025/01, 2024/12,2\r\n"
    )
    assert read_clone_steps(spark, str(control_path)) == [
        ("202510", "202509", 1.1),
        ("202501", "202412", 2.0),
    ]
    control_path.write_text("target,source,coefficient\n2025/13,2025/9,1\n")
    with pytest.raises(ValueError, match="2025/13"):
        read_clone_steps(spark, str(control_path))


def test_clone_steps_match_sequential_execution(spark):
    rng = random.Random(7)
    months = [f"20250{month_no}" for month_no in range(1, 7)]
    steps = [
        CloneStep(rng.choice(months), rng.choice(months), rng.random())
        for _ in range(14)
    ]
    input_rows = [
        (rng.choice("ab"), rng.choice(months), str(rng.randrange(25)), rng.random())
        for _ in range(70)
    ]
    all_rows = list(input_rows)
    for target, source, coefficient in steps:
        existing_keys = {
            (mark, item) for mark, month, item, _ in all_rows if month == target
        }
        missing_rows = [
            row
            for row in all_rows
            if row[1] == source and (row[0], row[2]) not in existing_keys
        ]
        all_rows += [
            (mark, target, item, quantity * coefficient)
            for mark, _, item, quantity in missing_rows
        ]
    columns = ("mark", "pt_ym", "goods_id", "month_qty")
    listings_df = table(
        spark,
        "o2o_listings",
        *(dict(zip(columns, row, strict=True)) for row in input_rows),
    )
    assert sorted(rows(clone_missing_items(listings_df, steps), *columns)) == sorted(
        all_rows[len(input_rows) :]
    )
    assert clone_missing_items(listings_df, []).isEmpty()


def test_backfill_is_idempotent_and_preserves_existing_files(spark, place):
    listing = {"mark": "a", "pt_ym": "202509", "goods_id": "", "month_qty": 2.0}
    original_files = list_data_files(
        stored(table(spark, "o2o_listings", listing), place("t"), "pt_ym")
    )
    for _ in range(2):
        cloned_df = backfill_months(
            spark, place("t"), [CloneStep("202510", "202509", 1.5)]
        )
        assert rows(cloned_df, "pt_ym", "month_qty") == [("202510", 3.0)]
    assert original_files < list_data_files(place("t"))
