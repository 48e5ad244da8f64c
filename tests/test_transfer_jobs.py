from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketloom.errors import IncompleteRunError, VerificationError
from marketloom.operators.frames import create_literal_df
from marketloom.operators.ordering import get_next_page
from marketloom.plans.transfer.catalog_tables import read_months, register_and_read
from marketloom.plans.transfer.copies import (
    copy_in_ranges,
    copy_in_shards,
    copy_or_quarantine,
    copy_without_nulls,
    split_key_range,
)
from marketloom.plans.transfer.detail_sync import sync_detail_tables
from marketloom.plans.transfer.keyset import copy_in_key_order, paginate
from marketloom.plans.transfer.loads import (
    DimensionTask,
    export_as_text,
    reload_dimension,
)
from marketloom.plans.transfer.upsert import upsert
from marketloom.runtime.progress import ProgressStore
from marketloom.sources.catalog import scratch_table_name
from marketloom.sources.stored import StoredTable
from tests.support import (
    assert_rows,
    at,
    inject_failure,
    list_data_files,
    report,
    rows,
    stopping_after,
    stored,
    table,
    values,
)

YEAR_2024 = {"start": date(2024, 1, 1), "end": date(2025, 1, 1)}
# The timestamps span the hour repeated in the session time zone when DST ends in November 2024.
KEY_EXPRESSIONS = (
    f"id + {2**62} AS big",
    "concat(element_at(array('😀', 'ｚ', ''), int(id % 3) + 1), id) AS text",
    "timestamp_micros(1730620800000000 + id * 100000001) AS instant",
    "id % 3 AS third",
)


def create_dated_df(spark, *days):
    return create_literal_df(
        spark,
        [(row_id, at(day)) for row_id, day in enumerate(days)],
        "id int, add_date timestamp",
    )


def test_key_range_splits_evenly_with_remainder_in_last_range():
    assert split_key_range(-3, 7, 3) == [(-3, -1), (0, 2), (3, 7)]
    assert split_key_range(5, 8, 5) == [(5, 8)]
    assert split_key_range(None, None, 5) == []


def test_range_copy_reports_empty_ranges_and_skips_existing_keys(spark, place):
    source_df = create_literal_df(spark, [(-(2**63),), (2**63 - 1,)], "id long")
    for _ in range(2):
        summary_df = copy_in_ranges(
            source_df, place("t"), key="id", amount=F.lit(2), count=3
        )
        assert rows(summary_df, "range_no", "row_count", "amount") == [
            (0, 1, 2),
            (1, 0, 0),
            (2, 1, 2),
        ]


def test_recopying_shard_leaves_other_shards_unchanged(spark, place):
    source_df = create_literal_df(
        spark, [(key, "old") for key in [None, *range(20)]], "id int, text string"
    )
    copy_in_shards(source_df, place("t"), key="id", count=3)
    untouched_files = {
        path for path in list_data_files(place("t")) if not path.startswith("shard=1")
    }
    target_df = copy_in_shards(
        source_df.withColumn("text", F.lit("n\tew")),
        place("t"),
        key="id",
        count=3,
        only=[1],
    )
    assert values(target_df, "id") == values(source_df, "id")
    assert set(rows(target_df, "shard", "text")) == {
        (-1, "old"),
        (0, "old"),
        (1, "new"),
        (2, "old"),
    }
    assert untouched_files < list_data_files(place("t"))


def test_copy_fills_nulls_with_defaults_for_any_schema(spark, place):
    source_dfs = {
        place("a"): create_literal_df(
            spark, [(None, None, None)], "flag boolean, day date, `a.b` float"
        ),
        place("b"): create_literal_df(
            spark, [(" a\r\nb ", None)], "text string, raw binary"
        ),
    }
    copy_without_nulls(source_dfs)
    copied_rows = [rows(StoredTable(spark, path).read()) for path in source_dfs]
    assert copied_rows == [[(False, date(1970, 1, 1), 0.0)], [(" ab ", b"")]]


@pytest.mark.parametrize("key", ["big", "text", "instant", ["third", "text"]])
def test_keyset_copy_rewrites_uncommitted_batch(spark, place, key):
    source_df = spark.range(100).selectExpr("id", *KEY_EXPRESSIONS)
    run_copy = partial(
        copy_in_key_order,
        source_df,
        place("t"),
        key=key,
        condition="id % 2 = 0",
        stretch_rows=17,
    )
    assert not run_copy(stop_after=1)
    with stopping_after(StoredTable, "replace_partitions"):
        run_copy(stretch_rows=100)
    assert run_copy()
    committed_files = list_data_files(place("t"))
    assert run_copy() and list_data_files(place("t")) == committed_files
    copied_df = StoredTable(spark, place("t")).read()
    assert values(copied_df, "id") == list(range(0, 100, 2))
    assert values(copied_df.groupBy("stretch_no").count(), "count") == [16, 17, 17]


@pytest.mark.parametrize("key", [["instant"], ["third", "text"]])
def test_upsert_rewrites_only_changed_partitions_and_is_idempotent(spark, place, key):
    old_df = spark.range(6).selectExpr(
        "id", *KEY_EXPRESSIONS, "string(id DIV 2) AS pt_ym"
    )
    new_df = old_df.withColumn("pt_ym", F.expr("if(id < 2, NULL, pt_ym)"))
    assert set(
        values(upsert(old_df, place("t"), key=key, condition="id < 5"), "action")
    ) == {"inserted"}
    untouched_files = list_data_files(place("t/pt_ym=1"))
    actions = [
        action
        for _, action in rows(
            upsert(new_df.union(new_df), place("t"), key=key), "id", "action"
        )
    ]
    assert actions == ["updated"] * 2 + ["unchanged"] * 3 + ["inserted"]
    assert (
        rows(StoredTable(spark, place("t")).read()) == rows(new_df)
        and list_data_files(place("t/pt_ym=1")) == untouched_files
    )
    partition_files = {
        path for path in list_data_files(place("t")) if path.startswith("pt_ym")
    }
    assert set(values(upsert(new_df, place("t"), key=key), "action")) == {"unchanged"}
    assert partition_files <= list_data_files(place("t"))


def test_upsert_interrupted_between_partitions_preserves_duplicate_rows(spark, place):
    schema = "id int, pt_ym string"
    target = StoredTable(
        spark,
        stored(
            create_literal_df(spark, [(1, "a"), (1, "a")], schema), place("t"), "pt_ym"
        ),
    )
    source_df = create_literal_df(spark, [(1, "b")], schema)
    with stopping_after(ProgressStore, "write"):
        upsert(source_df, place("t"), key=["id"])
    # Simulate a crash after clearing the old partition but before writing the new one.
    target.replace_partitions(source_df.limit(0), [("a",)])
    upsert(source_df, place("t"), key=["id"])
    assert rows(target.read()) == [(1, "b"), (1, "b")]


@pytest.mark.parametrize("copies", [1, 2])
def test_upsert_preserves_null_keys_duplicates_and_existing_rows_in_destination_partition(
    spark, place, copies
):
    schema = "`row.id` int, is_new string, pt_ym string"
    unchanged_rows = [
        (None, "x", "a"),
        (None, "x", "a"),
        (1, None, "a"),
        (2, "x", "a"),
        (5, "x", "c"),
        (6, "", "d"),
    ]
    target_df = create_literal_df(
        spark, [*unchanged_rows, (1, "", "b"), (3, "x", "b"), (3, "x", "b")], schema
    )
    source_rows = [
        (None, "y", "a"),
        (1, None, "a"),
        (3, "x", "c"),
        (4, None, None),
        (6, "", "d"),
        (7, "x", ""),
    ]
    path = stored(target_df, place("t"), "pt_ym")
    untouched_files = list_data_files(place("t/pt_ym=d"))
    merged_df = upsert(
        create_literal_df(spark, source_rows * copies, schema),
        path,
        key=["row.id"],
        key_is_unique=True,
    )
    expected = {
        "unchanged": unchanged_rows,
        "updated": [(1, None, "a"), (3, "x", "c"), (3, "x", "c")],
        "inserted": [(4, None, None), (7, "x", "")],
    }
    assert_rows(
        merged_df,
        [
            (*row, action)
            for action, action_rows in expected.items()
            for row in action_rows
        ],
    )
    assert_rows(
        StoredTable(spark, path).read(),
        [row for action_rows in expected.values() for row in action_rows],
    )
    assert list_data_files(place("t/pt_ym=d")) == untouched_files


def test_upsert_with_empty_source_is_noop(spark, place):
    target_df = create_literal_df(
        spark, [(1, "a"), (None, None)], "id int, pt_ym string"
    )
    merged_df = upsert(
        target_df.limit(0), stored(target_df, place("t"), "pt_ym"), key=["id"]
    )
    assert rows(merged_df) == [(None, None, "unchanged"), (1, "a", "unchanged")]


def test_upsert_prefers_changed_row_when_declared_unique_key_has_duplicates(
    spark, place
):
    source_df = create_literal_df(spark, [(1, "a"), (1, "b")], "id int, pt_ym string")
    path = stored(source_df.filter("pt_ym = 'b'"), place("t"), "pt_ym")
    assert rows(upsert(source_df, path, key=["id"], key_is_unique=True)) == [
        (1, "a", "updated")
    ]


def test_catalog_month_read_prunes_other_partitions(spark, place):
    records = [("", "202512", "\\N"), ("jd", "202512", None), ("jd", "202511", "x")]
    source_df = create_literal_df(
        spark, records, "pt_channel string, pt_ym string, text string"
    )
    with scratch_table_name(spark) as valid_table, scratch_table_name(
        spark
    ) as failing_table:
        for _ in range(2):
            tables = {
                failing_table: inject_failure(source_df, "text", "true"),
                valid_table: source_df,
            }
            result = register_and_read(spark, tables, "202512", root=place("t"))
        # Simulate a corrupt file in another month's partition.
        Path(
            place("t"), valid_table, "pt_channel=jd", "pt_ym=202511", "part-9.csv.gz"
        ).write_text("no archive")
        spark.catalog.refreshTable(valid_table)
        assert (
            list(result.failures) == [failing_table]
            and spark.sql(f"SHOW PARTITIONS {valid_table}").count() == 3
        )
        assert set(
            rows(read_months(spark, valid_table, "202512"), *source_df.columns)
        ) == set(records[:2])
        assert result.rows.count() == 2


def test_quarantine_copy_fails_verification_on_row_loss(spark, place, monkeypatch):
    original_replace = StoredTable.replace
    monkeypatch.setattr(
        StoredTable, "replace", lambda self, df: original_replace(self, df.limit(1))
    )
    with pytest.raises(VerificationError):
        copy_or_quarantine(
            spark.range(5), place("t"), place("q"), {"odd": F.col("id") % 2 == 1}
        )


def test_new_key_below_high_watermark_fails_verification(spark, place):
    copy_in_key_order(spark.range(5, 9), place("t"), key="id")
    with pytest.raises(VerificationError):
        copy_in_key_order(spark.range(4, 9), place("t"), key="id")


def test_pagination_is_consistent_by_page_number_offset_and_cursor(spark):
    source_df = create_literal_df(spark, [(key * key,) for key in range(7)], "id int")
    pages_df = paginate(source_df, "id", 3)
    for page_no, offset, cursor in set(
        rows(pages_df, "page_no", "page_offset", "after_id")
    ):
        page_ids = values(pages_df.filter(F.col("page_no") == page_no), "id")
        assert page_ids == values(source_df.orderBy("id").offset(offset).limit(3), "id")
        assert page_ids == values(get_next_page(source_df, "id", cursor, 3), "id")


def test_detail_sync_reports_every_expected_table_and_isolates_failures(spark, place):
    def make_sale(table_name, day="2024-06-01"):
        return {
            "channel": "mall",
            "source_table": table_name,
            "add_date": at(day),
            "zk_price": "1.005",
        }

    valid_df = table(
        spark,
        "sales_detail",
        make_sale("a"),
        make_sale("aty", "2020-01-01"),
        make_sale("b"),
        make_sale("ahy"),
        make_sale("unlisted"),
    )
    source_dfs = [
        inject_failure(valid_df, "item_name", "source_table = 'b'"),
        table(spark, "sales_detail", make_sale("c")).drop("qty"),
    ]
    control_df = create_literal_df(
        spark, [("mall", name) for name in "abc"], "channel string, base_table string"
    )
    for _ in range(2):
        result = sync_detail_tables(
            source_dfs,
            place("t"),
            place("r"),
            control=control_df,
            variants=["base", "ty"],
            **YEAR_2024,
        )
        assert rows(result.rows, "table_name", "zk_price") == [("a", Decimal("1.01"))]
        statuses = {
            row["source_table"]: (row["status"], row["copied_count"])
            for row in report(place("r"))
        }
        assert statuses == {
            "a": ("copied", "1"),
            "aty": ("copied", "0"),
            "b": ("failed", "0"),
            "bty": ("missing", "0"),
            "c": ("failed", "0"),
            "cty": ("missing", "0"),
        }
    assert result.failures["mall", "c"] == "missing columns: qty"
    with pytest.raises(IncompleteRunError, match="made-up failure"):
        result.complete()
    resync_result = sync_detail_tables(
        [valid_df.union(valid_df)],
        place("t"),
        place("r"),
        control=control_df,
        **YEAR_2024,
    )
    assert resync_result.failures == {("mall", "a"): "counts differ"}
    assert values(resync_result.rows, "table_name") == ["a", "ahy", "ahy", "b", "b"]


def test_text_export_uses_partition_columns_present_in_source(spark, place):
    source_df = create_literal_df(
        spark, [("a\tb", "0101", 7)], "text string, pt_ym string, number int"
    )
    assert rows(export_as_text(source_df, place("t"))) == [("0101", "ab", 7)]
    assert [
        path.read_text() for path in Path(place("t")).glob("pt_ym=0101/part-*")
    ] == ["ab\t7\n"]


def test_dimension_reload_overwrites_entire_target(spark, place):
    task = DimensionTask({"Id": "sku"}, "sku int", place("t"))
    reload_dimension(create_literal_df(spark, [("1",), ("2",)], "Id string"), task)
    assert rows(
        reload_dimension(create_literal_df(spark, [(" 3.9 ",)], "Id string"), task)
    ) == [(3,)]
