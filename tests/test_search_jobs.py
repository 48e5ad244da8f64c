from pathlib import Path

import pytest

from marketloom.plans.search import indexes
from marketloom.plans.search.dimensions import read_dimensions, refresh_dimensions
from marketloom.plans.search.indexes import check_index_counts, publish_indexes
from marketloom.plans.search.metadata import compute_time_ranges, update_metadata
from marketloom.sources.stored import StoredTable
from tests.support import at, inject_failure, rows, stopping_after, table

MONDAY = at("2026-03-02")
TUESDAY = at("2026-03-03")


def summary(spark, brand, *categories):
    defaults = {
        "category_2": "c",
        "brand_cnen": brand,
        "channel": "抖音",
        "pt_ym": "202601",
    }
    return table(
        spark,
        "market_summary",
        *(defaults | {"category_1": name} for name in categories),
    )


def list_index_names(root):
    return [folder.name for folder in sorted(Path(root).glob("*/*/index_name=*"))]


@pytest.mark.parametrize(
    "step", ["_empty_slots", "together_or_apart", "update_metadata"]
)
def test_rerun_after_interruption_publishes_each_document_once(spark, place, step):
    paths = place("indexes"), place("metadata")
    publish_indexes(summary(spark, "old", "a"), *paths, run_time=MONDAY)
    with stopping_after(indexes, step):
        publish_indexes(summary(spark, "new", "a"), *paths, run_time=TUESDAY)
    assert indexes.read_documents(spark, *paths).count() == 1
    assert rows(
        publish_indexes(
            summary(spark, "new", "a"), *paths, run_time=TUESDAY
        ).complete(),
        "brand",
    ) == [("new",)]
    assert len(list_index_names(paths[0])) == 1


def test_refresh_removes_index_and_dimensions_of_empty_category(spark, place):
    paths = place("indexes"), place("metadata")
    for summary_df, categories in [
        (summary(spark, "old", *"abc"), None),
        (summary(spark, "new", "b"), ["a", "b"]),
    ]:
        documents_df = publish_indexes(
            summary_df, *paths, categories=categories
        ).complete()
        dimensions_df = refresh_dimensions(
            summary_df, place("d"), categories=categories
        )
    expected = [("b", "new"), ("c", "old")]
    assert (
        rows(documents_df, "index_category", "brand") == expected
        and len(list_index_names(paths[0])) == 2
    )
    assert (
        rows(dimensions_df.filter("kind = 'brand'"), "index_category", "member")
        == expected
    )
    assert (
        rows(
            spark.read.parquet(place("d/entries/kind=brand")),
            "index_category",
            "member",
        )
        == expected
    )


def test_republish_replaces_selected_indexes_and_keeps_previous_on_failure(
    spark, place
):
    paths = place("indexes"), place("metadata")
    publish_indexes(summary(spark, "old", *"abc"), *paths, run_time=MONDAY).complete()
    updated_df = inject_failure(
        summary(spark, "new", *"abc"), "volume", "category_1 = 'b'"
    )
    result = publish_indexes(
        updated_df, *paths, categories=["a", "b"], level="sku", run_time=TUESDAY
    )
    assert list(result.failures) == ["b"]
    assert rows(result.rows, "index_category", "brand") == [
        ("a", "new"),
        ("b", "old"),
        ("c", "old"),
    ]

    metadata_rows = rows(StoredTable(spark, place("metadata")).read().drop("slot"))
    assert [load_time for _, _, load_time in metadata_rows] == [TUESDAY, MONDAY, MONDAY]
    assert [f"index_name={name}" for _, name, _ in metadata_rows] == list_index_names(
        paths[0]
    )
    assert metadata_rows[0][1].startswith("sku_a-") and metadata_rows[0][1].endswith(
        "_20260303000000"
    )


def test_time_range_upsert_preserves_existing_metadata(spark, place):
    publish_indexes(
        summary(spark, "x", "a", "b"),
        place("indexes"),
        place("metadata"),
        run_time=MONDAY,
    )
    metadata_df = update_metadata(
        compute_time_ranges(summary(spark, "x", "b", "c")), place("metadata")
    )
    time_range = "202601-202601"
    expected = {("a", MONDAY, None), ("b", MONDAY, time_range), ("c", None, time_range)}
    assert (
        set(rows(metadata_df, "index_category", "load_time", "video_range")) == expected
    )


def test_count_check_reports_corrupt_indexes_and_continues(spark, place):
    publish_indexes(summary(spark, "x", *"abcdd"), place("indexes"), place("metadata"))
    # Simulate two kinds of corruption: a truncated JSON document and an invalid gzip file.
    (next(Path(place("indexes")).glob("index_key=a-*/*/*")) / "cut.json").write_text(
        '{"index_category": "a", "br'
    )
    (next(Path(place("indexes")).glob("index_key=b-*/*/*")) / "bad.json.gz").write_text(
        "no archive"
    )
    result_df = check_index_counts(
        summary(spark, "x", *"abcde"), place("indexes"), place("metadata")
    )
    statuses = dict(rows(result_df, "index_category", "status"))
    assert statuses == {
        "a": "error",
        "b": "error",
        "c": "match",
        "d": "index_more",
        "e": "source_more",
    }


def test_dimension_refresh_is_atomic(spark, place):
    def read_brands():
        return rows(
            read_dimensions(spark, place("d")).filter("kind = 'brand'"),
            "index_category",
            "member",
        )

    refresh_dimensions(summary(spark, "old", "a", "b"), place("d"))
    with stopping_after(StoredTable, "append"):
        refresh_dimensions(summary(spark, "lost", "a", "b"), place("d"))
    assert read_brands() == [("a", "old"), ("b", "old")]
    refresh_dimensions(summary(spark, "new", "a", "b"), place("d"), categories=["a"])
    assert read_brands() == [("a", "new"), ("b", "old")]
