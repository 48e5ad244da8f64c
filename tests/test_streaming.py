"""Test stream recovery by restarting after a micro-batch is written but before it is committed."""

from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from marketloom.runtime.session import with_isolated_session
from marketloom.sources.layered import LayeredTable
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import SCHEMAS
from marketloom.streaming.batches import for_each_batch
from marketloom.streaming.dictionaries import upsert_item_dictionaries
from marketloom.streaming.files import FileStreamSource, replay_table
from marketloom.streaming.listings import (
    compact_months,
    ingest_listings,
    update_keyword_totals,
    build_range_filter,
)
from marketloom.streaming.reconcile import update_month_comparison
from tests.support import at, list_data_files, rows, settings, stopping_after, table


class StreamInputDirectory:
    def __init__(self, spark, root, name):
        self.spark = spark
        self.name = name
        self.folder = f"{root}/{name}.parquet"
        Path(self.folder).mkdir()

    def receive(self, *records):
        table(self.spark, self.name, *records).coalesce(1).write.parquet(
            self.folder, mode="append"
        )

    def stream(self):
        return FileStreamSource(self.folder, SCHEMAS[self.name], batch_bytes=1).stream(
            self.spark
        )


@pytest.fixture
def stopped_after_storing(monkeypatch, place):
    """Return a context manager that fails the streaming query right after its first write to the target."""

    def with_failure(write):
        def write_then_fail(self, *args):
            write(self, *args)
            if self.path == place("target"):
                raise OSError("made-up stop")

        return write_then_fail

    @contextmanager
    def fail_after_write():
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up stop"
        ):
            for method in ("replace", "append"):
                patch.setattr(
                    StoredTable, method, with_failure(getattr(StoredTable, method))
                )
            yield

    return fail_after_write


def test_ingest_recovers_on_restart_and_deduplicates_across_months(
    spark, tmp_path, place, stopped_after_storing
):
    input_dir = StreamInputDirectory(spark, tmp_path, "o2o_listings")
    input_dir.receive(
        {"listing_id": 1, "pt_ym": "01"}, {"pt_ym": "01"}, {"pt_ym": "01"}
    )
    with stopped_after_storing():
        ingest_listings(input_dir.stream(), place("target"), place("progress"))
    input_dir.receive(
        {"listing_id": 1, "pt_ym": "02"}, {"listing_id": 2, "pt_ym": "02"}
    )
    loaded_df = ingest_listings(input_dir.stream(), place("target"), place("progress"))
    assert rows(loaded_df, "listing_id", "pt_ym") == [
        (None, "01"),
        (None, "01"),
        (1, "01"),
        (2, "02"),
    ]


def test_new_stream_appends_to_existing_target(spark, tmp_path, place):
    for run_id, ids in enumerate([(1, 2), (2, 3)]):
        (tmp_path / str(run_id)).mkdir()
        input_dir = StreamInputDirectory(spark, tmp_path / str(run_id), "o2o_listings")
        input_dir.receive(*({"listing_id": key, "pt_ym": "01"} for key in ids))
        loaded_df = ingest_listings(
            input_dir.stream(), place("target"), place(f"progress{run_id}")
        )
    assert rows(loaded_df, "listing_id") == [(1,), (2,), (3,)]
    compact_months(spark, place("target"), ["01"])
    assert (
        len(list_data_files(place("target/pt_ym=01"))) == 1
        and StoredTable(spark, place("target")).read().count() == 3
    )


def test_outlier_id_does_not_widen_range_filter(spark):
    batch_df = spark.range(900_000, 901_000).union(spark.range(7, 8))
    assert (
        spark.range(1_000_000).filter(build_range_filter(batch_df, "id")).count()
        == 1001
    )


def test_small_batches_are_compacted_without_rewriting_large_layer(spark, place):
    layered_table = LayeredTable(spark, place("t"), "id long", lambda df: df.distinct())
    layered_table.add(spark.range(50_000), "first")
    base_files = list_data_files(place("t"))
    for batch_id in range(9):
        layered_table.add(
            spark.range(49_950 + 100 * batch_id, 50_050 + 100 * batch_id), str(batch_id)
        )
    assert (
        base_files < list_data_files(place("t"))
        and len(list(Path(place("t")).glob("layer-*"))) <= 5
    )
    assert layered_table.read().count() == 50_850


def test_batch_is_not_committed_if_accompanying_action_fails(spark, place):
    layered_table = LayeredTable(spark, place("t"), "id long", lambda df: df.distinct())
    layered_table.add(spark.range(2), "first")
    with pytest.raises(ZeroDivisionError):
        layered_table.add(spark.range(5), "second", lambda: 1 / 0)
    assert (layered_table.last_batch(), layered_table.read().count()) == ("first", 2)


def test_isolated_session_inherits_config_without_modifying_parent(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    timezone_key = "spark.sql.session.timeZone"
    with settings(spark, {partitions_key: "9", timezone_key: "Asia/Tokyo"}):
        isolated_df = with_isolated_session(spark.range(3), {partitions_key: "2"})
        assert spark.conf.get(partitions_key) == "9"
    assert [
        isolated_df.sparkSession.conf.get(key) for key in (partitions_key, timezone_key)
    ] == ["2", "Asia/Tokyo"]
    assert (
        isolated_df.count() == 3
        and spark.sql("SHOW VIEWS IN global_temp LIKE 'rows_*'").isEmpty()
    )


def test_keyword_totals_are_idempotent_on_batch_replay(
    spark, tmp_path, place, stopped_after_storing
):
    input_dir = StreamInputDirectory(spark, tmp_path, "o2o_listings")
    rules_df = table(spark, "keyword_rules", {"keyword1": "tea"})

    def run_stream():
        totals_df = update_keyword_totals(
            input_dir.stream(), rules_df, place("target"), place("progress")
        )
        return rows(totals_df, "listing_count", "total_qty", "sale_value")

    input_dir.receive({"goods_name": "tea"})
    assert run_stream() == [(1, 0.0, 0.0)]
    input_dir.receive({"goods_name": "tea", "price": 2.0, "month_qty": 3.0})
    with stopped_after_storing():
        run_stream()
    assert run_stream() == run_stream() == [(2, 3.0, 6.0)]


@pytest.mark.parametrize(
    ("owner", "method"), [(LayeredTable, "add"), (DataFrameWriter, "parquet")]
)
def test_late_arriving_version_is_counted_without_overwriting_latest(
    spark, tmp_path, place, owner, method
):
    def make_version(item_id, value, day):
        return {
            "dict_name": "item_brand",
            "key1": item_id,
            "value1": value,
            "create_time": at(day),
        }

    def run_stream():
        current_df = upsert_item_dictionaries(
            input_dir.stream(), place("target"), place("progress")
        )
        return rows(current_df, "item_id", "value1", "version_count")

    input_dir = StreamInputDirectory(spark, tmp_path, "mapping_history")
    input_dir.receive(
        *(make_version(item_id, "new", "2025-01-01") for item_id in "abc")
    )
    run_stream()
    input_dir.receive(make_version("a", "older", "2020-01-01"))
    with stopping_after(owner, method):
        run_stream()
    assert run_stream() == [("a", "new", 2), ("b", "new", 1), ("c", "new", 1)]


def test_reconciliation_matches_once_replica_catches_up(
    spark, tmp_path, place, stopped_after_storing
):
    def run_stream():
        comparison_df = update_month_comparison(
            source.stream(), replica.stream(), place("target"), place("progress")
        )
        return rows(
            comparison_df, "source_count", "target_count", "amount_diff", "is_match"
        )

    source = StreamInputDirectory(spark, tmp_path, "sales_detail")
    replica = StreamInputDirectory(spark, tmp_path, "detail_replica")
    sale = {
        "industry_id": 1,
        "add_date": at("2024-01-31 23:00"),
        "price": Decimal(5),
        "qty": 2,
    }
    source.receive(sale)
    assert run_stream() == [(1, 0, 10, False)]
    replica.receive(sale | {"pt_ym": "202401"})
    with stopped_after_storing():
        run_stream()
    assert run_stream() == [(1, 1, 0, True)]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_exactly_once_across_batches(
    spark, tmp_path, place, files
):
    input_dir = StreamInputDirectory(spark, tmp_path, "o2o_listings")
    batches = []
    batch_sizes = []
    for start_id in range(files):
        input_dir.receive(*({"listing_id": key} for key in range(start_id, 12, files)))
    stream = replay_table(spark, str(tmp_path), "o2o_listings")
    for_each_batch(
        stream,
        place("progress"),
        lambda batch_df, _: batches.append(rows(batch_df, "listing_id")),
    )
    assert 2 <= len(batches) <= 3
    small_batch_stream = replay_table(
        spark, str(tmp_path), "o2o_listings", batch_bytes=900
    )
    for_each_batch(
        small_batch_stream,
        place("again"),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert sum(batch_sizes) == 12 and max(batch_sizes) <= 3
    assert sorted(key for batch in batches for (key,) in batch) == list(range(12))
