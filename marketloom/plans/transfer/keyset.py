"""Keyset-based table processing: resumable copies and stable pagination."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.errors import verify_row_count
from marketloom.operators.key_ranges import STRETCH_ROWS, greatest_key, stretches_after
from marketloom.operators.ordering import with_row_numbers
from marketloom.runtime.progress import ProgressStore
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table


def copy_in_key_order(
    source: DataFrame,
    target: str,
    *,
    key: str | Sequence[str],
    condition: Column | str | None = None,
    stretch_rows: int = STRETCH_ROWS,
    stop_after: int | None = None,
) -> bool:
    """Copy rows in batches, resuming after the last committed ``key`` (one or more columns of any type).

    Each batch of about ``stretch_rows`` rows is written in parallel to its own partition, then committed
    with a checkpoint inside the target. The next run overwrites any uncommitted batch, so no rows are
    duplicated. ``stop_after`` limits the number of batches per run, to fit a time window.
    Returns whether the copy is complete, in which case the row counts have been verified.
    """
    spark = source.sparkSession
    key = [key] if isinstance(key, str) else key
    table = StoredTable(spark, target, ["stretch_no"])
    progress = ProgressStore(spark, f"{target}/_progress")
    last_batch_no, last_run_no = (
        progress.read().get(name, 0) for name in ("stretch_no", "run_no")
    )
    df = (source if condition is None else source.filter(condition)).withColumn(
        "run_no", F.lit(last_run_no + 1)
    )
    table.create_if_absent(df.withColumn("stretch_no", F.lit(0)).schema)

    last_key = (
        greatest_key(table.read().filter(F.col("stretch_no") == last_batch_no), key)
        if last_batch_no
        else None
    )
    batches = stretches_after(df, key, last_key, stretch_rows)
    for batch_no, (batch_df, _) in enumerate(
        islice(batches, stop_after), last_batch_no + 1
    ):
        table.replace_partitions(
            batch_df.withColumn("stretch_no", F.lit(batch_no)), [(batch_no,)]
        )
        progress.write({"stretch_no": batch_no, "run_no": last_run_no + 1})
    if next(batches, None):
        return False
    verify_row_count(target, df.count(), table.read().count())
    return True


def paginate(df: DataFrame, key: str | Sequence[str], page_size: int) -> DataFrame:
    """Number rows by a unique key and add columns for row-number, offset and keyset pagination.

    Fetch a page by the ``row_no`` range of its ``page_no``, by ``page_offset``, or by the cursor ``after_id``,
    which is a struct for a composite key.
    """
    order_by, cursor = (
        ([key], F.col(key)) if isinstance(key, str) else (key, F.struct(*key))
    )
    numbered_df = with_row_numbers(df, order_by).withColumn(
        "page_no", F.expr(f"(row_no - 1) DIV {page_size:d} + 1")
    )
    page_ends_df = numbered_df.filter(F.col("row_no") % page_size == 0)
    cursors_df = page_ends_df.select(
        (F.col("page_no") + 1).alias("page_no"), cursor.alias("after_id")
    )
    return numbered_df.join(cursors_df, "page_no", "left").select(
        *df.columns,
        "row_no",
        "page_no",
        ((F.col("page_no") - 1) * page_size).alias("page_offset"),
        "after_id",
    )


def resumable_keyset_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the sales detail in two runs: the first stops after one batch and the second resumes from there."""
    detail_df = load_table(spark, data_dir, "sales_detail")
    target_path = new_scratch_path(spark, "detail")
    batch_size = min(max(detail_df.count() // 2, 1), STRETCH_ROWS)
    copy_in_key_order(
        detail_df, target_path, key="detail_id", stretch_rows=batch_size, stop_after=1
    )
    copy_in_key_order(detail_df, target_path, key="detail_id", stretch_rows=batch_size)
    copied_df = StoredTable(spark, target_path).read()
    return copied_df.select(
        "detail_id",
        "source_table",
        "item_id",
        "item_name",
        "add_date",
        "price",
        "qty",
        "run_no",
    )


def ordered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate all detail IDs in key order, 5000 per page, with a cursor for each page."""
    return paginate(
        load_table(spark, data_dir, "sales_detail").select("detail_id"),
        "detail_id",
        5000,
    )
