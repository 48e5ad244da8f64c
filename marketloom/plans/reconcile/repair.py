"""Find row-level differences and reload mismatched data after a failed reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.errors import VerificationError
from marketloom.operators.compare import find_row_differences
from marketloom.operators.frames import union_by_name
from marketloom.operators.joins import semi_join, anti_join
from marketloom.plans.reconcile.totals import compare_months
from marketloom.plans.transfer.increments import columns_for, filed_by_month
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.stored import StoredTable, create_working_copy
from marketloom.sources.warehouse import load_table, load_tables

COMPARED_COLUMNS = (
    "source_table",
    "channel",
    "industry_id",
    "item_id",
    "add_date",
    "price",
    "qty",
)
SLICE_KEY_COLUMNS = ["source_table", "pt_ym"]


def repair_slices(
    source: DataFrame, target_path: str, slices_path: str, *, flag: str | None = None
) -> DataFrame:
    """Reload (table, month) slices with mismatched counts or amounts, verify them, and return the target.

    The mismatched slices are recorded at ``slices_path``, and only the month partitions containing them
    are rewritten. Mismatches are detected from the data, so rerunning after an interruption repairs the
    remaining slices. ``flag`` names a column that is set to true for reloaded rows.
    """
    spark = source.sparkSession
    target = StoredTable(spark, target_path, ["pt_ym"])
    slices_table = StoredTable(spark, slices_path)
    target_rows = target.read()
    slices_table.replace(_find_mismatched_slices(source, target_rows))
    mismatches = slices_table.read()
    if months := [
        month for (month,) in mismatches.select("pt_ym").distinct().collect()
    ]:
        partition_filter = F.col("pt_ym").isin(months)
        unchanged = anti_join(
            target_rows.filter(partition_filter), mismatches, SLICE_KEY_COLUMNS
        )
        reloaded = semi_join(
            columns_for(target, filed_by_month(source)).filter(partition_filter),
            mismatches,
            SLICE_KEY_COLUMNS,
        )
        if flag is not None:
            reloaded = reloaded.withColumn(flag, F.lit(True))
        target.replace_partitions(
            union_by_name([unchanged, reloaded]),
            [(month,) for month in months],
            evolve=True,
        )
        target_rows = target.read()
        if mismatch_count := _find_mismatched_slices(source, target_rows).count():
            raise VerificationError(
                f"{target_path}: {mismatch_count} table months still disagree after the repair"
            )
    return (
        target_rows
        if flag is None or flag in target_rows.columns
        else target_rows.withColumn(flag, F.lit(False))
    )


def reconcile_row_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail IDs that are missing, extra, changed or duplicated in the warehouse."""
    source, target = load_tables(spark, data_dir, "sales_detail", "detail_replica")
    return find_row_differences(source, target, "detail_id", COMPARED_COLUMNS)


def reconcile_and_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the (table, month) slices that differ from the source and return the repaired detail table."""
    target_path = create_working_copy(
        load_table(spark, data_dir, "detail_replica"), "replica", ["pt_ym"]
    )
    source = load_table(spark, data_dir, "sales_detail")
    return repair_slices(
        source, target_path, new_scratch_path(spark, "slices"), flag="reloaded"
    ).fillna(False, ["reloaded"])


def _find_mismatched_slices(source: DataFrame, target: DataFrame) -> DataFrame:
    return (
        compare_months(source, target)
        .filter("NOT is_match")
        .withColumnRenamed("ym", "pt_ym")
    )
