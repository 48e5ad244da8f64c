"""Streaming reconciliation of the source and its warehouse replica while both receive new rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.dates import utc_month
from marketloom.operators.compare import compare_totals
from marketloom.plans.vocabulary import sale_amount
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.stored import StoredTable
from marketloom.streaming.batches import write_aggregate_snapshots
from marketloom.streaming.files import replay_table


def update_month_comparison(
    source_df: DataFrame, replica_df: DataFrame, target_path: str, checkpoint_dir: str
) -> DataFrame:
    """Incrementally update and return the row counts and amount differences per industry and month.

    The two streams are unioned and aggregated rather than joined, so either may lag behind the other
    and the state holds only one row per industry and month.
    """
    source_df = source_df.filter(F.isnotnull("add_date")).withColumn(
        "ym", utc_month("add_date")
    )
    diff_df = compare_totals(
        source_df,
        replica_df.withColumnRenamed("pt_ym", "ym"),
        ["industry_id", "ym"],
        sale_amount(),
    )
    diff_df = diff_df.drop("count_diff", "source_amount", "target_amount")
    table = StoredTable(source_df.sparkSession, target_path)
    table.create_if_absent(diff_df.schema)
    write_aggregate_snapshots(table, diff_df, checkpoint_dir)
    return table.read()


def stream_month_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source and warehouse replica streams by industry and month."""
    source_df, replica_df = run_in_parallel(
        spark,
        lambda: replay_table(
            spark, data_dir, "sales_detail", "industry_id", "add_date", "price", "qty"
        ),
        lambda: replay_table(
            spark, data_dir, "detail_replica", "industry_id", "pt_ym", "price", "qty"
        ),
    )
    return update_month_comparison(
        source_df,
        replica_df,
        new_scratch_path(spark, "comparison"),
        new_scratch_path(spark, "progress"),
    )
