"""Check source table families for missing variants and reconcile their row counts with the warehouse."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.dates import in_date_range
from marketloom.operators.compare import (
    union_source_and_target,
    source_target_count_aggs,
)
from marketloom.plans.table_families import (
    FAMILY_KEY_COLUMNS,
    VARIANT_SUFFIXES,
    base_table,
    get_expected_tables,
)
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.warehouse import load_tables


def reconcile_family_counts(
    source: DataFrame,
    target: DataFrame,
    report_dir: str,
    *,
    start: date,
    end: date,
    variants: Collection[str] = VARIANT_SUFFIXES,
) -> DataFrame:
    """Compare row counts per family from ``start`` up to ``end``, for tables that exist in the source.

    Writes the ``families``, ``missing_tables`` and ``totals`` reports and returns ``families``.
    """
    table_counts = materialize(
        union_source_and_target(source, target, "channel", "source_table", "add_date")
        .groupBy("channel", "source_table")
        .agg(
            *source_target_count_aggs(in_date_range("add_date", start, end)),
            F.bool_or("is_source").alias("is_present"),
        )
        .filter("is_present")
        .withColumn("base_table", base_table())
    )
    tables = get_expected_tables(table_counts, variants).join(
        table_counts, [*FAMILY_KEY_COLUMNS, "source_table"], "left"
    )
    is_missing = F.isnull("is_present")
    missing_variant_aggs = [
        F.max(F.when(is_missing & (F.col("variant") == name), name))
        for name in VARIANT_SUFFIXES
    ]
    families = (
        tables.groupBy(*FAMILY_KEY_COLUMNS)
        .agg(
            F.concat_ws(",", *missing_variant_aggs).alias("missing_variants"),
            F.zeroifnull(F.sum("source_count")).alias("source_count"),
            F.zeroifnull(F.sum("target_count")).alias("target_count"),
        )
        .withColumn("is_equal", F.col("source_count") == F.col("target_count"))
    )
    missing_tables = tables.filter(is_missing).select(
        "variant", "channel", "source_table"
    )
    families, _ = run_in_parallel(
        source.sparkSession,
        lambda: write_csv(families, f"{report_dir}/families"),
        lambda: write_csv(
            missing_tables.orderBy(*missing_tables.columns),
            f"{report_dir}/missing_tables",
        ),
    )
    totals = families.selectExpr(
        "count_if(is_equal) AS equal_families",
        "count_if(NOT is_equal) AS unequal_families",
    )
    write_csv(totals, f"{report_dir}/totals")
    return families


def reconcile_table_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing variants and source and warehouse row counts for each table family."""
    source, target = load_tables(spark, data_dir, "sales_detail", "detail_replica")
    return reconcile_family_counts(
        source,
        target,
        new_scratch_path(spark, "reports"),
        start=date(2024, 1, 1),
        end=date(2025, 10, 1),
    )
