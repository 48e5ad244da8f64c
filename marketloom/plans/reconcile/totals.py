"""Compare row counts and amounts between the source tables and the warehouse at several grains.

Source rows take their month from ``add_date``; warehouse rows use the ``pt_ym`` partition column.
"""

import re
from decimal import Decimal
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import among
from marketloom.functions.dates import in_month_range, month_range, utc_month
from marketloom.functions.numbers import sum_or_zero
from marketloom.operators.compare import (
    union_source_and_target,
    compare_counts,
    compare_totals,
    source_target_count_aggs,
)
from marketloom.plans.vocabulary import sale_amount
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.warehouse import load_table, load_tables

TABLE_MONTH_KEY_COLUMNS = ["source_table", "ym"]


def compare_months(
    source: DataFrame,
    target: DataFrame,
    *,
    tables: Collection[str] | None = None,
    source_condition: Column | str = "true",
    target_condition: Column | str = "true",
    months: tuple[str, str] | None = None,
    source_months_only: bool = False,
) -> DataFrame:
    """Compare row counts and exact amounts per table and month. ``months`` is an inclusive (first, last) range."""
    source = source.filter(
        among("source_table", tables) & F.isnotnull("add_date")
    ).filter(source_condition)
    target = target.filter(among("source_table", tables)).filter(target_condition)
    if months is not None:
        source = source.filter(in_month_range("add_date", *months))
        target = target.filter(F.col("pt_ym").between(*months))
    comparison = compare_totals(
        *_with_months(source, target), TABLE_MONTH_KEY_COLUMNS, sale_amount()
    )
    return (
        comparison.filter(F.col("source_count") > 0)
        if source_months_only
        else comparison
    )


def compare_tables(
    source: DataFrame, target: DataFrame, *, tables: Collection[str] | None = None
) -> DataFrame:
    """Compare row counts per table, including undated rows. This is the cheapest check, as it reads one column."""
    table_filter = among("source_table", tables)
    counts = compare_counts(
        source.filter(table_filter), target.filter(table_filter), ["source_table"]
    )
    return counts.withColumn("is_equal", F.col("source_count") == F.col("target_count"))


def write_count_matrix(
    source: DataFrame,
    target: DataFrame,
    report_dir: str,
    *,
    first: str,
    last: str,
    tables: Collection[str] | None = None,
) -> DataFrame:
    """Write zero-filled source and target row counts for every table and month, sorted by month, then table."""
    table_filter = among("source_table", tables)
    counts = compare_counts(
        *_with_months(source.filter(table_filter), target.filter(table_filter)),
        TABLE_MONTH_KEY_COLUMNS,
    )
    months = month_range(first, last)
    month_entry = F.when(
        F.col("ym").isin(months),
        F.struct("ym", F.struct("source_count", "target_count")),
    )
    month_counts = F.try_element_at("by_month", "ym")
    matrix = (
        counts.groupBy("source_table")
        .agg(F.map_from_entries(F.collect_list(month_entry)).alias("by_month"))
        .withColumn("ym", F.explode(F.lit(months)))
        .select(
            *TABLE_MONTH_KEY_COLUMNS,
            *(
                F.zeroifnull(month_counts[name]).alias(name)
                for name in ("source_count", "target_count")
            ),
        )
        .withColumn("is_equal", F.col("source_count") == F.col("target_count"))
    )
    return write_csv(matrix.orderBy("ym", "source_table"), report_dir)


def parse_id_list(text: str) -> set[int] | None:
    """Parse comma-separated IDs, skipping invalid entries. Return ``None`` (no filter) if none are valid."""
    numbers = [
        Decimal(item)
        for item in text.split(",")
        if re.fullmatch(r"\s*[+-]?[0-9]+\s*", item)
    ]
    return {int(number) for number in numbers if -(2**63) <= number < 2**63} or None


def compare_industries(
    source: DataFrame,
    target: DataFrame,
    *,
    first: str,
    last: str,
    industry_ids: str = "",
) -> DataFrame:
    """Compare source and warehouse row counts per industry for a month range, summed across source tables."""
    months = month_range(first, last)
    industry_filter = among("industry_id", parse_id_list(industry_ids))
    source_count = F.col("source_count")
    target_count = F.col("target_count")
    status = (
        F.when(source_count == target_count, "match")
        .when(target_count == 0, "target_empty")
        .when(source_count > target_count, "source_more")
        .otherwise("target_more")
    )
    return (
        union_source_and_target(
            *_with_months(
                source.filter(industry_filter), target.filter(industry_filter)
            ),
            "industry_id",
            *TABLE_MONTH_KEY_COLUMNS,
        )
        .groupBy("industry_id", "source_table")
        .agg(*source_target_count_aggs(F.col("ym").between(months[0], months[-1])))
        .groupBy("industry_id")
        .agg(
            F.count_if(source_count > 0).alias("source_tables"),
            F.sum(source_count).alias("source_count"),
            F.sum(target_count).alias("target_count"),
        )
        .withColumns(
            {"difference": F.abs(source_count - target_count), "status": status}
        )
    )


def write_table_profiles(
    source: DataFrame, report_dir: str, *, tables: Collection[str] | None = None
) -> DataFrame:
    """Write a single report with each table's row count, control totals, key range and months."""
    profiles = (
        source.filter(among("source_table", tables))
        .groupBy("source_table", utc_month("add_date").alias("ym"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("price").alias("price_sum"),
            F.sum("qty").alias("qty_sum"),
            F.min("detail_id").alias("min_id"),
            F.max("detail_id").alias("max_id"),
        )
        .groupBy("source_table")
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_or_zero("price_sum", "decimal(38,2)").alias("price_sum"),
            sum_or_zero("qty_sum", "long").alias("qty_sum"),
            F.min("min_id").alias("min_id"),
            F.max("max_id").alias("max_id"),
            F.array_join(F.sort_array(F.collect_list("ym")), ",").alias("month_list"),
        )
    )
    return write_csv(profiles, report_dir)


def reconcile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and sales amounts of each source table against its warehouse copy, month by month."""
    return compare_months(*_load_source_and_target(spark, data_dir))


def reconcile_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts between each source table and its warehouse replica."""
    return compare_tables(*_load_source_and_target(spark, data_dir))


def reconcile_table_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete table-by-month matrix of source and warehouse row counts over two years."""
    report_dir = new_scratch_path(spark, "report")
    return write_count_matrix(
        *_load_source_and_target(spark, data_dir),
        report_dir,
        first="202401",
        last="202512",
    )


def reconcile_industry_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and warehouse row counts per industry, summed across source tables."""
    return compare_industries(
        *_load_source_and_target(spark, data_dir), first="202401", last="202510"
    )


def source_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source table: row count, control totals, key range and months."""
    return write_table_profiles(
        load_table(spark, data_dir, "sales_detail"), new_scratch_path(spark, "report")
    )


def _load_source_and_target(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "sales_detail", "detail_replica")


def _with_months(source: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    return source.withColumn("ym", utc_month("add_date")), target.withColumn(
        "ym", F.col("pt_ym")
    )
