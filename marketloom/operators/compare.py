"""Reconcile a source table with a target table.

Both sides are unioned and aggregated together. This takes a single shuffle of partial aggregates,
avoids an outer join, and also works on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numbers import sum_or_zero

AMOUNT_TYPE = "decimal(38,4)"


def union_source_and_target(
    source: DataFrame, target: DataFrame, *columns: Column | str
) -> DataFrame:
    """Union the given columns of both tables and add an ``is_source`` flag."""
    return source.select(*columns, F.lit(True).alias("is_source")).unionByName(
        target.select(*columns, F.lit(False).alias("is_source"))
    )


def source_target_count_aggs(condition: Column | None = None) -> list[Column]:
    """Build ``source_count`` and ``target_count`` aggregates for the output of :func:`union_source_and_target`.

    If ``condition`` is given, only matching rows are counted.
    """
    condition = F.lit(True) if condition is None else condition
    return [
        F.count_if(condition & F.col("is_source")).alias("source_count"),
        F.count_if(condition & ~F.col("is_source")).alias("target_count"),
    ]


def compare_counts(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``source_count`` and ``target_count`` for every key in either table."""
    return (
        union_source_and_target(source, target, *keys)
        .groupBy(*keys)
        .agg(*source_target_count_aggs())
    )


def compare_totals(
    source: DataFrame, target: DataFrame, keys: Sequence[str], amount: Column
) -> DataFrame:
    """Return row counts, exact ``amount`` sums, their differences and ``is_match`` for every key in either table."""
    totals = (
        union_source_and_target(source, target, *keys, amount.alias("amount"))
        .groupBy(*keys)
        .agg(
            *source_target_count_aggs(),
            sum_or_zero(F.when(F.col("is_source"), F.col("amount")), AMOUNT_TYPE).alias(
                "source_amount"
            ),
            sum_or_zero(
                F.when(~F.col("is_source"), F.col("amount")), AMOUNT_TYPE
            ).alias("target_amount"),
        )
    )
    return totals.selectExpr(
        *keys,
        "source_count",
        "target_count",
        "source_count - target_count AS count_diff",
        "source_amount",
        "target_amount",
        "source_amount - target_amount AS amount_diff",
        "source_count = target_count AND source_amount = target_amount AS is_match",
    )


def find_row_differences(
    source: DataFrame, target: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Find keys that are missing, extra, changed or duplicated in the target. ``key`` must be unique in the source.

    A key's rows are identical if and only if their min equals their max, so any number of duplicates
    reduces to two rows before the shuffle. Target rows with a null key are reported as 'no_id'.
    """
    row_struct = F.struct(*compare_cols)
    key_stats = (
        union_source_and_target(source, target, key, *compare_cols)
        .groupBy(key)
        .agg(
            *source_target_count_aggs(),
            (F.min(row_struct) != F.max(row_struct)).alias("differs"),
        )
    )
    finding = (
        F.when(F.isnull(key), "no_id")
        .when(F.col("target_count") == 0, "missing")
        .when(F.col("source_count") == 0, "surplus")
        .when(F.col("differs"), "changed")
        .when(F.col("target_count") > 1, "doubled")
    )
    findings = key_stats.select(
        key, finding.alias("finding"), F.col("target_count").alias("target_rows")
    )
    return findings.dropna(subset=["finding"])
