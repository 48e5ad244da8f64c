"""Deduplicate to one row per key, chosen deterministically by a total ordering.

These functions use aggregations rather than windows. Each task partially aggregates before the shuffle,
so a key with millions of versions shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import quoted


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order``. The remaining columns break ties, left to right."""
    return _min_or_max_per_key(df, keys, order, F.min, None)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key, sorted by ``order`` with nulls first. The remaining columns break ties.

    If ``count_as`` is given, add a column of that name with the key's row count before deduplication.
    """
    return _min_or_max_per_key(df, keys, order, F.max, count_as)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deterministically keep one complete row per key. All rows with a null key are preserved."""
    return first_per_key(df.filter(F.isnotnull(key)), [key], []).union(
        df.filter(F.isnull(key))
    )


def _min_or_max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    sort_cols = [
        *order,
        *(name for name in df.columns if name not in keys and name not in order),
    ]
    aggregated = df.groupBy(*map(quoted, keys)).agg(
        agg_func(F.struct(*map(quoted, sort_cols))).alias("_chosen"),
        F.count("*").alias("_rows"),
    )
    columns = [
        quoted(name) if name in keys else f"_chosen.{quoted(name)}"
        for name in df.columns
    ]
    return aggregated.selectExpr(
        *columns, *([f"_rows AS {quoted(count_as)}"] if count_as else [])
    )
