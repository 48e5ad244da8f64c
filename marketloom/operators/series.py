"""Operators for daily time series in long format.

Missing values are null internally; ``MISSING_SENTINEL`` is converted on read and write. All windows run
over one row per series and day, so their size is bounded by the date range even with duplicate imports.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName
from marketloom.functions.dates import iso_date
from marketloom.functions.numbers import is_finite
from marketloom.operators.frames import union_by_name
from marketloom.runtime.execution import get_task_count

MISSING_SENTINEL = -99_999_999.0
MAX_LOOKBACK_DAYS = 400


def fill_null_with_sentinel(value: ColumnOrName) -> Column:
    """Replace nulls with ``MISSING_SENTINEL`` for storage."""
    return F.coalesce(value, F.lit(MISSING_SENTINEL))


def aggregate_daily_values(series: DataFrame) -> DataFrame:
    """Return the maximum valid observation per ``indicator_name`` and ``ymd`` as ``value``, or null if none."""
    observation = F.col("obs_value")
    valid_value = F.when(
        is_finite(observation) & (observation != MISSING_SENTINEL), observation
    )
    return series.groupBy("indicator_name", "ymd").agg(
        F.max(valid_value).alias("value")
    )


def get_valid_daily_values(series: DataFrame) -> DataFrame:
    """Return :func:`aggregate_daily_values` with a parsed ``day``, dropping null values and invalid dates."""
    return (
        aggregate_daily_values(series)
        .withColumn("day", iso_date("ymd"))
        .dropna(subset=["value", "day"])
    )


def forward_fill(value: ColumnOrName, keys: Sequence[str], order: str) -> Column:
    """Fill nulls with the most recent non-null value in each series."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.last(value, ignorenulls=True).over(window)


def with_previous(values: DataFrame, max_days: int = MAX_LOOKBACK_DAYS) -> DataFrame:
    """Add an ``earlier`` struct with the previous ``day`` and ``value``, if within ``max_days``.

    Expects the output of :func:`get_valid_daily_values`.
    """
    previous = F.lag(F.struct("day", "value")).over(
        Window.partitionBy("indicator_name").orderBy("day")
    )
    is_recent = F.datediff("day", "earlier.day") <= max_days
    return values.withColumn("earlier", previous).withColumn(
        "earlier", F.when(is_recent, F.col("earlier"))
    )


def with_year_ago(values: DataFrame) -> DataFrame:
    """Add an ``earlier`` struct with the ``day`` and ``value`` from the same date in the prior year.

    Falls back to the earliest observation in that month. 29 February maps to 28 February.
    """
    prior_year_window = (
        Window.partitionBy("indicator_name", F.month("day"))
        .orderBy(F.year("day"))
        .rangeBetween(-1, -1)
    )
    same_day = F.filter(
        "month_before", lambda observation: observation.day == F.add_months("day", -12)
    )
    return (
        values.withColumn(
            "month_before",
            F.collect_list(F.struct("day", "value")).over(prior_year_window),
        )
        .withColumn(
            "earlier", F.coalesce(F.get(same_day, 0), F.array_min("month_before"))
        )
        .drop("month_before")
    )


def expand_to_daily_calendar(
    df: DataFrame,
    series: DataFrame,
    start_date: date,
    end_date: date,
    *,
    hold: bool = False,
) -> DataFrame:
    """Return one row per ``series`` row and day from ``start_date`` to ``end_date``, dated by a ``ymd`` string.

    ``df`` has the columns of ``series``, a ``day`` that is unique within a series, and measure columns.
    Missing days get null measures or, with ``hold``, are forward-filled from the previous row.

    Only the input rows are shuffled. Each is then exploded into the days up to the next row, so the much
    larger result is never shuffled or joined.
    """
    keys = series.columns
    measures = [name for name in df.columns if name not in (*keys, "day")]
    seed_df = series.withColumn("day", F.lit(start_date - timedelta(days=1)))
    next_day = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    intervals_df = (
        union_by_name([df.filter(F.col("day").between(start_date, end_date)), seed_df])
        # Set the partition count explicitly: based on this shuffle's size, Spark would choose far too few.
        .repartition(get_task_count(df.sparkSession), *keys)
        .withColumns(
            {
                "_from": F.unix_date(F.greatest("day", F.lit(start_date))),
                "_to": F.unix_date(
                    F.coalesce(F.date_sub(next_day, 1), F.lit(end_date))
                ),
            }
        )
        .filter("_from <= _to")
    )
    daily_df = intervals_df.withColumn("_day", F.explode(F.sequence("_from", "_to")))
    has_values = F.lit(hold) | (F.col("_day") == F.unix_date("day"))
    return daily_df.select(
        *keys,
        F.date_from_unix_date("_day").cast("string").alias("ymd"),
        *(F.when(has_values, F.col(name)).alias(name) for name in measures),
    )
