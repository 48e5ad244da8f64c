"""Handle gaps in indicator series: forward fill, previous-observation lookup and coverage statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.series import (
    forward_fill,
    aggregate_daily_values,
    get_valid_daily_values,
    fill_null_with_sentinel,
    with_previous,
)
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import StoredTable, create_working_copy
from marketloom.sources.warehouse import load_table


def forward_fill_series(series: DataFrame) -> DataFrame:
    """Return one row per indicator and day, forward-filling missing values with no lookback limit."""
    last_valid_value = forward_fill("value", ["indicator_name"], "ymd")
    daily_values = aggregate_daily_values(series).withColumn("latest", last_valid_value)
    was_filled = F.isnull("value") & F.isnotnull("latest")
    return daily_values.select(
        "indicator_name",
        "ymd",
        fill_null_with_sentinel("latest").alias("obs_value"),
        was_filled.alias("was_filled"),
    )


def forward_fill_stored_series(
    spark: SparkSession, path: str, report_path: str
) -> DataFrame:
    """Apply :func:`forward_fill_series` in place, report filled days per indicator, and return the filled series."""
    table = StoredTable(spark, path)
    series = table.read()
    filled = materialize(forward_fill_series(series))
    fill_counts = filled.groupBy("indicator_name").agg(
        F.count_if("was_filled").alias("filled_days")
    )
    run_in_parallel(
        spark,
        lambda: table.replace(filled.select(*series.columns)),
        lambda: write_csv(fill_counts, report_path),
    )
    return filled


def get_previous_observations(series: DataFrame) -> DataFrame:
    """Pair each valid observation with the previous one within a 400-day lookback."""
    return with_previous(get_valid_daily_values(series)).selectExpr(
        "indicator_name",
        "ymd",
        "value AS obs_value",
        "string(earlier.day) AS previous_ymd",
        "earlier.value AS previous_value",
        "datediff(`day`, earlier.day) AS gap_days",
    )


def compute_range_coverage(
    series: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Return each indicator's valid and missing day counts and its first and last observations in the date range."""
    # Out-of-range dates collapse into one null date, so indicators with no rows in range still appear in the result.
    ymd_in_range = F.when(F.col("ymd").between(start_date, end_date), F.col("ymd"))
    daily_values = aggregate_daily_values(series.withColumn("ymd", ymd_in_range))

    def restrict_to_range(condition: Column) -> Column:
        return F.isnotnull("ymd") & condition

    valid_observation = F.when(
        restrict_to_range(F.isnotnull("value")), F.struct("ymd", "value")
    )
    return daily_values.groupBy("indicator_name").agg(
        F.count(valid_observation).alias("valid_days"),
        F.count_if(restrict_to_range(F.isnull("value"))).alias("missing_days"),
        F.min(valid_observation).ymd.alias("first_ymd"),
        F.max(valid_observation).ymd.alias("last_ymd"),
        F.min(valid_observation).value.alias("first_obs"),
        F.max(valid_observation).value.alias("last_obs"),
    )


def series_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator series with missing values forward-filled."""
    series_path = create_working_copy(
        load_table(spark, data_dir, "indicator_series"), "series"
    )
    return forward_fill_stored_series(
        spark, series_path, new_scratch_path(spark, "report")
    )


def series_previous_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid observation with the indicator's previous valid one within a 400-day lookback."""
    return get_previous_observations(load_table(spark, data_dir, "indicator_series"))


def indicator_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's coverage statistics for 2025."""
    return compute_range_coverage(
        load_table(spark, data_dir, "indicator_series"), "2025-01-01", "2025-12-31"
    )
