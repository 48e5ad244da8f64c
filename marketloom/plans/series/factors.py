"""Compute factors from their formulas for every calendar day.

Formulas are evaluated only on days with input observations. Results are expanded to the much larger
daily calendar as the last step.
"""

from collections.abc import Callable
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import round_half_ceiling
from marketloom.operators.formulas import evaluate_formula
from marketloom.operators.joins import fan_out_join, semi_join
from marketloom.operators.series import (
    forward_fill,
    get_valid_daily_values,
    expand_to_daily_calendar,
    fill_null_with_sentinel,
    with_previous,
    with_year_ago,
)
from marketloom.plans.series.definitions import (
    PERIOD_COMPARISON,
    YEAR_COMPARISON,
    parse_factors,
)
from marketloom.plans.series.imports import DECIMAL_PLACES, INDICATOR_DATE_RANGE
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_tables

RESULT_DECIMAL_PLACES = 6


class FactorMethod(StrEnum):
    """Determines which formulas a run evaluates and how their inputs are built."""

    SAME_DAY = "same_day"
    FILLED = "filled"
    PERIOD_OVER_PERIOD = "period_over_period"
    YEAR_OVER_YEAR = "year_over_year"


def compute_factors(
    definitions: DataFrame,
    series: DataFrame,
    target_path: str,
    report_path: str,
    start_date: date,
    end_date: date,
    *,
    method: FactorMethod
) -> DataFrame:
    """Compute, write and return a method's factors for every day from ``start_date`` to ``end_date``.

    The target table is partitioned by method, and each run overwrites its own partition. Only observations
    in the date range are used. Unparseable formulas are written to the report and do not block the others.
    """
    spark = series.sparkSession
    partition = FactorMethod(method).value
    comparison, build_inputs = _METHODS[method]
    parsed = parse_factors(definitions, comparison)
    factors = parsed.filter(F.isnull("problem")).select(
        "title_en", "operands", "program"
    )
    required_indicators = factors.select(F.explode("operands").alias("indicator_name"))
    series_in_range = series.filter(
        F.col("ymd").between(start_date.isoformat(), end_date.isoformat())
    )
    values = get_valid_daily_values(
        semi_join(series_in_range, required_indicators, ["indicator_name"])
    )

    results = build_inputs(factors, values).select(
        "title_en", "day", evaluate_formula("program", "inputs").alias("result")
    )
    results = results.withColumn(
        "result", round_half_ceiling("result", RESULT_DECIMAL_PLACES)
    )
    daily_results = expand_to_daily_calendar(
        results,
        factors.select("title_en"),
        start_date,
        end_date,
        hold=method == FactorMethod.FILLED,
    )
    rows = daily_results.select(
        "title_en", "ymd", fill_null_with_sentinel("result").alias("calculated_value")
    )
    table = StoredTable(spark, target_path, ["method"])
    run_in_parallel(
        spark,
        lambda: table.replace_partitions(
            rows.withColumn("method", F.lit(partition)), [(partition,)]
        ),
        lambda: write_csv(
            parsed.select("title_en", "formula", "problem").dropna(), report_path
        ),
    )
    return table.read().filter(F.col("method") == partition).drop("method")


def factor_formula_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plain factors for each calendar day from same-day indicator values."""
    return _compute_standard_factors(spark, data_dir, FactorMethod.SAME_DAY)


def factors_on_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plain factors from forward-filled indicators, so series of different frequencies can be combined."""
    return _compute_standard_factors(spark, data_dir, FactorMethod.FILLED)


def factor_period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily factors that compare an indicator with its previous valid value."""
    return _compute_standard_factors(spark, data_dir, FactorMethod.PERIOD_OVER_PERIOD)


def factor_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily factors that compare an indicator with the same month of the previous year."""
    return _compute_standard_factors(spark, data_dir, FactorMethod.YEAR_OVER_YEAR)


def _compute_standard_factors(
    spark: SparkSession, data_dir: str, method: FactorMethod
) -> DataFrame:
    definitions, series = load_tables(
        spark, data_dir, "factor_defs", "indicator_series"
    )
    target_path = new_scratch_path(spark, "factors")
    report_path = new_scratch_path(spark, "report")
    return compute_factors(
        definitions,
        series,
        target_path,
        report_path,
        *INDICATOR_DATE_RANGE,
        method=method
    )


def _join_operand_values(factors: DataFrame, values: DataFrame) -> DataFrame:
    """Join each factor's operands to their values, repartitioning by factor to avoid downstream shuffles."""
    operands = factors.select(
        "title_en",
        F.size("operands").alias("slots"),
        F.posexplode("operands").alias("slot", "indicator_name"),
    )
    return fan_out_join(values, operands, ["indicator_name"], "day").repartition(
        "title_en"
    )


def _collect_inputs(factors: DataFrame, operand_values: DataFrame) -> DataFrame:
    """Collect operand values into ``inputs`` per factor and day, keeping only days with all operands present."""
    inputs = F.sort_array(F.collect_list(F.struct("slot", "value"))).value
    daily_inputs = operand_values.groupBy("title_en", "day", "slots").agg(
        inputs.alias("inputs")
    )
    return daily_inputs.filter(F.size("inputs") == F.col("slots")).join(
        factors, "title_en"
    )


def _build_same_day_inputs(factors: DataFrame, values: DataFrame) -> DataFrame:
    return _collect_inputs(factors, _join_operand_values(factors, values))


def _build_forward_filled_inputs(factors: DataFrame, values: DataFrame) -> DataFrame:
    """Build forward-filled inputs for days when any operand is updated; each result applies until the next update."""
    changes = F.map_from_entries(F.collect_list(F.struct("slot", "value")))
    filled_values = (
        _join_operand_values(factors, values)
        .groupBy("title_en", "day", "slots")
        .agg(changes.alias("changes"))
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
        .withColumn(
            "value",
            forward_fill(
                F.try_element_at("changes", "slot"), ["title_en", "slot"], "day"
            ),
        )
    )
    return _collect_inputs(factors, filled_values)


def _make_comparison_input_builder(
    with_earlier: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    def build_inputs(factors: DataFrame, values: DataFrame) -> DataFrame:
        inputs = F.array(
            F.round("value", DECIMAL_PLACES), F.round("earlier.value", DECIMAL_PLACES)
        )
        value_pairs = (
            with_earlier(values)
            .filter(F.isnotnull("earlier"))
            .withColumn("inputs", inputs)
        )
        factors_by_indicator = factors.withColumn(
            "indicator_name", F.get("operands", 0)
        )
        return fan_out_join(
            value_pairs, factors_by_indicator, ["indicator_name"], "day"
        )

    return build_inputs


_METHODS = {
    FactorMethod.SAME_DAY: (None, _build_same_day_inputs),
    FactorMethod.FILLED: (None, _build_forward_filled_inputs),
    FactorMethod.PERIOD_OVER_PERIOD: (
        PERIOD_COMPARISON,
        _make_comparison_input_builder(with_previous),
    ),
    FactorMethod.YEAR_OVER_YEAR: (
        YEAR_COMPARISON,
        _make_comparison_input_builder(with_year_ago),
    ),
}
