"""Parse the three types of factor formula and check which indicators they depend on.

A plain formula is an arithmetic expression over indicators. Period-over-period and year-over-year formulas
compare an indicator's current and earlier values, each identified by a marker after the indicator name.
"""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.text import CHINESE_CHARACTERS, TRIMMED_CHARACTERS, trimmed
from marketloom.operators.formulas import (
    OPERAND,
    Step,
    compile_formula,
    read_arithmetic,
)
from marketloom.operators.frames import union_with_source_tag
from marketloom.operators.joins import lookup_join, semi_join
from marketloom.operators.series import aggregate_daily_values
from marketloom.plans.series.imports import INDICATOR_DATE_RANGE
from marketloom.runtime.scratch import materialize
from marketloom.sources.warehouse import load_tables

# Unicode operator variants. The minus sign is normalized only in comparisons, since indicator names may contain it.
PLAIN_OPERATOR_REPLACEMENTS = {"÷": "/", "\N{EN DASH}": "-"}
COMPARISON_OPERATOR_REPLACEMENTS = {
    **PLAIN_OPERATOR_REPLACEMENTS,
    "\N{MINUS SIGN}": "-",
}
# The characters for "period" and "month". A formula containing neither is a plain formula.
COMPARISON_WORDS = "期月"


@dataclass(frozen=True)
class Comparison:
    """Syntax of a comparison formula: the current and earlier value markers and their accepted parentheses."""

    current: str
    earlier: str
    opening: str = "("
    closing: str = ")"

    def applies(self) -> Column:
        """Return whether ``formula`` contains this comparison's current-value marker."""
        return F.col("formula").contains(self.current)

    def indicator(self) -> Column:
        """Extract the indicator name before the first current-value marker, or null if there is no marker."""
        parts = F.split("formula", self._enclosed(self.current), 2)
        return F.when(F.size(parts) == 2, trimmed(parts[0]))

    def read(self, formula: str) -> tuple[list[str], list[Step]]:
        """Parse a formula into its indicator and a program (operand 0: current value, operand 1: earlier value).

        Chinese text around the expression is treated as a comment and stripped.
        """
        name, *remainder = re.split(self._enclosed(self.current), formula, maxsplit=1)
        if not remainder:
            raise ValueError(f"no indicator is marked ({self.current})")
        name = name.strip(TRIMMED_CHARACTERS)
        markers = [self.current, self.earlier]
        operand_pattern = f"{re.escape(name)} ?" + self._enclosed(
            f"({'|'.join(markers)})"
        )
        expression = re.sub(f"{operand_pattern}|[{CHINESE_CHARACTERS}]", r"\1", formula)
        operands, program = read_arithmetic(
            expression, COMPARISON_OPERATOR_REPLACEMENTS
        )
        if unexpected_operands := [
            operand for operand in operands if operand not in markers
        ]:
            raise ValueError(f"unexpected {unexpected_operands[0]!r}")
        return [name], [
            (opcode, markers.index(operands[arg]) if opcode == OPERAND else arg)
            for opcode, arg in program
        ]

    def _enclosed(self, pattern: str) -> str:
        return f"[{self.opening}]{pattern}[{self.closing}]"


# Current period vs. previous period, and current month vs. the same month last year.
PERIOD_COMPARISON = Comparison("本期", "上期")
YEAR_COMPARISON = Comparison("本月", "上年同月", opening="(（", closing=")）")


def deduplicate_definitions(definitions: DataFrame) -> DataFrame:
    """Deduplicate by title, keeping the lexicographically greatest formula so the result is deterministic."""
    return definitions.groupBy("title_en").agg(F.max("formula").alias("formula"))


def parse_factors(
    definitions: DataFrame, comparison: Comparison | None = None
) -> DataFrame:
    """Parse formulas of one type (default: plain) into ``operands`` and ``program``, with errors in ``problem``."""
    if comparison is None:
        matches_type = ~F.col("formula").rlike(f"[{COMPARISON_WORDS}]")
        parser = _parse_plain_formula
    else:
        matches_type = comparison.applies()
        parser = comparison.read
    factors = (
        deduplicate_definitions(definitions)
        .filter(matches_type)
        .withColumn("parsed", compile_formula("formula", parser))
    )
    return materialize(factors.select("title_en", "formula", "parsed.*"))


def compute_operand_coverage(
    definitions: DataFrame, series: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """For each factor's required indicators, report whether they exist and count their valid days in the range."""
    deduped = deduplicate_definitions(definitions)
    yoy_definitions = deduped.filter(
        YEAR_COMPARISON.applies() & ~PERIOD_COMPARISON.applies()
    )
    operands_by_kind = {
        "period": deduped.filter(PERIOD_COMPARISON.applies()).select(
            "title_en", PERIOD_COMPARISON.indicator().alias("indicator_name")
        ),
        "year": yoy_definitions.select(
            "title_en", YEAR_COMPARISON.indicator().alias("indicator_name")
        ),
        "plain": parse_factors(definitions).select(
            "title_en", F.explode("operands").alias("indicator_name")
        ),
    }
    operands = union_with_source_tag(operands_by_kind, "kind").dropna()
    ymd_in_range = F.when(
        F.col("ymd").between(start_date.isoformat(), end_date.isoformat()), F.col("ymd")
    )
    daily_values = aggregate_daily_values(
        semi_join(series, operands, ["indicator_name"]).withColumn("ymd", ymd_in_range)
    )
    valid_day_counts = daily_values.groupBy("indicator_name").agg(
        F.count_if(F.isnotnull("ymd") & F.isnotnull("value")).alias("days")
    )
    return lookup_join(operands, valid_day_counts, ["indicator_name"]).select(
        *operands.columns,
        F.isnotnull("days").alias("is_known"),
        F.zeroifnull("days").alias("valid_days"),
    )


def factor_operand_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, before computing factors, whether the indicators each formula requires exist in the series."""
    definitions, series = load_tables(
        spark, data_dir, "factor_defs", "indicator_series"
    )
    return compute_operand_coverage(definitions, series, *INDICATOR_DATE_RANGE)


def _parse_plain_formula(formula: str) -> tuple[list[str], list[Step]]:
    operands, program = read_arithmetic(formula, PLAIN_OPERATOR_REPLACEMENTS)
    if not operands:
        raise ValueError("the formula names no indicator")
    return operands, program
