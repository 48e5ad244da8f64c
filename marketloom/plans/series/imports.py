"""Import indicator and quote files into long-format daily tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.dates import iso_date, loose_date
from marketloom.functions.delimited import trim_fields, cell, csv_fields
from marketloom.functions.numbers import to_decimal, to_double
from marketloom.functions.text import trimmed
from marketloom.operators.dedupe import last_per_key
from marketloom.operators.frames import with_columns_evaluated_once
from marketloom.operators.joins import lookup_join, anti_join
from marketloom.operators.series import MISSING_SENTINEL, expand_to_daily_calendar
from marketloom.operators.sheets import (
    LINE_KEY_COLUMNS,
    get_data_lines,
    get_folder_lines,
    get_header_lines,
)
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table

# Inclusive start and end dates of the indicator and quote calendars.
INDICATOR_DATE_RANGE = (date(1928, 1, 1), date(2025, 12, 31))
QUOTE_DATE_RANGE = (date(1990, 12, 19), date(2025, 9, 16))
# Stored for non-empty, non-numeric cells. Unlike MISSING_SENTINEL, it counts as a valid value.
UNPARSEABLE_SENTINEL = -1.0
DECIMAL_PLACES = 10

# A quote line holds a date, a code and these measures; only the last measure is optional.
QUOTE_MEASURES = ("open_price", "high_price", "low_price", "close_price", "pct_chg")
MIN_QUOTE_FIELDS = 6


def unpivot_series(raw_lines: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Unpivot wide files (a date plus one column per indicator) to one row per file, indicator and day.

    For duplicate dates in a file, only the last line is used; for duplicate headers, only the rightmost column.
    """
    lines = with_columns_evaluated_once(
        raw_lines, cells=trim_fields(csv_fields("line_text"))
    )
    fields = F.posexplode(F.slice("cells", 2, F.size("cells")))
    indicator_columns = (
        get_header_lines(lines)
        .select("file_path", fields.alias("position", "indicator_name"))
        .groupBy("file_path", "indicator_name")
        .agg(F.max("position").alias("position"))
    )
    dated_lines = get_data_lines(lines).select(
        *LINE_KEY_COLUMNS, loose_date(cell("A")).alias("day"), "cells"
    )
    deduped = last_per_key(
        dated_lines.filter(F.col("day").between(start_date, end_date)),
        ["file_path", "day"],
        ["line_no"],
    )
    non_empty_cells = deduped.select(
        "file_path", "day", fields.alias("position", "text")
    ).filter("text != ''")
    values = lookup_join(
        non_empty_cells, indicator_columns, ["file_path", "position"], "inner"
    ).select(
        "file_path",
        "indicator_name",
        "day",
        _parse_observation(F.col("text")).alias("obs_value"),
    )
    return expand_to_daily_calendar(
        values, indicator_columns.drop("position"), start_date, end_date
    ).fillna(MISSING_SENTINEL, ["obs_value"])


def extract_quote_codes(raw_lines: DataFrame) -> DataFrame:
    """Extract the ``code`` from each file's first data line, dropping files that have none."""
    code = trimmed(F.get(F.split("line_text", ","), 1))
    return (
        raw_lines.filter(F.col("line_no") == 2)
        .select("file_path", code.alias("code"))
        .dropna()
    )


def parse_daily_quotes(raw_lines: DataFrame) -> DataFrame:
    """Parse the last complete line per accepted file and day. Non-numeric measures become null."""
    measures = [
        to_double(trimmed(cell(index))).alias(name)
        for index, name in enumerate(QUOTE_MEASURES, 2)
    ]
    quotes = (
        with_columns_evaluated_once(
            get_data_lines(raw_lines), cells=F.split("line_text", ",")
        )
        .filter(F.size("cells") >= MIN_QUOTE_FIELDS)
        .select(*LINE_KEY_COLUMNS, iso_date(cell("A")).alias("day"), *measures)
        .dropna(subset=["day"])
    )
    deduped = last_per_key(quotes, ["file_path", "day"], ["line_no"]).drop("line_no")
    return lookup_join(deduped, extract_quote_codes(raw_lines), ["file_path"], "inner")


def import_wide_series(
    raw_lines: DataFrame, target_path: str, start_date: date, end_date: date
) -> DataFrame:
    """Overwrite the target table with the output of :func:`unpivot_series` and return it."""
    table = StoredTable(raw_lines.sparkSession, target_path)
    table.replace(unpivot_series(raw_lines, start_date, end_date))
    return table.read()


def import_quotes_for_calendar_days(
    raw_lines: DataFrame,
    target_path: str,
    report_path: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Overwrite the quote table with one row per file and calendar day, filling gaps with ``MISSING_SENTINEL``."""
    quotes = expand_to_daily_calendar(
        parse_daily_quotes(raw_lines),
        extract_quote_codes(raw_lines),
        start_date,
        end_date,
    )
    return _write_quotes(raw_lines, quotes, target_path, report_path)


def import_quotes_for_trading_days(
    raw_lines: DataFrame, target_path: str, report_path: str
) -> DataFrame:
    """Overwrite the quote table with each file's trading days, numbered and sorted by date."""
    day_no = (
        F.row_number()
        .over(Window.partitionBy("file_path").orderBy("day"))
        .alias("day_no")
    )
    ymd = F.col("day").cast("string").alias("ymd")
    quotes = parse_daily_quotes(raw_lines).select(
        "file_path", "code", ymd, day_no, *QUOTE_MEASURES
    )
    return _write_quotes(
        raw_lines,
        quotes.sortWithinPartitions("file_path", "day_no"),
        target_path,
        report_path,
    )


def series_wide_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import wide indicator files in long format, with a row for every calendar day and indicator."""
    raw_lines = get_folder_lines(
        load_table(spark, data_dir, "landing_lines"), "series_wide"
    )
    return import_wide_series(
        raw_lines, new_scratch_path(spark, "series"), *INDICATOR_DATE_RANGE
    )


def ohlc_dense_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import daily quote files for every calendar day, marking days without quotes as missing."""
    raw_lines = get_folder_lines(load_table(spark, data_dir, "landing_lines"), "ohlc")
    return import_quotes_for_calendar_days(
        raw_lines,
        new_scratch_path(spark, "quotes"),
        new_scratch_path(spark, "report"),
        *QUOTE_DATE_RANGE
    )


def ohlc_sparse_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import daily quote files for trading days only, in date order."""
    raw_lines = get_folder_lines(load_table(spark, data_dir, "landing_lines"), "ohlc")
    return import_quotes_for_trading_days(
        raw_lines, new_scratch_path(spark, "quotes"), new_scratch_path(spark, "report")
    )


def _parse_observation(text: Column) -> Column:
    cleaned = F.regexp_replace(text, '[",]', "")
    # Fall back to double on decimal overflow: at that magnitude a double has no fractional digits to round.
    return F.coalesce(
        to_decimal(cleaned, 38, DECIMAL_PLACES).cast("double"),
        to_double(cleaned),
        F.lit(UNPARSEABLE_SENTINEL),
    )


def _write_quotes(
    raw_lines: DataFrame, quotes: DataFrame, target_path: str, report_path: str
) -> DataFrame:
    table = StoredTable(raw_lines.sparkSession, target_path)
    rejected_files = anti_join(
        raw_lines.select("file_path").distinct(),
        extract_quote_codes(raw_lines),
        ["file_path"],
    )
    run_in_parallel(
        raw_lines.sparkSession,
        lambda: table.replace(quotes.fillna(MISSING_SENTINEL, list(QUOTE_MEASURES))),
        lambda: write_csv(
            rejected_files.withColumn("problem", F.lit("line 2 has no code")),
            report_path,
        ),
    )
    return table.read()
