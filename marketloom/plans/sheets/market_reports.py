"""Load purchased market reports from sheets with a header row, tagging rows by folder path."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.paths import file_stem, get_folder_at_level
from marketloom.functions.text import mixed_script_name, trimmed
from marketloom.operators.joins import lookup_join
from marketloom.operators.sheets import (
    LINE_KEY_COLUMNS,
    select_columns_by_header,
    get_data_lines,
    get_header_lines,
    is_sheet,
    parse_sheet_cells,
)
from marketloom.plans.vocabulary import TAOBAO
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.stored import append_to
from marketloom.sources.warehouse import load_table
from marketloom.sources.wide_text import WideTextTable

# Accepted headers for each platform report column. Share and growth rate headers may have a "(%)" suffix.
PLATFORM_HEADERS = {
    "category_name": ["类目名"],
    "category_path": ["全类目名"],
    "platform": ["平台"],
    "amount": ["销售额"],
    "amount_share": ["销售额占比", "销售额占比 (%)"],
    "amount_yoy": ["销售额同比增长率", "销售额同比增长率 (%)"],
    "amount_mom": ["销售额环比增长率", "销售额环比增长率 (%)"],
    "volume": ["销量"],
    "volume_share": ["销量占比", "销量占比 (%)"],
    "volume_yoy": ["销量同比增长率", "销量同比增长率 (%)"],
    "volume_mom": ["销量环比增长率", "销量环比增长率 (%)"],
}
# Maps trade index sheet headers to column names.
TRADE_INDEX_HEADERS = {
    "排名": "rank_text",
    "品牌名称": "brand_name",
    "成交金额指数": "transaction_amount_index",
    "访客指数": "visitor_index",
    "平台": "platform",
}


def extract_categories_from_path() -> list[Column]:
    """Extract ``category_1`` and ``category_2`` from a path of the form ``<category 1>/<category 2>.tsv``."""
    return [
        get_folder_at_level("file_path", 1).alias("category_1"),
        file_stem("file_path").alias("category_2"),
    ]


def load_sheets_with_schema_merge(
    landing_df: DataFrame, target_path: str, *, folder: str = "brand_tables"
) -> WideTextTable:
    """Append sheets with different headers to one wide table containing the union of their columns.

    Columns missing from a file are filled with ''. For duplicate headers, the leftmost column is used.
    """
    sheets_df = parse_sheet_cells(landing_df, folder, trim=True)
    headers_df = get_header_lines(sheets_df).select(
        "file_path", F.col("cells").alias("header")
    )
    headers_df = headers_df.withColumn(
        "names", F.array_remove(F.array_distinct("header"), "")
    )
    headers_df = headers_df.withColumn(
        "places", F.transform("names", lambda name: F.array_position("header", name))
    )
    has_content = F.array_contains(
        F.zip_with("header", "cells", lambda name, text: (name != "") & (text != "")),
        True,
    )
    cell_values = F.transform(
        "places", lambda position: F.try_element_at("cells", position.cast("int"))
    )
    records_df = (
        lookup_join(get_data_lines(sheets_df), headers_df, ["file_path"], "inner")
        .filter(has_content)
        .select(
            *LINE_KEY_COLUMNS,
            get_folder_at_level("file_path", 1).alias("category_1"),
            get_folder_at_level("file_path", 2).alias("category_2"),
            file_stem("file_path").alias("category_3"),
            F.map_from_arrays("names", cell_values).alias("fields"),
        )
    )
    table = WideTextTable(landing_df.sparkSession, target_path)
    table.append(records_df, names=headers_df.select(F.explode("names")), absent="")
    return table


def load_platform_reports(
    landing_df: DataFrame, target_path: str, *, folder: str = "platform_fixed"
) -> DataFrame:
    """Append non-empty platform report rows using a fixed schema of string columns, and return the table."""
    sheets_df = parse_sheet_cells(landing_df, folder, trim=True)
    lines_df = select_columns_by_header(sheets_df, PLATFORM_HEADERS).filter(
        F.concat(*PLATFORM_HEADERS) != ""
    )
    return append_to(
        target_path,
        lines_df.select(
            *LINE_KEY_COLUMNS, *extract_categories_from_path(), *PLATFORM_HEADERS
        ),
    )


def load_tagged_folder(
    landing_df: DataFrame,
    target_path: str,
    *,
    folder: str = "trade_index",
    headers: Mapping[str, str] = TRADE_INDEX_HEADERS,
    default_platform: str = TAOBAO,
) -> DataFrame:
    """Append sheets stored as ``<data type>/<industry>/<name>_<date>.tsv``, and return the table.

    ``headers`` maps headers to column names. Files without a platform column use ``default_platform``.
    """
    headers_by_column = {
        name: [header for header in headers if headers[header] == name]
        for name in headers.values()
    }
    headers_by_column.setdefault("platform", ["platform"])
    tagged_df = select_columns_by_header(
        parse_sheet_cells(landing_df, folder),
        headers_by_column,
        absent={"platform": default_platform},
    ).select(
        *LINE_KEY_COLUMNS,
        get_folder_at_level("file_path", 1).alias("data_type"),
        get_folder_at_level("file_path", 2).alias("industry"),
        F.substring_index(file_stem("file_path"), "_", -1).alias("date_tag"),
        *headers_by_column,
    )
    return append_to(target_path, tagged_df)


def sanitize_headers(landing_df: DataFrame) -> DataFrame:
    """Return each sheet's non-blank header cells with their sanitized column names."""
    header_cells_df = get_header_lines(landing_df.filter(is_sheet())).select(
        "folder",
        "file_path",
        F.posexplode(F.split("line_text", "\t")).alias("index", "header"),
    )
    return header_cells_df.filter(trimmed("header") != "").select(
        "folder",
        "file_path",
        (F.col("index") + 1).alias("column_no"),
        "header",
        mixed_script_name("header").alias("clean_name"),
    )


def sheet_header_union_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a directory tree of brand sheets with schema merging and return one row per cell, tagged by folder."""
    table = load_sheets_with_schema_merge(
        load_table(spark, data_dir, "landing_lines"), new_scratch_path(spark, "brands")
    )
    cells_df = table.read_cells("column_name", "cell")
    return cells_df.select(
        *LINE_KEY_COLUMNS,
        "column_name",
        "category_1",
        "category_2",
        "category_3",
        "cell",
    )


def sheet_fixed_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load platform reports into 13 fixed string columns, accepting "(%)" header variants."""
    return load_platform_reports(
        load_table(spark, data_dir, "landing_lines"),
        new_scratch_path(spark, "platforms"),
    )


def sheet_tagged_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trade index sheets with mapped headers, a default platform and tags derived from their paths."""
    return load_tagged_folder(
        load_table(spark, data_dir, "landing_lines"), new_scratch_path(spark, "trade")
    )


def header_name_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sanitized column names for the mixed Chinese and Latin headers of all landing sheets."""
    return sanitize_headers(load_table(spark, data_dir, "landing_lines"))
