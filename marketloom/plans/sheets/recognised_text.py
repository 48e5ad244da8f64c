"""Parse brand rankings from OCR text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import case_when
from marketloom.functions.delimited import trim_fields, cell
from marketloom.functions.paths import get_folder_at_level
from marketloom.functions.text import empty_to_null, trimmed
from marketloom.operators.frames import with_columns_evaluated_once
from marketloom.operators.joins import lookup_join
from marketloom.operators.ordering import with_running_aggregates_by_line
from marketloom.operators.sheets import LINE_KEY_COLUMNS, get_folder_lines
from marketloom.plans.vocabulary import DEWU, DOUYIN, JD, TAOBAO, TMALL, XIAOHONGSHU
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.warehouse import load_table

# The platform headings in order of precedence, starting with "all selected platforms".
PLATFORMS = ("所选平台整体", TMALL, TAOBAO, JD, DOUYIN, DEWU, XIAOHONGSHU)

# Patterns for the fields of a ranking line such as "3 (↑1) Brand 1.2亿 +5.3%".
RANK_PATTERN = r"^(\d+)"
RANK_CHANGE_PATTERN = r"\(([0↑↓+-]\d*)\)"
AMOUNT_PATTERN = r"([\d.]+[万亿千百元]+)"
GROWTH_PATTERN = r"([+-]?[\d.]+%)"
BRAND_PATTERN = r"\d+\s*\([^)]*\)\s*(\D+?)\s*[\d.]+"
# Fallback when BRAND_PATTERN does not match: strip this prefix and suffix to get the brand.
BRAND_PREFIX_PATTERN = r"^\d+\s*\([^)]*\)\s*"
BRAND_SUFFIX_PATTERN = r"[\d.]+[万亿千百元]+.*$"

SECTION_PREFIX = "### "
TABLE_HEADER_LINES = 2
TABLE_COLUMNS = ("rank_text", "brand", "amount", "growth")


def parse_ranking_text(raw_lines_df: DataFrame) -> DataFrame:
    """Parse brand rankings from plain text, forward-filling the platform from the preceding heading.

    Lines before the first heading default to the highest-precedence platform mentioned in their file.
    """
    text = F.col("line_text")
    platform_index = case_when(
        (text.contains(name), index) for index, name in enumerate(PLATFORMS)
    )
    lines_df = raw_lines_df.withColumn("line_text", trimmed(text)).withColumn(
        "heading", platform_index
    )
    default_platforms_df = lines_df.groupBy("file_path").agg(
        F.min("heading").alias("file_platform")
    )
    candidates_df = with_running_aggregates_by_line(
        lines_df, latest={"above": F.col("heading")}
    )
    candidates_df = lookup_join(
        candidates_df.filter(F.isnull("heading") & text.rlike(RANK_PATTERN)),
        default_platforms_df,
        ["file_path"],
    )

    def extract_field(pattern: str) -> Column:
        return F.regexp_extract(text, pattern, 1)

    fallback_brand = F.regexp_replace(
        F.regexp_replace(text, BRAND_PREFIX_PATTERN, ""),
        f"(?s){BRAND_SUFFIX_PATTERN}",
        "",
    )
    parsed_df = with_columns_evaluated_once(
        candidates_df,
        brand=trimmed(
            F.coalesce(empty_to_null(extract_field(BRAND_PATTERN)), fallback_brand)
        ),
        amount=extract_field(AMOUNT_PATTERN),
    )
    return parsed_df.filter("brand != '' OR amount != ''").select(
        *LINE_KEY_COLUMNS,
        get_folder_at_level("file_path", 1).alias("category"),
        F.lit(list(PLATFORMS))[F.coalesce("above", "file_platform", F.lit(0))].alias(
            "platform"
        ),
        extract_field(RANK_PATTERN).alias("rank_text"),
        extract_field(RANK_CHANGE_PATTERN).alias("rank_change"),
        "brand",
        "amount",
        extract_field(GROWTH_PATTERN).alias("growth"),
    )


def parse_markdown_tables(raw_lines_df: DataFrame) -> DataFrame:
    """Parse the data rows of the first pipe table in each ``### platform`` section of Markdown text."""
    text = F.col("line_text")
    line_no = F.col("line_no")
    is_section_heading = text.startswith(SECTION_PREFIX)
    is_table_line = text.startswith("|") & text.endswith("|")
    annotated_df = with_running_aggregates_by_line(
        raw_lines_df.withColumn("line_text", trimmed(text)),
        sums={"table_line": is_table_line.cast("int")},
        latest={
            "section": F.when(is_section_heading, line_no),
            "platform": F.when(
                is_section_heading,
                trimmed(F.substr(text, F.lit(len(SECTION_PREFIX) + 1))),
            ),
            # Consecutive lines with a leading pipe belong to the same table.
            "table": F.when(~text.startswith("|"), line_no),
        },
    )
    table_lines_df = materialize(
        annotated_df.filter(is_table_line & F.isnotnull("section"))
    )
    first_tables_df = table_lines_df.groupBy("file_path", "section").agg(
        F.min("table").alias("table"), F.min("table_line").alias("head_line")
    )
    body_df = lookup_join(
        table_lines_df, first_tables_df, ["file_path", "section", "table"], "inner"
    )
    body_df = body_df.filter(
        F.col("table_line") >= F.col("head_line") + TABLE_HEADER_LINES
    )
    cells = F.filter(
        trim_fields(F.split(text, r"\|")), lambda content: content.rlike("[^:-]")
    )
    ranking_columns = [
        cell(index).alias(name) for index, name in enumerate(TABLE_COLUMNS)
    ]
    parsed_df = with_columns_evaluated_once(body_df, cells=cells).select(
        *LINE_KEY_COLUMNS,
        "platform",
        *ranking_columns,
        F.size("cells").alias("cell_count"),
    )
    return parsed_df.filter(F.col("cell_count") >= len(TABLE_COLUMNS))


def export_ranking_text(
    landing_df: DataFrame, output_path: str, *, folder: str = "ocr_text"
) -> DataFrame:
    """Parse a folder with :func:`parse_ranking_text`, write the rows as CSV, and return them."""
    return write_csv(
        parse_ranking_text(get_folder_lines(landing_df, folder)), output_path
    )


def export_markdown_tables(
    landing_df: DataFrame, output_path: str, *, folder: str = "ocr_markdown"
) -> DataFrame:
    """Parse a folder with :func:`parse_markdown_tables`, write the rows as CSV with ``platform`` first, and return them."""
    rankings_df = parse_markdown_tables(get_folder_lines(landing_df, folder))
    return write_csv(
        rankings_df.select("platform", *TABLE_COLUMNS, "cell_count", *LINE_KEY_COLUMNS),
        output_path,
    ).select(*rankings_df.columns)


def ranking_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse brand rankings by platform from the OCR text of ranking images."""
    return export_ranking_text(
        load_table(spark, data_dir, "landing_lines"),
        new_scratch_path(spark, "rankings"),
    )


def markdown_tables_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ranking rows from Markdown documents with one pipe table per platform section."""
    return export_markdown_tables(
        load_table(spark, data_dir, "landing_lines"),
        new_scratch_path(spark, "rankings"),
    )
