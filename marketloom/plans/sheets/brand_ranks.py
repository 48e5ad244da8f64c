"""Load monthly brand rankings from sheets with a two-line header, merged cells and total rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.delimited import cell
from marketloom.functions.paths import get_folder_at_level
from marketloom.functions.text import contains_any, empty_to_null
from marketloom.operators.joins import lookup_join
from marketloom.operators.sheets import (
    LINE_KEY_COLUMNS,
    parse_sheet_cells,
    with_next_line_cells,
)
from marketloom.plans.sheets.market_reports import extract_categories_from_path
from marketloom.plans.vocabulary import TMALL
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import append_to
from marketloom.sources.warehouse import load_table

RANKING_MONTH = "202507"
# Upper header: rank, brand and previous rank, followed by the month. Lower header, under the month: volume and amount.
UPPER_HEADER = ("排名", "品牌名称", "上轮排名")
LOWER_HEADER = ("销量", "销售额")
LAST_HEADER_LINE = 3
TOTAL_ROW_KEYWORDS = ("总计", "合计")
# When a cell is merged across two lines, its value is exported on the lower line.
MERGED_CELLS = {"rank_text": "A", "previous_rank": "C", "volume": "D", "amount": "E"}


def parse_brand_ranks(sheets: DataFrame, month: str, channel: str) -> DataFrame:
    """Parse the brand rows from all sheets with a valid header for the given month."""
    brand_lines = with_next_line_cells(
        _with_header_line(sheets, month).filter(_is_brand_line()), sheets
    )
    backfilled_columns = [
        F.coalesce(empty_to_null(cell(letter)), cell(letter, "next_cells")).alias(name)
        for name, letter in MERGED_CELLS.items()
    ]
    dimension_columns = [
        F.lit(month).alias("ym"),
        F.lit(channel).alias("channel"),
        *extract_categories_from_path(),
    ]
    return brand_lines.select(
        *LINE_KEY_COLUMNS,
        *dimension_columns,
        cell("B").alias("brand"),
        *backfilled_columns,
    )


def get_file_statuses(sheets: DataFrame, month: str) -> DataFrame:
    """Return each file's load status ('loaded', 'no_data' or 'bad_header') and brand row count."""
    row_count = F.count_if(_is_brand_line())
    status = (
        F.when(F.max("header_line").isNull(), "bad_header")
        .when(row_count == 0, "no_data")
        .otherwise("loaded")
    )
    return (
        _with_header_line(sheets, month)
        .groupBy("file_path")
        .agg(
            get_folder_at_level("file_path", 1).alias("category_1"),
            status.alias("status"),
            row_count.alias("row_count"),
        )
    )


def load_brand_ranks(
    landing: DataFrame,
    target_path: str,
    report_path: str,
    *,
    month: str,
    channel: str,
    folder: str = "brand_ranks",
) -> DataFrame:
    """Append a month's rankings, report the files that produced no rows, and return the table."""
    sheets = parse_sheet_cells(landing, folder, trim=True)
    rankings, _ = run_in_parallel(
        landing.sparkSession,
        lambda: append_to(target_path, parse_brand_ranks(sheets, month, channel)),
        lambda: write_csv(
            get_file_statuses(sheets, month).filter("status != 'loaded'"), report_path
        ),
    )
    return rankings


def write_status_report(
    landing: DataFrame, report_dir: str, *, month: str, folder: str = "brand_ranks"
) -> DataFrame:
    """Write the ``files`` report (with category totals) and the ``overall`` report, and return the ``files`` report."""
    file_statuses = materialize(
        get_file_statuses(parse_sheet_cells(landing, folder, trim=True), month)
    )

    def build_aggregations(prefix: str) -> list[Column]:
        return [
            F.count_if(F.col("status") == "loaded").alias(f"{prefix}_loaded"),
            F.count_if(F.col("status") != "loaded").alias(f"{prefix}_failed"),
            F.zeroifnull(F.sum("row_count")).alias(f"{prefix}_rows"),
        ]

    category_totals = file_statuses.groupBy("category_1").agg(
        *build_aggregations("category")
    )
    report, _ = run_in_parallel(
        landing.sparkSession,
        lambda: write_csv(
            lookup_join(file_statuses, category_totals, ["category_1"]),
            f"{report_dir}/files",
        ),
        lambda: write_csv(
            file_statuses.agg(*build_aggregations("overall")), f"{report_dir}/overall"
        ),
    )
    return report


def sheet_brand_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a month's brand rankings from sheets with valid headers, filling merged cells and dropping total rows."""
    landing = load_table(spark, data_dir, "landing_lines")
    target_path = new_scratch_path(spark, "ranks")
    report_path = new_scratch_path(spark, "report")
    return load_brand_ranks(
        landing, target_path, report_path, month=RANKING_MONTH, channel=TMALL
    )


def sheet_load_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand ranking file's load status, including any failure reason, and its row count."""
    landing = load_table(spark, data_dir, "landing_lines")
    return write_status_report(
        landing, new_scratch_path(spark, "reports"), month=RANKING_MONTH
    )


def _with_header_line(sheets: DataFrame, month: str) -> DataFrame:
    """Add ``header_line``: the line number of each file's upper header, or null if it has no valid header."""
    line_no = F.col("line_no")
    upper_header_line = F.when(
        F.slice("cells", 1, 4) == F.lit([*UPPER_HEADER, month]), line_no
    )
    line_above_lower_header = F.when(
        F.slice("cells", 4, 2) == F.lit(list(LOWER_HEADER)), line_no - 1
    )
    header_line = F.array_min(
        F.array_intersect(
            F.collect_list(upper_header_line), F.collect_list(line_above_lower_header)
        )
    )
    headers = (
        sheets.filter(line_no <= LAST_HEADER_LINE + 1)
        .groupBy("file_path")
        .agg(header_line.alias("header_line"))
    )
    return lookup_join(sheets, headers, ["file_path"])


def _is_brand_line() -> Column:
    is_below_header = F.col("line_no") > F.col("header_line") + 1
    return (
        is_below_header
        & (cell("B") != "")
        & ~contains_any(cell("B"), TOTAL_ROW_KEYWORDS)
    )
