"""Load per-shop item sheets and reconcile row counts for each shop."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.delimited import cell
from marketloom.functions.paths import file_stem
from marketloom.functions.text import contains_any, remove_characters
from marketloom.operators.frames import union_with_source_tag
from marketloom.operators.sheets import (
    LINE_KEY_COLUMNS,
    get_data_lines,
    group_lines_into_blocks,
    parse_sheet_cells,
)
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table

# Column names for cells A to P of a sheet with one line per item.
ITEM_CELLS = (
    "item_name",
    "url",
    "image_url",
    "category",
    "brand",
    "sale_status",
    "reference_price",
    "avg_price",
    "avg_price_last",
    "discount",
    "discount_last",
    "sold",
    "sold_last",
    "amount",
    "amount_last",
    "update_time",
)
# For sheets with three lines per item: the top line's cells, and the page total and grand total keywords.
TOP_TEXT_CELLS = {"category": "B", "sale_status": "C", "brand": "D"}
TOP_METRIC_CELLS = {
    "reference_price": "E",
    "avg_price": "F",
    "sales_volume": "G",
    "sales_amount": "H",
}
TOTAL_ROW_KEYWORDS = ("本页合计", "全部合计")


def parse_one_line_items(sheets_df: DataFrame) -> DataFrame:
    """Parse one item per line after the header, deriving ``item_id`` from the digits in its URL."""
    item_columns = [
        remove_characters(cell(index), "\r\n").alias(name)
        for index, name in enumerate(ITEM_CELLS)
    ]
    item_id = F.regexp_replace(cell(ITEM_CELLS.index("url")), "[^0-9]+", "")
    return get_data_lines(sheets_df).select(
        *LINE_KEY_COLUMNS,
        _extract_shop_from_path(),
        item_id.alias("item_id"),
        *item_columns,
    )


def parse_three_line_items(sheets_df: DataFrame) -> DataFrame:
    """Parse one item per three-line block after the header: metrics from the first line, name and URL from the last."""

    def extract_metric(column_letter: str) -> Column:
        return F.when(cell(column_letter, "top") == "", "0").otherwise(
            F.replace(cell(column_letter, "top"), F.lit(","))
        )

    item_name = cell("A", "bottom")
    is_total = contains_any(cell("A", "top"), TOTAL_ROW_KEYWORDS) | contains_any(
        item_name, TOTAL_ROW_KEYWORDS
    )
    return (
        group_lines_into_blocks(sheets_df, F.lit(2), 3, {"top": 0, "bottom": 2})
        .filter((item_name != "") & ~is_total)
        .select(
            *LINE_KEY_COLUMNS,
            _extract_shop_from_path(),
            F.regexp_extract(cell("I", "bottom"), "id=([0-9]+)", 1).alias("item_id"),
            item_name.alias("item_name"),
            *(
                cell(column_letter, "top").alias(column)
                for column, column_letter in TOP_TEXT_CELLS.items()
            ),
            *(
                extract_metric(column_letter).alias(column)
                for column, column_letter in TOP_METRIC_CELLS.items()
            ),
        )
    )


def load_one_line_items(
    landing: DataFrame, target: str, report: str, *, folder: str = "shop_items"
) -> DataFrame:
    """Append all shops' items from :func:`parse_one_line_items`, report per-shop counts, and return the table."""
    sheets_df = parse_sheet_cells(landing, folder, trim=True)
    return _append_and_report_counts(
        sheets_df, parse_one_line_items(sheets_df), target, report
    )


def load_three_line_items(
    landing: DataFrame, target: str, report: str, *, folder: str = "shop_triples"
) -> DataFrame:
    """Append all shops' items from :func:`parse_three_line_items`, report per-shop counts, and return the table."""
    sheets_df = parse_sheet_cells(landing, folder, trim=True)
    return _append_and_report_counts(
        sheets_df, parse_three_line_items(sheets_df), target, report
    )


def sheet_shop_items_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load items from per-shop sheets, deriving item IDs from their URLs."""
    landing_df = load_table(spark, data_dir, "landing_lines")
    return load_one_line_items(
        landing_df, new_scratch_path(spark, "items"), new_scratch_path(spark, "report")
    )


def sheet_three_row_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per item from shop sheets that use three lines per item."""
    landing_df = load_table(spark, data_dir, "landing_lines")
    return load_three_line_items(
        landing_df, new_scratch_path(spark, "items"), new_scratch_path(spark, "report")
    )


def _extract_shop_from_path() -> Column:
    return file_stem("file_path").alias("shop")


def _append_and_report_counts(
    sheets_df: DataFrame, items_df: DataFrame, target: str, report: str
) -> DataFrame:
    """Append the items, report items read versus rows added for every shop with a file, and return the table."""
    table = StoredTable(items_df.sparkSession, target)
    table.create_if_absent(items_df.schema)
    before_df = table.read()
    table.append(items_df)
    after_df = table.read()
    stages = {
        "file": sheets_df.select("file_path").distinct(),
        "read": items_df,
        "before": before_df,
        "after": after_df,
    }
    counts_df = (
        union_with_source_tag(
            {
                stage: df.select(_extract_shop_from_path())
                for stage, df in stages.items()
            },
            "stage",
        )
        .groupBy("shop")
        .agg(
            F.expr("count_if(stage = 'read') AS items_read"),
            F.expr(
                "count_if(stage = 'after') - count_if(stage = 'before') AS rows_stored"
            ),
        )
    )
    counts_match = F.col("items_read") == F.col("rows_stored")
    reason = (
        F.when(~counts_match, "counts differ")
        .when(F.col("items_read") == 0, "no items")
        .otherwise("")
    )
    write_csv(
        counts_df.withColumns({"counts_agree": counts_match, "reason": reason}), report
    )
    return after_df
