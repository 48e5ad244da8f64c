"""Reshape sheets with a four-line block per category: values, a label, changes and percentage changes."""

from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.delimited import cell
from marketloom.functions.text import contains_any
from marketloom.operators.frames import union_with_source_tag
from marketloom.operators.joins import lookup_join
from marketloom.operators.sheets import (
    LINE_KEY_COLUMNS,
    group_lines_into_blocks,
    parse_sheet_cells,
)
from marketloom.plans.sheets.market_reports import extract_categories_from_path
from marketloom.plans.vocabulary import (
    DEWU,
    DOUYIN,
    JD,
    PDD,
    TAOBAO,
    TMALL,
    XIAOHONGSHU,
)
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.stored import append_to
from marketloom.sources.warehouse import load_table

# The "category" and "platform" captions, the "all selected categories" label, and total row keywords.
CATEGORY_CAPTION = "类目"
PLATFORM_CAPTION = "平台"
OVERALL = "所选类目整体"
TOTAL_ROW_KEYWORDS = ("小计", "总计", "合计")

# Platforms in sheet column order, keyed by output column prefix. Older sheets omit the last one.
PLATFORMS = {
    "overall": OVERALL,
    "tmall": TMALL,
    "taobao": TAOBAO,
    "jd": JD,
    "douyin": DOUYIN,
    "dewu": DEWU,
    "xiaohongshu": XIAOHONGSHU,
    "pdd": PDD,
}
MEASURE_CELLS = {"sales": "BCDEFGHI", "volume": "LMNOPQRS"}
BLOCK_SIZE = 4
BLOCK_LINE_OFFSETS = {"current_text": 0, "change_text": 2, "change_pct": 3}

# The last line searched for a caption, and the maximum offset from the caption to the first data line.
LAST_CAPTION_LINE, CAPTION_REACH = 15, 4
DEFAULT_FIRST_LINE = 3


def parse_category_blocks(sheets_df: DataFrame) -> DataFrame:
    """Return one row per category block, with ``category_3`` and the cells of its three metric lines."""
    lines_df = lookup_join(sheets_df, _find_first_data_lines(sheets_df), ["file_path"])
    blocks_df = group_lines_into_blocks(
        lines_df,
        F.coalesce("first_line", F.lit(DEFAULT_FIRST_LINE)),
        BLOCK_SIZE,
        BLOCK_LINE_OFFSETS,
    )
    raw_category = cell("A", "current_text")
    blocks_df = blocks_df.withColumn(
        "category_3",
        F.when(raw_category.contains(f"({OVERALL})"), OVERALL).otherwise(raw_category),
    )
    return blocks_df.filter(
        ~F.col("category_3").isin("", "-")
        & ~contains_any("category_3", TOTAL_ROW_KEYWORDS)
    )


def build_measure_table(blocks_df: DataFrame, measure: str) -> DataFrame:
    """Return one wide row per block with the measure's value, change and percentage change for each platform."""
    has_last_platform = ~cell("I", "current_text").isin("", "-")

    def extract_metric(platform: str, column_letter: str, line_name: str) -> Column:
        cells = (
            F.when(has_last_platform, F.col(line_name))
            if PLATFORMS[platform] == PDD
            else line_name
        )
        return cell(column_letter, cells).alias(f"{platform}_{line_name}")

    platform_cells = zip(PLATFORMS, MEASURE_CELLS[measure], strict=True)
    metric_columns = [
        extract_metric(*platform_cell, line_name)
        for platform_cell, line_name in product(platform_cells, BLOCK_LINE_OFFSETS)
    ]
    return blocks_df.select(
        *LINE_KEY_COLUMNS,
        *extract_categories_from_path(),
        "category_3",
        *metric_columns,
    )


def load_platform_blocks(
    landing_df: DataFrame, root: str, *, folder: str = "platform_blocks"
) -> dict[str, DataFrame]:
    """Append the blocks to the ``<root>/sales`` and ``<root>/volume`` tables, and return both keyed by measure."""
    blocks_df = materialize(
        parse_category_blocks(parse_sheet_cells(landing_df, folder, trim=True))
    )
    load_tasks = [
        partial(append_to, f"{root}/{measure}", build_measure_table(blocks_df, measure))
        for measure in MEASURE_CELLS
    ]
    return dict(
        zip(
            MEASURE_CELLS,
            run_in_parallel(landing_df.sparkSession, *load_tasks),
            strict=True,
        )
    )


def sheet_platform_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and volume by category and platform from sheets with four lines per category."""
    tables = load_platform_blocks(
        load_table(spark, data_dir, "landing_lines"), new_scratch_path(spark, "blocks")
    )
    platform_structs = [
        F.struct(
            F.lit(name).alias("platform"),
            *(
                F.col(f"{prefix}_{line_name}").alias(line_name)
                for line_name in BLOCK_LINE_OFFSETS
            ),
        )
        for prefix, name in PLATFORMS.items()
    ]
    unpivoted_df = union_with_source_tag(tables, "measure").select(
        *LINE_KEY_COLUMNS, "measure", "category_3", F.inline(F.array(*platform_structs))
    )
    return unpivoted_df.select(
        *LINE_KEY_COLUMNS, "measure", "platform", "category_3", *BLOCK_LINE_OFFSETS
    )


def _find_first_data_lines(sheets_df: DataFrame) -> DataFrame:
    """Find each file's first category line within ``CAPTION_REACH`` lines after a caption, or null if there is none."""
    line_no, first_cell = F.col("line_no"), cell("A")
    is_caption = first_cell.contains(CATEGORY_CAPTION) & (line_no <= LAST_CAPTION_LINE)
    is_category_name = (first_cell != "") & ~contains_any(
        first_cell, [CATEGORY_CAPTION, PLATFORM_CAPTION]
    )

    def follows_caption(candidate_line: Column) -> Column:
        return F.exists(
            "captions",
            lambda caption_line: (candidate_line - caption_line).between(
                1, CAPTION_REACH
            ),
        )

    return (
        sheets_df.filter(line_no <= LAST_CAPTION_LINE + CAPTION_REACH)
        .groupBy("file_path")
        .agg(
            F.collect_list(F.when(is_caption, line_no)).alias("captions"),
            F.collect_list(F.when(is_category_name, line_no)).alias("named"),
        )
        .select(
            "file_path",
            F.array_min(F.filter("named", follows_caption)).alias("first_line"),
        )
    )
