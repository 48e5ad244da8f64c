"""Maintain the metadata table that tracks each top-level category's current index and month ranges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.joins import upsert
from marketloom.plans.vocabulary import DOUYIN, JD, PDD, TAOBAO, TMALL, has_top_category
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table

RANGE_CHANNELS = {
    "traditional_range": (TMALL, TAOBAO, JD),
    "pdd_range": (PDD,),
    "video_range": (DOUYIN,),
}
MAX_RANGE_LENGTH = 50


def get_indexable_rows(summary: DataFrame) -> DataFrame:
    """Return the summary rows that have a top-level category, with that column renamed to ``index_category``."""
    return summary.filter(has_top_category()).withColumnRenamed(
        "category_1", "index_category"
    )


def compute_time_ranges(summary: DataFrame) -> DataFrame:
    """Compute each index's 'first-last' month range per channel group, or null if the group has no rows."""

    def format_month_range(channels: tuple[str, ...]) -> Column:
        month = F.when(F.col("channel").isin(*channels), F.col("pt_ym"))
        range_text = F.concat(F.min(month), F.lit("-"), F.max(month))
        truncated = F.concat(
            F.substring(range_text, 1, MAX_RANGE_LENGTH - 3), F.lit("...")
        )
        return F.when(F.length(range_text) > MAX_RANGE_LENGTH, truncated).otherwise(
            range_text
        )

    # min/max on strings requires a sort aggregate, so deduplicate first to shrink the input with a hash aggregate.
    months = (
        get_indexable_rows(summary)
        .select("index_category", "channel", "pt_ym")
        .distinct()
    )
    return months.groupBy("index_category").agg(
        *(
            format_month_range(group).alias(name)
            for name, group in RANGE_CHANNELS.items()
        )
    )


def update_metadata(updates: DataFrame, path: str) -> DataFrame:
    """Upsert rows by category and return the table. Columns missing from ``updates`` are preserved."""
    table = StoredTable(updates.sparkSession, path)
    if table.exists():
        table.update(upsert(table.read(), updates, ["index_category"]))
    else:
        table.replace(updates)
    return table.read()


def search_index_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each search index's month range per channel group and return the metadata table."""
    ranges = compute_time_ranges(load_table(spark, data_dir, "market_summary"))
    return update_metadata(ranges, new_scratch_path(spark, "metadata"))
