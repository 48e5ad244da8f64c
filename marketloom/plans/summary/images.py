"""Backfill image URLs from the vendor feed into one channel of the summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.dedupe import last_per_key
from marketloom.operators.joins import lookup_join
from marketloom.plans.vocabulary import JD
from marketloom.runtime.execution import JobResult, filter_by_unit, together_or_apart
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table

ITEM_MONTH_KEY_COLUMNS = ["pt_ym", "item_id"]


def with_image_urls(summary_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Add the most recently crawled image URL for each item and month, or '' if missing. Preserves the row count."""
    urls_df = feed_df.filter((F.col("goods_id") != "") & (F.col("images") != ""))
    urls_df = urls_df.select(
        "pt_ym", F.col("goods_id").alias("item_id"), "crawl_time", "images"
    )
    latest_urls_df = last_per_key(
        urls_df, ITEM_MONTH_KEY_COLUMNS, ["crawl_time", "images"]
    ).drop("crawl_time")
    return lookup_join(summary_df, latest_urls_df, ITEM_MONTH_KEY_COLUMNS).fillna(
        "", ["images"]
    )


def backfill_images(
    summary_df: DataFrame,
    feed_df: DataFrame,
    target_path: str,
    *,
    platform: str,
    summary_channel: str,
    feed_channel: str
) -> JobResult:
    """Write every month of a platform's summary rows, with links, to a table partitioned by month.

    A month that fails is listed in the outcome and does not stop the others.
    """
    platform_df = summary_df.filter(
        (F.col("channel") == platform) & (F.col("pt_channel") == summary_channel)
    )
    enriched_df = with_image_urls(
        platform_df, feed_df.filter(F.col("pt_channel") == feed_channel)
    )
    table = StoredTable(summary_df.sparkSession, target_path, ["pt_ym"])
    failures = together_or_apart(
        platform_df.select("pt_ym"),
        lambda month: table.replace_partitions(
            filter_by_unit(enriched_df, "pt_ym", month)
        ),
    )
    return JobResult(table.read(), failures)


def summary_image_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one channel's summary rows for all months, enriched with image URLs from another feed."""
    result = backfill_images(
        load_table(spark, data_dir, "market_summary"),
        load_table(spark, data_dir, "item_feed"),
        new_scratch_path(spark, "summary"),
        platform=JD,
        summary_channel="feed_a",
        feed_channel="jd",
    )
    return result.complete().select(
        "pt_ym", "item_id", "shop", "item_name", "value_rmb", "volume", "images"
    )
