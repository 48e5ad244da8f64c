"""Join the vendor feed with the crawled sales detail on item and month."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import among, map_literals
from marketloom.functions.dates import (
    in_month_range,
    quarter_of_month,
    utc_month,
    year_of_month,
)
from marketloom.functions.numbers import double_or_zero
from marketloom.operators.joins import salted_left_join
from marketloom.plans.vocabulary import (
    BRAND_LABELS,
    CATEGORY_LABELS,
    TAOBAO,
    TMALL,
    mall_platform,
    sale_amount,
)
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.stored import append_to
from marketloom.sources.warehouse import load_tables

ITEM_MONTH_KEY_COLUMNS = ["pt_ym", "goods_id"]
MALL_CHANNELS = {"tmall": TMALL, "taobao": TAOBAO}
# Written as empty strings: the labels, which analysts assign later, and the third feed's columns.
BLANK_COLUMNS = (*CATEGORY_LABELS, *BRAND_LABELS, "c_brand", "c_category", "c_subname")


def join_feed_with_detail(feed_df: DataFrame, detail_df: DataFrame) -> DataFrame:
    """Cast the feed's mall rows and left join the detail on item and month.

    A feed row appears once per matching detail row, or once with default values if unmatched.
    """
    sales_amount = double_or_zero("sales_amount")
    vendor_df = feed_df.filter(F.col("pt_channel").isin(*MALL_CHANNELS)).select(
        "pt_ym",
        year_of_month("pt_ym").alias("sale_year"),
        quarter_of_month("pt_ym").alias("yq"),
        map_literals("pt_channel", MALL_CHANNELS).alias("channel"),
        "goods_id",
        "title",
        "shop_name",
        "brand_name",
        sales_amount.alias("value_rmb"),
        (sales_amount / 1000).alias("value_rmb000"),
        double_or_zero("sell_count").alias("volume"),
        double_or_zero("price_text").alias("price"),
    )
    crawled_df = _get_crawled_items(detail_df).select(
        *ITEM_MONTH_KEY_COLUMNS,
        F.lit("feed_b").alias("origin"),
        "detail_id",
        F.when(F.col("amount") == 0, sale_amount())
        .otherwise(F.col("amount"))
        .cast("double")
        .alias("b_value"),
        mall_platform().alias("b_platform"),
    )
    # The detail table is much larger than the feed, so scan it once and materialize only the required columns.
    joined_df = salted_left_join(
        vendor_df,
        materialize(crawled_df),
        ITEM_MONTH_KEY_COLUMNS,
        spread_by="detail_id",
    )
    unmatched_defaults = {"origin": "feed_a", "b_value": 0.0, "b_platform": ""}
    joined_df = joined_df.withColumns(
        {
            name: F.nvl2("detail_id", name, F.lit(default))
            for name, default in unmatched_defaults.items()
        }
    )
    return joined_df.select(*dict.fromkeys([*vendor_df.columns, *crawled_df.columns]))


def build_summary(
    feed_df: DataFrame,
    detail_df: DataFrame,
    target_path: str,
    *,
    months: Collection[str] | None = None
) -> DataFrame:
    """Append the selected months (all by default) to the summary table, and return the table."""
    if months:
        detail_df = detail_df.filter(
            in_month_range("add_date", min(months), max(months))
        )
    summary_df = join_feed_with_detail(
        feed_df.filter(among("pt_ym", months)), detail_df
    )
    return append_to(
        target_path,
        summary_df.withColumns(dict.fromkeys(BLANK_COLUMNS, F.lit(""))),
        ["pt_ym"],
    )


def compute_item_overlap(feed_df: DataFrame, detail_df: DataFrame) -> DataFrame:
    """Count the distinct items per month found in both sources, only in the feed, and only in the crawl."""
    vendor_df = feed_df.filter(F.col("goods_id") != "").select(
        *ITEM_MONTH_KEY_COLUMNS, F.lit(True).alias("is_bought")
    )
    crawled_df = _get_crawled_items(detail_df).select(
        *ITEM_MONTH_KEY_COLUMNS, F.lit(False).alias("is_bought")
    )
    in_feed = F.col("in_feed")
    in_crawl = F.col("in_crawl")
    return (
        vendor_df.unionByName(crawled_df)
        .groupBy(*ITEM_MONTH_KEY_COLUMNS)
        .agg(
            F.bool_or("is_bought").alias("in_feed"),
            F.bool_or(~F.col("is_bought")).alias("in_crawl"),
        )
        .groupBy(F.col("pt_ym").alias("ym"))
        .agg(
            F.count_if(in_feed & in_crawl).alias("in_both"),
            F.count_if(~in_crawl).alias("feed_only"),
            F.count_if(~in_feed).alias("crawl_only"),
        )
    )


def summary_two_feed_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly item summary by casting the vendor feed and joining it with the crawled detail."""
    summary_df = build_summary(
        *_load_feed_and_detail(spark, data_dir), new_scratch_path(spark, "summary")
    )
    return summary_df.drop(*BLANK_COLUMNS)


def feed_item_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly item overlap between the vendor feed and the in-house crawl."""
    return compute_item_overlap(*_load_feed_and_detail(spark, data_dir))


def _load_feed_and_detail(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "item_feed", "sales_detail")


def _get_crawled_items(detail_df: DataFrame) -> DataFrame:
    """Filter to detail rows with an item ID and a date, and add the feed's join key columns."""
    valid_df = detail_df.filter(
        (F.col("item_id") != "") & F.col("add_date").isNotNull()
    )
    return valid_df.withColumns(
        {"pt_ym": utc_month("add_date"), "goods_id": F.col("item_id")}
    )
