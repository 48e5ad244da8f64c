"""Streaming jobs for listings: deduplicated ingestion and running totals per keyword category."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.dedupe import deduplicate_by_key
from marketloom.operators.joins import anti_join
from marketloom.operators.keywords import KeywordRules
from marketloom.runtime.filesystem import StoragePath
from marketloom.runtime.scratch import (
    materialize,
    release_materialized,
    new_scratch_path,
)
from marketloom.sources.layered import LayeredTable
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table
from marketloom.streaming.batches import merge_stream_into, for_each_batch
from marketloom.streaming.files import replay_table

TOTALS_INPUT = ("mark", "pt_ym", "goods_name", "price", "month_qty")
TOTALS_KEY = ("mark", "pt_ym", "category")
TOTALS_MEASURES = ("listing_count", "total_qty", "sale_value")
TOTALS_SCHEMA = "mark string, pt_ym string, category string, listing_count long, total_qty double, sale_value double"


def ingest_listings(
    listings_df: DataFrame, target_path: str, checkpoint_dir: str
) -> DataFrame:
    """Append deduplicated listings to a table partitioned by month and return its contents.

    Keeps the first row for each ID and all rows with a null ID. Duplicates can arrive arbitrarily late, so
    no watermark could bound a state store. Loaded IDs are instead tracked in a sorted index, which is scanned
    only over the batch's ID ranges. Rows are tagged with their batch ID so they can be rolled back if the
    batch fails before it is committed to the index.
    """
    spark = listings_df.sparkSession
    table = StoredTable(listings_df.sparkSession, target_path, ["pt_ym"])
    table.create_if_absent(listings_df.withColumn("batch", F.lit("")).schema)
    id_index = LayeredTable(
        spark,
        f"{target_path}/_ids",
        "listing_id long",
        lambda df: df.orderBy("listing_id"),
    )
    started_batch_marker = StoragePath(spark, f"{target_path}/_begun_batch")

    def ingest_batch(batch_df: DataFrame, batch_id: str) -> None:
        if id_index.last_batch() == batch_id:
            return
        if (uncommitted_batch_id := started_batch_marker.read_text()) not in (
            None,
            id_index.last_batch(),
        ):
            _roll_back_batch(table, uncommitted_batch_id)
        new_df = deduplicate_by_key(batch_df, "listing_id")
        if id_index.last_batch() is not None:
            new_df = anti_join(
                new_df,
                id_index.unmerged().filter(build_range_filter(batch_df, "listing_id")),
                ["listing_id"],
            )
        new_df = materialize(new_df.withColumn("batch", F.lit(batch_id)))
        started_batch_marker.write_text(batch_id)
        id_index.add(
            new_df.select("listing_id").dropna(), batch_id, lambda: table.append(new_df)
        )
        release_materialized(new_df)

    for_each_batch(listings_df, checkpoint_dir, ingest_batch)
    return table.read().drop("batch")


def compact_months(
    spark: SparkSession, target_path: str, months: Collection[str]
) -> None:
    """Compact the small files in the given month partitions. Call this only between streaming runs."""
    table = StoredTable(spark, target_path)
    table.replace_partitions(table.read().filter(F.col("pt_ym").isin(*months)))


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate of at most 35 ranges that covers all non-null values of an integer column.

    This lets scans of sorted files skip the data between ranges. Values are bucketed by the number of hex
    digits in their distance from the median, so a few outliers do not widen the range for all other values.
    """
    value = F.col(column)
    median = df.agg(F.percentile_approx(value, 0.5)).first()[0]
    distance = value.cast("double") - F.lit(median)
    bucket = F.signum(distance) * F.ceil(F.log(16.0, F.abs(distance) + 1))
    ranges = (
        df.filter(value.isNotNull())
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )
    return reduce(
        or_, (value.between(low, high) for _, low, high in ranges), F.lit(False)
    )


def update_keyword_totals(
    listings_df: DataFrame, rules_df: DataFrame, target_path: str, checkpoint_dir: str
) -> DataFrame:
    """Incrementally update and return the listing count, quantity and sales value per platform, month and category."""
    keyword_rules = KeywordRules(rules_df)
    table = StoredTable(listings_df.sparkSession, target_path)
    table.create_if_absent(TOTALS_SCHEMA)

    def merge_totals(totals_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        increments_df = keyword_rules.categorize(batch_df, "goods_name").selectExpr(
            *TOTALS_KEY,
            "1L AS listing_count",
            "month_qty AS total_qty",
            "price * month_qty AS sale_value",
        )
        sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in TOTALS_MEASURES]
        return totals_df.unionByName(increments_df).groupBy(*TOTALS_KEY).agg(*sum_exprs)

    merge_stream_into(
        table, listings_df.select(*TOTALS_INPUT), checkpoint_dir, merge_totals
    )
    return table.read()


def stream_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest listings from a file stream, skipping IDs that are already loaded."""
    listings_df = replay_table(spark, data_dir, "o2o_listings")
    return ingest_listings(
        listings_df,
        new_scratch_path(spark, "listings"),
        new_scratch_path(spark, "progress"),
    ).select(
        "listing_id",
        "mark",
        "pt_ym",
        "shop_id",
        "goods_id",
        "goods_name",
        "price",
        "month_qty",
        "update_time",
    )


def stream_keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals per keyword category incrementally from a stream of listings."""
    listings_df = replay_table(spark, data_dir, "o2o_listings", *TOTALS_INPUT)
    rules_df = load_table(spark, data_dir, "keyword_rules")
    return update_keyword_totals(
        listings_df,
        rules_df,
        new_scratch_path(spark, "totals"),
        new_scratch_path(spark, "progress"),
    )


def _roll_back_batch(table: StoredTable, batch_id: str) -> None:
    df = table.read()
    in_batch = F.col("batch") == batch_id
    if months := df.filter(in_batch).select("pt_ym").distinct().collect():
        table.replace_partitions(
            df.filter(F.col("pt_ym").isin([row.pt_ym for row in months]) & ~in_batch),
            months,
        )
