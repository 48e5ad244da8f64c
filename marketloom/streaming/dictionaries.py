"""Streaming upserts into the per-item dictionaries from versions that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.plans.labels.dictionaries import ITEM_DICTIONARIES, VERSION_ORDER
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.layered import LayeredTable
from marketloom.streaming.batches import for_each_batch
from marketloom.streaming.files import replay_table

ITEM_KEY = ("dict_name", "channel", "item_id")
ITEM_SCHEMA = """
    dict_name string, channel string, item_id string,
    value1 string, value2 string, value3 string, create_time timestamp, version_count long"""


def get_item_dictionary_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the table holding the latest version and ``version_count`` per dictionary, channel and item."""

    def merge_versions(versions_df: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*VERSION_ORDER)).alias("latest")
        count = F.sum("version_count").alias("version_count")
        return (
            versions_df.groupBy(*ITEM_KEY)
            .agg(latest, count)
            .select(*ITEM_KEY, "latest.*", "version_count")
        )

    return LayeredTable(spark, path, ITEM_SCHEMA, merge_versions)


def upsert_item_dictionaries(
    history_df: DataFrame, target_path: str, checkpoint_dir: str
) -> DataFrame:
    """Upsert each batch into the table from :func:`get_item_dictionary_table` and return its contents.

    Stored and incoming versions of a key are ranked by the same ordering, so there is no cutoff for late
    data. Each batch writes only its own keys, regardless of the table's size.
    """
    versions_df = history_df.filter(
        F.col("dict_name").isin(*ITEM_DICTIONARIES)
    ).withColumnRenamed("key1", "item_id")
    table = get_item_dictionary_table(history_df.sparkSession, target_path)
    for_each_batch(
        versions_df.withColumn("version_count", F.lit(1)), checkpoint_dir, table.add
    )
    return table.read()


def stream_dictionary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-item dictionaries by upserting a stream of out-of-order versions."""
    history_df = replay_table(spark, data_dir, "mapping_history")
    return upsert_item_dictionaries(
        history_df,
        new_scratch_path(spark, "dictionaries"),
        new_scratch_path(spark, "progress"),
    )
