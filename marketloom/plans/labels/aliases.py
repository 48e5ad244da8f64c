"""Identify brand aliases from shared spellings in the dictionary history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.text import compact_key
from marketloom.operators.graph import connected_components
from marketloom.operators.joins import lookup_join
from marketloom.plans.vocabulary import OTHER_BRANDS
from marketloom.sources.warehouse import load_table

# Node prefixes distinguish a key from a label with the same text. Keys sort first, so the component ID is a key.
KEY_TAG, LABEL_TAG = "k", "l"


def build_alias_groups(history: DataFrame) -> DataFrame:
    """Group brand keys that are transitively connected through shared labels.

    The graph is bipartite (keys to labels), so a label with n keys needs only n edges. A group
    with multiple labels indicates a duplicate brand or an incorrect dictionary version.
    """
    edges = (
        history.filter(F.col("dict_name") == "brand")
        .select(compact_key("key1").alias("key"), "value1")
        .filter((F.col("key") != "") & ~F.col("value1").isin("", OTHER_BRANDS))
        .select(F.concat(F.lit(KEY_TAG), "key"), F.concat(F.lit(LABEL_TAG), "value1"))
    )
    nodes = connected_components(edges)
    is_key = F.col("node").startswith(KEY_TAG)
    component_sizes = nodes.groupBy("component").agg(
        F.count_if(is_key).alias("key_count"), F.count_if(~is_key).alias("label_count")
    )
    return lookup_join(nodes.filter(is_key), component_sizes, ["component"]).selectExpr(
        "substr(node, 2) AS brand_key",
        "substr(component, 2) AS group_key",
        "key_count",
        "label_count",
    )


def brand_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brand spellings by labels shared in any version, to surface duplicates and conflicts."""
    return build_alias_groups(load_table(spark, data_dir, "mapping_history"))
