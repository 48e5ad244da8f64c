"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
edge count never grows, and the number of iterations is roughly logarithmic in the graph's diameter.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.joins import lookup_join
from marketloom.runtime.scratch import materialize, release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    ``edges`` must have two columns of the same type. Nodes with no edge to another node are omitted.
    """
    graph = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    graph = graph.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("smaller")
    ).distinct()
    graph = materialize(
        graph.sortWithinPartitions("node").mapInArrow(_collapse_batches, graph.schema)
    )
    while not _is_star_forest(graph):
        graph, previous = materialize(_small_star(_large_star(graph))), graph
        release_materialized(previous)
    members = graph.withColumnRenamed("smaller", "component")
    return members.union(
        members.selectExpr("component AS node", "component").distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("smaller").alias("lowest"))
        .withColumnRenamed("node", "smaller")
    )
    joined = lookup_join(edges, min_neighbours, ["smaller"])
    return joined.select(
        "node", F.coalesce("lowest", "smaller").alias("smaller")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("smaller").alias("lowest"))
    source_node = F.when(F.col("smaller") == F.col("lowest"), F.col("node")).otherwise(
        F.col("smaller")
    )
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("smaller")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "smaller")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("end").alias("first_end")
    )
    return degrees.filter((F.col("first_end") == 0) & (F.col("degree") > 1)).isEmpty()


def _collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each Arrow batch's edges into stars using union-find, which saves the first few iterations."""
    for batch in batches:
        parents = {}
        for edge in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            min_root, max_root = sorted(
                _find_root(parents, endpoint) for endpoint in edge
            )
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_find_root(parents, node) for node in nodes]], batch.schema
        )


def _find_root(parents: dict, node: object) -> object:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
