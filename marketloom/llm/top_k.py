"""Exact top-k inner-product search by term-at-a-time accumulation.

Queries are hash-partitioned into blocks and candidates into shards of bounded size. Each (block, shard) pair
is processed in one task, which builds an inverted index of the shard. For each query term, the weighted
postings are accumulated into a dense score array. ``np.partition`` selects the top k, and Spark merges the
per-shard results. Neither side is broadcast, so both can scale with the data.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marketloom.operators.dedupe import first_per_key
from marketloom.runtime.execution import get_task_count

BLOCK_TERMS = 1 << 19
MAX_TASKS = 200_000
LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1


def quantize_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to sparse rows ``(id, terms, weights)`` with weights ``floor(scale * x)``.

    Vectors that are null or contain a null, infinite or NaN component are dropped.
    """
    df = vectors.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return df.filter(is_finite).select(
        "id",
        F.transform("vector", lambda _, position: position).alias("terms"),
        F.transform("vector", lambda x: F.floor(x * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own: bool = False,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return ``(query_id, rank, id, score)`` for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs are sparse rows: an integer ``id`` with equal-length integer arrays ``terms`` and ``weights``.
    The score is the inner product, so rows without a common term score 0 and are still ranked. Scores are
    clamped to the signed 64-bit range. Ties go to the smaller id. ``exclude_own`` excludes the candidate
    with the same id as the query. Rows with nulls or mismatched array lengths are dropped, and each input is
    deduplicated by id, keeping the smallest row. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_blocks = _block_count(queries, block_terms)
    num_shards = _block_count(candidates, block_terms)
    num_partitions = min(
        max(num_blocks * num_shards, get_task_count(queries.sparkSession)), MAX_TASKS
    )

    def group_by_block_and_shard(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ) -> GroupedData:
        bucketed = first_per_key(df, ["id"], []).withColumn(
            bucket_column, F.pmod(F.xxhash64("id"), num_buckets).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        # Alias the columns to avoid ambiguous references, as both sides of the cogroup may come from one table.
        aliased = replicated.select(
            *(F.col(name).alias(name) for name in replicated.columns)
        )
        return aliased.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_own)

    top_k_per_shard = (
        group_by_block_and_shard(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            group_by_block_and_shard(
                candidates, "shard", num_shards, "block", num_blocks
            )
        )
        .applyInArrow(search, "query_id long, id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return top_k_per_shard.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("id").cast("long"),
        *(F.col(name).cast("array<long>") for name in ("terms", "weights")),
    )
    has_no_nulls = F.forall("terms", lambda x: x.isNotNull()) & F.forall(
        "weights", lambda x: x.isNotNull()
    )
    return df.dropna().filter(has_no_nulls & (F.size("terms") == F.size("weights")))


def _block_count(df: DataFrame, block_terms: int) -> int:
    return (df.agg(F.sum(F.size("terms") + 1)).first()[0] or 0) // block_terms + 1


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term and weight of every non-zero entry, in row order."""
    terms, weights = (vectors[name].combine_chunks() for name in ("terms", "weights"))
    row_indices = np.repeat(np.arange(len(vectors)), terms.value_lengths())
    terms = terms.flatten().to_numpy()
    weights = weights.flatten().to_numpy()
    return row_indices[weights != 0], terms[weights != 0], weights[weights != 0]


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    row_indices, terms, weights = _entries(shard)
    query_indices, query_terms, query_weights = _entries(block)
    if (
        _max_l1_norm(row_indices, weights) * _max_l1_norm(query_indices, query_weights)
        >= LONG_MAX / 2
    ):
        weights = weights.astype(object)

    term_order = np.argsort(terms, kind="stable")
    row_indices, terms, weights = (
        row_indices[term_order],
        terms[term_order],
        weights[term_order],
    )
    posting_ranges = np.column_stack(
        [np.searchsorted(terms, query_terms, side) for side in ("left", "right")]
        + [query_weights]
    )
    ranges_per_query = np.split(
        posting_ranges, np.searchsorted(query_indices, np.arange(1, len(block)))
    )

    results = [np.empty((3, 0), np.int64)]
    for query_id, query_ranges in zip(
        block["id"].to_pylist(), ranges_per_query, strict=False
    ):
        scores = np.zeros(len(ids), weights.dtype)
        for start, stop, weight in query_ranges.tolist():
            np.add.at(scores, row_indices[start:stop], weight * weights[start:stop])
        scores = scores.clip(LONG_MIN, LONG_MAX).astype(np.int64)
        eligible_indices = (
            np.flatnonzero(ids != query_id) if exclude_own else np.arange(len(ids))
        )
        top_indices = eligible_indices[_top_k_indices(scores[eligible_indices], k)]
        results.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(list(np.concatenate(results, axis=1)), ["query_id", "id", "score"])


def _max_l1_norm(row_indices: np.ndarray, weights: np.ndarray) -> float:
    return np.bincount(row_indices, np.abs(weights.astype(float))).max(initial=0)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores without sorting them. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]
