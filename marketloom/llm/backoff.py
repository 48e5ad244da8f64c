"""Score documents with a stupid-backoff n-gram model of the corpus (Brants et al., EMNLP 2007).

Scoring is a distributed aggregation and join, so no machine ever holds the full model:

1. Explode the documents into n-grams of every order.
2. Hash-partition the n-grams and aggregate each partition into a partition of the count table.
3. Join each partition of the count table to its co-partitioned n-grams.
4. Shuffle the counts back to their documents and sum the per-word log scores.

One row per n-gram would take many times the size of the corpus. Instead, documents are batched into *slabs*
of a few megabytes, and each slab's n-grams are pre-aggregated and packed into one row per partition. This
also avoids key skew: even the most common word produces only one entry per slab.

A slab is split into at most ``MAX_FAN_OUT`` partitions, which keeps rows large and bounds the number of rows
per task. If the table needs more partitions, *pools* of slabs first merge their counts and partition them
further, and the totals are joined back through the same levels. Two levels scale to about 400 TB.
"""

import math
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.hashing import extend_hashes, hash_words
from marketloom.llm.tasks import (
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
    text_blocks,
)
from marketloom.runtime.scratch import (
    materialize,
    release_materialized,
    shuffle_cleanup,
)

WORD_PATTERN = re.compile(r"\w+")
SLAB_BYTES = 6 << 20
MAX_FAN_OUT = 1 << 13
# Process the count table's partitions in several passes so that only one pass's keys are on disk at a time.
NUM_PASSES = 2
SLAB_SCHEMA = "doc_ids array<long>, lengths array<long>, counted array<boolean>, vocabulary binary, words binary, size long"
NGRAM_SCHEMA = "sender long, part long, keys binary, counts binary"
TOTALS_SCHEMA = "sender long, part long, totals binary"


def compute_backoff_scores(
    docs: DataFrame,
    *,
    order: int = 3,
    backoff: float = 0.4,
    counted: Column | None = None,
    slab_bytes: int = SLAB_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_unknown, log10_score, perplexity)`` for every row of ``docs``.

    Words are lowercased runs of letters and digits, and n-grams are identified by 64-bit hashes. The model is
    built from all rows, or only those matching ``counted`` (e.g. a trusted source). A document's own counts are
    excluded when scoring it, since all its n-grams would otherwise be known. Duplicates in other rows do count.

    A word's score is the count of its longest known n-gram divided by the count of that n-gram's context, times
    ``backoff`` for each longer, unknown n-gram. An unknown word backs off once more, to a count of 1. Null and
    empty texts get a score of 0 and a null perplexity. Rows with a null ID are dropped.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, and the backoff factor above 0 and at most 1"
        )
    if max_fan_out < 2:
        raise ValueError("n-grams must be allowed to fan out at least two ways")
    is_counted = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    texts = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), is_counted
    )
    slabs = texts.toDF("doc_id", "text", "counted").mapInArrow(
        lambda batches: _encode_slabs(batches, slab_bytes), SLAB_SCHEMA
    )
    slabs = materialize(slabs.withColumn("slab", F.monotonically_increasing_id()))
    num_partitions = (slabs.agg(F.sum("size")).first()[0] or 0) // slab_bytes + 1
    num_levels = next(n for n in count(1) if max_fan_out**n >= num_partitions)
    fan_out = next(n for n in count(1) if n**num_levels >= num_partitions)

    def compute_pass_counts(turn: int) -> DataFrame:
        grams = slabs.mapInArrow(
            partial(_explode_ngrams, order=order, parts=fan_out, turn=turn),
            NGRAM_SCHEMA,
        )
        return _compute_corpus_counts(
            grams, fan_out, parts=fan_out, pools=fan_out ** (num_levels - 1)
        )

    with shuffle_cleanup(docs.sparkSession):
        corpus_counts = reduce(
            DataFrame.union, map(compute_pass_counts, range(min(NUM_PASSES, fan_out)))
        )

    def score_slab(slab: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_documents(_Slab(slab.to_pylist()[0], order), counts, backoff)

    scored = slabs.groupBy("slab").cogroup(corpus_counts.groupBy("sender"))
    scored = scored.applyInArrow(
        score_slab, "doc_id long, n_words long, n_unknown long, log10_score double"
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _encode_slabs(
    batches: Iterator[pa.RecordBatch], slab_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode documents into slabs, each with a vocabulary sorted by descending frequency."""
    for batch in batches:
        for row_slice, texts in text_blocks(batch["text"], slab_bytes):
            word_hashes = [
                hash_words(map(str.encode, WORD_PATTERN.findall(text.lower())))
                for text in texts
            ]
            vocabulary, word_ids, counts = np.unique(
                np.concatenate(word_hashes), return_inverse=True, return_counts=True
            )
            by_frequency = np.argsort(-counts)
            slab = {
                "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                "lengths": [len(doc_hashes) for doc_hashes in word_hashes],
                "counted": batch["counted"][row_slice].to_pylist(),
                "vocabulary": vocabulary[by_frequency].tobytes(),
                "words": _pack_integers(np.argsort(by_frequency)[word_ids]),
                "size": sum(map(len, texts)),
            }
            yield pa.RecordBatch.from_pylist([slab])


class _Slab:
    """A decoded batch of documents. ``keys[n]`` holds the n-gram hashes and ``ends[n]`` masks their end positions.

    The empty n-gram (n = 0) occurs at every word, so its count is the corpus size.
    """

    def __init__(self, row: dict, order: int):
        self.doc_ids = np.array(row["doc_ids"], np.int64)
        self.lengths = np.array(row["lengths"], np.int64)
        self.owners = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.counted = np.repeat(row["counted"], self.lengths)
        self.positions = concat_ranges(0, self.lengths)
        word_hashes = np.frombuffer(row["vocabulary"], np.uint64)[
            _unpack_integers(row["words"])
        ]
        self.ends = [self.positions >= n - 1 for n in range(order + 1)]
        self.keys = [keys := np.zeros(len(word_hashes), np.uint64)]
        for end_mask in self.ends[1:]:
            keys = extend_hashes(np.roll(keys, 1), word_hashes)
            self.keys.append(keys[end_mask])


def _explode_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, parts: int, turn: int
) -> Iterator[pa.RecordBatch]:
    """Yield each slab's distinct n-grams and their counts, one row per hash partition in pass ``turn``."""
    for batch in batches:
        for row_idx in range(len(batch)):
            slab = _Slab(row := batch.slice(row_idx, 1).to_pylist()[0], order)
            all_keys = np.concatenate(slab.keys)
            in_pass = _get_partition_ids(all_keys, parts) % NUM_PASSES == turn
            keys, counts = np.unique(all_keys[in_pass], return_counts=True)
            uncounted_keys = np.sort(
                all_keys[
                    in_pass
                    & ~np.concatenate(
                        [slab.counted[end_mask] for end_mask in slab.ends]
                    )
                ]
            )
            np.subtract.at(counts, np.searchsorted(keys, uncounted_keys), 1)
            yield _split_by_hash_range(row["slab"], keys, counts, parts)


def _get_partition_ids(keys: np.ndarray, parts: int) -> np.ndarray:
    """Map each key to one of ``parts`` equal-width hash ranges."""
    return (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _split_by_hash_range(
    sender_id: int, keys: np.ndarray, counts: np.ndarray, parts: int
) -> pa.RecordBatch:
    """Pack sorted keys (delta-encoded) and their counts into one row per non-empty hash range."""
    partition_ids, sizes = np.unique(
        _get_partition_ids(keys, parts), return_counts=True
    )
    spans = [slice(*bounds) for bounds in pairwise(lengths_to_offsets(sizes))]
    key_deltas = (np.diff(keys[span], prepend=np.uint64(0)) for span in spans)
    return pa.record_batch(
        {
            "sender": np.full(len(spans), sender_id),
            "part": partition_ids.astype(np.int64),
            "keys": pa.array(
                [_pack_integers(deltas) for deltas in key_deltas], pa.binary()
            ),
            "counts": pa.array(
                [_pack_integers(counts[span]) for span in spans], pa.binary()
            ),
        }
    )


def _compute_corpus_counts(
    grams: DataFrame, fan_out: int, parts: int, pools: int
) -> DataFrame:
    """Materialize the corpus-wide n-gram counts for each row of ``grams``, which has ``parts`` hash partitions."""
    if pools == 1:
        return materialize(
            grams.groupBy("part").applyInArrow(_join_counts, TOTALS_SCHEMA)
        )

    def merge_pool_counts(rows: pa.Table) -> pa.Table:
        table = _CountTable(rows)
        return pa.table(
            _split_by_hash_range(
                rows["pool"][0].as_py(), table.keys, table.counts, parts * fan_out
            )
        )

    def join_pool_totals(rows: pa.Table, pool_totals: pa.Table) -> pa.Table:
        return _CountTable(rows).joined(_concat_totals_in_key_order(pool_totals))

    pooled = grams.withColumn("pool", F.pmod(F.xxhash64("sender"), pools)).groupBy(
        "pool", "part"
    )
    totals = _compute_corpus_counts(
        pooled.applyInArrow(merge_pool_counts, NGRAM_SCHEMA),
        fan_out,
        parts * fan_out,
        pools // fan_out,
    )
    grouped_totals = totals.withColumn(
        "origin", F.floor(F.col("part") / fan_out)
    ).groupBy("sender", "origin")
    joined = materialize(
        pooled.cogroup(grouped_totals).applyInArrow(join_pool_totals, TOTALS_SCHEMA)
    )
    release_materialized(totals)
    return joined


class _CountTable:
    """Packed n-gram rows aggregated into sorted, distinct ``keys`` and their summed ``counts``."""

    def __init__(self, grams: pa.Table):
        keys = [
            np.cumsum(_unpack_integers(deltas.as_py()).view(np.uint64))
            for deltas in grams["keys"]
        ]
        self._senders = grams.select(["sender", "part"])
        self._edges = lengths_to_offsets([len(row_keys) for row_keys in keys])
        self.keys, self._places = np.unique(np.concatenate(keys), return_inverse=True)
        self.counts = np.bincount(
            self._places,
            np.concatenate(
                [_unpack_integers(packed.as_py()) for packed in grams["counts"]]
            ),
        )

    def joined(self, totals: np.ndarray) -> pa.Table:
        """Join ``totals`` (one per key) back to the n-grams of each input row."""
        packed = [
            _pack_integers(totals[self._places[start:stop]])
            for start, stop in pairwise(self._edges)
        ]
        return self._senders.append_column("totals", pa.array(packed, pa.binary()))


def _join_counts(grams: pa.Table) -> pa.Table:
    """Build one partition of the corpus count table and join it to that partition's n-grams."""
    table = _CountTable(grams)
    return table.joined(table.counts)


def _concat_totals_in_key_order(sender_totals: pa.Table) -> np.ndarray:
    """Unpack and concatenate the totals for one sender (a slab or pool) in key order."""
    return np.concatenate(
        [
            np.empty(0, np.int64),
            *map(_unpack_integers, sender_totals.sort_by("part")["totals"].to_pylist()),
        ]
    )


def _score_documents(slab: _Slab, corpus_counts: pa.Table, backoff: float) -> pa.Table:
    keys = sorted_distinct(np.concatenate(slab.keys))
    totals = _concat_totals_in_key_order(corpus_counts)

    def get_leave_one_out_counts(n: int) -> np.ndarray:
        """For each word, count how often the ``n``-gram ending there occurs in other documents."""
        end_mask = slab.ends[n]
        counts = np.zeros(len(slab.owners))
        distinct_keys, ngram_idx = np.unique(slab.keys[n], return_inverse=True)
        _, pair_idx, in_doc_counts = np.unique(
            slab.owners[end_mask] * len(distinct_keys) + ngram_idx,
            return_inverse=True,
            return_counts=True,
        )
        counts[end_mask] = (
            totals[np.searchsorted(keys, distinct_keys)][ngram_idx]
            - in_doc_counts[pair_idx] * slab.counted[end_mask]
        )
        return counts

    order = len(slab.keys) - 1
    context_counts = np.maximum(get_leave_one_out_counts(0), 1)
    ratios = 1 / context_counts
    matched_order = np.zeros(len(context_counts), np.int64)
    for n in range(1, order + 1):
        is_known = (counts := get_leave_one_out_counts(n)) > 0
        ratios[is_known], matched_order[is_known] = (
            counts[is_known] / context_counts[is_known],
            n,
        )
        context_counts = np.maximum(np.roll(counts, 1), 1)
    scores = np.log10(ratios) + (
        np.minimum(slab.positions + 1, order) - matched_order
    ) * math.log10(backoff)
    return pa.table(
        {
            "doc_id": slab.doc_ids,
            "n_words": slab.lengths,
            "n_unknown": np.bincount(
                slab.owners[matched_order == 0], minlength=len(slab.lengths)
            ),
            "log10_score": np.bincount(slab.owners, scores, len(slab.lengths)).astype(
                float
            ),
        }
    )


def _pack_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Grouping bytes by significance makes small values compress well."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack_integers(data: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return (
        np.ascontiguousarray(byte_planes.reshape(8, len(byte_planes) // 8).T)
        .view("<i8")
        .ravel()
    )
