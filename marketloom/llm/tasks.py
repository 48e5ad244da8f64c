"""Helpers for the Python code that runs inside Spark tasks."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20
BLOCK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
ROW_BYTES = 64
ROW_BATCH_SIZE = 256
MAX_CACHED_WORD_LENGTH = 48


class BroadcastModel:
    """A model that is broadcast once and deserialized once per Python worker, so its caches persist across tasks."""

    def __init__(self, spark: SparkSession, value: Any):
        self._slot = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self) -> Any:
        payload = self._slot.value
        if "value" not in payload:
            release_worker_memory()
            payload["value"] = cloudpickle.loads(payload["pickled"])
        return payload["value"]


class WordCache(dict):
    """A cache that memoizes ``compute(word)`` as ``cache[word]`` for at most ``capacity`` short words.

    When full, it evicts the most recently added entries, because frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable[[str], Any], capacity: int = 500_000):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, word: str) -> Any:
        value = self._compute(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[word] = value
        return value


def release_worker_memory() -> None:
    """Release memory left by earlier jobs in this Python worker to the operating system.

    A model and its caches form a reference cycle, so they outlive their job. The Arrow and libc allocators
    each retain freed memory in a pool that the other cannot reuse.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``BATCH_BYTES``, unless a size is already configured.

    Both the executor and the worker buffer a few batches, and no operator benefits from larger ones.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def select_texts_with_ids(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the rows with a non-null id."""
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )


def text_blocks(
    texts: pa.Array, limit: int = BLOCK_BYTES, row_bytes: int = ROW_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield ``(row slice, texts)`` blocks of at most ``limit`` bytes.

    An oversized text gets its own block. Nulls are treated as empty strings.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    for row_slice in slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + row_bytes, limit
    ):
        yield row_slice, texts[row_slice].to_pylist()


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting ``ROW_BATCH_SIZE`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROW_BATCH_SIZE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, ROW_BATCH_SIZE).columns
                ),
                strict=True,
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = ROW_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow batches of at most ``batch_size`` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, batch_size)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values.

    Avoids ``np.unique``, whose hash table is several times slower than sorting for wide integers.
    """
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
