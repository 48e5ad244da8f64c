"""Pack documents into training sequences with the sum-of-squares bin packing algorithm.

The algorithm is from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (JACM 2006). With ``N(g)``
open sequences that have a gap of ``g`` unused tokens, each piece is placed to minimize the sum of all ``N(g)**2``.
This keeps many different gap sizes available, so later pieces can fill them exactly.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from marketloom.functions.columns import quoted
from marketloom.llm.tasks import rows_to_batches, select_texts_with_ids
from marketloom.llm.tokenizing import ID_BYTES, encode_documents, broadcast_encoder

GROUP_PIECES = 1 << 16
# A sequence id holds the group id in its high bits and the index within the group in this many low bits.
SEQUENCE_BITS = 36
PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)


class SumOfSquaresPacker:
    """Online bin packer that places pieces in sequences of ``capacity`` tokens.

    The algorithm opens sequences speculatively for future pieces. If the ``total`` of all lengths is known, it
    stops doing so once the allocated capacity covers it, and then opens a sequence only if no gap is large enough.
    """

    def __init__(self, capacity: int, total: float = math.inf):
        self._capacity = capacity
        self._total = total
        self._opened = 0
        self._counts = np.zeros(capacity + 1, np.int64)
        self._with_gap = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence and offset. Ties go to the smallest gap."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not go into a sequence of {self._capacity}"
            )
        counts = self._counts
        gaps = np.flatnonzero(counts[length:] > 0) + length
        if not len(gaps) or self._opened * self._capacity < self._total:
            # A gap equal to the capacity represents a new sequence. Empty and full sequences are not counted.
            gaps = np.append(gaps, self._capacity)
        cost_increase = 2 * counts[gaps - length] + (gaps > length)
        cost_decrease = 2 * counts[gaps] - (gaps < self._capacity)
        gap = int(gaps[np.argmin(cost_increase - cost_decrease)])
        if gap == self._capacity:
            sequence, self._opened = self._opened, self._opened + 1
        else:
            sequence = self._with_gap[gap].pop()
            counts[gap] -= 1
        if remaining := gap - length:
            self._with_gap[remaining].append(sequence)
            counts[remaining] += 1
        return sequence, self._capacity - gap


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Return ``(doc_id, piece, start, length, ids)`` rows, with token ``ids`` as little-endian 32-bit integers.

    Each text is tokenized in full and ``end_id`` is appended, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split, into pieces of that length plus any remainder. Every row with
    a non-null id is processed, including duplicates.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, ids in encode_documents(batches, encoder):
            for piece_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, capacity)
            ):
                piece_bytes = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                yield doc_id, piece_index, start, len(
                    piece_bytes
                ) // ID_BYTES, piece_bytes

    texts = select_texts_with_ids(docs)
    return texts.mapInArrow(
        lambda batches: rows_to_batches(split_documents(batches), PIECE_SCHEMA),
        from_arrow_schema(PIECE_SCHEMA),
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    *,
    expected_pieces: int | None = None,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns on ``(doc_id, piece, length, ...)`` rows.

    Pieces are hash-partitioned into groups of about ``group_pieces``, each with a representative mix of lengths.
    Each group is packed independently, longest piece first and then by id. Rows are streamed through the task,
    so they may include their token ids. ``expected_pieces`` is a row count estimate that avoids a second scan.
    Rows with a null or non-positive length are dropped.
    """
    num_groups = (
        pieces.count() if expected_pieces is None else expected_pieces
    ) // group_pieces + 1
    pieces = pieces.drop("sequence_id", "offset").where(F.col("length") > 0)
    group = F.pmod(F.xxhash64("doc_id", "piece"), num_groups).cast("int")
    rows = pieces.select(
        group.alias("group"), F.struct(*map(quoted, pieces.columns)).alias("row")
    )
    ordered = rows.repartitionById(num_groups, "group")
    ordered = ordered.withColumn(
        "total", F.sum("row.length").over(Window.partitionBy("group"))
    )
    ordered = ordered.sortWithinPartitions(
        "group", F.desc("row.length"), "row.doc_id", "row.piece"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, packer = None, None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            lengths = batch["row"].field("length").to_pylist()
            for i, (group_id, length) in enumerate(
                zip(batch["group"].to_pylist(), lengths, strict=True)
            ):
                if group_id != current_group:
                    current_group = group_id
                    packer = SumOfSquaresPacker(capacity, batch["total"][i].as_py())
                sequence, offset = packer.place(length)
                placements[:, i] = group_id << SEQUENCE_BITS | sequence, offset
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence_id": placements[0],
                    "offset": placements[1],
                }
            )

    schema = (
        StructType([ordered.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return ordered.mapInArrow(pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build ``(sequence_id, ids, doc_ids, offsets)`` training sequences, with each document's start offset."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
