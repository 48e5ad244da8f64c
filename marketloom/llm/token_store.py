"""Binary storage for a tokenized corpus, with random access to any token without decoding a block.

The corpus is one sequence of token ids: all documents in ascending order of ``doc_id``, each followed by an
end-of-document id. Tasks write contiguous ranges of it as files of little-endian 64-bit words::

    MAGIC, document count, document ids, document start offsets within the file plus the final end offset,
    token ids as directly addressable codes

The manifest records each file's task and its offset within that task, which determine its global offset.
"""

from collections.abc import Iterator
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.addressable_codes import WORD, DirectlyAddressableCodes, encode
from marketloom.llm.files import FileSet, repartition_by_file
from marketloom.llm.tasks import (
    BroadcastModel,
    select_texts_with_ids,
    lengths_to_offsets,
    batches_to_rows,
    slice_by_size,
)
from marketloom.llm.tokenizing import ID_BYTES, encode_documents, broadcast_encoder
from marketloom.operators.frames import create_literal_df
from marketloom.runtime.execution import get_task_count

MAGIC = int.from_bytes(b"TOKDAC01", "little")
FILE_TOKENS = 1 << 22
READ_TOKENS = 1 << 18
MANIFEST_SCHEMA = "file string, start_in_task long, n_tokens long, n_documents long, first_doc_id long, last_doc_id long"


class TokenFile:
    """A reader for one open token file that loads only the requested 64-bit words."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        magic, self._documents = self._words(0, 2).tolist()
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.tokens = DirectlyAddressableCodes(
            lambda offset, count: self._words(3 + 2 * self._documents + offset, count)
        )

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ids and their token offsets, including the end offset of the last document."""
        doc_index = self._words(2, 2 * self._documents + 1).view("<i8")
        return doc_index[: self._documents], doc_index[self._documents :]

    def _words(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(count * WORD.itemsize, offset * WORD.itemsize),
            WORD,
            count,
        )


class TokenStore:
    """Reads and writes the files of one tokenized corpus in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = FileSet(spark, folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        *,
        file_tokens: int = FILE_TOKENS
    ) -> None:
        """Tokenize and write the full ``text`` of every row with a non-null ``doc_id``.

        The folder must not already contain a store. A null or empty text is encoded as just ``end_id``.
        Rows with duplicate ids are all kept, in a deterministic order. A file is closed after the document
        that brings it to at least ``file_tokens`` tokens. Empty input produces an empty store.
        """
        files = self._files
        encoder = broadcast_encoder(self._spark, tokenizer_path, end_id)
        texts = select_texts_with_ids(docs).withColumn("digest", F.xxhash64("text"))
        sort_keys = ("doc_id", "digest")
        sorted_texts = (
            texts.repartitionByRange(get_task_count(self._spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("digest")
        )
        manifest = sorted_texts.mapInArrow(
            lambda batches: _write_files(batches, files, encoder, file_tokens),
            MANIFEST_SCHEMA,
        )
        files.commit(manifest.withColumn("task", F.spark_partition_id()))

    def files(self) -> DataFrame:
        """Return the manifest with each file's global ``start`` offset. Collects one token count per write task."""
        manifest = self._files.manifest(self._spark)
        tokens_per_task = dict(
            sorted(manifest.groupBy("task").agg(F.sum("n_tokens")).collect())
        )
        task_offsets = zip(
            tokens_per_task,
            accumulate(tokens_per_task.values(), initial=0),
            strict=False,
        )
        with_offsets = manifest.join(
            create_literal_df(self._spark, task_offsets, "task int, start long"), "task"
        )
        return with_offsets.withColumn(
            "start", F.col("start") + F.col("start_in_task")
        ).drop("task", "start_in_task")

    def documents(self) -> DataFrame:
        """Read all documents as ``(doc_id, start, n_tokens, ids)``, with ``ids`` as little-endian 32-bit integers."""
        files = self._files
        file_offsets = repartition_by_file(self.files().select("file", "start"))
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return file_offsets.mapInArrow(
            lambda batches: _read_documents(batches, files), schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``(position, token)`` for each distinct ``position`` within the corpus, using random access."""
        files = self._files
        start = F.col("start")
        end = F.col("start") + F.col("n_tokens")
        range_buckets = F.sequence(
            F.floor(start / FILE_TOKENS), F.floor((end - 1) / FILE_TOKENS)
        )
        file_positions = (
            positions.select(F.col("position").cast("long"))
            .distinct()
            .withColumn("stretch", F.floor(F.col("position") / FILE_TOKENS))
            .join(
                self.files().withColumn("stretch", F.explode(range_buckets)), "stretch"
            )
            .filter((start <= F.col("position")) & (F.col("position") < end))
            .select("file", "start", "position")
            .sortWithinPartitions("position")
        )
        return file_positions.mapInArrow(
            lambda batches: _read_tokens(batches, files), "position long, token long"
        )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    files: FileSet,
    encoder: BroadcastModel,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    documents = encode_documents(batches, encoder)
    start = 0
    for first_doc in documents:
        doc_ids = []
        lengths = []
        token_buffer = bytearray()
        for doc_id, token_bytes in chain([first_doc], documents):
            doc_ids.append(doc_id)
            lengths.append(len(token_bytes) // ID_BYTES)
            token_buffer += token_bytes
            if len(token_buffer) >= file_tokens * ID_BYTES:
                break
        with files.create(".dac") as (file_name, stream):
            stream.write(
                np.concatenate(
                    [[MAGIC, len(doc_ids)], doc_ids, lengths_to_offsets(lengths)],
                    dtype="<i8",
                ).tobytes()
            )
            stream.write(encode(np.frombuffer(token_buffer, "<u4")).tobytes())
        entry = {
            "file": file_name,
            "start_in_task": start,
            "n_tokens": sum(lengths),
            "n_documents": len(doc_ids),
        }
        yield pa.RecordBatch.from_pylist(
            [entry | {"first_doc_id": doc_ids[0], "last_doc_id": doc_ids[-1]}]
        )
        start += sum(lengths)


def _read_documents(
    batches: Iterator[pa.RecordBatch], files: FileSet
) -> Iterator[pa.RecordBatch]:
    for file_name, start in batches_to_rows(batches):
        with files.open(file_name) as source:
            token_file = TokenFile(source)
            doc_ids, doc_offsets = token_file.documents()
            for row_slice in slice_by_size(np.diff(doc_offsets), READ_TOKENS):
                offsets = doc_offsets[row_slice.start : row_slice.stop + 1]
                tokens = token_file.tokens.values(
                    int(offsets[0]), int(offsets[-1] - offsets[0])
                ).astype("<u4", copy=False)
                ids = [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(tokens, offsets[1:-1] - offsets[0])
                ]
                columns = {
                    "doc_id": doc_ids[row_slice],
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                }
                yield pa.record_batch(columns)


def _read_tokens(
    batches: Iterator[pa.RecordBatch], files: FileSet
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = []
        for file_name, file_rows in groupby(batches_to_rows([batch]), itemgetter(0)):
            with files.open(file_name) as source:
                codes = TokenFile(source).tokens
                tokens += [
                    int(codes.values(position - start)[0])
                    for _, start, position in file_rows
                ]
        yield pa.record_batch(
            {"position": batch["position"], "token": pa.array(tokens, pa.int64())}
        )
