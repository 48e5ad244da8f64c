"""Read and write web archives (WARC) as a chunked record table.

In Spark, a record is a sequence of ``(record_id, chunk_no, data)`` rows that each repeat its few header fields.
Tasks stream these rows to and from archives while maintaining a running SHA-256, so memory use is bounded
by one batch of chunks regardless of payload size.
"""

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.llm.files import FileSet, open_uri, repartition_by_file
from marketloom.llm.tasks import rows_to_batches, batches_to_rows
from marketloom.llm.warc_format import Record, read_chunks, write_record
from marketloom.operators.joins import lookup_join
from marketloom.runtime.scratch import materialize

CHUNK_BYTES = 64 << 10
BATCH_BYTES = 16 << 20
ARCHIVE_BYTES = 256 << 20
MIN_REVISIT_BYTES = 100
PAGE_URN_PREFIX = "urn:x-page:"

CHUNK_SCHEMA = pa.schema(
    [
        (name, pa.int64() if name == "payload_bytes" else pa.string())
        for name in Record._fields
    ]
    + [
        ("chunk_no", pa.int64()),
        ("data", pa.binary()),
        ("running_digest", pa.string()),
        ("is_last", pa.bool_()),
    ]
)


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by :func:`build_page_chunks`; return null for other IDs."""
    return F.nullif(
        F.regexp_extract(record_id, f"^{PAGE_URN_PREFIX}(-?[0-9]+):", 1), F.lit("")
    ).try_cast("long")


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert ``(page_id, url, html)`` rows to a chunked record table with contiguous, ordered chunks per record.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest page ID becomes the response and the rest become revisits.
    Every row with a page ID produces a record, including duplicate rows. A page without a URL is archived with
    its record ID as the target URI.

    Duplicates are detected by digest alone. Pages are shuffled only if there are too many revisits to broadcast.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.where(F.isnotnull("page_id")).select(
        "page_id", F.col("url").cast("string"), payload.alias("payload")
    )
    pages = pages.withColumns(
        {"size": F.length("payload").cast("long"), "digest": F.sha2("payload", 256)}
    )

    digests = materialize(
        pages.where(F.col("size") >= min_revisit_bytes).select("page_id", "digest")
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    dupes = lookup_join(
        digests,
        originals.where(F.col("original") < F.col("last")).drop("last"),
        ["digest"],
        "inner",
    )
    revisits = materialize(dupes.where(F.col("page_id") > F.col("original")).distinct())

    def build_record_id(id_col: str) -> Column:
        return F.concat(
            F.lit(PAGE_URN_PREFIX),
            F.col(id_col).cast("string"),
            F.lit(":"),
            F.substring("digest", 1, 16),
        )

    is_revisit = F.isnotnull("original")
    starts = F.sequence(
        F.lit(1), F.greatest(F.col("size").cast("int"), F.lit(1)), F.lit(chunk_bytes)
    )
    chunks = F.transform(
        starts, lambda start: F.substring("payload", start, chunk_bytes)
    )
    return pages.join(revisits, ["page_id", "digest"], "left").select(
        build_record_id("page_id").alias("record_id"),
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        build_record_id("original").alias("refers_to"),
        F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.posexplode(F.when(is_revisit, F.array(F.lit(b""))).otherwise(chunks)).alias(
            "chunk_no", "data"
        ),
    )


class WebArchive:
    """The ``.warc.gz`` files of one crawl in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = FileSet(spark, folder)

    def write(
        self,
        chunks: DataFrame,
        *,
        in_order: bool = False,
        archive_bytes: int = ARCHIVE_BYTES,
    ) -> None:
        """Stream a chunked record table into archives of about ``archive_bytes`` each.

        The folder must not already contain archives. Chunks are repartitioned by record ID, deduplicated and
        sorted, unless ``in_order`` indicates that each record's rows are already contiguous and ordered. If a
        record's chunks do not match its declared size and digest, the job fails and nothing is committed.
        """
        files = self._files
        chunks = chunks.select(*Record._fields, "chunk_no", "data")
        if not in_order:
            chunks = (
                chunks.repartition("record_id")
                .distinct()
                .sortWithinPartitions(*Record._fields, "chunk_no")
            )
        schema = "file string, n_records long, n_bytes long"
        files.commit(
            chunks.mapInArrow(
                lambda batches: _write_archives(batches, files, archive_bytes), schema
            )
        )

    def chunks(self, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
        """Read these archives as a chunked record table; see :func:`read_archives`."""
        return read_archives(
            self._files.manifest(self._spark).select(self._files.uri_of("file")),
            chunk_bytes,
        )


def read_archives(uris: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read plain or gzipped WARC files as a chunked record table, given a single-column DataFrame of URIs.

    Each row has the :class:`Record` fields plus ``chunk_no``, ``data``, ``is_last`` and the ``running_digest``
    of the payload up to and including that chunk. A corrupt archive fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (uri,) in batches_to_rows(batches):
            with open_uri(uri) as source:
                stream = io.BufferedReader(
                    gzip.GzipFile(fileobj=source, mode="rb")
                    if uri.endswith(".gz")
                    else source
                )
                rows = (
                    (*record, *chunk)
                    for record, *chunk in read_chunks(stream, chunk_bytes)
                )
                yield from rows_to_batches(
                    rows, CHUNK_SCHEMA, max(min(BATCH_BYTES // chunk_bytes, 1024), 1)
                )

    return repartition_by_file(uris.toDF("file").dropna()).mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def _iter_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Record, Iterator[bytes]]]:
    """Yield each record with its chunks, which must be consumed before advancing. Chunk 0 starts a new record."""
    record_no = 0

    def record_key(row: tuple) -> tuple[int, Record]:
        nonlocal record_no
        record_no += row[-2] == 0
        return record_no, Record(*row[:-2])

    for (_, record), rows in groupby(batches_to_rows(batches), record_key):
        yield record, (row[-1] for row in rows)


def _write_archives(
    batches: Iterator[pa.RecordBatch], files: FileSet, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = _iter_records(batches)
    for first_record in records:
        with files.create(".warc.gz") as (file_name, stream):
            record_count = 0
            for record, chunks in chain([first_record], records):
                write_record(stream, record, chunks)
                record_count += 1
                if (bytes_written := stream.tell()) >= archive_bytes:
                    break
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_records": [record_count],
                "n_bytes": [bytes_written],
            }
        )
