"""WARC read and write tests. The pages and corrupt archives are synthetic."""

import gzip
import hashlib
import io
import tracemalloc
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketloom.llm.queries import archived_pages
from marketloom.llm.warc import WebArchive, build_page_chunks, read_archives
from marketloom.llm.warc_format import Record, read_chunks, write_record
from marketloom.operators.frames import create_literal_df
from marketloom.runtime.execution import SPARK_EXCEPTIONS
from tests.brute_force.basics import read
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df
from tests.support import assert_rows, at, rows

PAGES = "page_id long, url string, html string"
CAPTURED = at("2026-01-02 03:04:05")


def sha256_hex(data):
    return hashlib.sha256(data).hexdigest()


def brute_force(pages):
    payloads = [
        (page["page_id"], (page["html"] or "").encode())
        for page in pages
        if page["page_id"] is not None
    ]
    for page_id, payload in payloads:
        original_id = (
            min(
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload
            )
            if len(payload) >= 100
            else page_id
        )
        yield page_id, len(payload), sha256_hex(payload), *(
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )


@pytest.mark.parametrize("copies", [0, 3])
def test_duplicate_payloads_become_revisit_records_of_first_page(
    spark, tmp_path, copies
):
    bodies = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9,
        "語" * 700_000,
    ]
    urls = [None, "", "http://a.example/ü b\r\nWARC-Type: revisit"]
    pages = [
        (page_id, urls[page_id % 3], body)
        for page_id, body in enumerate(bodies * copies, -20)
    ]
    pages += [*pages[10:], *[(None, None, bodies[-2])] * copies]
    create_df(spark, pages, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    assert_rows(
        archived_pages(spark, str(tmp_path)), brute_force(read(tmp_path, "pages"))
    )


def test_shuffled_chunks_round_trip_with_running_digests(spark, place):
    bodies = {n: (f"page {n} é " * n * 9).encode() for n in range(30)}
    pages_df = create_df(
        spark,
        [(n, f"http://a.example/{n}", body.decode()) for n, body in bodies.items()] * 2,
        PAGES,
    )
    archive = WebArchive(spark, place("a crawl"))
    archive.write(
        build_page_chunks(pages_df, CAPTURED, chunk_bytes=100).orderBy(F.rand(1)),
        archive_bytes=900,
    )
    expected = [
        (
            f"http://a.example/{n}",
            end // 64 - 1,
            body[end - 64 : end],
            sha256_hex(body[:end]),
            end >= len(body),
        )
        for n, body in bodies.items()
        for end in range(64, (len(body) or 1) + 64, 64)
    ]
    assert rows(
        archive.chunks(64),
        "target_uri",
        "chunk_no",
        "data",
        "running_digest",
        "is_last",
    ) == sorted(expected)
    file_contents = [
        gzip.decompress(path.read_bytes())
        for path in Path(place("a crawl"), "files").iterdir()
    ]
    assert len(file_contents) > 8 and all(
        data.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        for data in file_contents
    )
    assert b"WARC-Date: 2026-01-02T03:04:05Z\r\n" in file_contents[0]


def test_write_rejects_record_with_missing_chunk(spark, place):
    chunks_df = build_page_chunks(
        create_df(spark, [(1, "u", "abcdef")], PAGES), CAPTURED, chunk_bytes=2
    )
    with pytest.raises(SPARK_EXCEPTIONS, match="incomplete"):
        WebArchive(spark, place("crawl")).write(chunks_df.filter("chunk_no != 1"))


def test_reads_third_party_archives(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record * 2)
    chunks_df = read_archives(
        create_literal_df(spark, [((tmp_path / "plain.warc").as_uri(),)], "uri string")
    )
    assert Counter(rows(chunks_df, "record_type", "data", "running_digest")) == {
        ("warcinfo", b"abc", sha256_hex(b"abc")): 2
    }


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-6], lambda data: data.replace(b"body", b"bodx"), bytes.lower],
)
def test_read_rejects_corrupt_record(damage):
    write_record(
        out := io.BytesIO(),
        Record("urn:x:1", "response", None, "", None, 4, sha256_hex(b"body")),
        [b"bo", b"dy"],
    )
    with pytest.raises(ValueError):
        list(
            read_chunks(
                io.BufferedReader(io.BytesIO(damage(gzip.decompress(out.getvalue())))),
                3,
            )
        )


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    chunk = b"0123456789abcdef" * 4096
    num_chunks = 800
    record = Record(
        "urn:x:1",
        "response",
        None,
        "",
        None,
        len(chunk) * num_chunks,
        sha256_hex(chunk * num_chunks),
    )
    tracemalloc.start()
    try:
        with (tmp_path / "large.warc.gz").open("wb") as out:
            write_record(out, record, [chunk] * num_chunks)
        with gzip.open(tmp_path / "large.warc.gz") as stream:
            assert (
                sum(data == chunk for _, _, data, *_ in read_chunks(stream, len(chunk)))
                == num_chunks
            )
        assert tracemalloc.get_traced_memory()[1] < record.payload_bytes / 20
    finally:
        tracemalloc.stop()


def test_sample_pages_round_trip(spark, data_root):
    assert_rows(
        archived_pages(spark, str(data_root / "sf0.01")),
        brute_force(read(data_root / "sf0.01", "pages")),
    )
