"""Compare full-table queries with their reference SQL. The edge-case rows are synthetic."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom.llm.queries import (
    archived_pages,
    near_duplicate_classes,
    nearest_embeddings,
    trigram_scores,
    url_verdicts,
)
from marketloom.registry import sql_statement
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator
from tests.support import assert_matches_sql

TABLE_SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "http://org/",
    "HTTP://A.Example.ORG/es/x",
    "x://example.org/ES/",
    "http://badexample.org/es/",
    "http://example.org/en/12?a#b",
    "http://example.org:80/es/",
    "http://a.com?/de/",
    "http://a.com/de/x://b.org/",
    "http://É.com/fr/\n",
    "http://a.com#/de/",
    "http://.com/de/",
    "http://a.com./de/",
]
PAYLOADS = [None, "", "x" * 99, "x" * 100, "é" * 50, "\r\n\r\nWARC/1.1\r\n" * 9]
VECTORS = [
    None,
    [],
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 0.0],
    [0.0, 0.0],
    [-0.0001, 2.0, 1.0],
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def corpus(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    data_dir = tmp_path_factory.mktemp("corpus")
    generator = TextGenerator()
    rng = random.Random(0)
    revisions = [generator.text(120)]
    for _ in range(12):
        revisions.append(generator.edited(revisions[-1], generator.randint(0, 3)))
    vectors = VECTORS + [[rng.randint(-2, 2) / 3 for _ in range(2)] for _ in range(6)]
    rows_by_table = {
        "documents": [
            (text,)
            for text in [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *revisions,
                revisions[0].upper(),
            ]
        ],
        "pages": [(url, html) for url in URLS for html in PAYLOADS],
        "embeddings": [(vector,) for vector in vectors * 100],
    }
    for name, schema in TABLE_SCHEMAS.items():
        rows_with_ids = [
            (row_id, *row) for row_id, row in enumerate(rows_by_table[name], -3)
        ]
        pq.write_table(
            pa.table(list(zip(*rows_with_ids, strict=True)), schema=schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        nearest_embeddings,
        url_verdicts,
        trigram_scores,
        near_duplicate_classes,
        archived_pages,
    ],
)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_matches_sql(
        query(spark, corpus), sql_statement(query), corpus, TABLE_SCHEMAS
    )
