import math
import random

import pytest

from marketloom.llm.queries import nearest_embeddings
from marketloom.llm.top_k import LONG_MAX, LONG_MIN, quantize_vectors, top_k
from tests.brute_force.basics import read
from tests.llm.corpus import create_df
from tests.support import rows

SPARSE_SCHEMA = "id long, terms array<long>, weights array<long>"


def brute_force(queries, candidates, k, exclude_own):
    for query_id, query in sorted(queries.items()):
        scores = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in candidates.items()
            if vec_id != query_id or not exclude_own
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def create_sparse_df(spark, vectors):
    return create_df(
        spark,
        [
            (vec_id, list(vector), list(vector.values()))
            for vec_id, vector in vectors.items()
        ]
        * 2,
        SPARSE_SCHEMA,
    )


@pytest.mark.parametrize(
    ("k", "exclude_own", "block_terms"), [(4, True, 60), (200, False, 10_000)]
)
def test_matches_brute_force_with_ties_and_duplicate_rows(
    spark, k, exclude_own, block_terms
):
    rng = random.Random(1)
    terms = [-5, *range(6), 2**40]
    vectors = {
        vec_id: {t: rng.randint(-2, 2) for t in rng.sample(terms, rng.randint(0, 4))}
        for vec_id in range(-9, 70)
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 4 == 0}
    result_df = top_k(
        create_sparse_df(spark, queries),
        create_sparse_df(spark, vectors),
        k,
        exclude_own=exclude_own,
        block_terms=block_terms,
    )
    assert rows(result_df) == list(brute_force(queries, vectors, k, exclude_own))


def test_quantization_drops_vectors_with_null_or_non_finite_components(spark):
    vectors = [None, [1.0, None], [math.nan], [-math.inf], [], [-0.0001, 0.5]]
    quantized_df = quantize_vectors(
        create_df(spark, enumerate(vectors), "n int, v array<float>"), "n", "v", 1024
    )
    assert rows(quantized_df) == [(4, [], []), (5, [0, 1], [-1, 512])]


def test_skips_malformed_rows_and_clamps_scores_on_overflow(spark):
    overflow_rows = [(1, [0], [2**62]), (2, [0], [-(2**62)]), (3, [0], [1])]
    candidates_df = create_df(
        spark,
        [
            *overflow_rows,
            (None, [0], [1]),
            (4, None, [1]),
            (5, [0], [None]),
            (6, [0, 1], [1]),
        ],
        SPARSE_SCHEMA,
    )
    result_df = top_k(candidates_df.filter("id = 1"), candidates_df, 9)
    assert rows(result_df) == [
        (1, 1, 1, LONG_MAX),
        (1, 2, 3, 2**62),
        (1, 3, 2, LONG_MIN),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_df = create_sparse_df(spark, {1: {0: 1}})
    empty_df = create_sparse_df(spark, {})
    assert (
        rows(top_k(single_df, empty_df, 3))
        == rows(top_k(empty_df, single_df, 3))
        == rows(top_k(single_df, single_df, 3, exclude_own=True))
        == []
    )


def test_sample_nearest_embeddings_match_brute_force(spark, data_root):
    embeddings = read(data_root / "sf0.01", "embeddings")
    vectors = {
        row["vec_id"]: dict(enumerate(math.floor(1024 * x) for x in row["embedding"]))
        for row in embeddings
    }
    queries = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0
    }
    result_df = nearest_embeddings(spark, str(data_root / "sf0.01"))
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert rows(result_df) == list(brute_force(queries, vectors, 10, exclude_own=True))
