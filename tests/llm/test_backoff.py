import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketloom.llm.backoff import compute_backoff_scores
from marketloom.llm.queries import trigram_scores
from tests.brute_force.basics import read
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support import assert_rows, rows


def brute_force(docs, order, backoff=0.4, counted=lambda doc_id: True):
    tokenized = [
        (doc_id, tuple(re.findall(r"\w+", (text or "").lower())))
        for doc_id, text in docs
        if doc_id is not None
    ]

    def extract_ngrams(doc_id, words):
        ends = range(1, len(words) + 1) if counted(doc_id) else ()
        return [
            words[end - size : end]
            for end in ends
            for size in range(min(order, end) + 1)
        ]

    corpus_counts = Counter(
        ngram for doc in tokenized for ngram in extract_ngrams(*doc)
    )
    for doc_id, words in tokenized:
        doc_counts = Counter(extract_ngrams(doc_id, words))

        def score(ngram, doc_counts=doc_counts):
            if not ngram:
                return 1 / max(corpus_counts[()] - doc_counts[()], 1)
            if corpus_counts[ngram] > doc_counts[ngram]:
                return (corpus_counts[ngram] - doc_counts[ngram]) / (
                    corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
                )
            return backoff * score(ngram[1:])

        log_score = math.fsum(
            math.log10(score(words[max(end - order, 0) : end]))
            for end in range(1, len(words) + 1)
        )
        oov_count = sum(corpus_counts[word,] == doc_counts[word,] for word in words)
        yield doc_id, len(words), oov_count, log_score, (
            10 ** (-log_score / len(words)) if words else None
        )


@pytest.fixture(scope="module")
def corpus():
    gen = TextGenerator(words=200)
    texts = [
        *EDGE_CASE_TEXTS,
        *(gen.text(gen.randint(1, 150)) for _ in range(60)),
        gen.text(30_000),
        "ka " * 999,
    ]
    return [*enumerate(texts), (20, texts[20]), (-1, texts[21]), (None, texts[22])]


@pytest.mark.parametrize(
    ("order", "slab_bytes"), [(1, 1 << 20), (3, 4000), (5, 50_000)]
)
def test_matches_brute_force_regardless_of_partitioning(
    spark, corpus, order, slab_bytes
):
    scores_df = compute_backoff_scores(
        documents(spark, corpus), order=order, slab_bytes=slab_bytes
    )
    assert_rows(scores_df, brute_force(corpus, order))


@pytest.mark.parametrize("max_fan_out", [4, 10])
def test_merging_counts_with_limited_fan_out_preserves_scores(
    spark, corpus, max_fan_out
):
    is_trusted = F.col("doc_id") != 30
    scores_df = compute_backoff_scores(
        documents(spark, corpus),
        counted=is_trusted,
        slab_bytes=4000,
        max_fan_out=max_fan_out,
    )
    assert_rows(scores_df, brute_force(corpus, 3, counted=lambda doc_id: doc_id != 30))


@pytest.mark.parametrize("setting", [{"order": 0}, {"backoff": 0}, {"max_fan_out": 1}])
def test_rejects_invalid_settings(spark, setting):
    with pytest.raises(ValueError):
        compute_backoff_scores(documents(spark, []), **setting)


def test_counts_can_be_restricted_to_trusted_documents(spark, corpus):
    scores_df = compute_backoff_scores(
        documents(spark, corpus),
        backoff=0.1,
        counted=F.col("doc_id") < 40,
        slab_bytes=20_000,
    )
    assert_rows(scores_df, brute_force(corpus, 3, 0.1, lambda doc_id: doc_id < 40))


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "...")], [(1, "all alone here")]])
def test_handles_corpora_without_training_data(spark, docs):
    assert_rows(compute_backoff_scores(documents(spark, docs)), brute_force(docs, 3))


def test_gibberish_has_highest_perplexity(spark):
    gen = TextGenerator()
    texts = [
        TextGenerator(1, "xq zv wj").text(100),
        *(gen.text(100) for _ in range(40)),
    ]
    assert (
        max(
            rows(
                compute_backoff_scores(documents(spark, enumerate(texts))),
                "perplexity",
                "doc_id",
            )
        )[1]
        == 0
    )


def test_matches_brute_force_on_sample_data(spark, data_root):
    docs = [
        (row["doc_id"], row["text"]) for row in read(data_root / "sf0.001", "documents")
    ]
    assert_rows(trigram_scores(spark, str(data_root / "sf0.001")), brute_force(docs, 3))
