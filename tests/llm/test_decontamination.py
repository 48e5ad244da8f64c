import math
import re
from collections import Counter

import numpy as np
import pytest

from marketloom.llm.decontamination import (
    find_leaks,
    split_questions_and_answers,
    remove_contaminated_docs,
)
from marketloom.llm.queries import benchmark_leaks
from marketloom.llm.wand import B, K1, Bm25Index
from tests.brute_force.basics import read
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, create_df
from tests.support import assert_rows, rows, values

ITEM_SCHEMA = "item_id long, question string, answer string"


def compute_bm25_shares(entries, query):
    doc_freqs = Counter(word for entry in entries for word in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry in entries:
        weights = {
            word: math.log(
                1 + (len(entries) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
            )
            * term_freq
            / (term_freq + K1 * (1 - B + B * len(entry) / mean_length))
            for word, term_freq in Counter(entry).items()
        }
        yield sum(weights[word] for word in weights.keys() & query) / sum(
            weights.values()
        )


@pytest.mark.parametrize("threshold", [0.05, 0.31, 0.62, 1.0])
def test_wand_matches_exhaustive_scoring(threshold):
    gen = TextGenerator(words=150)
    entries = [gen.text(gen.randint(1, 25)).split() for _ in range(83)]
    queries = [set(gen.text(gen.randint(0, 120)).split()) for _ in range(60)]
    index = Bm25Index(entries)
    pairs = np.array(
        [
            (n, term)
            for n, query in enumerate(queries)
            for term in index.terms_of(query)
            if term >= 0
        ]
    )
    actual = {
        (query, entry): score
        for query, entry, score in index.search(*pairs.T, threshold)
    }
    scores = {
        (n, entry): s
        for n, query in enumerate(queries)
        for entry, s in enumerate(compute_bm25_shares(entries, query))
    }
    assert actual and actual == pytest.approx(
        {key: s for key, s in scores.items() if s >= threshold - 1e-9}
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 2000])
def test_detects_leaks_at_any_offset_and_keeps_clean_documents(spark, index_bytes):
    gen = TextGenerator()
    items = [
        (item_id, gen.text(length), gen.text(6))
        for item_id, length in enumerate([8, 30, 58, 59, 400])
    ]
    item_texts = [f"{question}? {answer}" for _, question, answer in items]
    contaminated = [
        f"{gen.text(offset)} {item_texts[offset % 5]} {gen.text(offset % 7)}"
        for offset in range(300)
    ]
    contaminated += [
        item_texts[0].upper().replace(" ", "!! "),
        gen.edited(item_texts[1], 2),
    ]
    contaminated += [f"{gen.text(300_000)} {item_texts[2]}"]
    shuffled = " ".join(gen.sample(item_texts[2].split(), 64))
    clean = [
        *EDGE_CASE_TEXTS,
        shuffled,
        " ".join(item_texts[2].split()[:15]),
        *(gen.text(500) for _ in range(50)),
    ]
    docs_df = documents(spark, enumerate(contaminated + clean))
    benchmark_df = create_df(
        spark, [*items, *items, (7, None, None), (8, gen.words[0], "")], ITEM_SCHEMA
    )

    leaks_df = find_leaks(docs_df, benchmark_df, index_bytes=index_bytes)
    assert rows(leaks_df, "doc_id", "item_id") == [
        (doc_id, doc_id % 5) for doc_id in range(len(contaminated))
    ]
    clean_df = remove_contaminated_docs(docs_df, benchmark_df, index_bytes=index_bytes)
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id") == list(
        range(len(contaminated), len(contaminated + clean))
    )


def test_large_benchmark_gives_same_scores_without_broadcast(spark, monkeypatch):
    gen = TextGenerator(words=300)
    items = [
        (item_id, gen.text(gen.randint(5, 90)), gen.text(5)) for item_id in range(60)
    ]
    edited_texts = [
        gen.edited(f"{question} {answer}", item_id % 9)
        for item_id, question, answer in items
    ]
    docs_df = documents(spark, enumerate([*EDGE_CASE_TEXTS, *edited_texts]))
    benchmark_df = create_df(
        spark,
        [*items, *items[:5], (None, *items[0][1:]), (70, None, None)],
        ITEM_SCHEMA,
    )
    expected = find_leaks(docs_df, benchmark_df).collect()
    assert len({leak.bm25_share for leak in expected}) > 20

    monkeypatch.delattr(type(spark.sparkContext), "broadcast")
    assert_rows(
        find_leaks(docs_df, benchmark_df, index_bytes=1500), map(tuple, expected)
    )
    short_items_df = create_df(spark, [(1, "a", None), (2, None, None)], ITEM_SCHEMA)
    assert find_leaks(docs_df, short_items_df, index_bytes=4).isEmpty()


def test_computes_question_and_answer_overlap_separately(spark):
    gen = TextGenerator()
    question, answer = gen.text(32), gen.text(12)
    docs_df = documents(
        spark, [(1, question), (1, question), (2, answer), (None, question)]
    )
    leaks_df = find_leaks(
        docs_df,
        create_df(spark, [(5, question, answer), (6, question, None)], ITEM_SCHEMA),
    )
    actual = rows(
        leaks_df, "doc_id", "item_id", "overlap", "question_overlap", "answer_overlap"
    )
    assert Counter(actual) == {(1, 5, 0.75, 1.0, 0.0): 2, (1, 6, 1.0, 1.0, None): 2}


def test_splits_item_text_into_question_and_answer(spark):
    texts = ["One. Two? Yes. No.", "One.\nTwo. Three.", "Just this?", None]
    actual = rows(
        split_questions_and_answers(
            create_df(spark, enumerate(texts), "item_id long, text string")
        )
    )
    expected = {
        (0, "One. Two?", " Yes. No."),
        (1, "One.\nTwo.", " Three."),
        (2, "Just this?", ""),
        (3, None, None),
    }
    assert set(actual) == expected


def test_handles_empty_tables(spark):
    assert find_leaks(
        documents(spark, []), create_df(spark, [(1, "a b c d e", "f")], ITEM_SCHEMA)
    ).isEmpty()
    assert remove_contaminated_docs(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), create_df(spark, [], ITEM_SCHEMA)
    ).count() == len(EDGE_CASE_TEXTS)


def test_leaks_match_substring_search_on_sample_data(spark, data_root):
    def load_normalized_texts(table, key):
        records = read(data_root / "sf0.01", table)
        return {
            row[key]: " ".join(re.findall(r"\w+", row["text"].lower()))
            for row in records
        }

    items = load_normalized_texts("benchmark", "item_id")
    docs = load_normalized_texts("documents", "doc_id")
    expected = [
        (doc, item)
        for doc, text in docs.items()
        for item, item_text in items.items()
        if item_text in text
    ]
    assert (
        rows(benchmark_leaks(spark, str(data_root / "sf0.01")), "doc_id", "item_id")
        == sorted(expected)
        != []
    )
