import itertools
import re

import numpy as np
import pytest

from marketloom.llm import jaccard_join
from marketloom.llm.count_tree import CountTree, count_vector
from marketloom.llm.jaccard_join import cluster_near_duplicates, remove_near_duplicates
from marketloom.llm.queries import near_duplicate_classes
from marketloom.llm.shingles import SimilarityCriteria
from tests.brute_force.basics import read
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support import rows, values


def brute_force(docs, similarity):
    shingle_sets = {}
    for doc_id, text in docs:
        words = re.findall(
            "[^\x20\x09-\x0d]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        starts = range(max(len(words) - similarity.words + 1, 1)) if words else ()
        shingle_sets[doc_id] = {
            tuple(words[start : start + similarity.words]) for start in starts
        }
    component, degree = {doc_id: doc_id for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= similarity.min_percent * (
            len(left) + len(right) - overlap
        ):
            degree[left_id], degree[right_id] = (
                degree[left_id] + 1,
                degree[right_id] + 1,
            )
            min_root, max_root = sorted((component[left_id], component[right_id]))
            if min_root != max_root:
                component = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in component.items()
                }
    return sorted(
        (doc_id, len(shingles), component[doc_id], degree[doc_id])
        for doc_id, shingles in shingle_sets.items()
    )


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus of borderline near-duplicates, an edit chain, a large cluster, exact duplicates and shared boilerplate."""
    gen = TextGenerator()
    originals = [gen.text(gen.randint(1, 300)) for _ in range(40)]
    texts = [
        gen.edited(text, gen.randint(0, 8)) for text in originals for _ in range(4)
    ]
    texts += itertools.accumulate(
        range(25), lambda text, _: gen.edited(text, 2), initial=gen.text(200)
    )
    cluster_text = gen.text(120)
    boilerplate = gen.text(90)
    long_text = gen.text(40_000)
    texts += [gen.edited(cluster_text, gen.randint(0, 4)) for _ in range(120)]
    texts += [f"{boilerplate} {gen.text(gen.randint(0, 60))}" for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        *[originals[0].upper()] * 30,
        "É",
        "é",
        long_text,
        gen.edited(long_text, 200),
    ]
    gen.shuffle(texts)
    return list(enumerate(texts, -50))


@pytest.mark.parametrize(
    ("similarity", "chunk_sets", "frequent"),
    [
        (SimilarityCriteria(3, 90), 256, 500_000),
        (SimilarityCriteria(5, 80), 20, 500_000),
        (SimilarityCriteria(1, 50), 40, 0),
    ],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, corpus, monkeypatch, similarity, chunk_sets, frequent
):
    monkeypatch.setattr(jaccard_join, "MAX_FREQUENT", frequent)
    docs_df = documents(spark, [*corpus, *corpus[:100], (None, corpus[0][1])])
    assert rows(
        cluster_near_duplicates(docs_df, similarity, chunk_sets=chunk_sets)
    ) == brute_force(corpus, similarity)


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark, monkeypatch):
    text = TextGenerator().text(150)
    tile_row_counts = []
    original_join_tiles = jaccard_join._join_tiles

    def spy_join_tiles(tiles_df, similarity):
        tile_row_counts.append(tiles_df.count())
        return original_join_tiles(tiles_df, similarity)

    monkeypatch.setattr(jaccard_join, "_join_tiles", spy_join_tiles)
    docs = [
        *((doc_id, f"{text} {doc_id}") for doc_id in range(3000)),
        (3000, f"{text} {TextGenerator(1).text(25)}"),
    ]
    clusters_df = cluster_near_duplicates(documents(spark, docs), chunk_sets=50)
    assert (
        set(rows(clusters_df, "component_id", "n_links")) == {(0, 3000)}
        and tile_row_counts[0] < 3100
    )


def test_threshold_is_inclusive_and_ids_are_deduplicated(spark):
    words = [f"w{i}" for i in range(100)]
    docs = [
        (1, " ".join(words)),
        (2, " ".join(words[:90])),
        (3, " ".join(words[11:])),
        (4, "one"),
        (4, "other"),
    ]
    clusters = rows(
        cluster_near_duplicates(documents(spark, docs), SimilarityCriteria(1, 90))
    )
    assert clusters == [(1, 100, 1, 1), (2, 90, 1, 1), (3, 89, 3, 0), (4, 1, 4, 0)]


@pytest.mark.parametrize("percent", [10, 50, 80, 90, 100])
def test_prefix_overlap_of_similar_sets_exceeds_total_spare_tokens(percent):
    similarity = SimilarityCriteria(1, percent)
    for sizes in itertools.combinations_with_replacement(range(1, 400, 3), 2):
        overlap = -(-sum(sizes) * percent // (100 + percent))
        if overlap <= min(sizes):
            prefix_overlap = min(
                overlap,
                *(similarity.prefix_length(size) - (size - overlap) for size in sizes),
            )
            assert prefix_overlap > sum(map(similarity.spare_tokens, sizes))


def test_count_tree_returns_exactly_the_points_within_similarity_bound(corpus):
    points = np.stack(
        [
            count_vector(SimilarityCriteria().shingles(text))
            for _, text in corpus
            if text and text.strip()
        ]
    )
    for probe, candidates in zip(
        points, CountTree(points).candidates(points, 80), strict=True
    ):
        within_bound = 100 * np.minimum(probe, points).sum(axis=1) >= 80 * np.maximum(
            probe, points
        ).sum(axis=1)
        assert (
            sorted(candidates) == np.flatnonzero(within_bound).tolist()
            and len(candidates) < len(points) / 2
        )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark, corpus):
    docs_df = documents(spark, corpus * 2)
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == sorted(
        {row[2] for row in brute_force(corpus, SimilarityCriteria())}
    )


def test_handles_empty_table(spark):
    assert remove_near_duplicates(documents(spark, [])).isEmpty()


def test_matches_brute_force_on_sample_data(spark, data_root):
    docs = [
        (row["doc_id"], row["text"]) for row in read(data_root / "sf0.001", "documents")
    ]
    assert rows(
        near_duplicate_classes(spark, str(data_root / "sf0.001"))
    ) == brute_force(docs, SimilarityCriteria(3, 90))
