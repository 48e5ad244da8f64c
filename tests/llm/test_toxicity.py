"""Toxicity model tests. The insults are made-up words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.llm.boosting import CalibratedTrees, fit_isotonic
from marketloom.llm.queries import read_corpus_table, toxicity_scores
from marketloom.llm.toxicity import fit_toxicity_model, remove_toxic_docs
from marketloom.llm.toxicity_features import (
    CERTAIN,
    FEATURES,
    LEADING,
    RELATED,
    FeatureExtractor,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, create_df
from tests.support import rows, values

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grobnik", "snarvel", "zwonker"]


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(spark, F.col("text")).alias("score")
    )
    return [score for _, score in rows(scored_df)]


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator()
    texts = [
        generator.text(generator.randint(3, 200))
        + f" {generator.choice(INSULTS)}" * (n % 5 == 0)
        for n in range(500)
    ]
    # Add many near-duplicates of one toxic document, all containing a rare, harmless word.
    texts += [f"{texts[0]} quibblewick {n}" for n in range(20)]
    labels = [(n, int(n % 5 == 0 or n >= 500)) for n in range(len(texts))]
    docs_df = documents(
        spark,
        [*enumerate(texts), *enumerate(texts), (900, None), (901, ""), (None, "x")],
    )
    return fit_toxicity_model(
        docs_df,
        create_df(
            spark,
            [*labels, (900, 1), (901, 0), (1, None), (None, 1), (2, 7)],
            LABEL_SCHEMA,
        ),
    )


def test_detects_insults_at_any_position_and_when_obfuscated(spark, model):
    generator = TextGenerator()
    toxic_texts = ["GROBNIK!", f"{generator.text(200_000)} snarvel."]
    toxic_texts += [
        f"{generator.text(40)} {obfuscated}" for obfuscated in ["zw0nk3r", "grooobnik"]
    ]
    clean_texts = [
        generator.text(5),
        generator.text(200_000),
        f"{generator.text(40)} quibblewick",
    ]
    assert [
        score >= 0.7 for score in score_texts(spark, model, toxic_texts + clean_texts)
    ] == [True] * 4 + [False] * 3


def test_filter_keeps_edge_case_texts_and_preserves_columns(spark, model):
    assert score_texts(spark, model, EDGE_CASE_TEXTS)[:4] == [0.0] * 4
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (0, None), (99, "you zwonker")]
    )
    filtered_df = remove_toxic_docs(docs_df, model)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        0,
        *range(len(EDGE_CASE_TEXTS)),
    ]
    assert remove_toxic_docs(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    model = fit_toxicity_model(
        documents(spark, enumerate(["a b", "c"])),
        create_df(spark, labels, LABEL_SCHEMA),
    )
    assert score_texts(spark, model, ["a b", "grobnik", None]) == [0.0] * 3


def test_features_match_hand_computed_values():
    extractor = FeatureExtractor({"grob-": CERTAIN | LEADING, "meh": RELATED})
    feature_matrix = extractor.features(["YOU big gr0bnik!", "you meh", ""])
    toxic_row, related_row, empty_row = (
        dict(zip(FEATURES, row, strict=True)) for row in feature_matrix
    )
    ratio_features = [
        "certain_density",
        "leading_density",
        *(name for name in FEATURES if name.endswith("_rate")),
    ]
    expected = {
        **dict.fromkeys(ratio_features, 1 / 3),
        "certain_hits": 1,
        "leading_hits": 1,
        "second_person_proximity": 0.5,
    }
    assert toxic_row == dict.fromkeys(FEATURES, 0) | expected | {"tokens": 3}
    assert (related_row["related_density"], related_row["second_person_proximity"]) == (
        0.5,
        0,
    )
    assert not any(empty_row.values())


def test_isotonic_fit_pools_violators_and_ties():
    scores, probabilities = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 9]), np.array([0.0, 1, 0, 0, 1, 1])
    )
    assert (scores.tolist(), probabilities.tolist()) == ([1, 3.25, 9], [0, 0.5, 1])


def test_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (8000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 4) & (features[:, 1] < 6), 0.8, 0.1)
    trees = CalibratedTrees(
        features, (rng.random(8000) < true_probs).astype(float), np.arange(8000) % 4
    )
    assert np.abs(trees.probabilities(features) - true_probs).mean() < 0.03


def test_precision_and_recall_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    eval_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = eval_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives >= 0.97
        and true_positives / actual_positives >= 0.9
    )
