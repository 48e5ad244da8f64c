import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.llm import language_id
from marketloom.llm.language_id import (
    TextVectorizer,
    fit_language_model,
    filter_by_language,
)
from marketloom.llm.queries import read_corpus_table, language_predictions
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, create_df
from tests.support import rows, settings, values

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ek ol im en us at ka",
    "cc": "да но ры ше ку",
}


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify(spark, F.col("text")).alias("guess")
    )
    return [row[1:] for row in rows(predictions_df, "doc_id", "guess.*")]


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, TextGenerator(seed, SYLLABLES[lang]).text(300))
        for lang in SYLLABLES
        for seed in range(8)
    ]
    return fit_language_model(
        create_df(
            spark,
            [*examples, (None, "ka lo"), ("dd", None), ("dd", "123")],
            LABELLED_SCHEMA,
        )
    )


def test_profile_equals_sum_of_trigram_vectors(monkeypatch):
    monkeypatch.setattr(language_id, "LETTERS_AT_ONCE", 17)
    monkeypatch.setattr(language_id, "GRAMS_AT_ONCE", 5)
    vectorizer = TextVectorizer(dimensions=64)
    texts = [*EDGE_CASE_TEXTS[1:], TextGenerator().text(50)]
    for text, profile in zip(
        texts, vectorizer.bundle(texts, np.arange(len(texts)), len(texts)), strict=True
    ):
        words = "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split()
        vectors = [
            vectorizer.letter_vector(char).astype(int)
            for char in f" {' '.join(words)} "
        ]
        trigrams = [
            np.roll(a, 2) * np.roll(b, 1) * c
            for a, b, c in zip(vectors, vectors[1:], vectors[2:], strict=False)
        ]
        assert (profile == sum(trigrams)).all()


def compute_reference_profile(vectorizer, text):
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    vector_by_char = {
        char: vectorizer.letter_vector(char).astype(int)
        for char in {" ", *"".join(words)}
    }
    vectors = np.array([vector_by_char[char] for char in f" {' '.join(words)} "])
    return (
        np.roll(vectors[:-2], 2, axis=1)
        * np.roll(vectors[1:-1], 1, axis=1)
        * vectors[2:]
    ).sum(axis=0)


def test_profiles_match_reference_for_common_and_rare_ngrams_across_scripts():
    # Synthetic text with thousands of distinct letters, so no n-gram repeats.
    unique_letters = "".join(map(chr, range(0x4E00, 0x9E00)))
    texts = [
        unique_letters,
        *EDGE_CASE_TEXTS[1:],
        *(TextGenerator(seed % 20).text(40) for seed in range(60)),
        "",
        "a",
    ]
    vectorizer = TextVectorizer(dimensions=64)
    profiles = vectorizer.bundle(texts, np.arange(len(texts)), len(texts))
    assert (
        profiles == [compute_reference_profile(vectorizer, text) for text in texts]
    ).all()
    assert vectorizer.bundle([], np.arange(0), 0).shape == (0, 64)


def test_rare_ngrams_are_excluded_from_matrix_product(monkeypatch):
    ngram_counts = []
    monkeypatch.setattr(
        language_id,
        "_add_product",
        lambda profiles, vectors, occurrences: ngram_counts.append(len(vectors)),
    )
    texts = [f"the {chr(0x4E00 + i)}" for i in range(100)]
    TextVectorizer(dimensions=64).bundle(texts, np.arange(100), 100)
    assert ngram_counts == [len([" th", "the", "he "])]


def test_ngrams_are_encoded_once_across_blocks_and_large_sums_are_exact(monkeypatch):
    vectorizer = TextVectorizer(dimensions=64)
    encoded_ngrams = []
    text = "a" * 500_001
    original_bind = vectorizer._bind
    monkeypatch.setattr(
        vectorizer,
        "_bind",
        lambda ngrams: encoded_ngrams.extend(ngrams) or original_bind(ngrams),
    )
    profiles = vectorizer.bundle_blocks([([text], np.array([1]))] * 35)
    assert len(encoded_ngrams) == len([" aa", "aaa", "aa "])
    boundary_sum = compute_reference_profile(vectorizer, "aa")
    interior_vector = compute_reference_profile(vectorizer, "aaa") - boundary_sum
    assert (
        not profiles[0].any()
        and (
            profiles[1] == 35 * (boundary_sum + (len(text) - 2) * interior_vector)
        ).all()
    )


def test_fit_counts_duplicates_and_skips_rows_without_label_or_letters(spark):
    examples = [
        ("w", "12"),
        ("y", "ka lo"),
        (None, "mi"),
        ("x", "ne"),
        ("y", "su"),
        ("y", "ka lo"),
        ("x", None),
    ]
    vectorizer = TextVectorizer(dimensions=64)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        fitted_model = fit_language_model(
            create_df(spark, [*examples, ("z", "")], LABELLED_SCHEMA).coalesce(1),
            vectorizer,
        )
    ne, ka_lo, su = (
        compute_reference_profile(vectorizer, text) for text in ("ne", "ka lo", "su")
    )
    profile_sums = np.array([ne, 2 * ka_lo + su])
    assert fitted_model.languages == ["x", "y"]
    assert (
        fitted_model.prototypes
        == profile_sums / np.linalg.norm(profile_sums, axis=1, keepdims=True)
    ).all()


def test_predicts_language_of_unseen_documents_from_full_text(spark, model):
    texts = [
        TextGenerator(99, syllables).text(20).upper()
        for syllables in SYLLABLES.values()
    ]
    texts.append(
        TextGenerator(5, SYLLABLES["aa"]).text(100_000)
        + TextGenerator(5, SYLLABLES["bb"]).text(250_000)
    )
    assert model.languages == list(SYLLABLES)
    predictions = predict_languages(spark, model, texts)
    assert [lang for lang, _ in predictions] == [*SYLLABLES, "bb"] and all(
        0.4 < score <= 1 for _, score in predictions
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, (lang, score) in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS), strict=True
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_filter_keeps_allowed_languages_and_short_texts(spark, model):
    texts = [
        *(
            TextGenerator(7, syllables).text(150)
            for syllables in [*SYLLABLES.values(), "xq zv wj"]
        ),
        "Kalo.",
        None,
        "42",
    ]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0])])
    assert filter_by_language(docs_df, model).columns == docs_df.columns
    assert values(filter_by_language(docs_df, model), "doc_id") == [0, 0, 1, 2, 4]
    assert values(filter_by_language(docs_df, model, ["cc"]), "doc_id") == [2]


def test_ties_resolve_to_first_language_and_empty_model_predicts_undetermined(spark):
    tied_model = fit_language_model(
        create_df(spark, [("y", "same words"), ("x", "same words")], LABELLED_SCHEMA)
    )
    assert predict_languages(spark, tied_model, ["same words"]) == [("x", 1.0)]
    assert predict_languages(spark, tied_model, []) == []
    assert predict_languages(
        spark, fit_language_model(create_df(spark, [], LABELLED_SCHEMA)), ["words"]
    ) == [("und", 0.0)]


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    held_out_df = language_predictions(spark, data_dir).filter("held_out")
    eval_df = held_out_df.join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    assert eval_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.99
