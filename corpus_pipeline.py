"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. The first four
stages filter ``docs`` and preserve its schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from marketloom.llm.decontamination import (
    split_questions_and_answers,
    remove_contaminated_docs,
)
from marketloom.llm.jaccard_join import remove_near_duplicates
from marketloom.llm.language_id import fit_language_model, filter_by_language
from marketloom.llm.queries import read_corpus_table, build_packing_plan
from marketloom.llm.stages import release_executor_memory
from marketloom.llm.toxicity import fit_toxicity_model, remove_toxic_docs
from marketloom.runtime.scratch import materialize, release_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the corpus labels and drop documents scoring >= 0.7. Null and blank texts are kept."""
    release_executor_memory(spark)
    model = fit_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return remove_toxic_docs(docs, model)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``docs``."""
    release_executor_memory(spark)
    return filter_by_language(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of their five-word shingles.

    Keeps one row per cluster, the one with the smallest id. Every row must have an id.
    """
    release_executor_memory(spark)
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    release_executor_memory(spark)
    return remove_contaminated_docs(
        docs, split_questions_and_answers(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a training sequence and an offset within it."""
    release_executor_memory(spark)
    return build_packing_plan(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        release_materialized(previous_docs)
    return docs
