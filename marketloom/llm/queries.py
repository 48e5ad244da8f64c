"""Queries that run each operator on a full corpus table with its production parameters.

The corpus is a directory of Parquet tables: ``documents (doc_id, text, lang)``, ``labels (doc_id, toxic)``,
``benchmark (item_id, text)``, ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.backoff import compute_backoff_scores
from marketloom.llm.decontamination import find_leaks, split_questions_and_answers
from marketloom.llm.jaccard_join import cluster_near_duplicates
from marketloom.llm.language_id import fit_language_model
from marketloom.llm.packing import tokenize_and_split, pack_sequences
from marketloom.llm.shingles import SimilarityCriteria
from marketloom.llm.token_store import TokenStore
from marketloom.llm.tokenizing import get_tokenizer_path
from marketloom.llm.top_k import quantize_vectors, top_k
from marketloom.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from marketloom.llm.url_filter import apply_url_rules
from marketloom.llm.warc import WebArchive, build_page_chunks, extract_page_id
from marketloom.operators.frames import create_literal_df
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.warehouse import get_table_path

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
SEQUENCE_TOKENS = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten neighbours of every hundredth vector by quantized inner product, excluding self-matches."""
    vectors = quantize_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        scale=1024,
    )
    return top_k(
        vectors.filter(F.col("id") % 100 == 0), vectors, 10, exclude_own=True
    ).withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules).drop(
        "url"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark text, with the matching item and the amount of overlap."""
    items = split_questions_and_answers(read_corpus_table(spark, data_dir, "benchmark"))
    return find_leaks(read_corpus_table(spark, data_dir, "documents"), items)


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's score and perplexity under a leave-one-out trigram model."""
    return compute_backoff_scores(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        model.score(spark, F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to binary files and read back each document's location, length and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return _with_checksum(store.documents())


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    prediction = fit_language_model(docs.filter(~held_out)).identify(
        spark, F.col("text")
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 90% Jaccard similarity of three-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityCriteria(words=3, min_percent=90),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files and read them back. Duplicates become revisit records of the first occurrence."""
    archive = WebArchive(spark, new_scratch_path(spark, "archive"))
    archive.write(
        build_page_chunks(
            read_corpus_table(spark, data_dir, "pages"), datetime.now(UTC)
        ),
        in_order=True,
    )
    page_id, refers_to = (
        extract_page_id(F.col(name)) for name in ("record_id", "refers_to")
    )
    metadata_cols = "payload_bytes", "payload_digest", "record_type"
    return (
        archive.chunks()
        .filter("is_last")
        .select(page_id.alias("page_id"), *metadata_cols, refers_to.alias("refers_to"))
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each piece of every document."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document pieces to sequences of ``SEQUENCE_TOKENS`` tokens, replacing token ids with checksums."""
    pieces = tokenize_and_split(
        docs,
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
        capacity=SEQUENCE_TOKENS,
    )
    return pack_sequences(
        _with_checksum(pieces), SEQUENCE_TOKENS, expected_pieces=docs.count()
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
