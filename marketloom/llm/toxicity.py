"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicons are learned from the labels, so they exist for every language that the labels cover:

- *related* terms are words and stems that occur mostly in toxic texts;
- *leading* terms are the strongest related term in several toxic texts, or are strong and co-occur with
  several distinct such terms. This excludes words that only incidentally appear in toxic content, such as
  the rare words of one heavily duplicated toxic page;
- *certain* terms are leading terms that almost never occur in non-toxic texts.

Training features are computed out of fold, using lexicons learned on the other folds. Otherwise each row's
label would leak into the lexicons, and the trees would overfit to them.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.llm.boosting import CalibratedTrees
from marketloom.llm.tasks import BroadcastModel, WordCache, rows_to_batches, text_blocks
from marketloom.llm.toxicity_features import (
    CERTAIN,
    FEATURES,
    LEADING,
    RELATED,
    FeatureExtractor,
    deobfuscate_token,
    terms_of,
)
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.scratch import materialize, release_materialized

TOXICITY_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 10_000
ROWS_PER_TASK = 500
# Lexicon i is learned with fold i held out. No row is in fold NUM_FOLDS, so that lexicon is learned from all rows.
NUM_FOLDS = 4
MIN_TOXIC_TEXTS, MIN_LEADS = 3, 2
RELATED_PRECISION = 0.75
CERTAIN_PRECISION = 0.98
STRONG = 0.5
LEADER_SCHEMA = pa.schema(
    [("lexicon", pa.int64()), ("term", pa.string()), ("leader", pa.string())]
)


class ToxicityModel:
    """A picklable model consisting of a lexicon of at most ``MAX_TERMS`` learned terms and a small tree ensemble."""

    def __init__(self, extractor: FeatureExtractor, trees: CalibratedTrees):
        self.reader, self.trees = extractor, trees

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability, from 0 to 1, that the full text is toxic. Null and blank texts score 0."""
        broadcast_model = BroadcastModel(spark, self)

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            for _, texts in chain.from_iterable(map(text_blocks, batches)):
                features = model.reader.features(texts)
                yield pa.array(
                    model.trees.probabilities(features)
                    * (features[:, FEATURES.index("tokens")] > 0)
                )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter derived from the result.
        return toxicity.asNondeterministic()(text.cast("string"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    known_words: Iterable[str] = (),
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_rows`` labels are sampled by a hash of the id, which bounds the feature matrix used to fit
    the trees. ``known_words`` are added to all lexicons. Identical texts are deduplicated and labeled by
    majority vote, with ties counted as toxic. If there are no toxic examples, every text scores 0.
    """
    spark = docs.sparkSession
    examples = _sample_training_examples(docs, labels, max_rows)
    known_terms = {word.casefold(): CERTAIN | LEADING | RELATED for word in known_words}
    lexicons = [
        learned_terms | known_terms for learned_terms in _learn_lexicons(examples)
    ]
    broadcast_lexicons = BroadcastModel(spark, lexicons)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractors = [
            FeatureExtractor(lexicon, cached_tokens=100_000)
            for lexicon in broadcast_lexicons.value
        ]
        for fold, label, texts in _group_by_fold_and_label(batches):
            rows = [
                [fold, label, *features]
                for features in extractors[fold].features(texts).tolist()
            ]
            yield pa.record_batch({"row": pa.array(rows, pa.list_(pa.float64()))})

    training_rows = (
        examples.mapInArrow(featurize, "row array<double>")
        .toArrow()["row"]
        .combine_chunks()
    )
    release_materialized(examples)
    matrix = training_rows.flatten().to_numpy().reshape(-1, 2 + len(FEATURES))
    matrix = matrix[np.lexsort(matrix.T)]
    return ToxicityModel(
        FeatureExtractor(lexicons[NUM_FOLDS]),
        CalibratedTrees(matrix[:, 2:], matrix[:, 1], matrix[:, 0]),
    )


def remove_toxic_docs(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose ``text`` scores below the threshold, preserving all columns."""
    return docs.where(model.score(docs.sparkSession, F.col("text")) < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the materialized training sample as ``(text, toxic, fold)``."""
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .where(F.col("toxic").isin(0, 1))
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(max_rows)
    )
    num_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism, max_rows // ROWS_PER_TASK + 1
    )
    texts = (
        docs.select("doc_id", F.col("text").cast("string"))
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    deduplicated = (
        texts.repartition(num_partitions, "text")
        .groupBy("text")
        .agg(F.round(F.avg("toxic")).cast("int").alias("toxic"))
    )
    return materialize(
        deduplicated.withColumn("fold", F.pmod(F.xxhash64("text"), NUM_FOLDS))
    )


def _group_by_fold_and_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, list[str]]]:
    for batch in batches:
        group_keys = batch["fold"].to_numpy() * 2 + batch["toxic"].to_numpy()
        for group_key in np.unique(group_keys).tolist():
            for _, texts in text_blocks(
                batch["text"].filter(group_keys == group_key), limit=4 << 20
            ):
                yield *divmod(group_key, 2), texts


def _iter_term_sets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, Iterator[set[str]]]]:
    term_cache = WordCache(
        lambda token: [
            term for word in deobfuscate_token(token)[0] for term in terms_of(word)
        ],
        100_000,
    )
    for fold, label, texts in _group_by_fold_and_label(batches):
        yield fold, label, (
            set().union(*map(term_cache.__getitem__, set(text.split())))
            for text in texts
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for fold, label, term_sets in _iter_term_sets(batches):
        if counts := Counter(chain.from_iterable(term_sets)):
            group_columns = {
                "fold": np.full(len(counts), fold),
                "toxic": np.full(len(counts), label),
            }
            yield pa.record_batch(
                {"term": list(counts), "texts": list(counts.values()), **group_columns}
            )


def _find_related_terms(examples: DataFrame) -> list[dict[str, tuple[float, float]]]:
    """Return the ``MAX_TERMS`` strongest terms of each lexicon, with their strength and precision.

    Strength is the Wilson lower bound on the fraction of texts containing the term that are toxic.
    """
    counts = examples.mapInArrow(
        _count_terms, "term string, texts long, fold long, toxic long"
    )

    def sum_out_of_fold_counts(lexicon_id: int) -> Column:
        out_of_fold_count = F.when(F.col("fold") != lexicon_id, F.col("texts"))
        return F.struct(
            F.sum(out_of_fold_count * F.col("toxic")).alias("toxic"),
            F.sum(out_of_fold_count).alias("texts"),
        )

    totals = counts.groupBy("term").agg(
        F.array(*map(sum_out_of_fold_counts, range(NUM_FOLDS + 1))).alias("totals")
    )
    num_toxic = F.col("seen.toxic")
    num_texts = F.col("seen.texts")
    strength = (
        num_toxic + 2 - 2 * F.sqrt(num_toxic * (num_texts - num_toxic) / num_texts + 1)
    ) / (num_texts + 4)
    related_terms = materialize(
        totals.select("term", F.posexplode("totals").alias("lexicon", "seen"))
        .where(
            (num_toxic >= MIN_TOXIC_TEXTS)
            & (num_toxic >= RELATED_PRECISION * num_texts)
        )
        .select(
            "lexicon",
            "term",
            strength.alias("strength"),
            (num_toxic / num_texts).alias("precision"),
        )
    )

    def collect_top_terms(lexicon_id: int) -> dict[str, tuple[float, float]]:
        top_terms = (
            related_terms.where(F.col("lexicon") == lexicon_id)
            .orderBy(F.desc("strength"), "term")
            .limit(MAX_TERMS)
        )
        return {row.term: (row.strength, row.precision) for row in top_terms.collect()}

    lexicons = run_in_parallel(
        examples.sparkSession,
        *(
            partial(collect_top_terms, lexicon_id)
            for lexicon_id in range(NUM_FOLDS + 1)
        ),
    )
    release_materialized(related_terms)
    return lexicons


def _learn_lexicons(examples: DataFrame) -> list[dict[str, int]]:
    related_terms = _find_related_terms(examples)
    broadcast_terms = BroadcastModel(examples.sparkSession, related_terms)

    def pair_with_top_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, str, str]]:
        for fold, _, term_sets in _iter_term_sets(batches):
            for terms in term_sets:
                for lexicon_id, lexicon in enumerate(broadcast_terms.value):
                    if lexicon_id != fold and (matched_terms := lexicon.keys() & terms):
                        *_, top_term = max(
                            (lexicon[term], len(term), term) for term in matched_terms
                        )
                        yield from (
                            (lexicon_id, term, top_term) for term in matched_terms
                        )

    term_pairs = examples.where(F.col("toxic") == 1).mapInArrow(
        lambda batches: rows_to_batches(
            pair_with_top_term(batches), LEADER_SCHEMA, 10_000
        ),
        from_arrow_schema(LEADER_SCHEMA),
    )
    term_stats = term_pairs.groupBy("lexicon", "term").agg(
        F.count_if(F.col("term") == F.col("leader")), F.count_distinct("leader")
    )
    lexicons = [dict.fromkeys(terms, RELATED) for terms in related_terms]
    for lexicon_id, term, top_rank_count, num_top_terms in term_stats.collect():
        strength, precision = related_terms[lexicon_id][term]
        if top_rank_count >= MIN_LEADS or (
            num_top_terms >= MIN_LEADS and strength > STRONG
        ):
            lexicons[lexicon_id][term] |= LEADING | CERTAIN * (
                precision >= CERTAIN_PRECISION
            )
    return lexicons
