"""A text classifier based on weighted voting of character n-grams, with the model stored as a table.

Character n-grams do not need word boundaries, which Chinese names lack. Training is an aggregation and
prediction is a join, so neither the vocabulary nor the label set has to fit in one process. Weights are
integers, so their sums, and therefore the predictions, are independent of row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.text import character_ngrams, compact_key, digest
from marketloom.operators.joins import lookup_join

NGRAM_LENGTHS = (2, 3, 4)
# Added to every training text, so its row holds the most frequent label: the fallback for texts with no votes.
UNIVERSAL_NGRAM = ""
# Smoothing pseudocount of negative examples per n-gram, so a rare n-gram cannot outweigh a well-supported one.
DOUBT = 1.0
WEIGHT_SCALE = 1000


def train(examples: DataFrame) -> DataFrame:
    """Train a ``(gram, label, weight)`` model from ``(text, label)`` rows.

    Each n-gram votes for its most frequent label, weighted by the log-odds of that label being correct.
    N-grams without a positive weight are uninformative and are dropped.
    """
    ngrams = F.explode(F.array_append(_extract_ngrams("text"), UNIVERSAL_NGRAM)).alias(
        "gram"
    )
    label_counts = examples.select(ngrams, "label").groupBy("gram", "label").count()
    top_labels = label_counts.groupBy("gram").agg(
        _top_scoring_label("count").alias("label"),
        F.max("count").alias("hits"),
        F.sum("count").alias("uses"),
    )
    log_odds = F.log(F.col("hits") / (F.col("uses") - F.col("hits") + DOUBT))
    is_universal = F.col("gram") == UNIVERSAL_NGRAM
    weight = F.when(is_universal, 0).otherwise(F.floor(log_odds * WEIGHT_SCALE))
    return top_labels.select("gram", "label", weight.alias("weight")).filter(
        is_universal | (F.col("weight") > 0)
    )


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the highest-scoring ``label`` for each row's ``text``. The label is null only if the model is empty."""
    df = df.withColumn("_digest", digest("text"))
    ngrams = (
        df.select("_digest", "text")
        .distinct()
        .select("_digest", F.explode(_extract_ngrams("text")).alias("gram"))
    )
    # A left join lets Spark broadcast only the model, never the n-grams, whose size it underestimates.
    votes = lookup_join(ngrams, model, ["gram"])
    scores = votes.groupBy("_digest", "label").agg(F.sum("weight").alias("score"))
    predictions = scores.groupBy("_digest").agg(
        _top_scoring_label("score").alias("label")
    )
    fallback = (
        model.filter(F.col("gram") == UNIVERSAL_NGRAM).agg(F.min("label")).scalar()
    )
    return (
        lookup_join(df, predictions, ["_digest"])
        .withColumn("label", F.coalesce("label", fallback))
        .drop("_digest")
    )


def _extract_ngrams(text_col: str) -> Column:
    ngrams = [
        character_ngrams(compact_key(text_col), length) for length in NGRAM_LENGTHS
    ]
    return F.array_distinct(F.concat(*ngrams))


def _top_scoring_label(score_col: str) -> Column:
    """Build an aggregate that selects the highest-scoring label, breaking ties by the smallest label."""
    return F.min(
        F.when(F.isnotnull("label"), F.struct(-F.col(score_col), "label"))
    ).label
