"""Predict top-level categories from item names, for items left unlabelled by rules and backfilling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators import gram_votes
from marketloom.plans.vocabulary import has_top_category
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table

# Hold out about one in N labelled items. Hashing the item ID keeps the split deterministic across runs.
HOLDOUT_MODULUS = 5


def build_item_dataset(summary: DataFrame) -> DataFrame:
    """Return each item's name, most frequent valid category, and split: train, test or unlabelled."""
    category = F.when(has_top_category(), F.col("category_1")).alias("category")
    most_frequent_category = F.min(
        F.when(F.isnotnull("category"), F.struct(-F.col("rows"), "category"))
    ).category
    split = (
        F.when(F.isnull("known_category"), "unlabelled")
        .when(F.crc32("item_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return (
        summary.filter(F.col("item_id") != "")
        .groupBy("item_id", category)
        .agg(F.max("item_name").alias("item_name"), F.count("*").alias("rows"))
        .groupBy("item_id")
        .agg(
            F.max("item_name").alias("item_name"),
            most_frequent_category.alias("known_category"),
        )
        .withColumn("item_role", split)
    )


def predict_categories(items: DataFrame, model_path: str) -> DataFrame:
    """Add a ``predicted_category`` for each ``item_name`` using a previously saved model."""
    model = StoredTable(items.sparkSession, model_path).read()
    predictions = gram_votes.predict(
        items.withColumnRenamed("item_name", "text"), model
    )
    return predictions.withColumnsRenamed(
        {"text": "item_name", "label": "predicted_category"}
    )


def train_category_model(
    summary: DataFrame, model_path: str, report_path: str
) -> DataFrame:
    """Train and save a model, report its accuracy on the holdout set, and return all predictions."""
    items = materialize(build_item_dataset(summary))
    training_data = items.filter(F.col("item_role") == "train").selectExpr(
        "item_name AS text", "known_category AS label"
    )
    StoredTable(summary.sparkSession, model_path).replace(
        gram_votes.train(training_data)
    )
    predictions = materialize(predict_categories(items, model_path))
    is_correct = F.col("predicted_category").eqNullSafe(F.col("known_category"))
    metrics = predictions.filter(F.col("item_role") == "test").agg(
        F.count("*").alias("test_items"),
        F.count_if(is_correct).alias("right_items"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )
    write_csv(metrics, report_path)
    return predictions


def learned_item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on item names and return each item's known and predicted top-level category."""
    summary = load_table(spark, data_dir, "market_summary")
    predictions = train_category_model(
        summary, new_scratch_path(spark, "model"), new_scratch_path(spark, "report")
    )
    return predictions.select(
        "item_id", "item_role", "known_category", "predicted_category"
    )
