"""Compute monthly brand market shares and ranks within each top-level category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import is_finite, sum_or_zero
from marketloom.functions.text import empty_to_null
from marketloom.operators.joins import lookup_join
from marketloom.operators.ordering import with_descending_rank
from marketloom.plans.labels.backfill import chosen_labels, with_filled_labels
from marketloom.plans.vocabulary import OTHER_BRANDS, has_top_category
from marketloom.runtime.scratch import materialize
from marketloom.sources.warehouse import load_table

MARKET_KEY_COLUMNS = ["category_1", "pt_ym"]
MONEY_TYPE = "decimal(38,2)"


def compute_brand_shares(summary: DataFrame) -> DataFrame:
    """Compute each brand's exact value, share and rank per top-level category and month; ties share a rank."""
    value = F.when(is_finite("value_rmb"), F.col("value_rmb").cast(MONEY_TYPE))
    brand_totals = materialize(
        summary.filter(has_top_category())
        .groupBy(
            *MARKET_KEY_COLUMNS,
            F.coalesce(empty_to_null("brand_cn"), F.lit(OTHER_BRANDS)).alias("brand")
        )
        .agg(sum_or_zero(value, MONEY_TYPE).alias("brand_value"))
    )
    market_totals = brand_totals.groupBy(*MARKET_KEY_COLUMNS).agg(
        F.sum("brand_value").cast("double").alias("market_value")
    )
    ranked = with_descending_rank(
        brand_totals, MARKET_KEY_COLUMNS, "brand_value", "brand_rank"
    )
    share = F.try_divide(F.col("brand_value").cast("double"), "market_value")
    return lookup_join(ranked, market_totals, MARKET_KEY_COLUMNS).select(
        *MARKET_KEY_COLUMNS,
        "brand",
        "brand_value",
        share.alias("value_share"),
        F.col("brand_rank").cast("int")
    )


def brand_share_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill blank labels, then rank brands by monthly market share within each top-level category."""
    summary = load_table(spark, data_dir, "market_summary")
    return compute_brand_shares(with_filled_labels(summary, chosen_labels(summary)))
