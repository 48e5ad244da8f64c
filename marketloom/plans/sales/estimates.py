"""Estimate distinct counts and price quantiles using mergeable sketches that stay small for large groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.dates import utc_month
from marketloom.functions.text import normalize_shop_name
from marketloom.operators.frames import create_literal_df, union_by_name
from marketloom.plans.vocabulary import is_classified
from marketloom.sources.warehouse import load_table

ALL_MONTHS = "all"
# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is about six standard errors.
HLL_LG_CONFIG_K = 14
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000


def estimate_distinct_counts(detail: DataFrame) -> DataFrame:
    """Count rows and estimate distinct shops and items per industry and month, per industry, and overall.

    Sketches are built once from the detail rows and then merged to compute the totals.
    """
    monthly_sketches = (
        detail.filter(F.col("add_date").isNotNull())
        .groupBy("industry_id", utc_month("add_date").alias("ym"))
        .agg(
            F.count("*").alias("row_count"),
            _build_hll_sketch(normalize_shop_name("shop")).alias("shops"),
            _build_hll_sketch(F.col("item_id")).alias("items"),
        )
    )
    # A placeholder row ensures the rollup emits a grand total even when there are no sales.
    placeholder = create_literal_df(detail.sparkSession, [(0,)], "row_count long")
    return (
        union_by_name([monthly_sketches, placeholder])
        .rollup("industry_id", "ym")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.zeroifnull(F.hll_sketch_estimate(F.hll_union_agg("shops"))).alias(
                "shop_estimate"
            ),
            F.zeroifnull(F.hll_sketch_estimate(F.hll_union_agg("items"))).alias(
                "item_estimate"
            ),
            (F.grouping("industry_id") == 1).alias("is_grand_total"),
        )
        .filter(F.col("is_grand_total") | (F.col("row_count") > 0))
        .drop("is_grand_total")
        .fillna(ALL_MONTHS, ["ym"])
    )


def compute_price_quantiles(detail: DataFrame) -> DataFrame:
    """Compute each category's exact price range and approximate quantiles, which are always observed prices."""
    estimates = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        detail.filter((F.col("price") > 0) & is_classified())
        .groupBy("category_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("price").alias("min_price"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("price").alias("max_price"),
        )
    )


def approx_shop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shop and item counts per industry and month, with totals."""
    return estimate_distinct_counts(load_table(spark, data_dir, "sales_detail"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price distribution to help identify prices that need an override."""
    return compute_price_quantiles(load_table(spark, data_dir, "sales_detail"))


def _build_hll_sketch(column: Column) -> Column:
    # Hash first so empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), HLL_LG_CONFIG_K
    )
