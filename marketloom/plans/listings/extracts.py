"""Categorize listings with keyword rules and identify gaps in rule coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.text import trimmed, words
from marketloom.operators.dedupe import first_per_key
from marketloom.operators.keywords import KeywordRules
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_tables

DELIVERY_MONTH = "202601"
FIRST_PLATFORM = "eleme"
SECOND_PLATFORM = "mt_durg"


def categorize_listings(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per listing and category matched by name, with sales values at list and promotion price."""
    sale_value = F.col("price") * F.col("month_qty")
    promotion_value = F.col("promotion_price") * F.col("month_qty")
    value_columns = {
        "sale_value": sale_value,
        "sale_value000": sale_value / 1000,
        "promotion_value": promotion_value,
        "promotion_value000": promotion_value / 1000,
    }
    return (
        KeywordRules(rules)
        .categorize(listings, "goods_name")
        .withColumns(value_columns)
    )


def deliver_extract(
    listings: DataFrame, rules: DataFrame, target_path: str, *, month: str, mark: str
) -> DataFrame:
    """Write the categorized listings for one platform and month to the delivery table and return them.

    Only the partition for that month and platform is overwritten.
    """
    partition_filter = (F.col("pt_ym") == month) & (F.col("mark") == mark)
    delivery_table = StoredTable(listings.sparkSession, target_path, ["pt_ym", "mark"])
    delivery_table.replace_partitions(
        categorize_listings(listings.filter(partition_filter), rules), [(month, mark)]
    )
    return delivery_table.read().filter(partition_filter)


def check_empty_extracts(
    listings: DataFrame, rules: DataFrame, *, month: str, marks: Sequence[str]
) -> DataFrame:
    """Flag whether the month's extract would be empty for each category and platform (``mark``)."""
    filtered_listings = listings.filter(
        (F.col("pt_ym") == month) & F.col("mark").isin(*marks)
    )
    matched = KeywordRules(rules).categorize(filtered_listings, "goods_name")
    expected_extracts = rules.select(
        "category", F.explode(F.lit(list(marks))).alias("mark")
    )
    return (
        expected_extracts.withColumn("is_empty", F.lit(True))
        .unionByName(matched.select("category", "mark", F.lit(False).alias("is_empty")))
        .groupBy("category", "mark")
        .agg(F.bool_and("is_empty").alias("is_empty"))
    )


def find_first_listing_per_term(terms: DataFrame, listings: DataFrame) -> DataFrame:
    """For each ``term``, return the listing with the lowest ID whose name contains it, ignoring case."""
    rules = terms.select(
        F.col("term").alias("category"),
        F.lower("term").alias("keyword1"),
        F.lit("").alias("keyword2"),
    )
    candidates = listings.select("listing_id", "goods_name").dropna()
    matches = KeywordRules(rules).categorize(candidates, F.lower("goods_name"))
    matches = matches.select(
        F.col("category").alias("term"), "listing_id", "goods_name"
    )
    return first_per_key(matches, ["term"], ["listing_id", "goods_name"])


def count_unmatched_words(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count occurrences and listings per word across the listing names that match no rule."""
    categorized_names = KeywordRules(rules).with_categories(
        listings.select("goods_name").dropna(), "goods_name"
    )
    unmatched = categorized_names.filter(F.size("categories") == 0).select(
        words("goods_name").alias("words")
    )
    # Prepend each name's distinct words to its full word list so one aggregation computes both counts.
    is_distinct_word = F.col("position") < F.col("distinct_count")
    return (
        unmatched.withColumn("distinct_words", F.array_distinct("words"))
        .select(
            F.size("distinct_words").alias("distinct_count"),
            F.posexplode(F.concat("distinct_words", "words")).alias("position", "word"),
        )
        .groupBy("word")
        .agg(
            F.count_if(~is_distinct_word).alias("occurrences"),
            F.count_if(is_distinct_word).alias("listing_count"),
        )
    )


def o2o_keyword_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one month of the first delivery platform's listings by keyword category, with sales values."""
    return _run_standard_delivery(spark, data_dir, FIRST_PLATFORM).select(
        "category",
        "listing_id",
        "province",
        "city",
        "shop_id",
        "shop_name",
        "category_first",
        "goods_id",
        "goods_name",
        "price",
        "original_price",
        "month_qty",
        "sale_value",
        "sale_value000",
        "update_time",
    )


def o2o_promotion_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one month of the second platform's listings by keyword category, with list and promotion values."""
    return _run_standard_delivery(spark, data_dir, SECOND_PLATFORM).select(
        "category",
        "listing_id",
        "province",
        "city",
        "shop_id",
        "shop_name",
        "goods_id",
        "goods_name",
        "price",
        "promotion_price",
        "month_qty",
        "sale_value",
        "sale_value000",
        "promotion_value",
        "promotion_value000",
    )


def empty_extract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured category extracts, flagging those that would be empty."""
    return check_empty_extracts(
        *_load_listings_and_rules(spark, data_dir),
        month=DELIVERY_MONTH,
        marks=[FIRST_PLATFORM, SECOND_PLATFORM]
    )


def contains_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each primary keyword, return the first listing whose name contains it, ignoring case."""
    listings, rules = _load_listings_and_rules(spark, data_dir)
    terms = rules.select(trimmed("keyword1").alias("term")).filter(F.col("term") != "")
    return find_first_listing_per_term(terms, listings)


def unmatched_name_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in unmatched listing names to help identify missing rules."""
    return count_unmatched_words(*_load_listings_and_rules(spark, data_dir))


def _load_listings_and_rules(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "o2o_listings", "keyword_rules")


def _run_standard_delivery(spark: SparkSession, data_dir: str, mark: str) -> DataFrame:
    target_path = new_scratch_path(spark, "delivery")
    return deliver_extract(
        *_load_listings_and_rules(spark, data_dir),
        target_path,
        month=DELIVERY_MONTH,
        mark=mark
    )
