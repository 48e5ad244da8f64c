"""Build monthly sales reports from the union of the detail tables.

All source tables are read in one pass. Distinct shops and sellers are counted in two stages, with
the shop or seller in the first shuffle key, so a skewed group is spread across many tasks.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import among
from marketloom.functions.dates import in_date_range, utc_date, utc_month
from marketloom.functions.numbers import double_or_zero, is_integer_text, to_double
from marketloom.functions.text import normalize_shop_name
from marketloom.operators.joins import lookup_join
from marketloom.operators.schema import leading
from marketloom.plans.vocabulary import is_classified, mall_platform, sale_amount
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.warehouse import load_tables

# Sites whose coefficients apply to marketplace sales, and the sentinel for shops without a grade.
WEIGHTED_SITES = (
    "c",
    "m",
    "q",
    "h",
    "s",
    "w",
    "z",
    "a",
    "l",
    "e",
    "k",
    "n",
    "t",
    "y",
    "aa",
)
UNKNOWN_GRADE = 999_999_999

NAME_COLUMNS = ["industry_name", "sub_name"]


def aggregate_monthly_seller_sales(detail: DataFrame, tree: DataFrame) -> DataFrame:
    """Aggregate row count, shop count, sales value and volume per sub-industry, seller and month.

    The industry is derived from the row's category. Rows with an incomplete category hierarchy are excluded.
    """
    valid_categories = (
        _get_categories(tree)
        .join(_get_industries(tree), "industry_id", "left_semi")
        .join(_get_sub_industries(tree), ["industry_id", "sub_id"], "left_semi")
    )
    totals = (
        detail.drop("industry_id")
        .join(valid_categories, "category_id")
        .groupBy(
            "source_table",
            "industry_id",
            "sub_id",
            "seller_id",
            utc_month("add_date").alias("ym"),
        )
        .agg(
            F.count("*").alias("cnt"),
            F.count_distinct("shop").alias("shop_cnt"),
            F.sum(sale_amount()).cast("double").alias("val"),
            F.sum("qty").alias("vol"),
        )
        .withColumns({"val000": F.col("val") / 1000, "vol000": F.col("vol") / 1000})
    )
    return _with_industry_names(totals, tree)


def aggregate_monthly_retailer_sales(detail: DataFrame, tree: DataFrame) -> DataFrame:
    """Aggregate retailer sales and pre-sales per sub-industry and month, at list and discount price."""
    sales = _get_classified_sales(detail, tree, "b2c").withColumns(
        {"zk_price": double_or_zero("zk_price"), "vol2": double_or_zero("vol2")}
    )
    total_value = F.sum(sale_amount()).cast("double")
    totals = sales.groupBy("source_table", "industry_id", "sub_id", "ym").agg(
        F.count("*").alias("cnt"),
        F.count_distinct(normalize_shop_name("shop")).alias("shop_cnt"),
        total_value.alias("val"),
        (total_value / 1000).alias("val000"),
        F.sum("qty").alias("vol"),
        F.sum(F.col("zk_price") * F.col("qty")).alias("zk_val"),
        F.sum(F.col("price") * F.col("vol2")).alias("pre_val"),
        F.sum("vol2").alias("pre_vol"),
        F.sum(F.col("zk_price") * F.col("vol2")).alias("pre_zk_val"),
    )
    return _with_industry_names(totals, tree).fillna("", NAME_COLUMNS)


def aggregate_monthly_weighted_sales(detail: DataFrame, tree: DataFrame) -> DataFrame:
    """Aggregate marketplace sales per sub-industry, platform and month, unweighted and weighted by shop grade.

    Each row is counted once per matching coefficient. Coefficients are pre-aggregated to avoid
    join fan-out on the detail rows.
    """
    sale_date = utc_date("add_date")
    grade = F.when(
        is_integer_text("grand_new"), F.col("grand_new").try_cast("long")
    ).otherwise(UNKNOWN_GRADE)
    sales = _get_classified_sales(detail, tree, "mall").withColumns(
        {
            "grade": grade,
            "month_key": F.concat_ws("-", F.year(sale_date), F.month(sale_date)),
        }
    )
    sales = lookup_join(
        sales, _aggregate_grade_weights(tree), ["sub_id", "grade", "month_key"]
    )
    coefficient_count = F.coalesce("entries", F.lit(1))
    weight = F.coalesce("weight", F.lit(1.0))
    discounted_value = double_or_zero("zk_price") * F.col("qty")
    totals = sales.groupBy(
        "source_table", "industry_id", "sub_id", mall_platform().alias("platform"), "ym"
    ).agg(
        F.sum(coefficient_count).alias("cnt"),
        F.count_distinct("seller_id").alias("seller_cnt"),
        F.sum(sale_amount() * coefficient_count).cast("double").alias("val"),
        F.sum(F.col("qty") * coefficient_count).alias("vol"),
        F.sum(discounted_value * coefficient_count).alias("zk_val"),
        F.sum(sale_amount() * weight).alias("val_coef"),
        F.sum(F.col("qty") * weight).alias("vol_coef"),
        F.sum(discounted_value * weight).alias("zk_val_coef"),
    )
    return _with_industry_names(totals, tree).fillna("", NAME_COLUMNS)


def write_seller_report(
    detail: DataFrame,
    tree: DataFrame,
    folder: str,
    *,
    tables: Collection[str] | None = None,
    industry_id: int | None = None,
) -> DataFrame:
    """Write :func:`aggregate_monthly_seller_sales` for the selected tables and industry as a single CSV report."""
    report = aggregate_monthly_seller_sales(
        detail.filter(among("source_table", tables)), tree
    )
    if industry_id is not None:
        report = report.filter(F.col("industry_id") == industry_id)
    return write_csv(report, folder)


def write_retailer_reports(
    detail: DataFrame,
    tree: DataFrame,
    folder: str,
    *,
    tables: Collection[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write :func:`aggregate_monthly_retailer_sales` from ``start`` up to ``end`` as one CSV per source table."""
    filtered_detail = detail.filter(
        among("source_table", tables) & in_date_range("add_date", start, end)
    )
    return write_csv(
        aggregate_monthly_retailer_sales(filtered_detail, tree),
        folder,
        ["source_table"],
    )


def write_weighted_reports(
    detail: DataFrame,
    tree: DataFrame,
    folder: str,
    *,
    tables: Collection[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write :func:`aggregate_monthly_weighted_sales` from ``start`` up to ``end`` as one CSV per source table."""
    filtered_detail = detail.filter(
        among("source_table", tables) & in_date_range("add_date", start, end)
    )
    return write_csv(
        aggregate_monthly_weighted_sales(filtered_detail, tree),
        folder,
        ["source_table"],
    )


def sales_seller_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and shop counts, value and volume by industry, sub-industry, seller and month for all tables."""
    return write_seller_report(
        *_load_detail_and_tree(spark, data_dir), new_scratch_path(spark, "report")
    )


def sales_b2c_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retailer sales by sub-industry, including rows with missing dimensions."""
    return write_retailer_reports(
        *_load_detail_and_tree(spark, data_dir), new_scratch_path(spark, "reports")
    )


def sales_weighted_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly marketplace sales weighted by shop-grade coefficients, alongside unweighted totals."""
    reports = write_weighted_reports(
        *_load_detail_and_tree(spark, data_dir), new_scratch_path(spark, "reports")
    )
    return reports.drop(*NAME_COLUMNS)


def _load_detail_and_tree(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "sales_detail", "category_tree")


def _get_industries(tree: DataFrame) -> DataFrame:
    nodes = tree.filter(F.col("node_level") == "industry")
    return nodes.selectExpr("node_id AS industry_id", "node_name AS industry_name")


def _get_sub_industries(tree: DataFrame) -> DataFrame:
    nodes = tree.filter(F.col("node_level") == "sub_industry")
    return nodes.selectExpr("industry_id", "node_id AS sub_id", "node_name AS sub_name")


def _get_categories(tree: DataFrame) -> DataFrame:
    nodes = tree.filter(F.col("node_level") == "category")
    return nodes.selectExpr("node_id AS category_id", "industry_id", "sub_id")


def _get_classified_sales(
    detail: DataFrame, tree: DataFrame, channel: str
) -> DataFrame:
    """Return a channel's dated, classified rows with their month and sub-industry ID (0 if unknown)."""
    return (
        detail.filter(
            (F.col("channel") == channel)
            & F.col("add_date").isNotNull()
            & is_classified()
        )
        .join(_get_categories(tree), ["category_id", "industry_id"], "left")
        .withColumns({"sub_id": F.zeroifnull("sub_id"), "ym": utc_month("add_date")})
    )


def _with_industry_names(totals: DataFrame, tree: DataFrame) -> DataFrame:
    """Add industry and sub-industry names after aggregation, so the aggregation shuffles only their IDs."""
    return (
        totals.join(_get_industries(tree), "industry_id", "left")
        .join(_get_sub_industries(tree), ["industry_id", "sub_id"], "left")
        .transform(
            leading,
            "source_table",
            "industry_id",
            "industry_name",
            "sub_id",
            "sub_name",
        )
    )


def _aggregate_grade_weights(tree: DataFrame) -> DataFrame:
    """Count the coefficients and sum their weights per sub-industry, grade and month."""
    return (
        tree.select(F.col("node_id").alias("sub_id"), F.inline("coefficients"))
        .filter(F.col("site").isin(*WEIGHTED_SITES))
        .groupBy("sub_id", "grade", "month_key")
        .agg(
            F.count("*").alias("entries"),
            F.sum(F.coalesce(to_double("coef"), F.lit(1.0))).alias("weight"),
        )
    )
