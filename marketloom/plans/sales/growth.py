"""Build continuous monthly sales series with month-over-month and year-over-year growth."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.dates import month_key, utc_date
from marketloom.plans.vocabulary import is_classified, sale_amount
from marketloom.sources.warehouse import load_table

SERIES_KEY_COLUMNS = ("channel", "category_id")


def compute_monthly_growth(detail: DataFrame) -> DataFrame:
    """Compute sales and growth for each channel and category, from its first to its last month of sales.

    Months without sales have a null value, and growth to or from them is null: gaps are not
    forward-filled. The window functions process one row per month, regardless of the number of sales.
    """
    monthly_sales = (
        detail.dropna(subset=["add_date", "price", "qty"])
        .filter(is_classified())
        .groupBy(
            *SERIES_KEY_COLUMNS, F.trunc(utc_date("add_date"), "month").alias("month")
        )
        .agg(F.sum(sale_amount()).alias("val"))
    )
    series_window = Window.partitionBy(*SERIES_KEY_COLUMNS).orderBy("month")
    months_to_next = F.months_between(
        F.lead("month").over(series_window), "month"
    ).cast("int")
    dense_series = (
        monthly_sales.withColumn("gap", F.coalesce(months_to_next - 1, F.lit(0)))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "gap")))
        .withColumns(
            {
                "month": F.add_months("month", "step"),
                "val": F.when(F.col("step") == 0, F.col("val")),
            }
        )
    )

    def compute_growth_rate(lag_months: int) -> Column:
        previous_value = F.lag("val", lag_months).over(series_window)
        return F.try_divide(
            (F.col("val") - previous_value).cast("double"),
            previous_value.cast("double"),
        )

    return dense_series.select(
        *SERIES_KEY_COLUMNS,
        month_key("month").alias("ym"),
        F.col("val").cast("decimal(38,2)"),
        compute_growth_rate(1).alias("mom"),
        compute_growth_rate(12).alias("yoy"),
    )


def sales_growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous monthly sales series per channel and category, with MoM and YoY growth."""
    return compute_monthly_growth(load_table(spark, data_dir, "sales_detail"))
