"""Ad hoc exports of rows selected by a caller-supplied query or ID list."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.text import trimmed
from marketloom.operators.joins import semi_join
from marketloom.operators.sheets import get_folder_lines
from marketloom.plans.listings.extracts import DELIVERY_MONTH
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import append_to
from marketloom.sources.warehouse import load_table

# Selects four months of listings for ointments, sprays, oral liquids and goods with unusually long IDs.
DOSAGE_FORM_QUERY = """
    SELECT listing_id, pt_ym, shop_id, goods_id, goods_name, price, month_qty, update_time
    FROM result
    WHERE pt_ym BETWEEN '202509' AND '202512'
      AND mark = 'eleme'
      AND (goods_name LIKE ANY ('%软膏%', '%喷剂%', '%口服液%') OR length(goods_id) >= 43)
"""
EXPORTED_COLUMNS = (
    "listing_id",
    "mark",
    "shop_name",
    "goods_id",
    "goods_name",
    "price",
    "month_qty",
    "update_time",
)


def run_query_on_source(source: DataFrame, query: str) -> DataFrame:
    """Run a SELECT with ``source`` exposed as ``result``, without affecting the session's existing views."""
    spark = source.sparkSession
    view_name = f"source_{uuid4().hex}"
    source.createTempView(view_name)
    try:
        statement = query.strip().removesuffix(";")
        return spark.sql(
            f"WITH result AS (SELECT * FROM {view_name}) SELECT * FROM (\n{statement}\n)"
        )
    finally:
        spark.catalog.dropTempView(view_name)


def export_query(
    source: DataFrame, query: str, target_path: str, *, preview_rows: int = 5
) -> DataFrame:
    """Preview the query result, append it to the target table, and return the table."""
    result = run_query_on_source(source, query)
    if preview_rows:
        result.show(preview_rows)
    return append_to(target_path, result)


def export_requested_ids(
    listings: DataFrame, id_lines: DataFrame, output_dir: str, *, month: str
) -> DataFrame:
    """Overwrite ``output_dir`` with CSV files of the month's listings whose ID appears in ``id_lines.line_text``.

    Returns the rows read back from those files. Lines that are not a plain integer ID are ignored.
    """
    id_text = trimmed("line_text")
    requested_ids = id_lines.select(
        id_text.alias("written"), id_text.try_cast("long").alias("listing_id")
    )
    requested_ids = requested_ids.filter(
        F.col("listing_id").cast("string") == F.col("written")
    )
    month_listings = listings.filter(F.col("pt_ym") == month).select(*EXPORTED_COLUMNS)
    return write_csv(
        semi_join(month_listings, requested_ids, ["listing_id"]), output_dir
    )


def caller_query_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export listings to a table using an ad hoc query that filters by month, feed, keyword and ID length."""
    listings = load_table(spark, data_dir, "o2o_listings")
    return export_query(
        listings, DOSAGE_FORM_QUERY, new_scratch_path(spark, "delivery")
    )


def id_list_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one month's listings to CSV, filtered by large lists of requested IDs."""
    listings = load_table(spark, data_dir, "o2o_listings")
    id_lines = get_folder_lines(
        load_table(spark, data_dir, "landing_lines"), "id_lists"
    )
    return export_requested_ids(
        listings, id_lines, new_scratch_path(spark, "export"), month=DELIVERY_MONTH
    )
