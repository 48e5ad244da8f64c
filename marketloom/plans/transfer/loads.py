"""Load data into text tables, catalog tables and fixed-schema targets."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.frames import union_by_name
from marketloom.operators.schema import align_to_schema, leading
from marketloom.operators.sheets import (
    select_columns_by_header,
    build_identity_header_mapping,
    parse_sheet_cells,
)
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.catalog import LoadMode, load_into_catalog, scratch_table_name
from marketloom.sources.stored import StoredTable
from marketloom.sources.text_table import read_text_table, write_text_table
from marketloom.sources.warehouse import load_table

# The warehouse's partition columns, outermost first.
PARTITION_COLUMNS = ("pt_channel", "pt_ym")


@dataclass(frozen=True)
class DimensionTask:
    """Configuration for a dimension reload: source-to-target column mapping, target schema and target path."""

    mapping: Mapping[str, str]
    schema: str
    target: str


SKU_MAPPING = {
    "Id": "sku_id",
    "CategoryId": "category_id",
    "SKU": "sku_name",
    "Package": "package_count",
    "Size": "unit_size",
    "Imported": "imported",
    "CreateTime": "create_time",
}
SKU_SCHEMA = """
    file_path string, line_no int, sku_id bigint, category_id bigint, sku_name string,
    package_count int, unit_size double, imported boolean, create_time timestamp"""

FEED_RENAMES = {"GOODS_ID": "item_id", "Price_Text": "a_price", "SELL_COUNT": "a_qty"}
FEED_TARGET_SCHEMA = """
    item_id string, title string, shop_name string, district string, a_price float, a_qty float,
    stock_count int, source_table string, pt_channel string, pt_ym string"""


def export_as_text(source_df: DataFrame, output_dir: str) -> DataFrame:
    """Write a table as tab-delimited text, partitioned by any partition columns it has, and read it back."""
    partition_by = [name for name in PARTITION_COLUMNS if name in source_df.columns]
    write_text_table(source_df, output_dir, partition_by)
    return leading(
        read_text_table(
            source_df.sparkSession, output_dir, source_df.schema, partition_by
        ),
        *partition_by
    )


def reload_dimension(source_df: DataFrame, task: DimensionTask) -> DataFrame:
    """Overwrite a dimension table with the schema-aligned source, verify the row count, and return the table."""
    table = StoredTable(source_df.sparkSession, task.target)
    aligned_df = align_to_schema(
        source_df, task.schema, renames=task.mapping, trim=True
    )
    table.replace_verified(aligned_df, same_count_as=source_df)
    return table.read()


def partitioned_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item feed as a tab-delimited text table, partitioned by channel and then month."""
    return export_as_text(
        load_table(spark, data_dir, "item_feed"), new_scratch_path(spark, "feed")
    )


def table_load_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a catalog table after each of four load outcomes: created, replaced, appended and refused."""
    feed_df = load_table(spark, data_dir, "item_feed")
    channel = F.col("pt_channel")
    loads = [
        (feed_df.filter(channel == "jd"), LoadMode.APPEND),
        (feed_df.filter(channel == "tmall"), LoadMode.OVERWRITE),
        (
            feed_df.filter(channel != "tmall").select(*reversed(feed_df.columns)),
            LoadMode.APPEND,
        ),
        (feed_df, LoadMode.ERROR),
    ]
    location = new_scratch_path(spark, "feed")
    summary_dfs = []
    with scratch_table_name(spark) as table_name:
        for load_no, (df, mode) in enumerate(loads, 1):
            outcome = load_into_catalog(df, table_name, mode, location=location)
            summary_df = (
                spark.table(table_name)
                .groupBy(
                    F.lit(load_no).alias("load_no"),
                    channel,
                    F.lit(outcome.value).alias("outcome"),
                )
                .agg(
                    F.count("*").alias("row_count"),
                    F.count_distinct("pt_ym").alias("month_count"),
                )
            )
            summary_dfs.append(materialize(summary_df))
    return union_by_name(summary_dfs)


def sku_dimension_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the SKU dimension using its column mapping, casting each value or filling in a default."""
    cells_df = parse_sheet_cells(load_table(spark, data_dir, "landing_lines"), "sku")
    task = DimensionTask(SKU_MAPPING, SKU_SCHEMA, new_scratch_path(spark, "sku"))
    return reload_dimension(
        select_columns_by_header(cells_df, build_identity_header_mapping(*SKU_MAPPING)),
        task,
    )


def align_to_target_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the item feed to the target schema: rename and cast columns, default missing ones and drop extras."""
    return align_to_schema(
        load_table(spark, data_dir, "item_feed"),
        FEED_TARGET_SCHEMA,
        renames=FEED_RENAMES,
        constants={"source_table": "item_feed"},
        required=["item_id", *PARTITION_COLUMNS],
    )
