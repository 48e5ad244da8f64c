"""Register warehouse tables in the catalog as partitioned text tables, and read monthly partitions by table name."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.errors import MissingColumnsError
from marketloom.functions.columns import map_literals
from marketloom.functions.dates import month_range
from marketloom.operators.frames import create_literal_df, union_by_name
from marketloom.operators.schema import remove_tabs_and_newlines
from marketloom.plans.transfer.loads import PARTITION_COLUMNS
from marketloom.runtime.execution import SPARK_EXCEPTIONS, JobResult, summarize_error
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.catalog import LoadMode, load_into_catalog, scratch_table_name
from marketloom.sources.csv_files import CSV_OPTIONS
from marketloom.sources.stored import EMPTY_PARTITION, replace_partition_value
from marketloom.sources.warehouse import load_table

TAB_DELIMITED_OPTIONS = CSV_OPTIONS | {
    "format": "csv",
    "header": False,
    "sep": "\t",
    # Quoting preserves a byte order mark or comment character at the start of a line.
    "quoteAll": True,
    "charToEscapeQuoteEscaping": '"',
    # Spark reads even a quoted \N as null, so append a Unicode noncharacter, which is reserved for such sentinels.
    "nullValue": "\\N﷐",
}


def register_text_table(
    source_df: DataFrame, table_name: str, location: str | None = None
) -> None:
    """Create or replace a tab-delimited catalog table, partitioned by the ``PARTITION_COLUMNS`` present in the source.

    Tabs and line breaks are removed from strings. Every partition written is registered in the catalog.
    """
    partition_by = [
        column for column in PARTITION_COLUMNS if column in source_df.columns
    ]
    sanitized_df = replace_partition_value(
        remove_tabs_and_newlines(source_df), partition_by, "", EMPTY_PARTITION
    )
    load_into_catalog(
        sanitized_df,
        table_name,
        LoadMode.OVERWRITE,
        files=None,
        partition_by=partition_by,
        location=location,
        storage=TAB_DELIMITED_OPTIONS,
    )


def read_months(
    spark: SparkSession, table_name: str, start_month: str, end_month: str | None = None
) -> DataFrame:
    """Read a month or a range of months from a catalog table. Partition pruning skips all other months' files."""
    filtered_df = spark.table(table_name).filter(
        F.col("pt_ym").isin(month_range(start_month, end_month or start_month))
    )
    return replace_partition_value(filtered_df, PARTITION_COLUMNS, EMPTY_PARTITION, "")


def register_and_read(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    start_month: str,
    end_month: str | None = None,
    *,
    root: str | None = None,
) -> JobResult:
    """Register each table by name and union their rows for the requested months, tagged with ``table_name``.

    Tables are stored under ``root``, or in the catalog's warehouse directory by default. A table without a
    ``pt_ym`` column contributes no rows. A failed table is recorded in the result and does not stop the others.
    """
    result_dfs = [create_literal_df(spark, [], "table_name string")]
    failures = {}
    for table_name, source_df in tables.items():
        try:
            register_text_table(source_df, table_name, root and f"{root}/{table_name}")
            if "pt_ym" in source_df.columns:
                result_dfs.append(
                    read_months(spark, table_name, start_month, end_month).withColumn(
                        "table_name", F.lit(table_name)
                    )
                )
        except (*SPARK_EXCEPTIONS, MissingColumnsError) as error:
            failures[table_name] = summarize_error(error)
    return JobResult(union_by_name(result_dfs), failures)


def catalog_tables_month_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the summary and listings as partitioned text tables in the catalog, and read one month from each."""
    with ExitStack() as stack:
        source_names = {
            stack.enter_context(scratch_table_name(spark)): name
            for name in ("market_summary", "o2o_listings")
        }
        sources = {
            registered_name: load_table(spark, data_dir, name)
            for registered_name, name in source_names.items()
        }
        month_df = register_and_read(
            spark, sources, "202512", root=new_scratch_path(spark, "catalog")
        ).complete()
        return materialize(
            month_df.select(
                map_literals("table_name", source_names).alias("table_name"),
                "pt_channel",
                "pt_ym",
                "item_id",
                "item_name",
                "value_rmb",
                "listing_id",
                "goods_id",
                "goods_name",
                "price",
                "update_time",
            )
        )
