"""Sync a date range from multiple source detail tables into one warehouse table."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.dates import in_date_range
from marketloom.functions.numbers import to_decimal
from marketloom.operators.frames import create_literal_df, union_by_name
from marketloom.operators.joins import semi_join, anti_join
from marketloom.operators.schema import find_missing_columns
from marketloom.plans.table_families import (
    VARIANT_SUFFIXES,
    base_table,
    get_expected_tables,
)
from marketloom.runtime.execution import JobResult, filter_by_unit, together_or_apart
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table

TABLE_KEY_COLUMNS = ["channel", "source_table"]
REQUIRED_COLUMNS = (
    "detail_id",
    "industry_id",
    "item_id",
    "item_name",
    "add_date",
    "price",
    "qty",
    "zk_price",
)
TARGET_SCHEMA = """
    detail_id bigint, channel string, industry_id bigint, table_name string, item_id string,
    item_name string, add_date timestamp, price decimal(12,2), qty int, zk_price decimal(12,2)"""


def sync_detail_tables(
    source_dfs: Sequence[DataFrame],
    target_path: str,
    report_path: str,
    *,
    start: date,
    end: date,
    control: DataFrame | None = None,
    variants: Collection[str] = VARIANT_SUFFIXES,
) -> JobResult:
    """Append the listed tables' rows from ``start`` up to ``end``, and verify each table's row count.

    Each source contains one or more tables, identified by ``channel`` and ``source_table``. ``control`` lists
    the table families (``channel``, ``base_table``) to copy and defaults to all. The report marks every
    expected table as 'copied', 'missing' or 'failed'. A failure in one family does not stop the others.

    Tables that already have target rows in the date range are only verified, so reruns are idempotent.
    """
    spark = source_dfs[0].sparkSession
    date_filter = in_date_range("add_date", start, end)
    profile_df = materialize(
        union_by_name(_profile_source_tables(df, date_filter) for df in source_dfs)
    )
    families_df = (
        profile_df.select("channel", base_table().alias("base_table"))
        if control is None
        else control
    )
    expected_df = get_expected_tables(families_df, variants)
    target_table = StoredTable(spark, target_path)
    target_table.create_if_absent(TARGET_SCHEMA)
    pending_df = anti_join(
        expected_df,
        materialize(_count_stored_rows(target_table, date_filter)),
        TABLE_KEY_COLUMNS,
    )

    failures = {}
    if valid_dfs := [
        df for df in source_dfs if not find_missing_columns(df, REQUIRED_COLUMNS)
    ]:
        detail_df = union_by_name(
            df.filter(date_filter).select(*TABLE_KEY_COLUMNS, *REQUIRED_COLUMNS)
            for df in valid_dfs
        )
        detail_df = semi_join(detail_df, pending_df, TABLE_KEY_COLUMNS).withColumn(
            "base_table", base_table()
        )
        failures = together_or_apart(
            pending_df.select("base_table"),
            lambda family: target_table.append(
                _build_target_rows(filter_by_unit(detail_df, "base_table", family))
            ),
        )

    tables_df = (
        expected_df.join(profile_df, TABLE_KEY_COLUMNS, "left")
        .join(_count_stored_rows(target_table, date_filter), TABLE_KEY_COLUMNS, "left")
        .join(
            create_literal_df(
                spark, failures.items(), "base_table string, error string"
            ),
            "base_table",
            "left",
        )
    )
    failed_df = write_csv(_with_status(tables_df), report_path).filter(
        F.col("status") == "failed"
    )
    return JobResult(
        target_table.read(),
        {
            (row.channel, row.source_table): row.reason
            for row in failed_df.toLocalIterator()
        },
    )


def detail_tables_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a date range of all 'ty' and 'hy' detail tables into one table, tagged by source, and verify counts."""
    result = sync_detail_tables(
        [load_table(spark, data_dir, "sales_detail")],
        new_scratch_path(spark, "detail"),
        new_scratch_path(spark, "report"),
        start=date(2024, 1, 1),
        end=date(2025, 11, 1),
        variants=["ty", "hy"],
    )
    return result.complete()


def _profile_source_tables(source_df: DataFrame, date_filter: Column) -> DataFrame:
    """Return each source table's row count in the date range, or the required columns it is missing."""
    if missing_columns := find_missing_columns(source_df, REQUIRED_COLUMNS):
        schema_error = f"missing columns: {', '.join(missing_columns)}"
        row_count = F.lit(None)
    else:
        schema_error = None
        row_count = F.count_if(date_filter)
    return source_df.groupBy(*TABLE_KEY_COLUMNS).agg(
        row_count.cast("long").alias("source_count"),
        F.lit(schema_error).cast("string").alias("defect"),
    )


def _build_target_rows(df: DataFrame) -> DataFrame:
    discount_price = to_decimal(F.col("zk_price").cast("string"), 12, 2)
    renamed_df = df.drop("base_table").withColumnRenamed("source_table", "table_name")
    return renamed_df.withColumn("zk_price", discount_price)


def _count_stored_rows(table: StoredTable, date_filter: Column) -> DataFrame:
    df = (
        table.read().filter(date_filter).withColumnRenamed("table_name", "source_table")
    )
    return df.groupBy(*TABLE_KEY_COLUMNS).agg(F.count("*").alias("stored"))


def _with_status(tables_df: DataFrame) -> DataFrame:
    copied_count = F.zeroifnull("stored")
    exists = F.isnotnull("source_count") | F.isnotnull("defect")
    reason = F.when(
        exists,
        F.coalesce(
            "defect",
            "error",
            F.when(copied_count != F.col("source_count"), "counts differ"),
        ),
    )
    status = (
        F.when(~exists, "missing").when(reason.isNull(), "copied").otherwise("failed")
    )
    return tables_df.select(
        *TABLE_KEY_COLUMNS,
        "base_table",
        "variant",
        status.alias("status"),
        "source_count",
        copied_count.alias("copied_count"),
        reason.alias("reason"),
    )
