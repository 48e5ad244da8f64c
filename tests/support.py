"""Helpers for building test DataFrames and comparing results."""

import csv
import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from marketloom.operators.frames import create_literal_df
from marketloom.runtime.scratch import materialize
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import SCHEMAS

# These tables use '' for missing values, so their string columns default to '' instead of null.
BLANK_TEXT_TABLES = ("market_summary", "mapping_history", "keyword_rules")


def table(spark: SparkSession, name: str, *records: Mapping) -> DataFrame:
    """Create a DataFrame with a warehouse table's schema, filling omitted columns with defaults."""
    schema = StructType.fromDDL(SCHEMAS[name])
    assert all(column in schema.names for record in records for column in record)
    string_default = "" if name in BLANK_TEXT_TABLES else None
    defaults = {
        field.name: string_default if isinstance(field.dataType, StringType) else None
        for field in schema
    }
    return create_literal_df(
        spark,
        [tuple({**defaults, **record}.values()) for record in records],
        SCHEMAS[name],
    )


def create_landed_files_df(
    spark: SparkSession, **folders: Mapping[str, Iterable[str | None]]
) -> DataFrame:
    """Create a ``landing_lines`` DataFrame from ``folder={path: lines}``; ``None`` skips a line number."""
    lines = [
        (folder, path, line_no, text)
        for folder, files in folders.items()
        for path, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
        if text is not None
    ]
    return create_literal_df(spark, reversed(lines), SCHEMAS["landing_lines"])


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def report(report_dir: str) -> list[dict[str, str]]:
    """Read a CSV report's records in file order using Python's ``csv`` module."""
    records = []
    for path in sorted(Path(report_dir).rglob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def list_data_files(directory: str) -> set[str]:
    """List data files recursively. File names are random, so equal sets mean no files were rewritten."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }


def stored(df: DataFrame, path: str, *partition_by: str) -> str:
    StoredTable(df.sparkSession, path, partition_by).replace(df)
    return path


def inject_failure(df: DataFrame, column: str, condition: str) -> DataFrame:
    """Return a DataFrame that fails any task reading ``column`` from a row matching ``condition``."""
    failing_col = F.when(F.expr(condition), F.raise_error("made-up failure")).otherwise(
        F.col(column)
    )
    return materialize(df).withColumn(column, failing_col)


@contextmanager
def stopping_after(owner: object, name: str):
    """Simulate a crash right after the first call to a function or method, and assert that the block raises."""
    original = getattr(owner, name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise OSError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(owner, name, call_then_raise)
        yield


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job in a local session and return the number of shuffle bytes written."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return (
            context.statusStore()
            .executorSummary(context.env().executorId())
            .totalShuffleWrite()
        )

    initial_bytes = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - initial_bytes


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> None:
    """Assert that columns, types and rows match DuckDB's result, with a float tolerance for summation order."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    _assert_same_rows(actual, expected)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a float tolerance for summation order."""
    actual = df.toArrow()
    columns = list(zip(*expected, strict=True)) or [()] * actual.num_columns
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, actual.schema, strict=True)
    ]
    _assert_same_rows(actual, pa.table(arrays, actual.column_names))


def _assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    if _sort_table(actual).columns == _sort_table(expected).columns:
        return
    for got, wanted in zip_longest(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert (
            got and wanted and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0])
        for field in arrow_table.schema
    ]


def _sort_table(arrow_table: pa.Table) -> pa.Table:
    return arrow_table.sort_by(
        [(name, "ascending") for name in arrow_table.column_names]
    )


def _to_sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | dict | list)
    ]
    return (
        [value is not None for value in row],
        exact_keys,
        [_float_key(v) for v in row if isinstance(v, float)],
    )


def _float_key(value: float) -> tuple:
    return (1, 0.0) if math.isnan(value) else (0, float(f"{value:.9g}"))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
