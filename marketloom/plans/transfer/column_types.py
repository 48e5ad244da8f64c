"""Map a source database's column catalog to column types and DDL for a target database."""

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import map_literals
from marketloom.functions.delimited import cell
from marketloom.functions.numbers import to_integer
from marketloom.functions.sql_types import MYSQL, SQL_SERVER, Dialect
from marketloom.operators.dedupe import first_per_key
from marketloom.operators.sheets import (
    LINE_KEY_COLUMNS,
    get_data_lines,
    parse_sheet_cells,
)
from marketloom.sources.warehouse import load_table

CATALOG_CELLS = (
    "table_name",
    "column_name",
    "data_type",
    "length",
    "precision",
    "scale",
)
# SQL Server types mapped regardless of size: those with the same name in MySQL, then conventional equivalents for the rest.
MYSQL_UNCHANGED_TYPES = (
    "int",
    "bigint",
    "smallint",
    "tinyint",
    "float",
    "datetime",
    "date",
    "time",
    "timestamp",
    "binary",
    "varbinary",
)
MYSQL_TYPE_MAPPING = {
    "bit": "BOOLEAN",
    "real": "FLOAT",
    "money": "DECIMAL(19,4)",
    "smallmoney": "DECIMAL(10,4)",
    "datetime2": "DATETIME",
    "smalldatetime": "DATETIME",
    "image": "LONGBLOB",
    "uniqueidentifier": "VARCHAR(36)",
}


def read_catalog(landing_df: DataFrame, folder: str = "catalog") -> DataFrame:
    """Read table name, column name, data type, length, precision and scale from catalog sheets as strings."""
    catalog_columns = [
        cell(index).alias(name) for index, name in enumerate(CATALOG_CELLS)
    ]
    return get_data_lines(parse_sheet_cells(landing_df, folder)).select(
        *LINE_KEY_COLUMNS, *catalog_columns
    )


def map_to_conventional_mysql_type() -> Column:
    """Map a catalog row's SQL Server type to its conventional MySQL equivalent. The mapping may be lossy."""
    type_name, (length, precision, scale) = F.lower("data_type"), map(
        to_integer, CATALOG_CELLS[3:]
    )
    is_varchar = type_name.isin("varchar", "nvarchar")
    is_char = type_name.isin("char", "nchar")
    is_decimal = type_name.isin("decimal", "numeric")
    return (
        F.when(
            is_varchar & length.between(1, 65535),
            F.format_string("VARCHAR(%d)", length),
        )
        .when(is_char & length.between(1, 255), F.format_string("CHAR(%d)", length))
        .when(is_char, "CHAR")
        .when(
            is_decimal & (precision > 0) & (scale >= 0),
            F.format_string("DECIMAL(%d,%d)", precision, scale),
        )
        .when(is_decimal, "DECIMAL")
        .when(type_name.isin(*MYSQL_UNCHANGED_TYPES), F.upper(type_name))
        .otherwise(map_literals(type_name, MYSQL_TYPE_MAPPING, "TEXT"))
    )


def map_to_lossless_type(source_dialect: Dialect, target_dialect: Dialect) -> Column:
    """Map a catalog row's type to the narrowest nullable target type that can represent all its values."""

    @F.arrow_udf("string")
    def convert_types(
        type_names: pa.Array, lengths: pa.Array, precisions: pa.Array, scales: pa.Array
    ) -> pa.Array:
        @cache
        def render_target_type(
            type_name: str, length: int | None, *precision_and_scale: int | None
        ) -> str:
            return target_dialect.nullable.format(
                target_dialect.write(
                    source_dialect.read(type_name, length, precision_and_scale)
                )
            )

        columns = (
            column.to_pylist() for column in (type_names, lengths, precisions, scales)
        )
        return pa.array(list(map(render_target_type, *columns)), pa.string())

    return convert_types("data_type", *map(to_integer, CATALOG_CELLS[3:]))


def build_create_statements(
    catalog_df: DataFrame, source_dialect: Dialect, target_dialect: Dialect
) -> DataFrame:
    """Build one CREATE TABLE statement per table in each catalog file, with columns in line order.

    Column names are deduplicated case-insensitively. ``problem`` flags tables that exceed the
    target's column limit.
    """

    def quote_identifier(name: str) -> Column:
        quote = F.lit(target_dialect.quote)
        return F.concat(
            quote, F.replace(name, quote, F.lit(target_dialect.quote * 2)), quote
        )

    table_keys = ["file_path", "table_name"]
    valid_df = catalog_df.filter("table_name != '' AND column_name != ''")
    column_definition = F.concat_ws(
        " ",
        quote_identifier("column_name"),
        map_to_lossless_type(source_dialect, target_dialect),
    )
    definitions_df = valid_df.select(
        *table_keys,
        "line_no",
        F.lower("column_name").alias("name_key"),
        column_definition.alias("text"),
    )
    columns_ddl = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).text, ", "
    )
    statement = F.format_string(
        "CREATE TABLE %s (%s)%s",
        quote_identifier("table_name"),
        columns_ddl,
        F.lit(target_dialect.table_options),
    )
    column_limit_error = F.when(
        F.count("*") > target_dialect.max_columns,
        f"more than {target_dialect.max_columns} columns",
    )
    return (
        first_per_key(definitions_df, [*table_keys, "name_key"], ["line_no"])
        .groupBy(*table_keys)
        .agg(
            F.count("*").alias("column_count"),
            statement.alias("statement"),
            column_limit_error.alias("problem"),
        )
    )


def schema_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map a SQL Server column catalog to conventional MySQL column types."""
    catalog_df = read_catalog(load_table(spark, data_dir, "landing_lines"))
    return catalog_df.select(
        *LINE_KEY_COLUMNS,
        "table_name",
        "column_name",
        map_to_conventional_mysql_type().alias("target_type"),
    )


def migration_create_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate MySQL CREATE TABLE statements from a SQL Server column catalog."""
    return build_create_statements(
        read_catalog(load_table(spark, data_dir, "landing_lines")), SQL_SERVER, MYSQL
    )
