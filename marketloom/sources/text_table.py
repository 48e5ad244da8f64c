"""Tab-delimited text tables in Hive format: ``\\N`` is null, backslashes are escaped and timestamps are UTC."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketloom.functions.columns import quoted
from marketloom.functions.dates import format_utc_timestamp, parse_utc_timestamp
from marketloom.functions.text import BYTE_ORDER_MARK, remove_separators
from marketloom.operators.schema import remove_tabs_and_newlines
from marketloom.runtime.filesystem import StoragePath
from marketloom.sources.stored import (
    EMPTY_PARTITION,
    replace_partition_value,
    create_overwrite_writer,
)

NULL_TEXT = r"\N"


def write_text_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` with one line per row. Tabs and line breaks are removed from string values."""
    encoded_cols = [
        _encode_field(field) for field in df.schema if field.name not in partition_by
    ]
    lines_df = remove_tabs_and_newlines(df).select(
        *partition_by, F.concat_ws("\t", *encoded_cols).alias("line")
    )
    create_overwrite_writer(lines_df, path, partition_by).text(path)


def read_text_table(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read a text table with the given ``schema``, which must include the partition columns."""
    if StoragePath(spark, path).any_data_entry() is None:
        return spark.createDataFrame([], schema)
    file_schema = StructType(
        [StructField("line", StringType()), *(schema[name] for name in partition_by)]
    )
    lines_df = replace_partition_value(
        spark.read.schema(file_schema).text(path), partition_by, EMPTY_PARTITION, ""
    )
    data_fields = [field for field in schema if field.name not in partition_by]
    decoded_cols = {
        field.name: _decode_field(F.get("_fields", i), field)
        for i, field in enumerate(data_fields)
    }
    return (
        lines_df.select(*partition_by, F.split("line", "\t").alias("_fields"))
        .withColumns(decoded_cols)
        .selectExpr(*map(quoted, schema.names))
    )


def _encode_field(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, StringType):
        # Also escape byte order marks, because readers strip one at the start of a file.
        text = F.regexp_replace(value, rf"[\\{BYTE_ORDER_MARK}]", r"\\$0")
    elif isinstance(field.dataType, TimestampType):
        text = format_utc_timestamp(value)
    elif isinstance(field.dataType, BinaryType):
        text = remove_separators(F.base64(value))
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def _decode_field(text: Column, field: StructField) -> Column:
    text = F.nullif(text, F.lit(NULL_TEXT))
    if isinstance(field.dataType, StringType):
        return F.regexp_replace(text, r"\\(.)", "$1")
    if isinstance(field.dataType, TimestampType):
        return parse_utc_timestamp(text)
    if isinstance(field.dataType, BinaryType):
        return F.unbase64(text)
    return text.cast(field.dataType)
