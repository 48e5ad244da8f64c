"""Lossless CSV reader and writer for deliveries and reports."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketloom.functions.columns import quoted
from marketloom.sources.stored import (
    EMPTY_PARTITION,
    replace_partition_value,
    create_overwrite_writer,
)

# RFC 4180 quoting. Null is written as an empty field and the empty string as a pair of quotes.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with CSV files that have a header, and return the data read back from them.

    If ``partition_by`` is given, the output is partitioned into subdirectories by those columns.
    """
    create_overwrite_writer(df, path, partition_by).options(**CSV_OPTIONS).csv(path)
    written_df = read_csv(df.sparkSession, path, df.schema)
    return replace_partition_value(
        written_df, partition_by, EMPTY_PARTITION, ""
    ).selectExpr(*map(quoted, df.columns))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files that have a header, matching columns by position and failing on malformed records."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema=schema,
        mode="FAILFAST",
        multiLine=True,
        # Use a null marker that matches no real value, so only unquoted empty fields are read as null.
        nullValue=uuid4().hex,
        # The parser would otherwise default to U+0000 and drop that character from the data.
        charToEscapeQuoteEscaping='"',
    )
