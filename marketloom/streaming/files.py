"""Streaming sources for directories of Parquet files."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketloom.runtime.filesystem import StoragePath
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.warehouse import load_table, get_table_path

BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source for a directory tree of Parquet files with the given schema."""

    folder: str
    schema: StructType | str
    batch_bytes: int = BATCH_BYTES

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all files, including late-arriving files with an old modification time.

        Each batch reads at most ``batch_bytes`` in total, or a single file that exceeds the limit.
        """
        options = {
            "maxBytesPerTrigger": self.batch_bytes,
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
        }
        return (
            spark.readStream.schema(self.schema).options(**options).parquet(self.folder)
        )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    *columns: str,
    batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Replay a warehouse table as a stream of several batches, optionally selecting only ``columns``.

    Use this to backfill a new target from existing data. Batches are capped at ``batch_bytes`` and at half
    the table size. Files are streamed in place, except that a single-file table is first split into several files.
    """
    df = load_table(spark, data_dir, table_name).select(list(columns) or "*")
    path = get_table_path(data_dir, table_name)
    if len(df.inputFiles()) <= 1:
        num_files = max(3, math.ceil(StoragePath(spark, path).size() / batch_bytes))
        path = new_scratch_path(spark, table_name)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            path
        )
    return FileStreamSource(
        path, df.schema, min(batch_bytes, StoragePath(spark, path).size() // 2 + 1)
    ).stream(spark)
