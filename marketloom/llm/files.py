"""Directories of binary files written by Spark tasks and committed through a manifest.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits the rows of one
attempt per task to the manifest, and readers open only the files listed there. A task retry or lost executor
can therefore leave orphan files, but never partial or duplicate output. Files are never renamed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.runtime.filesystem import StoragePath

# Spark's scheduler slows down beyond this many tasks per stage. Above the limit, tasks read multiple files.
MAX_READ_TASKS = 200_000


class FileSet:
    """A directory accessible to all executors, on HDFS, an object store or a shared mount."""

    def __init__(self, spark: SparkSession, folder: str):
        self._manifest = f"{folder}/manifest"
        self._uri = StoragePath(spark, f"{folder}/files").uri()

    @contextmanager
    def create(self, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
        """Create a uniquely named file and yield its name and output stream. Runs on executors."""
        fs, folder = FileSystem.from_uri(self._uri)
        fs.create_dir(folder)
        name = f"{uuid4().hex}{suffix}"
        with fs.open_output_stream(
            f"{folder}/{name}", compression=None, buffer_size=1 << 20
        ) as stream:
            yield name, stream

    def open(self, name: str) -> pa.NativeFile:
        """Open a file listed in the manifest for sequential or random reads. Runs on executors."""
        return open_uri(f"{self._uri}/{name}")

    def uri_of(self, column: str) -> Column:
        """Return the full URI for each file name in ``column``."""
        return F.concat(F.lit(f"{self._uri}/"), column)

    def commit(self, manifest_df: DataFrame) -> None:
        """Run the tasks that write the files and commit the manifest. Fails if a manifest already exists."""
        manifest_df.write.parquet(self._manifest)

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Read the manifest, which has one row per file."""
        return spark.read.parquet(self._manifest)


def open_uri(uri: str) -> pa.NativeFile:
    """Open any file on shared storage for reading. Runs on executors."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition the manifest so that parallelism follows the file count rather than the manifest's small size."""
    return manifest.repartitionByRange(
        min(max(manifest.count(), 1), MAX_READ_TASKS), "file"
    )
