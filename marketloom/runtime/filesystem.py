"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, for clients other than Spark."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def data_entries(self) -> Iterator[str]:
        """Yield the entry names Spark would read, skipping ``.hidden`` and non-partition ``_hidden`` entries."""
        if self.exists():
            entries = self._system.listStatusIterator(self._path)
            while entries.hasNext():
                name = entries.next().getPath().getName()
                if not name.startswith("." if "=" in name else (".", "_")):
                    yield name

    def any_data_entry(self) -> str | None:
        return next(self.data_entries(), None)

    def read_text(self) -> str | None:
        """Return the contents of a small file, or ``None`` if it does not exist."""
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TempDirectory(StoragePath):
    """A new, randomly named directory. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._system.mkdirs(self._path)

    def delete(self) -> None:
        self._system.delete(self._path, True)

    def delete_at_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._path)

    def keep(self) -> None:
        """Cancel the deletion scheduled by :meth:`delete_at_exit`."""
        self._system.cancelDeleteOnExit(self._path)
