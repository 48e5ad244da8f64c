"""Job progress checkpoints that tolerate interrupted writes."""

import json

from pyspark.sql import SparkSession

from marketloom.runtime.filesystem import StoragePath


class ProgressStore:
    """A small JSON checkpoint alternating between two files. Falls back to the older if the newer is truncated."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = [StoragePath(spark, f"{path}.{index}.json") for index in range(2)]

    def read(self) -> dict:
        """Return the state of the latest valid checkpoint, or an empty dict if there is none."""
        return self._latest()["note"]

    def write(self, state: dict) -> None:
        version = self._latest()["version"] + 1
        self._files[version % 2].write_text(
            json.dumps({"version": version, "note": state})
        )

    def _latest(self) -> dict:
        checkpoints = [{"version": 0, "note": {}}]
        for file in self._files:
            try:
                checkpoints.append(json.loads(file.read_text() or ""))
            except json.JSONDecodeError:
                continue
        return max(checkpoints, key=lambda checkpoint: checkpoint["version"])
