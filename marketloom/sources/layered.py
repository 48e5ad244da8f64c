"""A log-structured table that ingests many small batches without a full rewrite for each."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.progress import ProgressStore


class LayeredTable:
    """A table stored as layers of Parquet directories that are merged on read by ``merge_fn``.

    Each batch is written as a new layer, compacted with the newest layers as long as each is at most twice
    the accumulated size. This keeps both the layer count and the rewrites per row logarithmic, and a small
    batch does not touch the large layers. Later layers overwrite the directories of compacted ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._combine = merge_fn
        self._schema = StructType.fromDDL(schema)
        self._state = ProgressStore(spark, f"{path}/_layers")

    def read(self) -> DataFrame:
        """Return the merged rows of all layers."""
        return self._combine(self.unmerged()).to(self._schema)

    def unmerged(self) -> DataFrame:
        """Return the rows of all layers without merging them."""
        return self._rows(self._state.read().get("layers", []))

    def last_batch(self) -> str | None:
        """Return the ID of the last committed batch, if any."""
        return self._state.read().get("batch")

    def add(
        self,
        batch_df: DataFrame,
        batch_id: str,
        *parallel_actions: Callable[[], object],
    ) -> None:
        """Add a batch atomically. Adding the last committed batch again is a no-op.

        ``parallel_actions`` run while the layer is written, and the batch is committed only if they also succeed.
        """
        if self.last_batch() != batch_id:
            layers, *_ = run_in_parallel(
                self._spark, lambda: self._write_layer(batch_df), *parallel_actions
            )
            self._state.write({"batch": batch_id, "layers": layers})

    def _write_layer(self, batch_df: DataFrame) -> list[dict]:
        """Write a new layer to an unused directory and return the list of layers to commit."""
        layers = self._state.read().get("layers", [])
        row_count = batch_df.count()
        layer_id = next(
            candidate
            for candidate in count()
            if all(layer["number"] != candidate for layer in layers)
        )
        layers_to_compact = []
        while layers and layers[-1]["rows"] <= 2 * row_count:
            layers_to_compact.append(layers.pop())
            row_count += layers_to_compact[-1]["rows"]
        merged_df = self._combine(
            batch_df.to(self._schema).unionByName(self._rows(layers_to_compact))
        ).to(self._schema)
        merged_df.write.parquet(self._folder(layer_id), mode="overwrite")
        layer = {"number": layer_id}
        return [*layers, layer | {"rows": self._rows([layer]).count()}]

    def _rows(self, layers: list[dict]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(self._folder(layer["number"]) for layer in layers)
        )

    def _folder(self, layer_id: int) -> str:
        return f"{self._path}/layer-{layer_id}"
