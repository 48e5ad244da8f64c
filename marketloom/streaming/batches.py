"""Micro-batch helpers for exactly-once processing across failures and restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketloom.runtime.filesystem import StoragePath
from marketloom.runtime.session import with_isolated_session
from marketloom.sources.stored import StoredTable


def for_each_batch(
    stream_df: DataFrame, checkpoint_dir: str, handler: Callable[[DataFrame, str], None]
) -> None:
    """Call ``handler`` on each micro-batch of files not yet committed to the checkpoint, then stop.

    ``handler`` also receives a batch ID that is unique across all batches and streams. A batch that is
    retried after a restart has the same rows and the same ID.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{epoch_id}")

    _start(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint_dir
    ).awaitTermination()


def write_aggregate_snapshots(
    table: StoredTable,
    agg_df: DataFrame,
    checkpoint_dir: str,
    state_partitions: int = 4,
) -> None:
    """Overwrite a table after each batch with the result of a low-cardinality streaming aggregation.

    Every state partition commits files in every batch, and their number is fixed by the session's shuffle
    partitions when the stream first starts. The stream therefore runs in an isolated session with few partitions.
    """
    agg_df = with_isolated_session(
        agg_df, {"spark.sql.shuffle.partitions": str(state_partitions)}
    )
    writer = agg_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    _start(writer, checkpoint_dir).awaitTermination()


def merge_stream_into(
    table: StoredTable,
    stream_df: DataFrame,
    checkpoint_dir: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Merge each batch exactly once into an aggregate table that is small relative to a batch.

    ``merge_fn(existing_df, batch_df)`` returns the new contents, which are staged before the table is overwritten.
    A retried batch reuses the staged result, since the table may already include that batch.
    """
    staging_table = StoredTable(table.spark, f"{checkpoint_dir}/stage")
    staged_batch_marker = StoragePath(table.spark, f"{checkpoint_dir}/staged_batch")

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        if staged_batch_marker.read_text() != batch_id:
            staging_table.replace(merge_fn(table.read(), batch_df))
            staged_batch_marker.write_text(batch_id)
        table.replace(staging_table.read())

    for_each_batch(stream_df, checkpoint_dir, merge_batch)


def _start(writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
