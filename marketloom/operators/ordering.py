"""Row numbering, pagination and running aggregates without moving a whole table or group to one partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.frames import create_literal_df
from marketloom.operators.joins import lookup_join
from marketloom.runtime.scratch import materialize

# For 32-bit line numbers, this bounds both the chunk size and the number of chunks.
LINES_PER_CHUNK = 1 << 16
# Number of low bits that monotonically_increasing_id uses for a row's position within its partition.
POSITION_BITS = 33
# Ranking uses logarithmic buckets with a relative width of about 1 / BANDS_PER_LOG_UNIT.
BANDS_PER_LOG_UNIT = 64


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``latest`` non-null values per key, up to and including each row.

    Keys must be non-null, ``order`` unique within a key, and ``chunk`` non-decreasing in ``order``. Windows
    are partitioned by chunk, and each preceding chunk contributes one pre-aggregated row. This spreads
    even a heavily skewed key across many tasks.
    """
    sums, latest = sums or {}, latest or {}
    rows = rows.withColumns({"_chunk": chunk, **sums, **latest})
    chunk_totals_df = rows.groupBy(*keys, "_chunk").agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col(order))).alias(name)
            for name in latest
        ),
    )

    def build_aggregates(window: Window) -> dict[str, Column]:
        return {
            **{name: F.sum(name).over(window) for name in sums},
            **{name: F.last(name, ignorenulls=True).over(window) for name in latest},
        }

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_columns = {
        f"_carried_{name}": value
        for name, value in build_aggregates(preceding_window).items()
    }
    carry_df = (
        chunk_totals_df.withColumns(carry_columns)
        .drop(*sums, *latest)
        .dropna("all", subset=list(carry_columns))
    )

    chunk_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    combined_columns = {
        **{
            name: F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}") for name in sums
        },
        **{name: F.coalesce(name, f"_carried_{name}") for name in latest},
    }
    return (
        rows.withColumns(build_aggregates(chunk_window))
        .join(carry_df, [*keys, "_chunk"], "left")
        .withColumns(combined_columns)
        .drop("_chunk", *carry_columns)
    )


def with_running_aggregates_by_line(
    lines: DataFrame,
    *,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply :func:`with_running_aggregates` to each file, ordered by line number."""
    chunk = F.floor(F.col("line_no") / LINES_PER_CHUNK)
    return with_running_aggregates(
        lines, ["file_path"], "line_no", chunk, sums=sums, latest=latest
    )


def with_descending_rank(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each row's rank per key by descending ``value``, as SQL ``RANK`` does. ``value`` must not be null.

    Ties are aggregated before windowing, and the distinct values are split into narrow buckets.
    """
    counts_df = (
        rows.groupBy(*keys, value)
        .agg(F.count("*").alias("_ties"))
        .withColumn("_order", -F.col(value))
    )
    bucket = F.floor(F.signum("_order") * F.log1p(F.abs("_order")) * BANDS_PER_LOG_UNIT)
    counts_df = with_running_aggregates(
        counts_df, keys, "_order", bucket, sums={"_so_far": F.col("_ties")}
    )
    ranks_df = counts_df.select(
        *keys, value, (F.col("_so_far") - F.col("_ties") + 1).alias(name)
    )
    return lookup_join(rows, ranks_df, [*keys, value])


def with_row_numbers(
    rows: DataFrame, order: Sequence[str], name: str = "row_no"
) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted by ``order``.

    Rows are sorted globally and numbered within each partition. The result is materialized so task
    retries cannot change it, then offset by the row counts of preceding partitions. Only one count per
    partition is collected to the driver.
    """
    indexed_df = materialize(
        rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_task", F.shiftright("_place", POSITION_BITS))
    partition_sizes = dict(sorted(indexed_df.groupBy("_task").count().collect()))
    offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=1), strict=False
    )
    joined_df = indexed_df.join(
        create_literal_df(rows.sparkSession, offsets, "_task long, _start long"),
        "_task",
    )
    row_number = F.col("_start") + F.col("_place") % (1 << POSITION_BITS)
    return joined_df.withColumn(name, row_number).drop("_place", "_task", "_start")


def get_next_page(
    rows: DataFrame, key: str, cursor: Any | None, size: int
) -> DataFrame:
    """Return the next ``size`` rows after ``cursor``, ordered by a unique key. Pass ``None`` for the first page."""
    remaining_df = rows if cursor is None else rows.filter(F.col(key) > cursor)
    return remaining_df.orderBy(key).limit(size)
