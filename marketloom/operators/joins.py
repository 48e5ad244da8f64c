"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.runtime.execution import get_task_count
from marketloom.runtime.scratch import materialize

MAX_SALTS = 256
PAIRS_PER_SALT = 1_000_000
MAX_BROADCAST_BYTES = 16 << 20
# Per-row hash table overhead, excluding the row's values.
ROW_OVERHEAD_BYTES = 64


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df`` to a lookup table. Null keys never match.

    No broadcast is forced: Spark broadcasts the lookup table if it measures it as small, and otherwise
    splits skewed partitions across tasks. Skew join handling applies only when both sides come directly
    from a shuffle, which is not the case for a table just grouped by the join key. Wrapping the keys in
    a struct forces that shuffle.
    """
    join_key = F.struct(*_cast_to_common_types(df, lookup, on))
    keyed_lookup = (
        lookup.dropna(subset=list(on)).withColumn("_lookup_key", join_key).drop(*on)
    )
    return df.join(keyed_lookup, join_key == F.col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def prevent_large_broadcast(
    df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a sort-merge join hint if the uncompressed data is too large to broadcast. Requires one full scan.

    Spark estimates a stored table's size from its files. Parquet dictionary-encodes repeated values, so a few
    megabytes on disk can become gigabytes in a broadcast. A row's JSON length approximates its in-memory size.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES
    (total_bytes,) = df.agg(F.sum(row_bytes)).first()
    return df if (total_bytes or 0) <= max_broadcast_bytes else df.hint("merge")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table is within Spark's auto-broadcast threshold and is also small uncompressed."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimate <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
        and prevent_large_broadcast(df) is df
    )


def fan_out_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner-join ``df`` to a much smaller ``lookup`` table that may have many matches per key.

    Spark detects skew from input size, so it misses keys whose output explodes. To spread that output,
    ``df`` is salted by the ``spread_by`` column and the lookup table is replicated for each salt.
    """
    num_tasks = get_task_count(df.sparkSession)
    num_salts = min(num_tasks, MAX_SALTS)
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts)).repartition(
        num_tasks, *on, "_salt"
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    # Prevent a broadcast, because Spark's size estimate does not account for the replication.
    return salted.join(replicated.hint("merge"), [*on, "_salt"]).drop("_salt")


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: str,
    pairs_per_salt: int = PAIRS_PER_SALT,
) -> DataFrame:
    """Perform a many-to-many left join, salting hot keys. ``spread_by`` must be a key of ``right``.

    Spark never splits the right side of a left join, or a key whose output explodes, so output pairs are
    counted per key first. For hot keys, the right side is salted and the left side is replicated for each salt.
    """
    tagged_keys = left.select(*on, F.lit(True).alias("_left")).union(
        right.select(*on, F.lit(False))
    )
    left_count = F.count_if("_left")
    right_count = F.count_if(~F.col("_left"))
    num_salts = F.least(
        F.ceil(left_count / pairs_per_salt * right_count), right_count
    ).cast("int")
    hot_keys = materialize(
        tagged_keys.groupBy(*on)
        .agg(num_salts.alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    left, right = (
        lookup_join(side, hot_keys, on).fillna(1, ["_salts"]) for side in (left, right)
    )
    replicated = left.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    salted = right.withColumn("_salt", F.pmod(F.hash(spread_by), "_salts")).drop(
        "_salts"
    )
    joined = replicated.join(salted, [*on, "_salt"], "left")
    return joined.filter(F.isnotnull(spread_by) | (F.col("_salts") == 1)).drop(
        "_salt", "_salts"
    )


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``, deduplicating the right-side keys first."""
    return lookup_join(left, right.select(*on).distinct(), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is null or does not exist in ``right``."""
    return lookup_join(left, right.select(*on).distinct(), on, "left_anti")


def upsert(target: DataFrame, changes: DataFrame, on: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into a table with unique keys. Columns missing from ``changes`` keep their values."""
    if preserved_cols := [
        name for name in target.columns if name not in changes.columns
    ]:
        changes = lookup_join(changes, target.select(*on, *preserved_cols), on)
    return anti_join(target, changes, on).unionByName(changes, allowMissingColumns=True)


def _cast_to_common_types(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> Sequence[Column | str]:
    if all(
        left.schema[name].dataType == right.schema[name].dataType for name in columns
    ):
        return columns
    common_schema = left.select(*columns).union(right.select(*columns)).schema
    return [F.col(field.name).cast(field.dataType) for field in common_schema]
