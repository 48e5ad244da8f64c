"""Overwrite labels from lookup tables in priority order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, as_column, quoted
from marketloom.operators.frames import union_by_name
from marketloom.operators.joins import lookup_join, prevent_large_broadcast
from marketloom.runtime.scratch import materialize

NO_MATCH = "none"


@dataclass(frozen=True)
class Lookup:
    """One step in a lookup chain.

    ``entries`` has one row per key. ``keys`` maps each of its string join key columns to the input
    column or expression to match. Only rows that satisfy ``only_if`` are looked up.
    """

    name: str
    entries: DataFrame
    keys: Mapping[str, ColumnOrName]
    only_if: Column | None = None

    def probe(self) -> Column:
        """Return the row's join key values as an array, or null if ``only_if`` excludes the row."""
        values = F.array(*self.keys.values())
        return values if self.only_if is None else F.when(self.only_if, values)


def build_lookup_entry(source: ColumnOrName, labels: Sequence[ColumnOrName]) -> Column:
    """Build the entry struct used by :func:`apply_lookups`, holding the source name and labels."""
    return F.struct(as_column(source).alias("source"), *labels)


def build_label_updates(entry_column: str, labels: Sequence[str]) -> dict[str, Column]:
    """Build expressions that overwrite ``labels`` from the ``entry_column`` struct where it is not null."""
    return {
        name: F.nvl2(entry_column, f"{entry_column}.{name}", name) for name in labels
    }


def apply_lookups(
    df: DataFrame,
    lookups: Sequence[Lookup],
    labels: Sequence[str],
    source_column: str,
    *,
    found: Column | None = None,
    keys_from: DataFrame | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Overwrite each row's ``labels`` from the first matching lookup.

    ``source_column`` records the lookup name, or 'none' for unmatched rows, which keep their labels. ``found`` is an
    existing match (see :func:`build_lookup_entry`) that takes precedence over all lookups where it is not null.

    Lookups are resolved on distinct key combinations, read from ``keys_from`` if given as a cheaper source
    of the same keys. ``df`` is joined only once, regardless of the number of lookups.

    ``row_id`` optionally names a materialized, unique, non-null column. Lookups are then resolved per row and
    joined on that column, which avoids another shuffle if an earlier join already partitioned ``df`` by it.
    """
    probes = F.array(*(lookup.probe() for lookup in lookups))
    probes_df = (df if keys_from is None else keys_from).withColumn("_probes", probes)
    if row_id is None:
        resolved_df = _resolve_by_key(probes_df.select("_probes"), lookups, labels)
        # Salt rows with no lookup keys to avoid skew on a single join key. This is safe because they never match.
        salt = F.when(
            F.size(F.array_compact("_probes")) == 0, F.hash(*map(quoted, df.columns))
        ).otherwise(0)
        salted_df = df.withColumn("_probes", probes).withColumn("_scatter", salt)
        joined_df = salted_df.join(
            prevent_large_broadcast(resolved_df), ["_probes", "_scatter"], "left"
        )
    else:
        joined_df = df.join(
            _resolve_by_row(probes_df, row_id, lookups, labels), row_id, "left"
        )
    joined_df = joined_df.withColumn(
        "_found", F.col("_found") if found is None else F.coalesce(found, "_found")
    )
    source = F.coalesce("_found.source", F.lit(NO_MATCH))
    updates = {**build_label_updates("_found", labels), source_column: source}
    return joined_df.withColumns(updates).drop("_probes", "_scatter", "_found")


def _resolve_by_key(
    probes_df: DataFrame, lookups: Sequence[Lookup], labels: Sequence[str]
) -> DataFrame:
    """Return the first match per key combination, materialized so its size is cheap to measure."""
    candidates_df = _probe_lookups(probes_df.distinct(), "_probes", lookups, labels)
    resolved_df = candidates_df.groupBy("_probes").agg(
        F.min_by("entry", F.when(F.isnotnull("entry"), F.col("step"))).alias("_found")
    )
    return materialize(
        resolved_df.filter(F.isnotnull("_found")).withColumn("_scatter", F.lit(0))
    )


def _resolve_by_row(
    probes_df: DataFrame, row_id: str, lookups: Sequence[Lookup], labels: Sequence[str]
) -> DataFrame:
    """Return the first match per row, partitioned by ``row_id`` for the join back to the input."""
    matches_df = prevent_large_broadcast(
        materialize(_probe_lookups(probes_df, row_id, lookups, labels)).filter(
            F.isnotnull("entry")
        )
    )
    # A row's few matches are in different partitions, so partial aggregation before the shuffle would not help.
    return (
        matches_df.repartition(row_id)
        .groupBy(row_id)
        .agg(F.min_by("entry", "step").alias("_found"))
    )


def _probe_lookups(
    probes_df: DataFrame,
    id_column: str,
    lookups: Sequence[Lookup],
    labels: Sequence[str],
) -> DataFrame:
    """Return ``id_column``, ``step`` and ``entry`` (null if unmatched) for each row and applicable lookup."""
    entries_df = union_by_name(
        lookup.entries.select(
            F.lit(step).alias("step"),
            F.array(*lookup.keys).alias("key"),
            build_lookup_entry(F.lit(lookup.name), labels).alias("entry"),
        )
        for step, lookup in enumerate(lookups)
    )
    steps_df = probes_df.select(
        id_column, F.posexplode("_probes").alias("step", "key")
    ).dropna()
    # A left join can only broadcast the entries, never the exploded steps, whose size Spark underestimates.
    return lookup_join(
        steps_df, prevent_large_broadcast(entries_df), ["step", "key"]
    ).drop("key")
