"""Upsert source rows into a Parquet table by primary key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import quoted
from marketloom.operators.dedupe import last_per_key
from marketloom.operators.frames import create_literal_df, union_by_name
from marketloom.operators.joins import lookup_join
from marketloom.plans.transfer.increments import filed_by_month
from marketloom.runtime.progress import ProgressStore
from marketloom.runtime.scratch import materialize
from marketloom.sources.stored import StoredTable, create_working_copy
from marketloom.sources.warehouse import load_table


def upsert(
    source_df: DataFrame,
    path: str,
    *,
    key: Sequence[str],
    condition: Column | str | None = None,
    partition_col: str = "pt_ym",
    key_is_unique: bool = False,
) -> DataFrame:
    """Update target rows that match a source key, and insert source rows with new keys.

    Returns the target with each row's ``action``: 'inserted', 'updated' or 'unchanged'. Rows may move between
    partitions, and duplicate target rows are kept. Source rows with a null key are dropped; the rest are deduplicated
    to the greatest row per key unless ``key_is_unique`` is set. The target is created if it does not exist.

    Keys are matched first, then the partitions containing a source key are merged with the source in one join.
    Only changed partitions are rewritten. Their new content is staged inside the target first, so if a run
    is interrupted between partitions, the next run finishes that commit before doing anything else.
    """
    spark = source_df.sparkSession
    target_table = StoredTable(source_df.sparkSession, path, [partition_col])
    target_table.create_if_absent(source_df.schema)
    staging_table = StoredTable(spark, f"{path}/_upsert/rows")
    progress = ProgressStore(spark, f"{path}/_upsert/partitions")

    def commit_pending_partitions() -> None:
        if partitions := progress.read().get("pending"):
            staged_df = (
                staging_table.read()
                .select("row.*")
                .filter(_is_in_partitions(partition_col, partitions))
            )
            target_table.replace_partitions(staged_df, zip(partitions))
            progress.write({})

    commit_pending_partitions()
    target_df = target_table.read()
    incoming_df = (
        source_df if condition is None else source_df.filter(condition)
    ).select(*map(quoted, target_df.columns))
    incoming_df = incoming_df.to(target_table.schema()).dropna(
        subset=list(map(quoted, key))
    )
    incoming_df = incoming_df if key_is_unique else last_per_key(incoming_df, key, [])
    matched_partitions, new_keys_df, has_duplicates = _match_keys(
        target_df, incoming_df, key, partition_col
    )
    if has_duplicates:
        # Even if ``key_is_unique`` was set incorrectly, identical source rows must not fan out the target rows.
        incoming_df = _find_changed_rows(target_df, incoming_df, key)
    staging_table.replace(
        _merge_rows(
            target_df.filter(_is_in_partitions(partition_col, matched_partitions)),
            new_keys_df,
            incoming_df,
            key,
            partition_col,
        )
    )

    changes_df = staging_table.read().filter("action != 'unchanged'")
    affected_partitions = [
        value
        for (value,) in changes_df.select(F.explode("touches")).distinct().collect()
    ]
    if unstaged_partitions := [
        value for value in affected_partitions if value not in matched_partitions
    ]:
        unchanged_df = _to_key_row_structs(
            target_df.filter(_is_in_partitions(partition_col, unstaged_partitions)), key
        )
        staging_table.append(
            unchanged_df.select("row", F.lit("unchanged").alias("action")), evolve=True
        )
    progress.write({"pending": affected_partitions})
    commit_pending_partitions()
    in_affected_partition = _is_in_partitions(partition_col, affected_partitions)
    unaffected_df = (
        target_table.read()
        .filter(~in_affected_partition)
        .withColumn("action", F.lit("unchanged"))
    )
    return unaffected_df.unionByName(
        staging_table.read().select("row.*", "action").filter(in_affected_partition)
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sales detail into a working copy of the warehouse's detail table and return the result."""
    target_path = create_working_copy(
        load_table(spark, data_dir, "detail_replica"), "replica", ["pt_ym"]
    )
    source_df = filed_by_month(load_table(spark, data_dir, "sales_detail"))
    return upsert(source_df, target_path, key=["detail_id"], key_is_unique=True)


def _to_key_row_structs(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.select(
        F.struct(*map(quoted, key)).alias("key"),
        F.struct(*map(quoted, df.columns)).alias("row"),
    )


def _is_in_partitions(partition_col: str, values: list[str | None]) -> Column:
    return F.coalesce(
        F.col(partition_col).cast("string").isin(values),
        F.isnull(partition_col) & F.lit(None in values),
    )


def _build_aliases(prefix: str, columns: Sequence[str]) -> dict[str, str]:
    """Map column names to positional aliases to avoid name collisions in a join."""
    return {name: f"{prefix}_{index}" for index, name in enumerate(columns)}


def _apply_aliases(aliases: Mapping[str, str]) -> list[Column]:
    return [F.col(quoted(name)).alias(alias) for name, alias in aliases.items()]


def _match_keys(
    target_df: DataFrame, incoming_df: DataFrame, key: Sequence[str], partition_col: str
) -> tuple[list[str | None], DataFrame, bool]:
    """Return partitions that may contain incoming keys, the new keys, and whether any incoming key is duplicated.

    Only each key's min and max partition index is tracked, so this needs one aggregation and no sort.
    """
    key_aliases = _build_aliases("key", key)
    partition_value = F.col(partition_col).cast("string").alias("name")
    partitions = [
        None,
        *sorted(
            value
            for (value,) in target_df.select(partition_value)
            .dropna()
            .distinct()
            .collect()
        ),
    ]
    partition_index_df = create_literal_df(
        target_df.sparkSession, enumerate(partitions), "number int, name string"
    )
    target_keys_df = lookup_join(
        target_df.select(*_apply_aliases(key_aliases), partition_value),
        partition_index_df,
        ["name"],
    ).fillna(0, ["number"])
    key_stats_df = (
        union_by_name(
            [target_keys_df, incoming_df.select(*_apply_aliases(key_aliases))]
        )
        .groupBy(*key_aliases.values())
        .agg(
            F.count_if(F.isnull("number")).alias("offers"),
            F.min("number").alias("first"),
            F.max("number").alias("last"),
        )
    )
    new_key = F.when(F.isnull("first"), F.struct(*key_aliases.values())).alias(
        "new_key"
    )
    matches_df = materialize(
        key_stats_df.filter("offers > 0").select("offers", "first", "last", new_key)
    )
    match_rows = (
        matches_df.select(
            F.explode_outer(F.sequence("first", "last")), F.col("offers") > 1
        )
        .distinct()
        .collect()
    )
    matched_partitions = list(
        {partitions[index] for index, _ in match_rows if index is not None}
    )
    return (
        matched_partitions,
        matches_df.filter(F.isnull("first")).select("new_key.*"),
        any(is_duplicate for _, is_duplicate in match_rows),
    )


def _find_changed_rows(
    target_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct incoming rows that are new or differ from a target row with the same key."""
    existing_df = (
        _to_key_row_structs(target_df, key).withColumnRenamed("row", "held").distinct()
    )
    changed_df = lookup_join(
        _to_key_row_structs(incoming_df, key), existing_df, ["key"]
    ).filter(~F.col("row").eqNullSafe(F.col("held")))
    return changed_df.select("row").distinct().select("row.*")


def _merge_rows(
    target_df: DataFrame,
    new_keys_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    partition_col: str,
) -> DataFrame:
    """Return each merged ``row`` with its ``action`` and, if it changed, the affected partitions in ``touches``.

    New keys are added as placeholder rows so the merge is a left join, which lets Spark split skewed keys.
    """
    key_aliases = _build_aliases("key", key)
    target_aliases, incoming_aliases = (
        _build_aliases(prefix, target_df.columns) | key_aliases
        for prefix in ("held", "offer")
    )
    base_df = union_by_name(
        [
            target_df.select(*_apply_aliases(target_aliases)),
            new_keys_df.withColumn("is_new", F.lit(True)),
        ]
    )
    updates_df = incoming_df.select(
        *_apply_aliases(incoming_aliases), F.lit(True).alias("is_offered")
    )
    is_new = F.isnotnull("is_new")
    is_matched = F.isnotnull("is_offered")
    joined_df = lookup_join(base_df, updates_df, list(key_aliases.values())).filter(
        is_matched | ~is_new
    )

    old_row, new_row = (
        F.struct(*(F.col(aliases[name]).alias(name) for name in target_df.columns))
        for aliases in (target_aliases, incoming_aliases)
    )
    is_updated = is_matched & (new_row != old_row)
    old_partition = old_row[partition_col].cast("string")
    new_partition = new_row[partition_col].cast("string")
    return joined_df.select(
        F.when(is_new | is_updated, new_row).otherwise(old_row).alias("row"),
        F.when(is_new, "inserted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
        .alias("action"),
        F.when(is_new, F.array(new_partition))
        .when(is_updated, F.array(old_partition, new_partition))
        .alias("touches"),
    )
