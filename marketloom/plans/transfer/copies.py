"""Full-table copies with row reconciliation: by key range, by shard, with null defaults or with a quarantine."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.errors import verify_row_count
from marketloom.functions.columns import among, case_when
from marketloom.functions.numbers import sum_or_zero
from marketloom.operators.frames import (
    create_literal_df,
    union_by_name,
    union_with_source_tag,
)
from marketloom.operators.schema import align_to_schema, remove_tabs_and_newlines
from marketloom.plans.transfer.increments import insert_missing
from marketloom.plans.vocabulary import sale_amount
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table

NULL_KEY_SHARD = -1
# Column limits of the strict listing table.
MAX_NAME_LENGTH = 255
PRICE_LIMIT = 10_000_000


def split_key_range(
    min_key: int | None, max_key: int | None, count: int
) -> list[tuple[int, int]]:
    """Split ``min_key`` to ``max_key`` into equal inclusive ranges, adding any remainder to the last.

    Returns a single range if there are fewer keys than ``count``, and no ranges if either bound is ``None``.
    """
    if min_key is None or max_key is None:
        return []
    step = (max_key - min_key + 1) // count
    starts = [min_key + index * step for index in range(count if step else 1)]
    return list(
        zip(starts, [*(start - 1 for start in starts[1:]), max_key], strict=True)
    )


def copy_in_ranges(
    source_df: DataFrame, target_path: str, *, key: str, amount: Column, count: int = 5
) -> DataFrame:
    """Insert rows missing from the target by unique, numeric ``key``, and summarize equal-width key ranges.

    All ranges are copied in a single job. Returns one row per range with the target's row count and
    exact sum of ``amount``.
    """
    ranges = split_key_range(*source_df.agg(F.min(key), F.max(key)).first(), count)
    target_df = insert_missing(source_df, target_path, key=key, key_is_unique=True)
    indexed_ranges = [(index, *bounds) for index, bounds in enumerate(ranges)]
    range_no = case_when(
        (F.col(key).between(low, high), index) for index, low, high in indexed_ranges
    )
    ranges_df = create_literal_df(
        source_df.sparkSession, indexed_ranges, "range_no int, lo long, hi long"
    )
    copied_df = target_df.select(
        range_no.alias("range_no"), key, amount.alias("amount")
    ).dropna(subset=["range_no"])
    return (
        union_by_name([ranges_df, copied_df])
        .groupBy("range_no")
        .agg(
            F.max("lo").alias("lo"),
            F.max("hi").alias("hi"),
            F.count(key).alias("row_count"),
            sum_or_zero("amount", "decimal(38,2)").alias("amount"),
        )
    )


def compute_shard_id(key: str, count: int) -> Column:
    """Return the MySQL-compatible CRC-32 of the key's string value modulo ``count``, or -1 for a null key."""
    return F.coalesce(
        (F.crc32(F.col(key).cast("string")) % count).cast("int"), F.lit(NULL_KEY_SHARD)
    )


def copy_in_shards(
    source_df: DataFrame,
    target_path: str,
    *,
    key: str,
    count: int = 20,
    only: Collection[int] | None = None,
) -> DataFrame:
    """Copy a table into one partition per shard, removing tabs and newlines, and return the target.

    If ``only`` is given, just those shards are overwritten.
    """
    df = remove_tabs_and_newlines(
        source_df.withColumn("shard", compute_shard_id(key, count))
    ).filter(among("shard", only))
    shards = range(NULL_KEY_SHARD, count) if only is None else only
    table = StoredTable(source_df.sparkSession, target_path, ["shard"])
    table.replace_partitions(df, [(shard,) for shard in shards])
    return table.read()


def copy_without_nulls(sources_by_target: Mapping[str, DataFrame]) -> None:
    """Overwrite each target with its source, filling nulls and cleaning text, and verify the row counts.

    ``sources_by_target`` maps target paths to DataFrames of any schema.
    """
    for target_path, source_df in sources_by_target.items():
        cleaned_df = remove_tabs_and_newlines(
            align_to_schema(source_df, source_df.schema)
        )
        StoredTable(source_df.sparkSession, target_path).replace_verified(
            cleaned_df, same_count_as=source_df
        )


def copy_or_quarantine(
    source_df: DataFrame,
    target_path: str,
    quarantine_path: str,
    rejection_rules: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the target with the valid rows and the quarantine table with the rejected rows.

    ``rejection_rules`` maps reasons to conditions. Rejected rows keep all columns and list every reason
    in ``errors``. Returns both tables, or raises if their combined row count differs from the source's.
    """
    spark = source_df.sparkSession
    errors = F.concat_ws(
        ",",
        *(F.when(condition, reason) for reason, condition in rejection_rules.items()),
    )
    validated_df = source_df.withColumn("errors", errors)
    target_table = StoredTable(spark, target_path)
    quarantine_table = StoredTable(spark, quarantine_path)
    expected_count, _, _ = run_in_parallel(
        spark,
        source_df.count,
        lambda: target_table.replace(validated_df.filter("errors = ''").drop("errors")),
        lambda: quarantine_table.replace(validated_df.filter("errors != ''")),
    )
    output_dfs = target_table.read(), quarantine_table.read()
    verify_row_count(
        f"{target_path} with {quarantine_path}",
        expected_count,
        union_by_name(output_dfs).count(),
    )
    return output_dfs


def range_split_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the sales detail and return the row count and amount for five equal-width key ranges."""
    detail_df = load_table(spark, data_dir, "sales_detail")
    return copy_in_ranges(
        detail_df,
        new_scratch_path(spark, "detail"),
        key="detail_id",
        amount=sale_amount(),
    )


def hash_shard_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the listings with cleaned text into 20 shards, so a failed shard can be retried on its own."""
    listings_df = load_table(spark, data_dir, "o2o_listings")
    return copy_in_shards(
        listings_df, new_scratch_path(spark, "listings"), key="listing_id"
    ).select(
        "shard",
        "listing_id",
        "mark",
        "pt_ym",
        "shop_name",
        "goods_id",
        "goods_name",
        "price",
        "month_qty",
    )


def null_safe_typed_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the sales detail, filling nulls with per-type defaults and removing tabs and newlines from text."""
    target_path = new_scratch_path(spark, "detail")
    copy_without_nulls({target_path: load_table(spark, data_dir, "sales_detail")})
    return StoredTable(spark, target_path).read()


def copy_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the listings into a stricter table, quarantining invalid rows with their rejection reasons."""
    rejection_rules = {
        "no_id": F.isnull("listing_id"),
        "long_name": F.length("goods_name") > MAX_NAME_LENGTH,
        "bad_price": F.isnan("price") | (F.abs("price") >= PRICE_LIMIT),
        "no_time": F.isnull("update_time"),
    }
    listings_df = load_table(spark, data_dir, "o2o_listings")
    loaded_df, rejected_df = copy_or_quarantine(
        listings_df,
        new_scratch_path(spark, "listings"),
        new_scratch_path(spark, "quarantine"),
        rejection_rules,
    )
    return (
        union_with_source_tag({"loaded": loaded_df, "rejected": rejected_df}, "status")
        .fillna("", ["errors"])
        .select(
            "listing_id",
            "pt_ym",
            "goods_id",
            "goods_name",
            "price",
            "update_time",
            "status",
            "errors",
        )
    )
