"""Relabel the full summary from all ten dictionaries, giving precedence to the most specific entry."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, as_column, quoted
from marketloom.functions.numbers import to_double
from marketloom.functions.text import compact_key
from marketloom.operators.joins import (
    fits_broadcast,
    lookup_join,
    prevent_large_broadcast,
)
from marketloom.operators.lookups import (
    Lookup,
    apply_lookups,
    build_lookup_entry,
    build_label_updates,
)
from marketloom.plans.labels.dictionaries import (
    ITEM_DICTIONARIES,
    get_dictionary_entries,
    get_latest_entries,
    alias_value_columns,
)
from marketloom.plans.vocabulary import BRAND_LABELS, CATEGORY_LABELS
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_tables


def apply_label_dictionaries(summary: DataFrame, entries: DataFrame) -> DataFrame:
    """Apply the current ``entries``, recording the matched dictionary in ``brand_source`` and ``category_source``.

    The summary is joined three times: to the four merged per-item dictionaries, to the resolved brand
    lookups and to the resolved category lookups. Blank names are never looked up.

    If the per-item entries are too large to broadcast, each row gets an ID. Item and brand lookups then use only
    the row IDs and join keys, and both results are joined back to the wide rows in a single shuffle without skew.
    """
    entries = entries.filter(F.col("key1") != "")
    output_columns = dict.fromkeys(
        [*summary.columns, "brand_source", "category_source"]
    )

    def build_lookup(labels: Sequence[str], name: str, **keys: ColumnOrName) -> Lookup:
        return Lookup(
            name,
            get_dictionary_entries(entries, name, labels),
            keys,
            only_if=as_column(keys["key1"]) != "",
        )

    build_brand_lookup = partial(build_lookup, BRAND_LABELS)
    build_category_lookup = partial(build_lookup, CATEGORY_LABELS)
    brand_lookups = [
        build_brand_lookup("shop_brand", key1="shop"),
        *(
            build_brand_lookup("brand", key1=compact_key(name))
            for name in ("c_brand", "a_brand", "b_brand")
        ),
    ]
    category_lookups = [
        build_category_lookup(
            "a_category", channel="channel", key1="a_root", key2="a_mid", key3="a_sub"
        ),
        build_category_lookup("b_category", key1="b_category2"),
        build_category_lookup("b_category", key1="b_category1"),
        build_category_lookup("c_subname", key1="c_subname"),
        build_category_lookup("c_category", key1="c_category"),
    ]
    item_overrides = materialize(_pivot_item_entries(entries))
    join_keys = ["channel", "item_id"]
    row_id = None
    if not fits_broadcast(item_overrides):
        row_id = "_row"
        # Materialize so the generated row IDs are stable across scans.
        summary = materialize(
            summary.withColumn(row_id, F.monotonically_increasing_id())
        )
        row_overrides = lookup_join(
            summary.select(row_id, *join_keys),
            prevent_large_broadcast(item_overrides),
            join_keys,
        ).drop(*join_keys)
        item_overrides = prevent_large_broadcast(
            materialize(row_overrides).dropna(how="all", subset=ITEM_DICTIONARIES)
        )

    labelled = apply_lookups(
        summary, category_lookups, CATEGORY_LABELS, "category_source"
    )
    labelled = (
        labelled.join(item_overrides, row_id, "left")
        if row_id
        else lookup_join(labelled, item_overrides, join_keys)
    )
    labelled = apply_lookups(
        labelled,
        brand_lookups,
        BRAND_LABELS,
        "brand_source",
        found=F.col("item_brand"),
        keys_from=summary,
        row_id=row_id,
    )
    item_updates = {
        **build_label_updates("_category", CATEGORY_LABELS),
        "category_source": F.coalesce("_category.source", "category_source"),
        "value_rmb": F.coalesce(F.col("price_override") * F.col("volume"), "value_rmb"),
    }
    labelled = labelled.withColumn(
        "_category", F.coalesce("removed_item", "item_category")
    ).withColumns(item_updates)
    return labelled.select(*map(quoted, output_columns))


def relabel_summary(
    summary: DataFrame, history: DataFrame, target_path: str
) -> DataFrame:
    """Write the relabelled summary partitioned by month, verify the row count is unchanged, and return it."""
    table = StoredTable(summary.sparkSession, target_path, ["pt_ym"])
    table.replace_verified(
        apply_label_dictionaries(summary, materialize(get_latest_entries(history))),
        same_count_as=summary,
    )
    return table.read()


def summary_relabel_from_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary's labels and values after applying the latest versions of all ten dictionaries."""
    summary, history = load_tables(spark, data_dir, "market_summary", "mapping_history")
    return relabel_summary(summary, history, new_scratch_path(spark, "summary")).select(
        "item_id",
        "pt_ym",
        "channel",
        *BRAND_LABELS,
        "brand_source",
        *CATEGORY_LABELS,
        "category_source",
        "value_rmb",
    )


def _pivot_item_entries(entries: DataFrame) -> DataFrame:
    """Pivot entries to one row per channel and item, with a column for each per-item dictionary."""
    value_exprs = {
        "item_brand": build_lookup_entry(
            "dict_name", alias_value_columns(BRAND_LABELS)
        ),
        "item_category": build_lookup_entry(
            "dict_name", alias_value_columns(CATEGORY_LABELS)
        ),
        "removed_item": build_lookup_entry(
            "dict_name", alias_value_columns(CATEGORY_LABELS)
        ),
        "price_override": to_double("value1"),
    }
    dict_name = F.col("dict_name")
    return (
        entries.filter(dict_name.isin(*ITEM_DICTIONARIES))
        .groupBy("channel", F.col("key1").alias("item_id"))
        .agg(
            *(
                F.max(F.when(dict_name == name, expr)).alias(name)
                for name, expr in value_exprs.items()
            )
        )
    )
