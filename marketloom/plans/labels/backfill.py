"""Backfill an item's blank labels from its other rows in the same channel group."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import map_literals
from marketloom.operators.joins import lookup_join, prevent_large_broadcast
from marketloom.operators.lookups import build_label_updates
from marketloom.plans.vocabulary import (
    BRAND_LABELS,
    CATEGORY_LABELS,
    DOUYIN,
    JD,
    OTHER_BRANDS,
    TAOBAO,
    TMALL,
    WITHDRAWN_CATEGORIES,
)
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.stored import StoredTable, create_working_copy
from marketloom.sources.warehouse import load_table

# Item IDs are comparable within a channel group, but not across groups.
CHANNEL_GROUPS = {TAOBAO: "mall", TMALL: "mall", JD: "jd", DOUYIN: "video"}
ITEM_KEY_COLUMNS = ["channel_group", "item_id"]


@dataclass(frozen=True)
class LabelSpec:
    """Columns that are backfilled together. The first determines whether a row is blank or a valid source."""

    name: str
    columns: tuple[str, ...]
    blank: tuple[str, ...] = ("",)
    not_copied: tuple[str, ...] = ()

    @property
    def chosen(self) -> str:
        """The name of the column that holds an item's fill values."""
        return f"chosen_{self.name}"

    def is_blank(self) -> Column:
        return F.col(self.columns[0]).isin(*self.blank)

    def is_usable(self) -> Column:
        return ~F.col(self.columns[0]).isin(*self.blank, *self.not_copied)


LABEL_SPECS = (
    LabelSpec("category", CATEGORY_LABELS, not_copied=WITHDRAWN_CATEGORIES),
    LabelSpec(
        "brand", ("brand_cn", "brand_cnen", "brand_en"), blank=("", OTHER_BRANDS)
    ),
    LabelSpec("shop", ("shop",)),
)


def chosen_labels(summary: DataFrame) -> DataFrame:
    """Return the maximum usable value of each label for every item with at least one blank label."""
    max_exprs = [
        F.max(F.when(spec.is_usable(), F.struct(*spec.columns))).alias(spec.chosen)
        for spec in LABEL_SPECS
    ]
    has_blank = F.bool_or(F.greatest(*(spec.is_blank() for spec in LABEL_SPECS)))
    items = (
        _filter_backfill_eligible_rows(summary)
        .groupBy(*ITEM_KEY_COLUMNS)
        .agg(*max_exprs, has_blank.alias("has_blank"))
    )
    return items.filter("has_blank").drop("has_blank")


def with_filled_labels(summary: DataFrame, fill_values: DataFrame) -> DataFrame:
    """Fill blank labels from :func:`chosen_labels` and flag the affected rows in ``<label>_filled``."""
    fill_exprs, updates = {}, {}
    for spec in LABEL_SPECS:
        fill_exprs[spec.chosen] = F.when(spec.is_blank(), F.col(spec.chosen))
        updates |= build_label_updates(spec.chosen, spec.columns)
        updates[f"{spec.name}_filled"] = F.isnotnull(spec.chosen)
    joined = lookup_join(_with_channel_group(summary), fill_values, ITEM_KEY_COLUMNS)
    return (
        joined.withColumns(fill_exprs)
        .withColumns(updates)
        .drop("channel_group", *fill_exprs)
    )


def backfill_labels(
    spark: SparkSession,
    summary_path: str,
    fill_values_path: str,
    *,
    audit: bool = False,
) -> DataFrame:
    """Write each item's fill values, backfill the summary table from them, and return the updated summary.

    With ``audit``, the summary also retains the ``<label>_filled`` flags for this run.
    """
    summary_table = StoredTable(spark, summary_path)
    fill_values_table = StoredTable(spark, fill_values_path)
    summary = summary_table.read()
    fill_values_table.replace(chosen_labels(summary))
    filled = with_filled_labels(
        summary, prevent_large_broadcast(fill_values_table.read())
    )
    summary_table.update(filled if audit else filled.select(*summary.columns))
    return summary_table.read()


def find_partially_labelled_items(summary: DataFrame) -> DataFrame:
    """Return the item-label pairs that are blank in some rows and populated in others."""
    label_structs = [
        F.struct(
            F.lit(spec.name).alias("label"),
            F.when(~spec.is_blank(), F.col(spec.columns[0])).alias("text"),
        )
        for spec in LABEL_SPECS
    ]
    grouped_by_value = (
        _filter_backfill_eligible_rows(summary)
        .select(*ITEM_KEY_COLUMNS, F.inline(F.array(*label_structs)))
        .groupBy(*ITEM_KEY_COLUMNS, "label", "text")
    )
    return (
        grouped_by_value.count()
        .groupBy(*ITEM_KEY_COLUMNS, "label")
        .agg(
            F.sum(F.when(F.isnull("text"), F.col("count"))).alias("blank_rows"),
            F.sum(F.when(F.isnotnull("text"), F.col("count"))).alias("filled_rows"),
            F.count("text").alias("distinct_values"),
        )
        .dropna(subset=["blank_rows", "filled_rows"])
    )


def backfill_item_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary with blank categories, brands and shops backfilled from each item's other rows."""
    summary_path = create_working_copy(
        load_table(spark, data_dir, "market_summary"), "summary"
    )
    return backfill_labels(
        spark, summary_path, new_scratch_path(spark, "chosen"), audit=True
    ).select(
        "item_id",
        "pt_ym",
        "channel",
        *CATEGORY_LABELS,
        *BRAND_LABELS,
        "shop",
        "category_filled",
        "brand_filled",
        "shop_filled",
    )


def mixed_label_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backfill candidates: items with both blank and populated rows for a label."""
    return find_partially_labelled_items(load_table(spark, data_dir, "market_summary"))


def _with_channel_group(summary: DataFrame) -> DataFrame:
    return summary.withColumn("channel_group", map_literals("channel", CHANNEL_GROUPS))


def _filter_backfill_eligible_rows(summary: DataFrame) -> DataFrame:
    return _with_channel_group(
        summary.filter(
            F.col("channel").isin(*CHANNEL_GROUPS) & (F.col("item_id") != "")
        )
    )
