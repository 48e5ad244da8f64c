"""Backfill an incompletely crawled month by copying missing items from another month and scaling quantities."""

import json
import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import among
from marketloom.operators.joins import lookup_join
from marketloom.sources.csv_files import read_csv
from marketloom.sources.stored import StoredTable, create_working_copy
from marketloom.sources.warehouse import load_table

# Sentinel value that distinguishes cloned rows from crawled rows.
COPY_SERIAL = "100"
ITEM_KEY_COLUMNS = ["mark", "goods_id"]


class CloneStep(NamedTuple):
    """A step that backfills the ``target`` month from the ``source`` month, both in yyyyMM format."""

    target: str
    source: str
    coefficient: float


AUTUMN_CLONE_STEPS = (
    CloneStep("202509", "202508", 1.05),
    CloneStep("202510", "202509", 1.1),
    CloneStep("202511", "202510", 0.9),
    CloneStep("202512", "202511", 1.2),
)


def read_clone_steps(spark: SparkSession, path: str) -> list[CloneStep]:
    """Read steps from a CSV with a header row: target month, source month (e.g. ``2025/9``) and coefficient."""
    rows = read_csv(
        spark, path, "target string, source string, coefficient string"
    ).collect()
    return [
        CloneStep(
            _parse_month_key(row.target),
            _parse_month_key(row.source),
            float(row.coefficient),
        )
        for row in rows
    ]


def clone_missing_items(listings: DataFrame, steps: Sequence[CloneStep]) -> DataFrame:
    """Return the rows added by applying the steps in order. Later steps can copy rows cloned by earlier ones.

    Whether an item is cloned depends only on the months in which it occurs, so the steps are evaluated
    on a small array of months per item and the listings are joined once, regardless of the number of
    steps. Each clone records its lineage: its ``source_ym``, the ``origin_ym`` of the stored row it
    derives from, and the number of ``hops`` from that row.
    """
    months = sorted({month for step in steps for month in (step.target, step.source)})
    candidates = listings.filter(
        F.col("pt_ym").isin(months) & F.col("goods_id").isNotNull()
    )
    candidates = candidates.drop("source_ym", "origin_ym", "hops", "ser_num")
    lineage = (
        candidates.groupBy(*ITEM_KEY_COLUMNS)
        .agg(F.collect_set("pt_ym").alias("months"))
        .select(*ITEM_KEY_COLUMNS, F.inline(_apply_clone_steps(steps, F.col("months"))))
        .filter(F.size("coefficients") > 0)
    )
    clones = lookup_join(
        candidates.withColumnRenamed("pt_ym", "origin_ym"),
        lineage,
        [*ITEM_KEY_COLUMNS, "origin_ym"],
        "inner",
    )
    scaled_qty = F.aggregate(
        "coefficients", "month_qty", lambda quantity, factor: quantity * factor
    )
    return clones.withColumns(
        {
            "month_qty": scaled_qty,
            "hops": F.size("coefficients"),
            "ser_num": F.lit(COPY_SERIAL),
        }
    ).drop("coefficients")


def backfill_months(
    spark: SparkSession,
    table_path: str,
    steps: Sequence[CloneStep],
    *,
    marks: Collection[str] | None = None,
) -> DataFrame:
    """Append cloned rows for ``marks`` (default: all) to the listings table and return all its cloned rows."""
    listings_table = StoredTable(spark, table_path)
    listings_table.append(
        clone_missing_items(listings_table.read().filter(among("mark", marks)), steps),
        evolve=True,
    )
    return listings_table.read().filter(F.col("ser_num") == COPY_SERIAL)


def clone_month_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill four consecutive months, each from the previous month's result, compounding the coefficients."""
    table_path = create_working_copy(
        load_table(spark, data_dir, "o2o_listings"), "listings"
    )
    return backfill_months(spark, table_path, AUTUMN_CLONE_STEPS).select(
        "mark",
        "pt_ym",
        "origin_ym",
        "hops",
        "listing_id",
        "goods_id",
        "price",
        "month_qty",
    )


def _apply_clone_steps(steps: Sequence[CloneStep], existing_months: Column) -> Column:
    """Return an item's months after all steps, each with its origin month and accumulated coefficients."""

    def build_entry(
        month: Column, source_month: Column, origin_month: Column, coefficients: Column
    ) -> Column:
        fields = {
            "pt_ym": month,
            "source_ym": source_month,
            "origin_ym": origin_month,
            "coefficients": coefficients,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def apply_step(acc: Column, step: Column) -> Column:
        cloned_entries = F.transform(
            F.filter(acc, lambda entry: entry.pt_ym == step.source),
            lambda entry: build_entry(
                step.target,
                step.source,
                entry.origin_ym,
                F.array_append(entry.coefficients, step.coefficient),
            ),
        )
        return F.when(F.array_contains(acc.pt_ym, step.target), acc).otherwise(
            F.concat(acc, cloned_entries)
        )

    steps_json = F.lit(json.dumps([CloneStep(*step)._asdict() for step in steps]))
    steps_array = F.from_json(
        steps_json, "array<struct<target: string, source: string, coefficient: double>>"
    )
    initial = F.transform(
        existing_months,
        lambda ym: build_entry(ym, ym, ym, F.array().cast("array<double>")),
    )
    return F.aggregate(steps_array, initial, apply_step)


def _parse_month_key(text: str | None) -> str:
    match = re.fullmatch(r"\s*([0-9]{4})/(0?[1-9]|1[0-2])\s*", text or "")
    if match is None:
        raise ValueError(f"{text!r} is no month of the form 2025/9")
    return f"{match[1]}{int(match[2]):02}"
