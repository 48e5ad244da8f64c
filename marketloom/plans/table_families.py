"""Helpers for source detail table families, each consisting of a base table and its suffixed variants."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import map_literals

VARIANT_SUFFIXES = {"base": "", "ty": "ty", "hy": "hy"}
FAMILY_KEY_COLUMNS = ["channel", "base_table"]


def base_table() -> Column:
    """Return the base table name by stripping the variant suffix from ``source_table``."""
    suffix_pattern = "|".join(filter(None, VARIANT_SUFFIXES.values()))
    return F.regexp_replace("source_table", rf"(?:{suffix_pattern})\z", "")


def get_expected_tables(families_df: DataFrame, variants: Collection[str]) -> DataFrame:
    """Return one row per family and requested ``variant``, with the expected ``source_table`` name."""
    if unknown_variants := sorted(set(variants) - set(VARIANT_SUFFIXES)):
        raise ValueError(f"unknown variants: {', '.join(unknown_variants)}")
    selected_variants = F.lit(
        [name for name in VARIANT_SUFFIXES if name in variants]
    ).cast("array<string>")
    return (
        families_df.select(*FAMILY_KEY_COLUMNS)
        .distinct()
        .withColumn("variant", F.explode(selected_variants))
        .withColumn(
            "source_table",
            F.concat("base_table", map_literals("variant", VARIANT_SUFFIXES)),
        )
    )
