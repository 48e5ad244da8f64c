"""Parse the analysts' correction sheets into rules.

Each parser returns rules in the dictionary history schema (``dict_name``, ``channel``,
``key1`` to ``key3``, ``value1`` to ``value3``), plus the source ``file_path`` and ``line_no``.
Invalid lines have a null ``dict_name`` and a rejection reason in ``problem``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName
from marketloom.functions.text import null_to_empty
from marketloom.operators.joins import lookup_join
from marketloom.operators.sheets import (
    LINE_KEY_COLUMNS,
    select_columns_by_header,
    build_identity_header_mapping,
    parse_sheet_cells,
)
from marketloom.plans.labels.dictionaries import KEY_COLUMNS, VALUE_COLUMNS
from marketloom.plans.vocabulary import BRAND_LABELS, CATEGORY_LABELS

# Headers are prefixed with "condition" or "result" in Chinese; unused conditions hold the literal string NULL.
HEADER_PREFIX = r"\A(?:条件_|结果_)"
NOT_APPLICABLE = "NULL"
MONTH_RANGE_COLUMNS = ("ymbegin", "ymend")


def brand_rules(landing: DataFrame, folder: str = "rules_brand") -> DataFrame:
    """Parse rules that map a feed's brand name to brand labels."""
    lines = _read_rule_lines(landing, folder, ["brandname", *BRAND_LABELS])
    return lines.select(
        *_build_rule_columns(F.lit("brand"), BRAND_LABELS, key1="brandname")
    )


def category_rules(landing: DataFrame, folder: str = "rules_category") -> DataFrame:
    """Parse rules that map either a feed A category path or a feed B category name to category labels."""
    lines = _read_rule_lines(
        landing,
        folder,
        ["channel", "a_root", "a_mid", "a_sub", "b_category2", *CATEGORY_LABELS],
    )
    has_path = F.col("a_root") != NOT_APPLICABLE
    has_name = F.col("b_category2") != NOT_APPLICABLE
    columns = _build_rule_columns(
        F.when(has_path & ~has_name, "a_category").when(
            has_name & ~has_path, "b_category"
        ),
        CATEGORY_LABELS,
        problem="line ignored: it must give either a path or a name",
        channel="channel",
        key1=F.when(has_path, F.col("a_root")).otherwise(F.col("b_category2")),
        key2=F.when(has_path, F.col("a_mid")),
        key3=F.when(has_path, F.col("a_sub")),
    )
    return lines.select(*columns)


def item_rules(landing: DataFrame, folder: str = "rules_item") -> DataFrame:
    """Parse per-item rules effective from ``ymbegin`` to ``ymend``; all lines in a sheet must share that range.

    Sheets with a ``brand_cnen`` column set brand labels; all others set category labels.
    """
    column_names = [
        *MONTH_RANGE_COLUMNS,
        "channel",
        "item_id",
        *BRAND_LABELS,
        *CATEGORY_LABELS,
    ]
    lines = _read_rule_lines(landing, folder, column_names, absent={"brand_cnen": None})
    month_range = F.struct(*MONTH_RANGE_COLUMNS)
    sheet_checks = lines.groupBy("file_path").agg(
        (F.min(month_range) == F.max(month_range)).alias("is_uniform")
    )
    columns = _build_rule_columns(
        F.when(
            F.col("is_uniform"),
            F.nvl2("brand_cnen", F.lit("item_brand"), F.lit("item_category")),
        ),
        [
            F.nvl2("brand_cnen", *labels)
            for labels in zip(BRAND_LABELS, CATEGORY_LABELS, strict=True)
        ],
        problem="sheet rejected: its lines differ in their month range",
        channel="channel",
        key1="item_id",
    )
    return lookup_join(lines, sheet_checks, ["file_path"]).select(
        *columns, *MONTH_RANGE_COLUMNS
    )


def to_history_rows(rules: DataFrame, run_time: datetime) -> DataFrame:
    """Convert valid rules to dictionary history rows."""
    valid_rules = rules.filter(F.col("dict_name").isNotNull())
    return valid_rules.select(
        "dict_name", *KEY_COLUMNS, *VALUE_COLUMNS, F.lit(run_time).alias("create_time")
    )


def unusable_lines(rules: DataFrame) -> DataFrame:
    """Return invalid lines with their rejection reasons."""
    return rules.filter(F.col("dict_name").isNull()).select(
        *LINE_KEY_COLUMNS, "problem"
    )


def _read_rule_lines(
    landing: DataFrame,
    folder: str,
    column_names: Sequence[str],
    absent: dict | None = None,
) -> DataFrame:
    header = F.transform(
        "cells", lambda name: F.regexp_replace(name, HEADER_PREFIX, "")
    )
    return select_columns_by_header(
        parse_sheet_cells(landing, folder),
        build_identity_header_mapping(*column_names),
        header=header,
        absent=absent,
    )


def _build_rule_columns(
    dict_name: Column,
    values: Sequence[ColumnOrName],
    problem: str = "",
    **keys: ColumnOrName
) -> list[ColumnOrName]:
    return [
        dict_name.alias("dict_name"),
        *(null_to_empty(keys.get(name, F.lit(""))).alias(name) for name in KEY_COLUMNS),
        *(
            null_to_empty(value).alias(name)
            for name, value in zip(VALUE_COLUMNS, values, strict=True)
        ),
        *LINE_KEY_COLUMNS,
        F.when(dict_name.isNull(), problem).alias("problem"),
    ]
