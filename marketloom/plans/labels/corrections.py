"""Apply correction sheets to the summary table and record them in the dictionary history."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.dedupe import first_per_key
from marketloom.operators.frames import union_by_name
from marketloom.operators.joins import lookup_join
from marketloom.operators.lookups import Lookup, apply_lookups, build_label_updates
from marketloom.operators.sheets import LINE_KEY_COLUMNS
from marketloom.plans.labels.dictionaries import (
    KEY_COLUMNS,
    get_dictionary_entries,
    alias_value_columns,
)
from marketloom.plans.labels.rule_sheets import (
    to_history_rows,
    brand_rules,
    category_rules,
    item_rules,
    unusable_lines,
)
from marketloom.plans.vocabulary import (
    BRAND_LABELS,
    CATEGORY_LABELS,
    DOUYIN,
    TAOBAO,
    TMALL,
)
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import StoredTable, create_working_copy
from marketloom.sources.warehouse import load_table

DEFAULT_RUN_TIME = datetime(2026, 2, 1, tzinfo=UTC)
ITEM_MONTH_KEY_COLUMNS = ["channel", "item_id", "pt_ym"]
# Maps each item rule kind to the labels it sets and the audit column that records the applied sheet.
ITEM_RULE_KINDS = {
    "item_brand": (BRAND_LABELS, "brand_file"),
    "item_category": (CATEGORY_LABELS, "category_file"),
}


@dataclass(frozen=True)
class LabelStore:
    """Output paths for a correction run.

    With ``audit``, the summary also retains the columns that record which rule last set a row's labels.
    """

    summary: str
    history: str
    lookups: str
    reports: str
    audit: bool = False


def with_brand_rules(summary: DataFrame, lookup: DataFrame) -> DataFrame:
    """Set brand labels by feed brand name, in priority order: feed C (Douyin only), feed A, feed B."""
    entries = get_dictionary_entries(lookup, "brand", BRAND_LABELS)
    is_feed_a_or_b = F.col("pt_channel").isin("feed_a", "feed_b")
    lookups = [
        Lookup(
            feed,
            entries,
            {"key1": f"{feed}_brand"},
            condition & (F.col(f"{feed}_brand") != ""),
        )
        for feed, condition in {
            "c": F.col("channel") == DOUYIN,
            "a": is_feed_a_or_b,
            "b": is_feed_a_or_b,
        }.items()
    ]
    return apply_lookups(summary, lookups, BRAND_LABELS, "matched_by")


def with_category_rules(summary: DataFrame, lookup: DataFrame) -> DataFrame:
    """Set categories by feed A's path; on Taobao and Tmall, fall back to feed B's subcategory, then category."""
    path_entries = get_dictionary_entries(lookup, "a_category", CATEGORY_LABELS)
    name_entries = get_dictionary_entries(lookup, "b_category", CATEGORY_LABELS)
    is_mall_channel = F.col("channel").isin(TAOBAO, TMALL)
    lookups = [
        Lookup(
            "path",
            path_entries,
            {"channel": "channel", "key1": "a_root", "key2": "a_mid", "key3": "a_sub"},
        ),
        Lookup(
            "name2",
            name_entries,
            {"channel": "channel", "key1": "b_category2"},
            is_mall_channel,
        ),
        Lookup(
            "name1",
            name_entries,
            {"channel": "channel", "key1": "b_category1"},
            is_mall_channel,
        ),
    ]
    return apply_lookups(summary, lookups, CATEGORY_LABELS, "matched_by")


def apply_item_rules(summary: DataFrame, rules: DataFrame) -> DataFrame:
    """Override item labels within each rule's month range, preferring the last sheet's first matching line.

    Rules are resolved per item and month first, so overlapping rules cannot cause join fan-out.
    """
    matching_rules = (
        summary.select(*ITEM_MONTH_KEY_COLUMNS)
        .distinct()
        .join(rules.withColumnRenamed("key1", "item_id"), ["channel", "item_id"])
        .filter(F.col("pt_ym").between(F.col("ymbegin"), F.col("ymend")))
    )
    agg_exprs, updates = [], {}
    for kind, (labels, file_column) in ITEM_RULE_KINDS.items():
        precedence = F.struct(
            "file_path", -F.col("line_no"), *alias_value_columns(labels)
        )
        agg_exprs.append(
            F.max(F.when(F.col("dict_name") == kind, precedence)).alias(kind)
        )
        updates |= {
            **build_label_updates(kind, labels),
            file_column: F.col(f"{kind}.file_path"),
        }
    # Materialize to get size statistics, so a small result can be broadcast without shuffling the summary.
    resolved_rules = materialize(
        matching_rules.groupBy(*ITEM_MONTH_KEY_COLUMNS).agg(*agg_exprs)
    )
    return (
        lookup_join(summary, resolved_rules, ITEM_MONTH_KEY_COLUMNS)
        .withColumns(updates)
        .drop(*ITEM_RULE_KINDS)
    )


def apply_brand_sheets(
    landing: DataFrame, store: LabelStore, run_time: datetime
) -> DataFrame:
    """Overwrite the brand lookup, apply it to the summary, record the rules, and return the summary."""
    return _apply_name_rules(
        brand_rules(landing), with_brand_rules, "brand", store, run_time
    )


def apply_category_sheets(
    landing: DataFrame, store: LabelStore, run_time: datetime
) -> DataFrame:
    """Overwrite the path and name lookups, correct the summary, record the rules, and return the summary."""
    return _apply_name_rules(
        category_rules(landing), with_category_rules, "category", store, run_time
    )


def apply_item_sheets(
    landing: DataFrame, store: LabelStore, run_time: datetime
) -> DataFrame:
    """Validate all item sheets, apply and record the valid ones, and return the summary.

    If the summary is partitioned by month, only partitions in the valid sheets' overall range are rewritten.
    """
    rules = materialize(item_rules(landing))
    valid_rules = rules.filter(F.col("dict_name").isNotNull())
    summary_table = StoredTable(landing.sparkSession, store.summary)
    summary = summary_table.read()
    if "pt_ym" in summary_table.partition_by:
        start_month, end_month = valid_rules.agg(
            F.min("ymbegin"), F.max("ymend")
        ).first()
        summary = summary.filter(F.col("pt_ym").between(start_month, end_month))
    corrected = apply_item_rules(summary, valid_rules)
    summary_table.update(
        corrected if store.audit else corrected.select(*summary.columns)
    )
    _record_rule_history(rules, store.history, f"{store.reports}/item", run_time)
    return summary_table.read()


def record_sheets(
    landing: DataFrame, history_path: str, report_path: str, run_time: datetime
) -> DataFrame:
    """Append the rules from all sheets to the history, report invalid lines, and return the history."""
    rules = union_by_name(
        parse_rules(landing)
        for parse_rules in (brand_rules, category_rules, item_rules)
    )
    _record_rule_history(materialize(rules), history_path, report_path, run_time)
    return StoredTable(landing.sparkSession, history_path).read()


def brand_sheet_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the brand sheets, matching feed brand names in priority order, and return the brand labels."""
    summary = _run_on_scratch_copies(spark, data_dir, apply_brand_sheets)
    return summary.select(
        "item_id", "pt_ym", "pt_channel", "channel", *BRAND_LABELS, "matched_by"
    )


def category_sheet_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the category sheets, matching by path, subcategory, then category, and return the category labels."""
    summary = _run_on_scratch_copies(spark, data_dir, apply_category_sheets)
    return summary.select(
        "item_id", "pt_ym", "pt_channel", "channel", *CATEGORY_LABELS, "matched_by"
    )


def item_sheet_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the per-item overrides and return the summary's labels with their source sheets."""
    return _run_on_scratch_copies(spark, data_dir, apply_item_sheets).select(
        "item_id",
        "pt_ym",
        "channel",
        *BRAND_LABELS,
        *CATEGORY_LABELS,
        "brand_file",
        "category_file",
    )


def rule_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary history with all correction sheets appended as new, timestamped versions."""
    history_path = create_working_copy(
        load_table(spark, data_dir, "mapping_history"), "history"
    )
    landing = load_table(spark, data_dir, "landing_lines")
    return record_sheets(
        landing, history_path, new_scratch_path(spark, "report"), DEFAULT_RUN_TIME
    )


def _apply_name_rules(
    rules: DataFrame,
    apply_rules: Callable[[DataFrame, DataFrame], DataFrame],
    rule_kind: str,
    store: LabelStore,
    run_time: datetime,
) -> DataFrame:
    spark = rules.sparkSession
    rules = materialize(rules)
    valid_rules = rules.filter(F.col("dict_name").isNotNull()).drop("problem")
    lookup_table = StoredTable(spark, f"{store.lookups}/{rule_kind}", ["dict_name"])
    lookup_table.replace(
        first_per_key(valid_rules, ["dict_name", *KEY_COLUMNS], LINE_KEY_COLUMNS)
    )
    summary_table = StoredTable(spark, store.summary)
    summary = summary_table.read()
    corrected = apply_rules(summary, lookup_table.read())
    summary_table.update(
        corrected if store.audit else corrected.select(*summary.columns)
    )
    _record_rule_history(rules, store.history, f"{store.reports}/{rule_kind}", run_time)
    return summary_table.read()


def _record_rule_history(
    rules: DataFrame, history_path: str, report_path: str, run_time: datetime
) -> None:
    run_in_parallel(
        rules.sparkSession,
        lambda: StoredTable(rules.sparkSession, history_path).append(
            to_history_rows(rules, run_time)
        ),
        lambda: write_csv(unusable_lines(rules), report_path),
    )


def _run_on_scratch_copies(
    spark: SparkSession,
    data_dir: str,
    apply_sheets: Callable[[DataFrame, LabelStore, datetime], DataFrame],
) -> DataFrame:
    summary_path, history_path = run_in_parallel(
        spark,
        lambda: create_working_copy(
            load_table(spark, data_dir, "market_summary"), "summary"
        ),
        lambda: create_working_copy(
            load_table(spark, data_dir, "mapping_history"), "history"
        ),
    )
    store = LabelStore(
        summary_path,
        history_path,
        new_scratch_path(spark, "lookups"),
        new_scratch_path(spark, "reports"),
        audit=True,
    )
    return apply_sheets(
        load_table(spark, data_dir, "landing_lines"), store, DEFAULT_RUN_TIME
    )
