"""Check executed Spark plans for the optimizations that keep jobs fast on large, skewed tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketloom.functions.dates import in_month_range
from marketloom.operators.joins import fan_out_join, lookup_join, salted_left_join
from marketloom.operators.lookups import Lookup, apply_lookups
from marketloom.operators.series import expand_to_daily_calendar
from marketloom.plans.labels.dictionaries import get_latest_entries
from marketloom.plans.labels.relabel import apply_label_dictionaries
from marketloom.plans.listings.extracts import categorize_listings
from marketloom.plans.reconcile.repair import reconcile_row_differences
from marketloom.plans.reconcile.totals import reconcile_by_month
from marketloom.plans.summary.build import join_feed_with_detail
from marketloom.plans.summary.refresh import MonthlyRefresh
from marketloom.plans.transfer.upsert import upsert
from marketloom.runtime.scratch import materialize
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table
from tests.support import (
    at,
    list_data_files,
    create_landed_files_df,
    rows,
    settings,
    measure_shuffle_bytes,
    stored,
    table,
)

# Simulate terabyte-scale behavior on a few megabytes: disable auto-broadcast and lower the AQE size thresholds.
SMALL_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
# Pad each row with a long, incompressible string so that it dominates the shuffle size.
PADDING_EXPR = "array_join(transform(sequence(1, 16), part -> sha2(concat(id, '/', part), 256)), '')"


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which one key accounts for a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(90_000, numPartitions=8).select(
        key.alias("key"), F.expr("md5(string(id)) AS text")
    )


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_applies_when_lookup_is_aggregated(spark, lopsided, how):
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        assert "skew=true" in get_final_plan(
            lookup_join(lopsided, lopsided.groupBy("key").count(), ["key"], how)
        )


def test_skew_join_applies_when_lookup_is_empty_at_runtime(spark, lopsided):
    empty_df = lopsided.groupBy("key").count().filter("count > 90000")
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        assert "skew=true" in get_final_plan(lookup_join(lopsided, empty_df, ["key"]))


def test_fan_out_join_distributes_hot_key_without_broadcast(spark):
    days_df = spark.range(400).selectExpr("id DIV 400 AS key", "id AS day")
    formulas_df = spark.range(9).selectExpr("id DIV 400 AS key", "id AS formula")
    joined_df = fan_out_join(days_df, formulas_df, ["key"], "day")
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3600
    assert max(partition_sizes) < 1800
    assert "Broadcast" not in get_final_plan(joined_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, lopsided, place):
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        stored(lopsided.withColumn("key", F.col("key") % 20), place("t"), "key")
    assert len(list_data_files(place("t/key=0"))) > 2


def test_categorize_listings_evaluates_udf_once_without_shuffle(spark, sample):
    listings_df, rules_df = (
        load_table(spark, sample, name) for name in ("o2o_listings", "keyword_rules")
    )
    plan = get_final_plan(
        categorize_listings(listings_df.filter("mark = 'eleme'"), rules_df)
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "EqualTo(mark,eleme)" in plan


@pytest.mark.parametrize("query", [reconcile_by_month, reconcile_row_differences])
def test_reconciliation_shuffles_partial_aggregates_once(spark, sample, query):
    plan = get_final_plan(query(spark, sample))
    assert plan.count("Exchange") == 1
    assert "partial_" in plan and "Join" not in plan and "item_name" not in plan


def test_month_range_filter_is_pushed_down(spark, sample):
    filtered_df = load_table(spark, sample, "sales_detail").filter(
        in_month_range("add_date", "202401", "202402")
    )
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(add_date",
        get_final_plan(filtered_df),
    )


def test_month_filter_prunes_partitions(spark, sample, place):
    listings = StoredTable(
        spark, stored(load_table(spark, sample, "o2o_listings"), place("t"), "pt_ym")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(
            r"PartitionFilters: \[[^]]*202601",
            get_final_plan(listings.read().filter("pt_ym = '202601'")),
        )


def test_calendar_is_generated_after_last_shuffle(spark):
    observations_df = spark.range(3).withColumns(
        {"day": F.lit(date(2024, 1, 5)), "value": F.lit(1.0)}
    )
    plan = get_final_plan(
        expand_to_daily_calendar(
            observations_df,
            observations_df.select("id"),
            date(2024, 1, 1),
            date(2024, 12, 31),
        )
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Generate") < plan.index("Exchange")


def test_relabeling_joins_summary_three_times(spark, sample):
    summary_df, history_df = (
        load_table(spark, sample, name)
        for name in ("market_summary", "mapping_history")
    )
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        assert (
            get_final_plan(
                apply_label_dictionaries(summary_df, get_latest_entries(history_df))
            ).count("Join")
            == 3
        )


def test_item_and_brand_lookups_shuffle_wide_rows_once(spark):
    wide_df = spark.range(2000).selectExpr(
        "string(id) AS item_id", "string(id) AS shop", f"{PADDING_EXPR} AS item_name"
    )
    summary_df = materialize(
        table(spark, "market_summary", {}).drop(*wide_df.columns).crossJoin(wide_df)
    )
    labels_df = spark.range(2000).selectExpr(
        "string(id) AS key1", "md5(string(id)) AS value1"
    )
    dictionaries_df = table(
        spark,
        "mapping_history",
        {"dict_name": "item_category"},
        {"dict_name": "shop_brand"},
    )
    entries_df = materialize(
        dictionaries_df.drop(*labels_df.columns).crossJoin(labels_df)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        baseline_bytes = measure_shuffle_bytes(
            spark, summary_df.repartition("item_id").collect
        )
        assert (
            measure_shuffle_bytes(
                spark,
                lambda: apply_label_dictionaries(summary_df, entries_df).collect(),
            )
            < 1.6 * baseline_bytes
        )


@pytest.mark.parametrize(
    ("label_length", "is_broadcast"), [(10, True), (10_000, False)]
)
def test_labels_joined_by_row_id_are_broadcast_only_if_small_uncompressed(
    spark, label_length, is_broadcast
):
    names_df = materialize(
        spark.range(2000).selectExpr("id", "'a' AS name", "'' AS label")
    )
    entries_df = spark.range(1).selectExpr(
        "'a' AS name", f"repeat('x', {label_length}) AS label"
    )
    labeled_df = apply_lookups(
        names_df,
        [Lookup("names", entries_df, {"name": "name"})],
        ["label"],
        "source",
        row_id="id",
    )
    assert ("Broadcast" in get_final_plan(labeled_df)) == is_broadcast


def test_rows_excluded_from_lookup_do_not_cause_skew(spark):
    names_df = spark.range(4000).selectExpr(
        "id", "if(id % 10 = 0, string(id), '') AS name", "'old' AS label"
    )
    lookup = Lookup(
        "names",
        names_df.filter("name != ''"),
        {"name": "name"},
        only_if=F.col("name") != "",
    )
    with settings(
        spark, SMALL_CLUSTER_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        counts_df = (
            apply_lookups(names_df, [lookup], ["label"], "source")
            .groupBy(F.spark_partition_id(), "source")
            .count()
        )
        assert max(row["count"] for row in counts_df.collect()) < 300


def test_key_combinations_are_not_broadcast_despite_small_file_size(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr("marketloom.operators.lookups.materialize", materialize_spy)
    names_df = (
        spark.range(2500)
        .coalesce(1)
        .selectExpr("string(id % 50) AS a", "string(id DIV 50) AS b", "'' AS label")
    )
    entries_df = materialize(
        spark.range(10, 5000).selectExpr(
            "string(id) AS name", "md5(string(id)) AS label"
        )
    )
    lookups = [Lookup(column, entries_df, {"name": column}) for column in "ab"]
    labeled_df = apply_lookups(materialize(names_df), lookups, ["label"], "source")
    assert rows(labeled_df.groupBy("source").count()) == [
        ("a", 2000),
        ("b", 400),
        ("none", 100),
    ]
    assert re.findall("BuildLeft|BuildRight", "".join(plans)) == ["BuildRight"]


@pytest.mark.parametrize("dictionary", ["item_brand", "shop_brand"])
@pytest.mark.parametrize(("label_length", "shuffled_joins"), [(10, 0), (10_000, 1)])
def test_labels_are_broadcast_only_if_small_uncompressed(
    spark, dictionary, label_length, shuffled_joins
):
    keys_df = spark.range(2000).selectExpr("string(id) AS key")
    label = "x" * label_length
    summary_df = (
        table(spark, "market_summary", {})
        .crossJoin(keys_df)
        .withColumns({"item_id": keys_df.key, "shop": keys_df.key})
    )
    template_df = table(
        spark, "mapping_history", {"dict_name": dictionary, "value1": label}
    )
    entries_df = template_df.crossJoin(keys_df).withColumn("key1", keys_df.key)
    labeled_df = apply_label_dictionaries(
        materialize(summary_df), materialize(entries_df)
    )
    assert get_final_plan(labeled_df).count("SortMergeJoin") == shuffled_joins
    assert rows(labeled_df.groupBy("brand_source", "brand_cnen").count()) == [
        (dictionary, label, 2000)
    ]


def test_monthly_backfill_does_not_broadcast_labels_with_large_uncompressed_size(
    spark, place, monkeypatch
):
    plans, original_update = [], StoredTable.update

    def update_spy(target, df):
        plans.append(get_final_plan(df))
        original_update(target, df)

    monkeypatch.setattr(StoredTable, "update", update_spy)
    item = {"channel": "京东", "pt_ym": "202601"}
    shop = "x" * 10_000
    items_df = spark.range(2000).selectExpr("string(id) AS item_id")
    summary_df = (
        table(spark, "market_summary", item, item | {"shop": shop})
        .drop("item_id")
        .crossJoin(items_df)
    )
    path = stored(summary_df, place("cycle/summary"), "pt_ym")
    MonthlyRefresh(
        create_landed_files_df(spark),
        summary_df,
        place("history"),
        place("cycle"),
        at("2026-02-01"),
    ).backfill()
    assert ["Broadcast" in plan for plan in plans] == [False]
    assert rows(StoredTable(spark, path).read().groupBy("shop").count()) == [
        (shop, 4000)
    ]


def test_salted_join_distributes_hot_key_and_matches_left_join(spark):
    left = spark.range(90).selectExpr(
        "if(id = 89, NULL, greatest(id, 59)) AS key", "id AS own"
    )
    right = spark.range(70).selectExpr("greatest(id, 59) AS key", "id AS partner")
    with settings(
        spark, SMALL_CLUSTER_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_left_join(
            left, right, ["key"], "partner", pairs_per_salt=100
        )
        assert rows(joined_df) == rows(left.join(right, "key", "left"))
        assert (
            max(
                count
                for _, count in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 900
        )


def test_feed_join_does_not_rescan_sales_detail(spark, sample):
    feed_df, detail_df = (
        load_table(spark, sample, name) for name in ("item_feed", "sales_detail")
    )
    assert not any(
        "sales_detail" in path
        for path in join_feed_with_detail(feed_df, detail_df).inputFiles()
    )


def test_upsert_shuffles_only_matched_partitions_once_to_merge_and_once_to_write(
    spark, place
):
    target_df = spark.range(4000).selectExpr(
        "id", f"{PADDING_EXPR} AS text", "0 AS qty", "string(id % 4) AS pt_ym"
    )
    source_df = target_df.filter("pt_ym = '0'").withColumn(
        "qty", F.expr("int(id % 100 = 0)")
    )
    path = stored(target_df, place("t"), "pt_ym")
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        month_bytes = measure_shuffle_bytes(spark, source_df.repartition("id").collect)
        assert (
            measure_shuffle_bytes(
                spark, lambda: upsert(source_df, path, key=["id"], key_is_unique=True)
            )
            < 3.5 * month_bytes
        )


def test_upsert_uses_skew_join_for_hot_target_key(spark, lopsided, place, monkeypatch):
    plans, original_replace = [], StoredTable.replace

    def replace_spy(target, df):
        plans.append(get_final_plan(df))
        original_replace(target, df)

    path = stored(
        lopsided.withColumn("pt_ym", F.substring("text", 1, 1)), place("t"), "pt_ym"
    )
    source_df = spark.range(1001).selectExpr(
        "id AS key", "'new' AS text", "'0' AS pt_ym"
    )
    monkeypatch.setattr(StoredTable, "replace", replace_spy)
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        merged_df = upsert(source_df, path, key=["key"])
    assert ["skew=true" in plan for plan in plans] == [True]
    assert rows(merged_df.groupBy("action").count()) == [
        ("inserted", 1),
        ("updated", 90_000),
    ]
