"""Publish one search index of flat JSON documents per top-level category.

Each index is stored at ``<root>/index_key=<key>/slot=<0 or 1>/index_name=<level>_<key>_<run time>/`` as JSON Lines,
the format a search engine's bulk loader expects. Publishing is blue/green: the metadata points to each category's
current index, a new index is written directly to the inactive slot, readers switch when the metadata is updated,
and the old slot is then cleared. An interrupted run only leaves files in an inactive slot, which the next run clears.
"""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, among
from marketloom.functions.dates import year_of_month
from marketloom.operators.frames import create_literal_df, union_by_name
from marketloom.operators.joins import lookup_join
from marketloom.plans.search.metadata import get_indexable_rows, update_metadata
from marketloom.runtime.execution import JobResult, filter_by_unit, together_or_apart
from marketloom.runtime.filesystem import StoragePath
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.stored import (
    StoredTable,
    create_append_writer,
    create_partitioned_writer,
)
from marketloom.sources.warehouse import load_table

DOCUMENT_SCHEMA = """
    index_category string, category string, segment string, brand string, channel string,
    subchannel string, sale_year string, ym string, sale_value double, volume double,
    parm_category string, parm_segment string, parm_channelandsubchannel string"""
PUBLISHED_SCHEMA = (
    "index_category string, index_name string, load_time timestamp, slot int"
)
# Separates the parts of the composite filter fields.
PART_SEPARATOR = "__"


def index_key(category: ColumnOrName = "index_category") -> Column:
    """Build a lowercase ASCII key for a category, safe for index and folder names. A hash suffix keeps it unique."""
    slug = F.regexp_replace(F.lower(F.url_encode(category)), "[^a-z0-9]", "")
    return F.concat_ws(
        "-", F.substring(slug, 1, 60), F.substring(F.sha1(category), 1, 16)
    )


def build_search_documents(summary: DataFrame) -> DataFrame:
    """Build one search document for each summary row that has a top-level category."""
    return get_indexable_rows(summary).select(
        "index_category",
        F.col("category_2").alias("category"),
        F.col("category_3").alias("segment"),
        F.col("brand_cnen").alias("brand"),
        "channel",
        F.col("pt_channel").alias("subchannel"),
        year_of_month("pt_ym").alias("sale_year"),
        F.col("pt_ym").alias("ym"),
        F.zeroifnull("value_rmb").alias("sale_value"),
        F.zeroifnull("volume").alias("volume"),
        F.concat_ws(PART_SEPARATOR, "category_2", F.lit("1")).alias("parm_category"),
        F.concat_ws(PART_SEPARATOR, "category_2", "category_3").alias("parm_segment"),
        F.concat_ws(PART_SEPARATOR, "channel", "pt_channel", F.lit("")).alias(
            "parm_channelandsubchannel"
        ),
    )


def publish_indexes(
    summary: DataFrame,
    root: str,
    metadata: str,
    *,
    categories: Collection[str] | None = None,
    level: str = "item",
    run_time: datetime | None = None,
) -> JobResult:
    """Publish indexes for the given categories (default: all) and record each new index's name and load time.

    All indexes are written in a single job. If a category has no rows, its index is removed. A failed category
    keeps its previous index, is listed in the result, and does not block the others.
    """
    spark = summary.sparkSession
    run_time = run_time or datetime.now(UTC)
    is_selected = among("index_category", categories)
    documents = build_search_documents(summary).filter(is_selected)
    index_name = F.concat_ws(
        "_",
        F.lit(level),
        index_key(),
        F.lit(f"{run_time.astimezone(UTC):%Y%m%d%H%M%S}"),
    )
    new_indexes = (
        documents.select("index_category")
        .distinct()
        .withColumn("index_name", index_name)
    )
    publish_plan = new_indexes.join(
        _read_current_indexes(spark, metadata).filter(is_selected).drop("index_name"),
        "index_category",
        "full",
    )
    publish_plan = materialize(
        publish_plan.withColumns(
            {"index_key": index_key(), "slot": F.zeroifnull(1 - F.col("slot"))}
        )
    )
    if root_existed := StoragePath(spark, root).exists():
        _empty_slots(publish_plan, root)

    def write_documents(category: str | None) -> None:
        routed_documents = lookup_join(
            filter_by_unit(documents, "index_category", category),
            publish_plan,
            ["index_category"],
        )
        create_append_writer(
            routed_documents, ["index_key", "slot", "index_name"]
        ).json(root)

    failures = together_or_apart(new_indexes.select("index_category"), write_documents)
    succeeded = publish_plan.filter(~among("index_category", failures))
    update_metadata(
        succeeded.select(
            "index_category", "index_name", F.lit(run_time).alias("load_time"), "slot"
        ),
        metadata,
    )
    if root_existed:
        _empty_slots(succeeded.withColumn("slot", 1 - F.col("slot")), root)
    return JobResult(read_documents(spark, root, metadata), failures)


def get_index_folders(spark: SparkSession, root: str, metadata: str) -> dict[str, str]:
    """Return a mapping from index key to the folder of the current index."""
    current_indexes = (
        _read_current_indexes(spark, metadata)
        .select(index_key(), "slot", "index_name")
        .collect()
    )
    return {
        key: f"{root}/index_key={key}/slot={slot}/index_name={name}"
        for key, slot, name in current_indexes
    }


def read_documents(spark: SparkSession, root: str, metadata: str) -> DataFrame:
    """Read the documents of all current indexes."""
    folders = list(get_index_folders(spark, root, metadata).values())
    return spark.read.json(
        folders, DOCUMENT_SCHEMA, recursiveFileLookup=True, mode="FAILFAST"
    )


def check_index_counts(summary: DataFrame, root: str, metadata: str) -> DataFrame:
    """Reconcile each category's source row count with the document count of its current index.

    An index with a corrupt document, an unreadable file or a missing folder gets the status 'error'; the
    others are still checked.
    """
    index_counts = _count_stored_documents(
        summary.sparkSession, get_index_folders(summary.sparkSession, root, metadata)
    )
    source_counts = (
        get_indexable_rows(summary)
        .groupBy("index_category")
        .agg(F.count("*").alias("source_count"))
    )
    source_counts = source_counts.withColumn("index_key", index_key())
    difference = F.col("source_count") - F.col("index_count")
    status = (
        F.when(F.col("is_damaged"), "error")
        .when(difference == 0, "match")
        .when(difference > 0, "source_more")
        .otherwise("index_more")
    )
    return (
        source_counts.join(index_counts, "index_key", "left")
        .fillna(0, ["index_count"])
        .select(
            "index_category",
            "source_count",
            "index_count",
            difference.alias("difference"),
            status.alias("status"),
        )
    )


def search_index_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one search index per top-level category and read back the published documents."""
    summary = load_table(spark, data_dir, "market_summary")
    return publish_indexes(
        summary, new_scratch_path(spark, "indexes"), new_scratch_path(spark, "metadata")
    ).complete()


def _read_current_indexes(spark: SparkSession, metadata: str) -> DataFrame:
    """Read the category, name and slot of each index registered in the metadata."""
    table = StoredTable(spark, metadata)
    empty_df = create_literal_df(spark, [], PUBLISHED_SCHEMA)
    rows = union_by_name([empty_df, table.read()]) if table.exists() else empty_df
    return rows.select("index_category", "index_name", "slot").dropna()


def _empty_slots(slots: DataFrame, root: str) -> None:
    """Clear the slots in a single job by overwriting each partition with one blank line."""
    writer = create_partitioned_writer(
        slots.select("index_key", "slot", F.lit("").alias("line")),
        ["index_key", "slot"],
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(root)


def _count_stored_documents(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    counts_table = StoredTable(spark, new_scratch_path(spark, "counts"))
    counts_table.create_if_absent(
        "index_key string, index_count long, is_damaged boolean"
    )

    def append_counts(key: str | None) -> None:
        paths = list(folders.values()) if key is None else [folders[key]]
        documents = spark.read.json(
            paths, "index_category string", recursiveFileLookup=True
        )
        key_from_path = F.regexp_extract(
            "_metadata.file_path", ".*/index_key=([^/]*)/", 1
        ).alias("index_key")
        counts_table.append(
            documents.groupBy(key_from_path).agg(
                F.count("index_category").alias("index_count"),
                F.bool_or(F.isnull("index_category")).alias("is_damaged"),
            )
        )

    failures = together_or_apart(
        create_literal_df(spark, zip(folders), "index_key string"), append_counts
    )
    unreadable_indexes = create_literal_df(
        spark, [(key, True) for key in failures], "index_key string, is_damaged boolean"
    )
    return union_by_name([counts_table.read(), unreadable_indexes])
