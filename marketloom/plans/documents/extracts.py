"""Extract values from documents and profile their fields."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.dates import compact_date
from marketloom.functions.documents import (
    JSON_TYPES,
    get_json_type,
    parse_marked_fields,
    get_object_fields,
    text_of,
    get_value_at_path,
)
from marketloom.functions.text import format_array, empty_to_null
from marketloom.operators.frames import with_columns_evaluated_once
from marketloom.operators.joins import lookup_join
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table

SHOP_PATHS = {"shop_name": "name", "shop_id": "id", "city": "geo.city"}


def filter_collections_by_date(
    documents: DataFrame, prefix: str, first: date, last: date
) -> DataFrame:
    """Filter to collections named ``<prefix>_yyyyMMdd...`` dated from ``first`` to ``last``, inclusive."""
    collection_name = F.col("collection_name")
    collection_date = compact_date(F.substring(collection_name, len(prefix) + 2, 8))
    return documents.filter(
        collection_name.startswith(f"{prefix}_") & collection_date.between(first, last)
    )


def extract_document_ids(
    documents: DataFrame,
    target_path: str,
    report_path: str,
    *,
    prefix: str,
    first: date,
    last: date,
    path: str,
) -> DataFrame:
    """Append the id at a dotted ``path`` of each document in the selected daily collections and return the table.

    The report counts inserted ids and documents skipped for having no id.
    """
    spark = documents.sparkSession
    filtered_df = filter_collections_by_date(documents, prefix, first, last)
    extracted_df = with_columns_evaluated_once(
        filtered_df, item_id=get_value_at_path(parse_marked_fields("body"), path)
    )
    keys_df = materialize(
        extracted_df.select(
            "doc_no",
            "collection_name",
            F.lit(prefix).alias("key_name"),
            empty_to_null("item_id").alias("item_id"),
        )
    )
    counts_df = keys_df.selectExpr(
        "count(item_id) AS inserted", "count_if(item_id IS NULL) AS skipped"
    )
    table = StoredTable(spark, target_path)
    run_in_parallel(
        spark,
        lambda: table.append(keys_df.dropna(subset=["item_id"])),
        lambda: write_csv(counts_df, report_path),
    )
    return table.read()


def profile_fields(documents: DataFrame) -> DataFrame:
    """Return present, null and absent counts and the observed JSON types per collection and top-level field."""

    def describe_field(name: Column) -> Column:
        return F.struct(
            name.alias("field_name"), get_json_type(F.col("fields")[name]).alias("kind")
        )

    # Append a null field name to get the document count in the same pass.
    field_names = F.array_append(
        F.array_distinct(F.map_keys("fields")), F.lit(None).cast("string")
    )
    observed_types = [
        F.when(F.bool_or(F.col("kind") == json_type), json_type)
        for json_type in JSON_TYPES
    ]
    counts_df = materialize(
        _parse_documents(documents)
        .select("collection_name", F.inline(F.transform(field_names, describe_field)))
        .groupBy("collection_name", "field_name")
        .agg(
            F.count("*").alias("present_count"),
            F.count_if(F.isnull("kind")).alias("null_count"),
            F.concat_ws(",", *observed_types).alias("kinds"),
        )
    )
    totals_df = counts_df.filter(F.isnull("field_name")).selectExpr(
        "collection_name", "present_count AS documents"
    )
    return lookup_join(
        counts_df.filter(F.isnotnull("field_name")), totals_df, ["collection_name"]
    ).selectExpr(
        "collection_name",
        "field_name",
        "present_count",
        "null_count",
        "documents - present_count AS absent_count",
        "kinds",
    )


def flatten_shops(documents: DataFrame) -> DataFrame:
    """Flatten nested shop fields and format tags as text. All are null if the body is unparseable."""
    tags = F.col("fields")["tags"]
    shop = F.col("shop")
    array_text = format_array(F.transform(F.from_json(tags, "array<string>"), text_of))
    tags_text = F.when(get_json_type(tags) == "array", array_text).when(
        get_json_type(tags) == "string", text_of(tags)
    )
    shop_columns = [
        get_value_at_path(shop, path).alias(name) for name, path in SHOP_PATHS.items()
    ]
    shops = with_columns_evaluated_once(
        _parse_documents(documents), shop=get_object_fields(F.col("fields")["shop"])
    )
    return shops.select("doc_no", *shop_columns, tags_text.alias("tags_text"))


def documents_dated_key_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract item ids from the daily price collections in a date range into one key table."""
    return extract_document_ids(
        load_table(spark, data_dir, "crawl_documents"),
        new_scratch_path(spark, "keys"),
        new_scratch_path(spark, "report"),
        prefix="jdprice",
        first=date(2025, 1, 1),
        last=date(2025, 11, 4),
        path="itemid",
    )


def documents_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and JSON types of each collection's top-level fields."""
    return profile_fields(load_table(spark, data_dir, "crawl_documents"))


def documents_nested_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the video documents' nested shop fields and format their tag arrays as text."""
    documents = load_table(spark, data_dir, "crawl_documents")
    return flatten_shops(documents.filter(F.col("collection_name").startswith("vid_")))


def _parse_documents(documents: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(documents, fields=parse_marked_fields("body"))
