"""Load schemaless goods documents into a table with a fixed schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from marketloom.functions.columns import case_when
from marketloom.functions.dates import iso_date, month_key
from marketloom.functions.documents import object_fields, object_id
from marketloom.functions.numbers import to_double, truncate_to_integer
from marketloom.functions.text import empty_to_null
from marketloom.operators.joins import lookup_join
from marketloom.operators.schema import align_to_schema, remove_tabs_and_newlines
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table

# Candidate date fields for a collection's documents, in priority order.
DATE_FIELDS = ("tdate", "createdate", "create_time")
# Warehouse field names abbreviate the Chinese word for "share".
SHARE_WORD, SHARE_ABBREVIATION = "占比", "zb"

GOODS_SCHEMA = """
    doc_no bigint, object_id string, title string, price double, sales_count int, live_zb string,
    pt_ym string, source_table string, pt_channel string"""
GOODS_FIELDS = {"sales_count": "sales", "live_zb": "直播zb"}


def load_typed_documents(
    documents: DataFrame,
    target_path: str,
    report_dir: str,
    *,
    channel: str,
    field_of: Mapping[str, str] | None = None,
) -> DataFrame:
    """Align documents to an existing table's schema, append them and return the table.

    Each column reads the field of the same name unless ``field_of`` maps it to another. Missing or
    unparseable values get their type's default, and extra fields are dropped. Collections with no
    date source and bodies that are not JSON objects are listed in separate reports.
    """
    spark = documents.sparkSession
    table = StoredTable(spark, target_path, ["pt_ym"])
    parsed_df = parse_and_materialize(documents, object_fields("body"))
    valid_df = parsed_df.filter(F.isnotnull("fields"))
    collections = materialize(_get_collection_date_sources(valid_df))
    has_date_source = F.isnotnull("date_field") | F.isnotnull("name_month")

    fields, schema = F.col("fields"), table.schema()
    document_month = month_key(
        iso_date(F.substring(fields[F.col("date_field")], 1, 10))
    )
    lineage = {
        "doc_no": F.col("doc_no"),
        "object_id": object_id(fields),
        "pt_ym": F.nvl2("date_field", document_month, "name_month"),
        "source_table": F.col("collection_name"),
        "pt_channel": F.lit(channel),
    }
    output_columns = {
        field.name: _extract_field_value(field, field_of or {}) for field in schema
    } | lineage
    output_df = lookup_join(
        valid_df, collections.filter(has_date_source), ["collection_name"], "inner"
    )
    output_df = output_df.select(
        *(value.alias(name) for name, value in output_columns.items())
    )
    run_in_parallel(
        spark,
        lambda: table.append(
            remove_tabs_and_newlines(align_to_schema(output_df, schema))
        ),
        lambda: write_csv(
            collections.filter(~has_date_source).select("collection_name"),
            f"{report_dir}/rejected_collections",
        ),
        lambda: report_unparseable_documents(
            parsed_df, f"{report_dir}/unreadable_documents"
        ),
    )
    return table.read()


def parse_and_materialize(documents: DataFrame, fields: Column) -> DataFrame:
    """Replace each body with its parsed ``fields`` and materialize the result to avoid re-parsing downstream."""
    return materialize(
        documents.select("doc_no", "collection_name", fields.alias("fields"))
    )


def report_unparseable_documents(parsed_df: DataFrame, report_path: str) -> None:
    """Write a CSV report of documents whose ``fields`` column is null."""
    write_csv(
        parsed_df.filter(F.isnull("fields")).select("collection_name", "doc_no"),
        report_path,
    )


def documents_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load goods documents into a typed, month-partitioned table with default values and lineage columns."""
    goods = load_table(spark, data_dir, "crawl_documents").filter(
        F.col("collection_name").startswith("vid_goods")
    )
    target_path = new_scratch_path(spark, "goods")
    StoredTable(spark, target_path, ["pt_ym"]).create_if_absent(GOODS_SCHEMA)
    return load_typed_documents(
        goods,
        target_path,
        new_scratch_path(spark, "reports"),
        channel="tiktok",
        field_of=GOODS_FIELDS,
    )


def _get_collection_date_sources(valid_df: DataFrame) -> DataFrame:
    """Return, per collection, the highest-priority date field in any document and the month in the collection name."""
    date_field = case_when(
        (F.bool_or(F.map_contains_key("fields", name)), name) for name in DATE_FIELDS
    )
    name_month = empty_to_null(
        F.regexp_extract("collection_name", r"_([0-9]{6})[0-9]{2}\z", 1)
    )
    return valid_df.groupBy("collection_name").agg(
        date_field.alias("date_field"), name_month.alias("name_month")
    )


def _extract_field_value(
    target_field: StructField, field_of: Mapping[str, str]
) -> Column:
    source_name = field_of.get(target_field.name, target_field.name)
    aliases = dict.fromkeys(
        [source_name.replace(SHARE_ABBREVIATION, SHARE_WORD), source_name]
    )
    text = F.coalesce(*(F.col("fields")[alias] for alias in aliases))
    if isinstance(target_field.dataType, IntegralType):
        # Unlike sheets, JSON may represent integers in scientific notation.
        return F.coalesce(
            truncate_to_integer(text, target_field.dataType),
            to_double(text).try_cast(target_field.dataType),
        )
    return text
