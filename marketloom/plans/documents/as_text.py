"""Load documents with unknown schemas into all-text tables, scanning every document rather than a sample."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.document_text import parse_document_fields
from marketloom.functions.documents import object_fields
from marketloom.functions.text import remove_separators
from marketloom.plans.documents.typed import (
    parse_and_materialize,
    report_unparseable_documents,
)
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.warehouse import load_table
from marketloom.sources.wide_text import WideTextTable


def load_as_raw_text(
    documents: DataFrame, target_path: str, report_path: str
) -> WideTextTable:
    """Append documents with one column per field, keeping nested values as JSON and removing tabs and line breaks."""
    cleaned_fields = F.transform_values(
        object_fields("body"), lambda _, text: remove_separators(text)
    )
    return _append_documents(
        parse_and_materialize(documents, cleaned_fields),
        target_path,
        lambda df: report_unparseable_documents(df, report_path),
    )


def sync_as_readable_text(
    documents: DataFrame, target_path: str, report_path: str
) -> WideTextTable:
    """Append documents with one column per field, formatted as readable text.

    Numbers use plain notation, ids and dates are unwrapped, and arrays are formatted as lists.
    The schema evolves: new fields become new columns, which are null for existing rows. The report
    lists unparseable documents and the ``field_name`` of any value with too many digits to store.
    """

    def write_report(parsed_df: DataFrame) -> None:
        invalid_df = parsed_df.filter(F.isnull("fields") | (F.size("unstorable") > 0))
        write_csv(
            invalid_df.select(
                "collection_name",
                "doc_no",
                F.explode_outer("unstorable").alias("field_name"),
            ),
            report_path,
        )

    formatted_df = parse_document_fields(documents, "body").select(
        "doc_no", "collection_name", "fields", "unstorable"
    )
    return _append_documents(materialize(formatted_df), target_path, write_report)


def documents_inferred_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all collections into a new all-text table with one column per distinct field."""
    documents = load_table(spark, data_dir, "crawl_documents")
    return load_as_raw_text(
        documents,
        new_scratch_path(spark, "documents"),
        new_scratch_path(spark, "report"),
    ).read()


def documents_evolving_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the video collections into one all-text table with schema evolution and return its non-null cells."""
    videos = load_table(spark, data_dir, "crawl_documents").filter(
        F.col("collection_name").startswith("vid_")
    )
    table = sync_as_readable_text(
        videos, new_scratch_path(spark, "documents"), new_scratch_path(spark, "report")
    )
    return table.read_cells("field_name", "field_text").drop("collection_name")


def _append_documents(
    parsed_df: DataFrame, target_path: str, write_report: Callable[[DataFrame], None]
) -> WideTextTable:
    table = WideTextTable(parsed_df.sparkSession, target_path)
    valid_df = parsed_df.filter(F.isnotnull("fields")).select(
        "doc_no", "collection_name", "fields"
    )
    run_in_parallel(
        parsed_df.sparkSession,
        lambda: table.append(valid_df),
        lambda: write_report(parsed_df),
    )
    return table
