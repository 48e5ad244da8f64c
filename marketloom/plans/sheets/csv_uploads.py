"""Load CSV uploads with arbitrary headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.delimited import (
    disambiguate_names_ignore_case,
    last_index_of,
    suffix_duplicate_names,
    sanitize_column_names,
)
from marketloom.functions.text import (
    BYTE_ORDER_MARK,
    empty_to_null,
    null_to_empty,
    trimmed,
    remove_characters,
)
from marketloom.operators.csv_records import (
    assemble_records,
    assign_lines_to_records,
    with_field_count,
)
from marketloom.operators.joins import lookup_join
from marketloom.operators.sheets import LINE_KEY_COLUMNS, get_folder_lines
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.scratch import materialize, new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table
from marketloom.sources.wide_text import WideTextTable

ROW_ID_COLUMN = "id"
UPLOAD_SCHEMA = """
    file_path string, line_no int,
    item_id string, item_name string, price string, qty string, shop string, note string"""


class UploadTables:
    """Stores CSV files of any schema in one wide table, with a string column per sanitized column name.

    A second table records each file's columns in their original order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.records = WideTextTable(spark, f"{root}/records")
        self.columns = StoredTable(spark, f"{root}/columns")

    def table_of(self, file_path: str) -> DataFrame:
        """Return one file's records with only its own columns, prepending a sequential ``id`` if it had none."""
        file_filter = F.col("file_path") == file_path
        column_mapping = self.records.field_columns()
        file_columns = (
            self.columns.read()
            .filter(file_filter)
            .select("column_no", "column_name")
            .distinct()
            .collect()
        )
        names = [name for _, name in sorted(file_columns)]
        names = (
            names if ROW_ID_COLUMN in map(str.lower, names) else [ROW_ID_COLUMN, *names]
        )
        return (
            self.records.read()
            .filter(file_filter)
            .select(*(F.col(column_mapping[name]).alias(name) for name in names))
        )

    def cells(self) -> DataFrame:
        """Return ``(file_path, record_no, column_no, column_name, cell)`` for the columns in each file's header."""
        cells = self.records.read_cells("column_name", "cell")
        matched_cells = lookup_join(
            cells, self.columns.read().distinct(), ["file_path", "column_name"], "inner"
        )
        return matched_cells.select(
            "file_path", "record_no", "column_no", "column_name", "cell"
        )


def load_ragged_files(
    raw_lines: DataFrame, target_path: str, *, delimiter: str = ","
) -> UploadTables:
    """Append CSV records under sanitized column names, padding or truncating each to its header's field count.

    Records from a file without an id column get a sequential ``id``.
    """
    lines = assign_lines_to_records(raw_lines)
    uploads = UploadTables(raw_lines.sparkSession, target_path)
    headers = assemble_records(lines.filter("record_no = 0"), delimiter).select(
        "file_path", sanitize_column_names("cells").alias("names")
    )
    headers = materialize(
        headers.withColumn(
            "names", disambiguate_names_ignore_case(suffix_duplicate_names("names"))
        )
    )
    columns = headers.select(
        "file_path", F.posexplode("names").alias("index", "column_name")
    )
    columns = columns.selectExpr("file_path", "index + 1 AS column_no", "column_name")

    has_id = F.exists("names", lambda name: F.lower(name) == ROW_ID_COLUMN)
    field_names = F.when(has_id, F.col("names")).otherwise(
        F.array_append("names", ROW_ID_COLUMN)
    )
    field_values = F.transform(
        "names",
        lambda _, index: remove_characters(
            null_to_empty(F.get("cells", index)), "\r\n"
        ),
    )
    field_values = F.slice(
        F.array_append(field_values, F.col("record_no").cast("string")),
        1,
        F.size(field_names),
    )
    records = lookup_join(
        assemble_records(lines.filter("record_no > 0"), delimiter),
        headers,
        ["file_path"],
    )
    records = records.select(
        "file_path",
        "record_no",
        F.map_from_arrays(field_names, field_values).alias("fields"),
    )
    run_in_parallel(
        raw_lines.sparkSession,
        lambda: uploads.records.append(
            records, names=headers.select(F.explode(field_names))
        ),
        lambda: uploads.columns.append(columns),
    )
    return uploads


def append_validated_files(
    raw_lines: DataFrame, target_path: str, report_dir: str, *, delimiter: str = ","
) -> DataFrame:
    """Append CSV files by column name to an existing table of string columns, and return the table.

    A file with duplicate or unknown column names is rejected entirely. Empty lines and records with
    the wrong field count are skipped. Rejected files and skipped records are reported in ``report_dir``.
    """
    table = StoredTable(raw_lines.sparkSession, target_path)
    target_columns = table.schema().names
    data_columns = [name for name in target_columns if name not in LINE_KEY_COLUMNS]
    lines = assign_lines_to_records(raw_lines)

    names = F.transform(
        "cells", lambda name: trimmed(F.replace(name, F.lit(BYTE_ORDER_MARK)))
    )
    headers = materialize(
        assemble_records(lines.filter("record_no = 0"), delimiter).select(
            "file_path", names.alias("names")
        )
    )
    unknown_columns = F.array_except("names", F.lit(data_columns))
    has_duplicate_names = F.size(F.array_distinct("names")) < F.size("names")
    is_rejected = (F.size(unknown_columns) > 0) | has_duplicate_names
    rejected_files = headers.filter(is_rejected).select(
        "file_path",
        F.array_join(unknown_columns, ", ").alias("unknown_columns"),
        has_duplicate_names.alias("repeats_a_name"),
    )

    # Validate records before assembling them: an unclosed quote can make one record span the rest of the file.
    lines_with_field_count = with_field_count(lines.filter("record_no > 0"), delimiter)
    data_lines = lookup_join(
        lines_with_field_count, headers.filter(~is_rejected), ["file_path"], "inner"
    )
    is_empty = F.col("is_whole") & (F.col("text") == "")
    skip_reason = F.when(is_empty, "empty line").when(
        F.col("width") != F.size("names"), "wrong width"
    )
    skipped_records = (
        data_lines.filter("line_no = first_line")
        .select(*LINE_KEY_COLUMNS, skip_reason.alias("problem"))
        .dropna()
    )
    column_exprs = {
        name: empty_to_null(trimmed(F.get("cells", last_index_of("names", name))))
        for name in data_columns
    }
    valid_records = assemble_records(data_lines.filter(skip_reason.isNull()), delimiter)
    valid_records = valid_records.select(
        *(column_exprs.get(name, F.col(name)).alias(name) for name in target_columns)
    )
    run_in_parallel(
        raw_lines.sparkSession,
        lambda: table.append(valid_records),
        lambda: write_csv(rejected_files, f"{report_dir}/rejected_files"),
        lambda: write_csv(skipped_records, f"{report_dir}/skipped_records"),
    )
    return table.read()


def csv_ragged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV uploads, including multiline and ragged records, and return their cells with sanitized column names."""
    return load_ragged_files(
        _load_upload_lines(spark, data_dir), new_scratch_path(spark, "uploads")
    ).cells()


def csv_validated_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the CSV uploads whose headers are compatible with the target schema, and return the table."""
    target_path = new_scratch_path(spark, "uploads")
    StoredTable(spark, target_path).create_if_absent(UPLOAD_SCHEMA)
    return append_validated_files(
        _load_upload_lines(spark, data_dir),
        target_path,
        new_scratch_path(spark, "reports"),
    )


def _load_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_folder_lines(load_table(spark, data_dir, "landing_lines"), "csv_drop")
