"""Assemble CSV records, including multi-line records, from numbered lines.

Spark's multi-line CSV reader processes each file in a single task. This module uses quote parity instead:
a line starts a record if and only if an even number of quotes precedes it in the file. Files are split
into chunks, and each chunk numbers its records for both possible start states, outside and inside quotes.
One summary row per chunk then resolves the actual state, so the lines are shuffled only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.delimited import csv_fields, count_quotes
from marketloom.operators.frames import with_columns_evaluated_once
from marketloom.operators.joins import lookup_join
from marketloom.operators.ordering import LINES_PER_CHUNK
from marketloom.runtime.scratch import materialize

CHUNK_KEYS = ["file_path", "chunk"]


def assign_lines_to_records(lines: DataFrame) -> DataFrame:
    """Assign each line (``file_path``, ``line_no``, ``text``) to its CSV record.

    Adds the record's ``record_no`` (0 is the header) and ``first_line``. ``is_whole`` flags single-line records.
    """
    chunked = _number_records_by_quote_parity(lines)
    resolved = chunked.join(
        _compute_chunk_start_states(chunked), CHUNK_KEYS, "left"
    ).fillna(0, ["entry", "started_before"])
    return materialize(
        resolved.select(
            "file_path",
            (F.col("started_before") + _select_by_entry_parity("started") - 1)
            .cast("int")
            .alias("record_no"),
            F.coalesce(
                _select_by_entry_parity("first_line"), "first_line_before"
            ).alias("first_line"),
            "line_no",
            "text",
            ((F.col("parity") == F.col("entry")) & (F.col("quotes") % 2 == 0)).alias(
                "is_whole"
            ),
        )
    )


def with_field_count(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Add each record's field count (``width``) to :func:`assign_lines_to_records` output without assembling it."""
    requoted = F.when(
        F.col("line_no") > F.col("first_line"), F.concat(F.lit('"'), "text")
    ).otherwise(F.col("text"))
    line_counts = lines.withColumn(
        "delimiters", F.size(csv_fields(requoted, delimiter)) - 1
    )
    fragments = line_counts.filter("NOT is_whole")
    record_keys = ["file_path", "first_line"]
    totals = fragments.groupBy(*record_keys).agg(
        F.sum("delimiters").alias("delimiters")
    )
    combined = line_counts.filter("is_whole").unionByName(
        lookup_join(fragments.drop("delimiters"), totals, record_keys)
    )
    return combined.withColumn("width", F.col("delimiters") + 1).drop("delimiters")


def assemble_records(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Combine :func:`assign_lines_to_records` output into one row per record, with its fields in ``cells``.

    ``line_no`` is the record's first line.
    """
    record_cols = lines.drop("line_no", "text", "is_whole").columns
    ordered = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    multiline = (
        lines.filter("NOT is_whole")
        .groupBy(*record_cols)
        .agg(F.array_join(ordered.text, "\n").alias("text"))
    )
    records = (
        lines.filter("is_whole").select(*record_cols, "text").unionByName(multiline)
    )
    return with_columns_evaluated_once(
        records.withColumnRenamed("first_line", "line_no"),
        cells=csv_fields("text", delimiter),
    )


def _number_records_by_quote_parity(lines: DataFrame) -> DataFrame:
    """Add running record counts within each chunk for both start states: outside quotes (0) and inside quotes (1)."""
    chunk = F.floor(F.col("line_no") / LINES_PER_CHUNK).alias("chunk")
    chunked = lines.select(
        "file_path", chunk, "line_no", F.col("line_text").alias("text")
    )
    # Filter explicitly: Spark would infer this for only one side of the join and then shuffle the lines twice.
    chunked = chunked.filter(
        F.isnotnull("file_path") & F.isnotnull("chunk")
    ).repartition(*CHUNK_KEYS)
    window = (
        Window.partitionBy(*CHUNK_KEYS)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    quote_counts = chunked.withColumn("quotes", count_quotes("text"))
    quote_counts = quote_counts.withColumn(
        "parity", (F.sum("quotes").over(window) - F.col("quotes")) % 2
    )
    columns = {}
    for parity in (0, 1):
        start = F.when(F.col("parity") == parity, F.col("line_no"))
        columns |= {
            f"started_{parity}": F.count(start).over(window),
            f"first_line_{parity}": F.max(start).over(window),
        }
    return quote_counts.withColumns(columns)


def _compute_chunk_start_states(chunked: DataFrame) -> DataFrame:
    """Compute each chunk's starting quote parity (``entry``) and record offset, omitting each file's first chunk."""
    max_aggs = [
        F.max(name).alias(name)
        for name in ("started_0", "started_1", "first_line_0", "first_line_1")
    ]
    preceding = (
        Window.partitionBy("file_path")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = chunked.groupBy(*CHUNK_KEYS).agg(
        F.sum("quotes").alias("quotes"), *max_aggs
    )
    start_states = totals.withColumn(
        "entry", F.zeroifnull(F.sum("quotes").over(preceding)) % 2
    ).select(
        *CHUNK_KEYS,
        "entry",
        F.sum(_select_by_entry_parity("started"))
        .over(preceding)
        .alias("started_before"),
        F.max(_select_by_entry_parity("first_line"))
        .over(preceding)
        .alias("first_line_before"),
    )
    return start_states.filter(F.isnotnull("started_before"))


def _select_by_entry_parity(name: str) -> Column:
    return F.when(F.col("entry") == 0, F.col(f"{name}_0")).otherwise(F.col(f"{name}_1"))
