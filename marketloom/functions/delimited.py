"""Split delimited text into fields, access them by position and normalise header names."""

from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName
from marketloom.functions.text import ascii_name, null_to_empty, trimmed


def count_quotes(text: ColumnOrName) -> Column:
    """Count the double quotes in a string."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))


def csv_fields(record: ColumnOrName, delimiter: str = ",") -> Column:
    """Split a CSV record into a variable-length array of fields.

    Inside double quotes, delimiters and line breaks are literal and a doubled quote is an escaped quote.
    An unclosed quote extends to the end of the record. Backslashes are not escape characters.
    """
    if len(delimiter) != 1 or delimiter == '"':
        raise ValueError(
            f"the delimiter must be one character other than a quote, not {delimiter!r}"
        )
    delimiter_pattern = rf"\x{{{ord(delimiter):x}}}"
    field_pattern = rf'{delimiter_pattern}((?:[^"{delimiter_pattern}]++|"[^"]*+"?+)*+)'
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(delimiter), record), F.lit(field_pattern), 1
    )
    return F.when(
        F.contains(record, F.lit('"')), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(record, delimiter_pattern))


def _unquote_field(field: Column) -> Column:
    return F.replace(
        F.regexp_replace(field, r'"((?:[^"]++|"")*+)"?', "$1"), F.lit('""'), F.lit('"')
    )


def trim_fields(fields: ColumnOrName) -> Column:
    """Trim every field in an array."""
    return F.transform(fields, trimmed)


def cell(position: str | int, cells: ColumnOrName = "cells") -> Column:
    """Return the cell at a spreadsheet column letter or zero-based index, or '' if the row is too short or null."""
    index = ascii_uppercase.index(position) if isinstance(position, str) else position
    return null_to_empty(F.get(cells, index))


def last_index_of(header: ColumnOrName, name: str) -> Column:
    """Return the zero-based index of the last header cell equal to ``name``, or null if not found."""
    reverse_position = F.array_position(F.reverse(header), name)
    return F.when(reverse_position > 0, (F.size(header) - reverse_position).cast("int"))


def sanitize_column_names(header: ColumnOrName) -> Column:
    """Convert header cells to non-empty ASCII SQL identifiers that do not start with a digit."""

    def to_identifier(name: Column, index: Column) -> Column:
        return (
            F.when(name == "", F.concat(F.lit("col_"), (index + 1).cast("string")))
            .when(name.rlike(r"\A[0-9]"), F.concat(F.lit("c_"), name))
            .otherwise(name)
        )

    return F.transform(F.transform(header, ascii_name), to_identifier)


def suffix_duplicate_names(names: ColumnOrName) -> Column:
    """Append ``_k`` to the k-th duplicate of each name."""

    def suffix_if_duplicate(name: Column, index: Column) -> Column:
        prior_count = index - F.size(F.array_remove(F.slice(names, 1, index), name))
        return F.when(
            prior_count > 0, F.concat_ws("_", name, prior_count.cast("string"))
        ).otherwise(name)

    return F.transform(names, suffix_if_duplicate)


def disambiguate_names_ignore_case(names: ColumnOrName) -> Column:
    """Append ``_<column number>`` to each name until it differs from all earlier output names, ignoring case."""

    def append_unique_name(acc: Column, name: Column) -> Column:
        def suffix_if_taken(candidate: Column, _: Column | None = None) -> Column:
            is_taken = F.exists(
                acc, lambda existing: F.lower(existing) == F.lower(candidate)
            )
            return F.when(
                is_taken, F.format_string("%s_%d", candidate, F.size(acc) + 1)
            ).otherwise(candidate)

        unique_name = F.when(suffix_if_taken(name) == name, name).otherwise(
            F.aggregate(acc, name, suffix_if_taken)
        )
        return F.array_append(acc, unique_name)

    return F.aggregate(names, F.array().cast("array<string>"), append_unique_name)
