"""Parse sheets (TSV files) stored as numbered lines in the landing table.

All files in a folder are processed in one query plan. Headers are joined to data lines and blocks
are derived from line numbers, so no step needs a whole file in one partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, as_column
from marketloom.functions.delimited import trim_fields, last_index_of
from marketloom.functions.text import null_to_empty
from marketloom.operators.frames import with_columns_evaluated_once
from marketloom.operators.joins import lookup_join

SHEET_EXTENSION = ".tsv"
LINE_KEY_COLUMNS = ["file_path", "line_no"]


def get_folder_lines(landing_df: DataFrame, folder: str) -> DataFrame:
    """Return ``file_path``, ``line_no`` and ``line_text`` for one landing folder."""
    return landing_df.filter(F.col("folder") == folder).select(
        *LINE_KEY_COLUMNS, "line_text"
    )


def is_sheet() -> Column:
    """Return whether a line comes from a TSV file."""
    return F.col("file_path").endswith(SHEET_EXTENSION)


def parse_sheet_cells(
    landing_df: DataFrame, folder: str, *, trim: bool = False
) -> DataFrame:
    """Split each TSV line in a folder, returning ``file_path``, ``line_no`` and a ``cells`` array."""
    cells = F.split("line_text", "\t")
    lines = get_folder_lines(landing_df, folder).filter(is_sheet())
    return with_columns_evaluated_once(
        lines, cells=trim_fields(cells) if trim else cells
    ).drop("line_text")


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file."""
    return lines.filter(F.col("line_no") == 1)


def get_data_lines(lines: DataFrame) -> DataFrame:
    """Return all lines after the header line."""
    return lines.filter(F.col("line_no") > 1)


def select_columns_by_header(
    sheets: DataFrame,
    header_mapping: Mapping[str, Sequence[str]],
    *,
    header: ColumnOrName = "cells",
    absent: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Select named columns from the data lines, resolving positions from each file's header.

    ``header_mapping`` lists each column's header aliases in priority order. For duplicate headers, the
    rightmost is used. ``header`` can be an expression that cleans the header cells before matching.
    Columns missing from a file default to their value in ``absent``, or to ''.
    """
    positions_df = get_header_lines(sheets).select(
        "file_path", as_column(header).alias("header")
    )
    positions_df = positions_df.select(
        "file_path",
        *(
            F.coalesce(*(last_index_of("header", alias) for alias in aliases)).alias(
                f"_at_{name}"
            )
            for name, aliases in header_mapping.items()
        ),
    )

    def extract_column(name: str) -> Column:
        cell_value = null_to_empty(F.get("cells", f"_at_{name}"))
        return F.nvl2(
            f"_at_{name}", cell_value, F.lit((absent or {}).get(name, ""))
        ).alias(name)

    return lookup_join(get_data_lines(sheets), positions_df, ["file_path"]).select(
        *LINE_KEY_COLUMNS, *map(extract_column, header_mapping)
    )


def build_identity_header_mapping(*names: str) -> dict[str, list[str]]:
    """Map each column to the header of the same name, for :func:`select_columns_by_header`."""
    return {name: [name] for name in names}


def group_lines_into_blocks(
    sheets: DataFrame, first_line: Column, block_size: int, parts: Mapping[str, int]
) -> DataFrame:
    """Return one row per ``block_size`` lines from ``first_line`` on, keyed by the block's first line number.

    ``parts`` maps output column names to line offsets within the block. Each column holds that line's
    cell array, or null if the block is truncated before that line.
    """
    offset = (F.col("line_no") - first_line) % block_size
    return (
        sheets.filter(F.col("line_no") >= first_line)
        .select(
            "file_path",
            (F.col("line_no") - offset).alias("line_no"),
            offset.alias("offset"),
            "cells",
        )
        .filter(F.col("offset").isin(*parts.values()))
        .groupBy(*LINE_KEY_COLUMNS)
        .agg(
            *(
                F.max(F.when(F.col("offset") == part_offset, F.col("cells"))).alias(
                    name
                )
                for name, part_offset in parts.items()
            )
        )
    )


def with_next_line_cells(lines: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add ``next_cells`` with the cells of the next line in ``sheets``, or null if there is none."""
    next_lines = sheets.selectExpr(
        "file_path", "line_no - 1 AS line_no", "cells AS next_cells"
    )
    return lines.join(next_lines, LINE_KEY_COLUMNS, "left")
