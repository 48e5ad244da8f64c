"""Wide tables of string columns whose schema is derived from document fields or sheet headers."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import quoted
from marketloom.sources.stored import StoredTable

# Column metadata key that stores the original field name.
FIELD_NAME = "field_name"


class WideTextTable:
    """A Parquet table that adds a string column for every new field and never drops columns.

    Field names can be arbitrary strings, so column names are sanitized and made unique, ignoring case.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def field_columns(self) -> dict[str, str]:
        """Return a mapping from original field names to column names."""
        schema = self._table.schema() if self._table.exists() else []
        return {
            column.metadata[FIELD_NAME]: column.name
            for column in schema
            if FIELD_NAME in column.metadata
        }

    def append(
        self,
        df: DataFrame,
        *,
        names: DataFrame | None = None,
        absent: str | None = None,
    ) -> None:
        """Append rows, flattening the ``fields`` map into columns and passing the other columns through.

        ``names`` is a single-column DataFrame of field names and defaults to the map keys in ``df``.
        Missing fields are filled with ``absent``.
        """
        passthrough_cols = [name for name in df.columns if name != "fields"]
        names = df.select(F.explode(F.map_keys("fields"))) if names is None else names
        column_by_field = self.field_columns()
        new_fields = {
            name for (name,) in names.distinct().collect()
        } - column_by_field.keys()
        used_names = {
            name.lower() for name in (*passthrough_cols, *column_by_field.values())
        }
        for name in sorted(new_fields):
            column_by_field[name] = _make_unique_column_name(name, used_names)
            used_names.add(column_by_field[name].lower())

        fields = F.col("fields")
        fill_value = F.lit(absent)
        flattened_cols = [
            F.coalesce(fields[name], fill_value).alias(
                column, metadata={FIELD_NAME: name}
            )
            for name, column in column_by_field.items()
        ]
        self._table.append(df.select(*passthrough_cols, *flattened_cols), evolve=True)

    def read(self) -> DataFrame:
        """Read the table in wide format."""
        return self._table.read()

    def read_cells(self, name_col: str, value_col: str) -> DataFrame:
        """Unpivot the table to one row per non-null field value.

        Each row has the passthrough columns, the original field name in ``name_col`` and the value in ``value_col``.
        """
        df = self.read()
        column_by_field = self.field_columns()
        entries = F.arrays_zip(
            _string_array(*map(F.lit, column_by_field)).alias("key"),
            _string_array(*map(quoted, column_by_field.values())).alias("value"),
        )
        passthrough_cols = df.drop(*column_by_field.values()).columns
        return df.select(
            *passthrough_cols, F.inline(entries).alias(name_col, value_col)
        ).dropna(subset=[value_col])


def _string_array(*elements: Column | str) -> Column:
    return F.array(*elements).cast("array<string>")


def _make_unique_column_name(field_name: str, used_names: set[str]) -> str:
    base = re.sub(r"\W+", "_", field_name).strip("_") or "field"
    candidate, suffix = base, 0
    while candidate.lower() in used_names:
        suffix += 1
        candidate = f"{base}_{suffix}"
    return candidate
