"""Schema alignment: column renaming, type casting, default values and string cleanup."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from marketloom.errors import MissingColumnsError
from marketloom.functions.columns import quoted
from marketloom.functions.dates import iso_date, parse_utc_timestamp
from marketloom.functions.numbers import to_decimal, to_double, truncate_to_integer
from marketloom.functions.text import trimmed, remove_separators

TRUE_STRINGS = ("true", "1", "yes")
# Default values that replace nulls in a non-nullable target.
TYPE_DEFAULTS = {
    StringType: "",
    NumericType: 0,
    BooleanType: False,
    DateType: date(1970, 1, 1),
    TimestampType: datetime(1970, 1, 1, tzinfo=UTC),
    TimestampNTZType: "1970-01-01 00:00:00",
    BinaryType: b"",
    ArrayType: [],
}


def find_missing_columns(rows: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns that are missing. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in rows.columns}
    return [name for name in required if name.lower() not in present]


def require_columns(rows: DataFrame, required: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    if missing := find_missing_columns(rows, required):
        raise MissingColumnsError(missing)


def rename_columns(rows: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns case-insensitively, dropping any existing column that collides with a new name."""
    lowercase_renames = {old.lower(): new for old, new in renames.items()}
    resolved_renames = {
        name: lowercase_renames[name.lower()]
        for name in rows.columns
        if name.lower() in lowercase_renames
    }
    new_names = {name.lower() for name in resolved_renames.values()}
    retained_columns = [
        name
        for name in rows.columns
        if name in resolved_renames or name.lower() not in new_names
    ]
    return rows.selectExpr(
        *(
            f"{quoted(name)} AS {quoted(resolved_renames.get(name, name))}"
            for name in retained_columns
        )
    )


def leading(rows: DataFrame, *names: str) -> DataFrame:
    """Reorder columns so that ``names`` come first."""
    return rows.selectExpr(
        *map(quoted, [*names, *(name for name in rows.columns if name not in names)])
    )


def get_type_default(data_type: DataType) -> Column:
    """Return the default value used to fill nulls of the given type."""
    if isinstance(data_type, StructType):
        return F.struct(
            *(get_type_default(field.dataType).alias(field.name) for field in data_type)
        )
    if isinstance(data_type, MapType):
        return F.create_map().cast(data_type)
    for base_type, value in TYPE_DEFAULTS.items():
        if isinstance(data_type, base_type):
            return F.lit(value).cast(data_type)
    raise TypeError(f"no default for columns of type {data_type.simpleString()}")


def parse_as_type(text: Column, target_type: DataType) -> Column:
    """Parse a string column as ``target_type``, returning null for unparseable values."""
    match target_type:
        case IntegralType():
            return truncate_to_integer(text, target_type)
        case DecimalType():
            return to_decimal(text, target_type.precision, target_type.scale)
        case DoubleType():
            return to_double(text)
        case FloatType():
            return F.when(to_double(text).isNotNull(), text.try_cast(target_type))
        case BooleanType():
            return F.lower(text).isin(*TRUE_STRINGS)
        case DateType():
            return iso_date(text)
        case TimestampType():
            return parse_utc_timestamp(text)
        case _:
            return text.try_cast(target_type)


def align_to_schema(
    rows: DataFrame,
    target_schema: StructType | str,
    *,
    renames: Mapping[str, str] | None = None,
    constants: Mapping[str, object] | None = None,
    required: Iterable[str] = (),
    trim: bool = False,
) -> DataFrame:
    """Select and cast columns to match the target schema exactly, with no nulls.

    Names are matched case-insensitively after applying ``renames``. Missing columns, nulls and failed
    casts get the type's default, but a missing ``required`` column raises an error. With ``trim``,
    strings are trimmed before being cast to another type.
    """
    schema = (
        StructType.fromDDL(target_schema)
        if isinstance(target_schema, str)
        else target_schema
    )
    rows = rename_columns(rows, renames or {})
    rows = rows.withColumns(
        {name: F.lit(value) for name, value in (constants or {}).items()}
    )
    require_columns(rows, required)
    source_fields = {field.name.lower(): field for field in rows.schema}

    def align_column(target_field: StructField) -> Column:
        source_field = source_fields.get(target_field.name.lower())
        if source_field is None:
            return get_type_default(target_field.dataType)
        value = F.col(quoted(source_field.name))
        if _is_string_field(source_field) and not _is_string_field(target_field):
            value = parse_as_type(
                trimmed(value) if trim else value, target_field.dataType
            )
        elif source_field.dataType != target_field.dataType:
            value = value.try_cast(target_field.dataType)
        return F.coalesce(value, get_type_default(target_field.dataType))

    return rows.select(*(align_column(field).alias(field.name) for field in schema))


def remove_tabs_and_newlines(rows: DataFrame) -> DataFrame:
    """Remove tabs and line breaks from every string column, preserving nulls."""
    string_columns = [field.name for field in rows.schema if _is_string_field(field)]
    return rows.withColumns(
        {name: remove_separators(quoted(name)) for name in string_columns}
    )


def _is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)
