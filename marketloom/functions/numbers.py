"""Strict parsing of numeric strings.

A plain cast accepts padding, ``NaN``, ``1d`` and hexadecimal. These functions accept only standard
decimal or scientific notation and return null for everything else.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from marketloom.functions.columns import ColumnOrName, as_column
from marketloom.functions.text import is_full_match

UNSIGNED_NUMBER_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a double is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def to_double(text: ColumnOrName) -> Column:
    """Parse a decimal string with an optional exponent as a double, returning null if invalid or not finite."""
    number = as_column(text).try_cast("double")
    return F.when(
        is_full_match(text, f"[+-]?{UNSIGNED_NUMBER_PATTERN}") & is_finite(number),
        number,
    )


def double_or_zero(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, defaulting to 0 if null or invalid."""
    return F.coalesce(to_double(text), F.lit(0.0))


def to_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse a string as a decimal, rounding half up from the original digits; null if invalid or on overflow."""
    number = to_double(text)
    decimal_type = DecimalType(precision, scale)
    # Spark's cast rejects zero with a very large exponent, such as 0e99.
    return F.when(number == 0, F.lit(0).cast(decimal_type)).when(
        number != 0, as_column(text).try_cast(decimal_type)
    )


def is_integer_text(text: ColumnOrName) -> Column:
    """Check whether a string consists of an optional sign followed by ASCII digits."""
    return is_full_match(text, "[+-]?[0-9]+")


def to_integer(text: ColumnOrName) -> Column:
    """Parse an integer string as a long."""
    return F.when(is_integer_text(text), as_column(text).try_cast("long"))


def truncate_to_integer(text: ColumnOrName, target_type: DataType | str) -> Column:
    """Parse digits with an optional fraction, truncating toward zero; null if ``target_type`` overflows."""
    return F.regexp_substr(text, F.lit(r"\A[+-]?[0-9]++(?=(?:\.[0-9]*+)?\z)")).try_cast(
        target_type
    )


def round_half_ceiling(number: ColumnOrName, decimal_places: int) -> Column:
    """Compute ``floor(number * 10^decimal_places + 0.5) / 10^decimal_places`` in doubles, avoiding long overflow."""
    scale = 10.0**decimal_places
    shifted = as_column(number) * scale + 0.5
    return (
        F.when(F.abs(shifted) < 2.0**53, F.floor(shifted).cast("double")).otherwise(
            shifted
        )
        / scale
    )


def sum_or_zero(col: ColumnOrName, result_type: str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(result_type)
