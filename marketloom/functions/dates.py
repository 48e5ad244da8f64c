"""Helpers for dates and yyyyMM month keys. All use UTC, regardless of the session time zone."""

import re
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, as_column
from marketloom.functions.text import is_full_match

SECONDS_PER_DAY = 86_400
# Month arguments outside these years are rejected as likely typos.
FIRST_YEAR, LAST_YEAR = 2000, 2100

_YEAR = "(?!0000)[0-9]{4}"
_MONTH_KEY = "[0-9]{4}(?:0[1-9]|1[0-2])"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_key(date_col: ColumnOrName) -> Column:
    """Format a date as a yyyyMM month key."""
    return F.lpad((F.year(date_col) * 100 + F.month(date_col)).cast("string"), 6, "0")


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp as yyyyMM."""
    return month_key(utc_date(timestamp))


def year_of_month(month: ColumnOrName) -> Column:
    """Extract the year from a month key."""
    return F.substring(month, 1, 4)


def quarter_of_month(month: ColumnOrName) -> Column:
    """Return the quarter of a month key as yyyy0Q, or null if the key is invalid."""
    quarter = F.ceil(F.substring(month, 5, 2).try_cast("int") / 3).cast("string")
    return F.when(
        is_full_match(month, _MONTH_KEY),
        F.concat(year_of_month(month), F.lit("0"), quarter),
    )


def iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid."""
    return F.when(is_full_match(text, _ISO_DATE), as_column(text).try_cast("date"))


def compact_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyyMMdd date, returning null if invalid."""
    return iso_date(F.regexp_replace(text, r"\A(.{4})(.{2})", "$1-$2-"))


def loose_date(text: ColumnOrName) -> Column:
    """Parse a yyyy/M/d or yyyy-M-d date with optional zero padding, returning null if invalid."""
    is_date = is_full_match(text, _YEAR + r"([/-])[0-9]{1,2}\1[0-9]{1,2}")
    return F.when(is_date, F.translate(text, "/", "-").try_cast("date"))


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss with optional fractional seconds as UTC, returning null if invalid."""
    is_timestamp = is_full_match(
        text, _ISO_DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
    )
    return F.when(is_timestamp, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a UTC string accepted by :func:`parse_utc_timestamp`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )


def in_date_range(
    timestamp: ColumnOrName, start: date | None, end: date | None
) -> Column:
    """Check whether a timestamp is in the half-open range ``[start, end)``; ``None`` means unbounded.

    The column is compared directly so the predicate can be pushed down to the file or database scan.
    """
    timestamp = as_column(timestamp)
    predicate = F.lit(True)
    if start is not None:
        predicate &= timestamp >= datetime.combine(start, time.min, UTC)
    if end is not None:
        predicate &= timestamp < datetime.combine(end, time.min, UTC)
    return predicate


def in_month_range(
    timestamp: ColumnOrName, first_month: str, last_month: str
) -> Column:
    """Check whether a timestamp falls between ``first_month`` and ``last_month``, inclusive."""
    month_indices = _month_index_range(first_month, last_month)
    return in_date_range(
        timestamp,
        _month_start_date(month_indices.start),
        _month_start_date(month_indices.stop),
    )


def month_range(first_month: str, last_month: str) -> list[str]:
    """List the month keys in an inclusive range. Raises ValueError for invalid months or a reversed range."""
    return [
        f"{_month_start_date(month_index):%Y%m}"
        for month_index in _month_index_range(first_month, last_month)
    ]


def _month_index_range(first_month: str, last_month: str) -> range:
    for month in (first_month, last_month):
        if (
            not re.fullmatch(_MONTH_KEY, month)
            or not FIRST_YEAR <= int(month[:4]) <= LAST_YEAR
        ):
            raise ValueError(
                f"{month!r} is no yyyyMM month in {FIRST_YEAR} to {LAST_YEAR}"
            )
    if first_month > last_month:
        raise ValueError(
            f"the first month {first_month} lies after the last month {last_month}"
        )
    start, end = (
        int(month[:4]) * 12 + int(month[4:]) - 1 for month in (first_month, last_month)
    )
    return range(start, end + 1)


def _month_start_date(month_index: int) -> date:
    return date(month_index // 12, month_index % 12 + 1, 1)
