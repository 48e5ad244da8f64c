import math
import re
from datetime import date, timedelta

import pyarrow.parquet as pq

MISSING = -99999999.0
FIRST_DAY = date(1928, 1, 1)
LAST_DAY = date(2025, 12, 31)
CALENDAR = [
    (FIRST_DAY + timedelta(days)).isoformat()
    for days in range((LAST_DAY - FIRST_DAY).days + 1)
]


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def trim(text):
    return text.strip("".join(map(chr, range(33))))


def number(text):
    """Parse a decimal string as a float, or return None if it is invalid or not finite."""
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def parse_date(pattern, text):
    """Parse a date at the start of ``text`` using the pattern's named groups y, m and d, or return None."""
    match = re.match(pattern, text, re.ASCII)
    try:
        return match and date(int(match["y"]), int(match["m"]), int(match["d"]))
    except ValueError:
        return None


def remove_separators(text):
    return text and re.sub("[\t\r\n]", "", text)
