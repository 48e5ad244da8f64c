"""Clean text, normalise lookup keys and sanitize names."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, as_column

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Trimming removes control characters and the ASCII space, but not no-break or ideographic spaces.
TRIMMED_CHARACTERS = "".join(map(chr, range(0x21)))
CHINESE_CHARACTERS = "\u4e00-\u9fa5"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return F.btrim(text, F.lit(TRIMMED_CHARACTERS))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether a regex matches the entire string, including any trailing line break."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether a string contains any of the given literal substrings."""
    return reduce(or_, map(as_column(text).contains, substrings), F.lit(False))


def remove_characters(text: ColumnOrName, characters: str) -> Column:
    """Remove the given characters. ``replace`` operates on bytes and is twice as fast as a regex."""
    return reduce(F.replace, map(F.lit, characters), as_column(text))


def remove_separators(text: ColumnOrName) -> Column:
    """Remove tabs and line breaks, which would split a delimited row."""
    return remove_characters(text, "\t\r\n")


def compact_key(text: ColumnOrName, blanks: str = " \t\r\n") -> Column:
    """Build a lookup key by lowercasing and removing every occurrence of the characters in ``blanks``."""
    return remove_characters(F.lower(text), blanks)


def narrow_key(text: ColumnOrName) -> Column:
    """Build a lookup key by lowercasing and converting full-width parentheses to ASCII."""
    return F.translate(F.lower(text), "（）", "()")


def normalize_shop_name(shop_name: ColumnOrName) -> Column:
    """Trim and lowercase a shop name for counting distinct shops."""
    return F.lower(F.trim(shop_name))


def ascii_name(header: ColumnOrName) -> Column:
    """Sanitize a header by joining its runs of ASCII letters and digits with underscores."""
    return F.btrim(F.regexp_replace(header, "[^A-Za-z0-9]+", "_"), F.lit("_"))


def mixed_script_name(header: ColumnOrName) -> Column:
    """Sanitize like :func:`ascii_name`, but keep Chinese characters and separate them from adjacent Latin letters."""
    chinese_pattern = f"[{CHINESE_CHARACTERS}]"
    separator_pattern = f"[^{CHINESE_CHARACTERS}A-Za-z0-9]+|(?<={chinese_pattern})(?=[A-Za-z])|(?<=[A-Za-z])(?={chinese_pattern})"
    return F.btrim(F.regexp_replace(header, separator_pattern, "_"), F.lit("_"))


def words(text: ColumnOrName) -> Column:
    """Tokenize a string on spaces, tabs and line breaks."""
    return F.regexp_extract_all(text, F.lit(r"[^ \t\r\n]+"), 0)


def character_ngrams(text: ColumnOrName, length: int) -> Column:
    """Extract all character n-grams of the given ``length`` in a single pass."""
    return F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{length}}}))."), 1)


def digest(text: ColumnOrName) -> Column:
    """Return a SHA-256 hash truncated to 16 bytes, for when keeping the full text on every row is too expensive."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def format_array(elements: ColumnOrName) -> Column:
    """Format the non-null elements of an array as ``[a, b]``."""
    return F.concat(F.lit("["), F.array_join(elements, ", "), F.lit("]"))
