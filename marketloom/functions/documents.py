"""Parse schemaless JSON documents once with Spark's built-in parser, preserving numeric precision.

Spark's parser unquotes strings, making them indistinguishable from other types, and reads decimals as doubles.
To avoid this, each number is first rewritten as a string prefixed with ``TYPE_MARKER``, and each string value is
suffixed with it. These *marked* values retain their JSON type and original digits, and can be parsed further.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, bind_once
from marketloom.functions.text import null_to_empty, trimmed

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_TYPES = ("array", "boolean", "number", "object", "string")

TYPE_MARKER = "~"
# JSON grammar for a number and for the contents of a string literal.
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
NEXT_SCALAR_PATTERN = rf'\G((?:[^-"0-9]++|"{STRING_BODY_PATTERN}"\s*+:)*+)(?:({NUMBER_PATTERN})|"({STRING_BODY_PATTERN})")(?=\s*+[,\]}}])'
MARKED_TOKEN_PATTERN = rf'("{STRING_BODY_PATTERN}":)|"{TYPE_MARKER}({NUMBER_PATTERN})"|("(?:[^"\\{TYPE_MARKER}]++|\\.|{TYPE_MARKER}(?!"))*+){TYPE_MARKER}(")'


def parse_marked_fields(body: ColumnOrName) -> Column:
    """Parse top-level fields into a map of marked values; null unless ``body`` is exactly one JSON object."""
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the body in an
    # array followed by a sentinel, which is the second element only if there is no trailing content.
    # The sentinel holds the body's checksum so the body cannot spoof it.
    checksum = F.crc32(body).cast("string")
    marked_json = F.regexp_replace(body, NEXT_SCALAR_PATTERN, f'$1"$3{TYPE_MARKER}$2"')
    wrapped_json = F.concat(
        F.lit("["), marked_json, F.lit(',{"end":'), checksum, F.lit("}]")
    )
    parsed = F.from_json(wrapped_json, "array<map<string,string>>", STRICT_JSON_OPTIONS)
    return bind_once(
        parsed,
        lambda values: F.when(F.get(values, 1)["end"] == checksum, F.get(values, 0)),
    )


def object_fields(body: ColumnOrName) -> Column:
    """Parse fields with :func:`parse_marked_fields` and convert each value with :func:`text_of`."""
    return F.transform_values(
        parse_marked_fields(body), lambda _, value: text_of(value)
    )


def get_json_type(value: Column) -> Column:
    """Return the type of a marked value as one of ``JSON_TYPES``, or null for null input."""
    return (
        F.when(value.endswith(TYPE_MARKER), "string")
        .when(value.startswith(TYPE_MARKER), "number")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isNotNull(), "boolean")
    )


def text_of(value: Column) -> Column:
    """Convert a marked value to text: strings unquoted, numbers verbatim, anything else as compact JSON."""
    return (
        F.when(value.endswith(TYPE_MARKER), F.left(value, F.length(value) - 1))
        .when(value.startswith(TYPE_MARKER), F.substr(value, F.lit(2)))
        .otherwise(F.regexp_replace(value, MARKED_TOKEN_PATTERN, "$1$2$3$4"))
    )


def get_object_fields(value: Column) -> Column:
    """Parse a marked object into a map of marked values, returning null for other JSON types."""
    return bind_once(
        value,
        lambda marked: F.from_json(
            F.when(get_json_type(marked) == "object", marked), "map<string,string>"
        ),
    )


def get_value_at_path(fields: Column, path: str) -> Column:
    """Return the trimmed text at a dotted path in a map of marked values.

    Returns null if a key is missing, its value is null, or an intermediate value is not an object.
    """
    *parent_keys, leaf_key = path.split(".")
    for key in parent_keys:
        fields = get_object_fields(fields[key])
    return trimmed(bind_once(fields[leaf_key], text_of))


def object_id(fields: Column) -> Column:
    """Extract the first 24 consecutive hex digits from ``_id``, ignoring any wrapper, or '' if not found."""
    return null_to_empty(F.regexp_extract(fields["_id"], "[0-9a-fA-F]{24}", 0))
