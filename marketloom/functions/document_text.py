"""Format every field of a JSON document as readable text, preserving numeric precision and key order.

Native Spark expressions format strings, booleans, ids, objects and numbers without an exponent. Only arrays, dates,
exponents and escaped characters need a Python UDF, which scans tokens iteratively to support any nesting depth.
"""

import json
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import bind_once
from marketloom.functions.documents import (
    STRING_BODY_PATTERN,
    TYPE_MARKER,
    NUMBER_PATTERN,
    get_json_type,
    parse_marked_fields,
    get_object_fields,
    text_of,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
JSON_TOKEN_PATTERN = re.compile(rf'"{STRING_BODY_PATTERN}"|{NUMBER_PATTERN}|[a-z]+|.')
# A Parquet page must be under 2 GiB. This limit leaves room for a batch of maximum-length values.
MAX_DIGITS = 1 << 24


def parse_document_fields(documents: DataFrame, body_col: str) -> DataFrame:
    """Add ``fields``, a map of each document's top-level fields as text; null if the body is not a JSON object.

    Numbers become plain decimals, ``$oid`` and ``$date`` values are unwrapped, other objects become compact
    JSON, and arrays are formatted as ``[a, b]``. A value whose exponent expands to more than
    ``MAX_DIGITS`` digits becomes null, and its field is listed in the added ``unstorable`` column.
    """

    @F.arrow_udf("array<string>")
    def format_values_udf(batch: pa.Array) -> pa.Array:
        encoded = batch.values.dictionary_encode()
        formatted = pa.array(
            [_format_as_utf8(text) for text in encoded.dictionary.to_pylist()],
            pa.string(),
        )
        return pa.ListArray.from_arrays(batch.offsets, formatted.take(encoded.indices))

    def format_field(_: Column, value: Column) -> Column:
        udf_result = F.get(
            "_rendered", F.array_position("_hard", value).cast("int") - 1
        )
        return F.when(_needs_python_udf(value), udf_result).otherwise(
            _format_simple_value(value)
        )

    unstorable_fields = F.map_filter(
        "_marked",
        lambda name, value: value.isNotNull() & F.col("fields")[name].isNull(),
    )
    return (
        documents.withColumn("_marked", parse_marked_fields(body_col))
        .withColumn("_hard", F.filter(F.map_values("_marked"), _needs_python_udf))
        .withColumn(
            "_rendered",
            format_values_udf.asNondeterministic()(F.transform("_hard", text_of)),
        )
        .withColumn("fields", F.transform_values("_marked", format_field))
        .withColumn(
            "unstorable",
            F.when(
                F.exists("_rendered", lambda text: text.isNull()),
                F.map_keys(unstorable_fields),
            ),
        )
        .drop("_marked", "_hard", "_rendered")
    )


def _needs_python_udf(value: Column) -> Column:
    return bind_once(
        get_json_type(value),
        lambda json_type: (json_type == "array")
        | (
            (json_type == "number")
            & (F.lower(value).contains("e") | value.contains("-0"))
        )
        | (
            (json_type == "object")
            & (value.startswith('{"$date":') | value.contains("\\u"))
        ),
    )


def _format_simple_value(value: Column) -> Column:
    is_object_id = value.rlike(
        rf'\A\{{"\$oid":"{STRING_BODY_PATTERN}(?<={TYPE_MARKER})"\}}\z'
    )
    has_fraction = (get_json_type(value) == "number") & value.contains(".")
    without_trailing_zeros = F.rtrim(F.rtrim(text_of(value), F.lit("0")), F.lit("."))
    return (
        F.when(has_fraction, without_trailing_zeros)
        .when(
            value.endswith("}") & is_object_id,
            bind_once(get_object_fields(value)["$oid"], text_of),
        )
        .otherwise(text_of(value))
    )


def _format_as_utf8(compact_json: str) -> bytes | None:
    try:
        # JSON escapes can produce lone surrogates, which UTF-8 cannot encode.
        return _text(compact_json).encode(errors="replace")
    except OverflowError:
        return None


def _text(compact_json: str) -> str:
    parts, depth, object_start = [], 0, 0
    for token in JSON_TOKEN_PATTERN.finditer(compact_json):
        if token[0] == "{":
            object_start = object_start if depth else token.start()
            depth = depth + 1
        elif token[0] == "}":
            if not (depth := depth - 1):
                parts.append(
                    _unwrap_extended_json(compact_json[object_start : token.end()])
                )
        elif not depth:
            parts.append(_format_token(token[0]))
    return "".join(parts)


def _format_token(token: str) -> str:
    if token.startswith('"'):
        return json.loads(token)
    return (
        _format_plain_decimal(token)
        if token[-1].isdigit()
        else token.replace(",", ", ")
    )


def _format_plain_decimal(number: str) -> str:
    mantissa, _, exponent = number.lower().partition("e")
    if not Decimal(mantissa):
        return "0"
    if abs(float(exponent or 0)) > MAX_DIGITS:
        raise OverflowError(number)
    digits = format(Decimal(number), "f")
    return digits.rstrip("0").rstrip(".") if "." in digits else digits


def _unwrap_extended_json(compact_object: str) -> str:
    """Unwrap an ``$oid`` or ``$date`` value; return any other object with unnecessary escapes removed."""
    tokens = JSON_TOKEN_PATTERN.findall(compact_object)
    try:
        match tokens:
            case ["{", '"$oid"', ":", content, "}"] if content.startswith('"'):
                return json.loads(content)
            case ["{", '"$date"', ":", content, "}"] if content.startswith('"'):
                parsed = datetime.fromisoformat(json.loads(content))
                return _format_utc_datetime(parsed.replace(tzinfo=parsed.tzinfo or UTC))
            case ["{", '"$date"', ":", ms, "}"] | [
                "{",
                '"$date"',
                ":",
                "{",
                '"$numberLong"',
                ":",
                ms,
                "}",
                "}",
            ]:
                return _format_utc_datetime(
                    EPOCH + timedelta(milliseconds=int(ms.strip('"')))
                )
    except (ValueError, OverflowError):
        pass
    return "".join(
        json.dumps(json.loads(token), ensure_ascii=False) if "\\" in token else token
        for token in tokens
    )


def _format_utc_datetime(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).replace(tzinfo=None).isoformat(" ", "milliseconds")
