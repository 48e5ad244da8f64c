import csv
import io
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketloom.functions import dates, delimited, documents, numbers, paths, text
from marketloom.operators.frames import create_literal_df
from tests.support import at

NBSP = "\N{NO-BREAK SPACE}"

CASES = {
    "trimmed": (
        text.trimmed,
        {"\0\t a b \n": "a b", f"{NBSP}a ": f"{NBSP}a", None: None},
    ),
    "compact key": (text.compact_key, {" A\tb\r\nÉ": "abé", f"a{NBSP}b": f"a{NBSP}b"}),
    "narrow key": (text.narrow_key, {"星（Star） ": "星(star) "}),
    "mixed name": (
        text.mixed_script_name,
        {"品牌Brand名": "品牌_Brand_名", "_3月 (%)x": "3月_x", "%": ""},
    ),
    "grams": (
        lambda value: text.character_ngrams(value, 2),
        {"a😀\n": ["a😀", "😀\n"], "a": []},
    ),
    "double": (
        numbers.to_double,
        {"+.5e1": 5.0, "7.": 7.0, " 1": None, "1\n": None, "1e400": None, "1d": None},
    ),
    "decimal": (
        lambda value: numbers.to_decimal(value, 4, 2),
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "99.995": None,
            "0e99": Decimal("0.00"),
        },
    ),
    "cut integer": (
        lambda value: numbers.truncate_to_integer(value, "int"),
        {
            "12.7": 12,
            "-12.7": -12,
            "2147483647.9": 2147483647,
            "2147483648": None,
            "1e2": None,
        },
    ),
    "half ceiling": (
        lambda value: numbers.round_half_ceiling(value.cast("double"), 6),
        {"-0.0000005": 0.0, "0.0000005": 0.000001, "4e30": 4e30},
    ),
    "iso date": (
        dates.iso_date,
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-29": None},
    ),
    "loose date": (
        dates.loose_date,
        {"2024/2/9": date(2024, 2, 9), "2024-02-9": date(2024, 2, 9), "2024/2-9": None},
    ),
    "compact date": (
        dates.compact_date,
        {"20240229": date(2024, 2, 29), "20241301": None, "old_2024": None},
    ),
    "utc month": (
        lambda value: dates.utc_month(dates.parse_utc_timestamp(value)),
        {
            "2024-03-01 00:00:00": "202403",
            "1969-12-31 23:59:59.5": "196912",
            "2024-01-01 24:00:00": None,
        },
    ),
    "quarter": (
        dates.quarter_of_month,
        {"202403": "202401", "202410": "202404", "202413": None, "": None},
    ),
    "stem": (paths.file_stem, {"a.b/c v1.2.tsv": "c v1.2", "a.b/plain": "plain"}),
    "second folder": (
        lambda value: paths.get_folder_at_level(value, 2),
        {"a/b/c/d.tsv": "b", "a/d.tsv": ""},
    ),
    "fields": (
        delimited.csv_fields,
        {'a,"b,""c""",': ["a", 'b,"c"', ""], "": [""], 'a,"open,\\': ["a", "open,\\"]},
    ),
    "other delimiter": (
        lambda value: delimited.csv_fields(value, "|"),
        {'a,b|"c|d"': ["a,b", "c|d"], "|": ["", ""]},
    ),
    "header names": (
        lambda value: delimited.suffix_duplicate_names(
            delimited.sanitize_column_names(F.split(value, ","))
        ),
        {"a b,名称,a_b,9,A_b,a-b": ["a_b", "col_2", "a_b_1", "c_9", "A_b", "a_b_2"]},
    ),
    "whole object": (
        documents.object_fields,
        {
            ' {"a": "x", "b": [1]} ': {"a": "x", "b": "[1]"},
            "{}": {},
            '{"a": 1}]': None,
            '{},{"end":0}]': None,
        },
    ),
    "path": (
        lambda value: documents.get_value_at_path(
            documents.parse_marked_fields(value), "a b.c"
        ),
        {
            '{"a b": {"c": " x "}}': "x",
            '{"a b": [{"c": 1}]}': None,
            '{"a b.c": 1}': None,
        },
    ),
    "values as written": (
        lambda value: documents.object_fields(F.format_string('{"v": %s}', value))["v"],
        {
            **{
                text: text
                for text in [
                    "12345678901234567890.5",
                    "1e400",
                    "25000000.50",
                    '{"~":["~1","a~",-0.0,""]}',
                ]
            },
            '"~1"': "~1",
            '"1.5~"': "1.5~",
            "01.5": None,
            "{1: 2}": None,
        },
    ),
    "names in any case": (
        lambda value: delimited.disambiguate_names_ignore_case(F.split(value, ",")),
        {"a,a_3,A,a_1,a_1": ["a", "a_3", "A_3_3", "a_1", "a_1_5"]},
    ),
}


def apply_column_function(spark, column_fn, inputs):
    df = create_literal_df(spark, [(value,) for value in inputs], "value string")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(spark, case):
    column_fn, expected = CASES[case]
    assert apply_column_function(spark, column_fn, expected) == expected


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(' ,"\\\n\ra😀', max_size=5), min_size=1, max_size=4),
        min_size=10,
        max_size=30,
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    expected = {to_csv_record(fields): fields for fields in records}
    assert apply_column_function(spark, delimited.csv_fields, expected) == expected


def test_long_quoted_field_is_not_truncated(spark):
    record = '"' + 'a"",' * 100_000 + '",b'
    assert apply_column_function(spark, delimited.csv_fields, [record])[record] == [
        'a",' * 100_000,
        "b",
    ]


def test_month_range_bounds_are_inclusive(spark):
    timestamps = [
        "2023-11-30 23:59:59.999999",
        "2023-12-01",
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
    ]
    df = create_literal_df(
        spark, [(at(timestamp),) for timestamp in timestamps], "instant timestamp"
    )
    flags_df = df.select(dates.in_month_range("instant", "202312", "202401"))
    assert [flag for (flag,) in flags_df.collect()] == [False, True, True, False]
    assert dates.month_range("202312", "202401") == ["202312", "202401"]


@pytest.mark.parametrize(
    "months",
    [
        ("202413", "202501"),
        ("199912", "200001"),
        ("202502", "202501"),
        ("2025", "2025"),
    ],
)
def test_invalid_month_ranges_are_rejected(months):
    with pytest.raises(ValueError):
        dates.month_range(*months)
