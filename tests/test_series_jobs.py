from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from marketloom.operators.frames import create_literal_df
from marketloom.operators.series import MISSING_SENTINEL
from marketloom.operators.sheets import get_folder_lines
from marketloom.plans.series.factors import FactorMethod, compute_factors
from marketloom.plans.series.gaps import forward_fill_stored_series
from marketloom.plans.series.imports import (
    import_quotes_for_trading_days,
    import_wide_series,
)
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import SCHEMAS
from tests.support import create_landed_files_df, report, rows, stored

THREE_DAY_RANGE = (date(2025, 1, 2), date(2025, 1, 4))


def series(spark, *values):
    observations = [
        (f"2025-01-0{day}", "a", value) for day, value in enumerate(values, 1)
    ]
    return create_literal_df(spark, observations, SCHEMAS["indicator_series"])


def test_wide_import_covers_date_range_and_overwrites_table(spark, place):
    lines_df = get_folder_lines(
        create_landed_files_df(
            spark, wide={"w.csv": ["date,a", '2025/1/2,"1,000.5"', "2025-1-4,n/a"]}
        ),
        "wide",
    )
    for _ in range(2):
        imported_df = import_wide_series(lines_df, place("t"), *THREE_DAY_RANGE)
        values_by_day = dict(rows(imported_df, "ymd", "obs_value"))
        assert values_by_day == {
            "2025-01-02": 1000.5,
            "2025-01-03": MISSING_SENTINEL,
            "2025-01-04": -1,
        }
        assert imported_df.count() == 3


def test_quote_import_sorts_by_date_and_reports_rejected_files(spark, place):
    quotes = ["header", *(f"2025-01-{day:02},X,1,1,1,1" for day in (9, 2, 30, 4))]
    lines_df = get_folder_lines(
        create_landed_files_df(
            spark, ohlc={"q.csv": quotes, "bad.csv": ["header", "no code"]}
        ),
        "ohlc",
    )
    import_quotes_for_trading_days(lines_df, place("t"), place("r"))
    parts = [pq.read_table(path) for path in Path(place("t")).rglob("part-*")]
    assert [ymd[-2:] for part in parts for ymd in part["ymd"].to_pylist()] == [
        "02",
        "04",
        "09",
        "30",
    ]
    assert [row["file_path"] for row in report(place("r"))] == ["bad.csv"]


def test_forward_fill_is_idempotent(spark, place):
    stored(
        series(spark, MISSING_SENTINEL, 0.0, MISSING_SENTINEL, MISSING_SENTINEL),
        place("t"),
    )
    for filled_days in ("2", "0"):
        forward_fill_stored_series(spark, place("t"), place("r"))
        assert rows(StoredTable(spark, place("t")).read()) == rows(
            series(spark, MISSING_SENTINEL, 0.0, 0.0, 0.0)
        )
        assert report(place("r")) == [
            {"indicator_name": "a", "filled_days": filled_days}
        ]


def test_factor_methods_share_result_table_and_report_invalid_formulas(spark, place):
    formulas = [
        ("double", "a * 2"),
        ("broken", "a *"),
        ("step", "a(本期) - a(上期)"),
        ("unmarked", "a 本期"),
    ]
    definitions_df = create_literal_df(spark, formulas, SCHEMAS["factor_defs"])
    observations_df = series(spark, 1.0, 2.0, MISSING_SENTINEL, 7.0)

    def run(method):
        factors_df = compute_factors(
            definitions_df,
            observations_df,
            place("t"),
            place("r"),
            *THREE_DAY_RANGE,
            method=method,
        )
        return [value for _, _, value in rows(factors_df)], [
            row["title_en"] for row in report(place("r"))
        ]

    assert run(FactorMethod.SAME_DAY) == ([4.0, MISSING_SENTINEL, 14.0], ["broken"])
    assert (
        run(FactorMethod.FILLED)
        == run(FactorMethod.FILLED)
        == ([4.0, 4.0, 14.0], ["broken"])
    )
    assert run(FactorMethod.PERIOD_OVER_PERIOD) == (
        [MISSING_SENTINEL, MISSING_SENTINEL, 5.0],
        ["unmarked"],
    )
    assert StoredTable(spark, place("t")).read().count() == 9
