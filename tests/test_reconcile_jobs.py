from datetime import date
from decimal import Decimal

import pytest

from marketloom.errors import VerificationError
from marketloom.plans.reconcile.families import reconcile_family_counts
from marketloom.plans.reconcile.repair import repair_slices
from marketloom.plans.reconcile.totals import (
    compare_industries,
    compare_months,
    parse_id_list,
    write_count_matrix,
    write_table_profiles,
)
from marketloom.sources.stored import StoredTable
from tests.support import at, list_data_files, report, rows, stored, table, values


def make_sale(source_table, month, industry=1):
    add_date = at(f"2024-{month:02}-15")
    defaults = {"channel": "m", "price": Decimal(2), "qty": 1}
    return defaults | {
        "source_table": source_table,
        "industry_id": industry,
        "add_date": add_date,
    }


@pytest.fixture
def source(spark):
    return table(
        spark,
        "sales_detail",
        make_sale("a", 1),
        make_sale("a", 2),
        make_sale("bty", 2, industry=2),
    )


@pytest.fixture
def replica(spark):
    sales = [make_sale("a", 1), make_sale("bty", 2, industry=2), make_sale("a", 3)]
    return table(
        spark,
        "detail_replica",
        *(sale | {"pt_ym": f"{sale['add_date']:%Y%m}"} for sale in sales),
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"tables": ["a"]}, [("202401", 0), ("202402", 1), ("202403", -1)]),
        ({"tables": ["a"], "source_months_only": True}, [("202401", 0), ("202402", 1)]),
        ({"months": ("202403", "202404")}, [("202403", -1)]),
        (
            {"source_condition": "industry_id = 2", "target_condition": "qty > 1"},
            [("202402", 1)],
        ),
    ],
)
def test_compare_months_applies_filters(source, replica, options, expected):
    assert (
        rows(compare_months(source, replica, **options), "ym", "count_diff") == expected
    )


def test_count_matrix_is_sorted_by_month_then_table(source, replica, place):
    write_count_matrix(source, replica, place("r"), first="202312", last="202401")
    order = [(row["ym"], row["source_table"]) for row in report(place("r"))]
    assert order == [
        ("202312", "a"),
        ("202312", "bty"),
        ("202401", "a"),
        ("202401", "bty"),
    ]


def test_compare_industries_ignores_invalid_ids_and_rejects_reversed_range(
    source, replica
):
    assert [parse_id_list(text) for text in ("", " 3, x,4,,1.5", "x")] == [
        None,
        {3, 4},
        None,
    ]
    assert parse_id_list(f"{2**63 - 1},{2**63}") == {2**63 - 1}
    comparison_df = compare_industries(
        source, replica, first="202401", last="202412", industry_ids="2,two"
    )
    assert values(comparison_df, "industry_id") == [2]
    with pytest.raises(ValueError):
        compare_industries(source, replica, first="202412", last="202401")


def test_profiles_include_only_selected_tables(source, place):
    write_table_profiles(source, place("r"), tables=["a"])
    assert [(row["source_table"], row["month_list"]) for row in report(place("r"))] == [
        ("a", "202401,202402")
    ]


def test_family_counts_are_reconciled_for_selected_variants(source, replica, place):
    date_range = {"start": date(2024, 1, 1), "end": date(2024, 3, 1)}
    families_df = reconcile_family_counts(
        source, replica, place("r"), variants=["ty", "base"], **date_range
    )
    assert rows(families_df, "base_table", "missing_variants", "is_equal") == [
        ("a", "ty", False),
        ("b", "base", True),
    ]
    assert report(place("r/totals")) == [
        {"equal_families": "1", "unequal_families": "1"}
    ]
    assert [row["source_table"] for row in report(place("r/missing_tables"))] == [
        "b",
        "aty",
    ]


def test_repair_rewrites_only_mismatched_partitions_and_is_idempotent(
    spark, source, replica, place
):
    stored(replica, place("t"), "pt_ym")
    january_files = list_data_files(place("t/pt_ym=202401"))
    repaired_df = repair_slices(source, place("t"), place("bad"))
    assert rows(repaired_df, "source_table", "pt_ym") == [
        ("a", "202401"),
        ("a", "202402"),
        ("bty", "202402"),
    ]
    assert values(StoredTable(spark, place("bad")).read(), "pt_ym") == [
        "202402",
        "202403",
    ]
    assert list_data_files(place("t/pt_ym=202401")) == january_files

    files_after_repair = list_data_files(place("t"))
    repair_slices(source, place("t"), place("bad"))
    assert StoredTable(spark, place("bad")).read().isEmpty()
    assert list_data_files(place("t")) == files_after_repair


def test_partial_repair_fails_verification_and_completes_on_rerun(
    source, replica, place, monkeypatch
):
    stored(replica, place("t"), "pt_ym")
    original_replace = StoredTable.replace_partitions
    with monkeypatch.context() as patch, pytest.raises(
        VerificationError, match="1 table months"
    ):
        patch.setattr(
            StoredTable,
            "replace_partitions",
            lambda self, df, *_, **__: original_replace(self, df),
        )
        repair_slices(source, place("t"), place("bad"))
    assert repair_slices(source, place("t"), place("bad")).count() == 3
