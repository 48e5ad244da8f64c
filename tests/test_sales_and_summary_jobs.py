from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from marketloom.plans.sales.reports import (
    write_retailer_reports,
    write_seller_report,
    write_weighted_reports,
)
from marketloom.plans.summary.build import build_summary
from marketloom.plans.summary.images import backfill_images
from tests.support import at, inject_failure, report, rows, table, values


@pytest.fixture
def tree(spark):
    weights = [
        {"grade": 1, "month_key": "2024-3", "site": "c", "coef": coef}
        for coef in ("2", "junk")
    ]
    return table(
        spark,
        "category_tree",
        {"node_id": 1, "node_level": "industry", "node_name": "Food"},
        {
            "node_id": 10,
            "node_level": "sub_industry",
            "node_name": "Tea",
            "industry_id": 1,
            "coefficients": weights,
        },
        {"node_id": 100, "node_level": "category", "industry_id": 1, "sub_id": 10},
    )


def sales(spark, channel):
    defaults = {
        "channel": channel,
        "industry_id": 1,
        "category_id": 100,
        "price": Decimal(5),
        "qty": 2,
        "grand_new": "1",
    }
    records = [
        {"source_table": name, "add_date": at(day)}
        for name in "abc"
        for day in ("2024-03-01", "2024-04-01")
    ]
    return table(spark, "sales_detail", *(defaults | record for record in records))


def test_seller_report_filters_by_table_and_industry(spark, tree, place):
    write_seller_report(
        sales(spark, "mall"), tree, place("r"), tables=["a"], industry_id=1
    )
    report_rows = sorted((row["source_table"], row["ym"]) for row in report(place("r")))
    assert report_rows == [("a", "202403"), ("a", "202404")]
    assert write_seller_report(
        sales(spark, "mall"), tree, place("r"), industry_id=2
    ).isEmpty()


@pytest.mark.parametrize(
    ("write", "channel", "figures"),
    [
        (write_retailer_reports, "b2c", {"cnt": "1", "val": "10.0"}),
        (
            write_weighted_reports,
            "mall",
            {"cnt": "2", "val": "20.0", "val_coef": "30.0"},
        ),
    ],
)
def test_writes_one_report_per_selected_table_for_date_range(
    spark, tree, place, write, channel, figures
):
    write(
        sales(spark, channel),
        tree,
        place("r"),
        tables=["a", "b"],
        start=date(2024, 3, 1),
        end=date(2024, 4, 1),
    )
    assert sorted(folder.name for folder in Path(place("r")).glob("*=*")) == [
        "source_table=a",
        "source_table=b",
    ]
    (row,) = report(place("r/source_table=a"))
    assert (
        row.items()
        >= {
            "industry_name": "Food",
            "sub_name": "Tea",
            "ym": "202403",
            **figures,
        }.items()
    )


def test_summary_is_built_incrementally_by_month_with_blank_labels(spark, place):
    item = {"pt_channel": "tmall", "goods_id": "i"}
    feed_df = table(
        spark,
        "item_feed",
        *(item | {"pt_ym": month} for month in ("202401", "202402", "202403"))
    )
    detail_df = table(
        spark,
        "sales_detail",
        {"detail_id": 7, "item_id": "i", "add_date": at("2024-03-31 23:00")},
    )
    build_summary(feed_df, detail_df, place("t"), months=["202401"])
    summary_df = build_summary(feed_df, detail_df, place("t"), months=["202403"])
    assert rows(summary_df, "pt_ym", "detail_id") == [("202401", None), ("202403", 7)]
    assert rows(summary_df, "brand_cn", "c_brand") == [("", "")] * 2
    assert Path(place("t/pt_ym=202403")).is_dir()


def test_image_backfill_continues_after_failed_month(spark, place):
    summary_df = table(
        spark,
        "market_summary",
        *({"pt_ym": month} for month in ("202401", "202402", "202403"))
    )
    result = backfill_images(
        inject_failure(summary_df, "shop", "pt_ym = '202402'"),
        table(spark, "item_feed"),
        place("t"),
        platform="",
        summary_channel="",
        feed_channel="jd",
    )
    assert values(result.rows, "pt_ym") == ["202401", "202403"]
    assert list(result.failures) == ["202402"]
    assert "made-up failure" in result.failures["202402"]
