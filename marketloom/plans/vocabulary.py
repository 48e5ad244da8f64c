"""Warehouse-wide constants and the column expressions built on them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.columns import map_literals

# Sales channel names used in the summary and reports.
TMALL = "天猫"
TAOBAO = "淘宝"
JD = "京东"
DOUYIN = "抖音"
PDD = "拼多多"
DEWU, XIAOHONGSHU = "得物", "小红书"

# Item label columns assigned by analysts.
BRAND_LABELS = ("brand_cnen", "brand_cn", "brand_en")
CATEGORY_LABELS = ("category_1", "category_2", "category_3")

# Sentinel values for minor brands, delisted or deleted items, and uncategorized detail rows.
OTHER_BRANDS = "Other Brands"
WITHDRAWN_PREFIX = "NULL-"
WITHDRAWN_CATEGORIES = ("NULL-下架", "NULL-删")
UNCLASSIFIED_ID = 999_999_999


def has_top_category() -> Column:
    """Check whether a summary row's top-level category is neither empty nor a withdrawn-item sentinel."""
    return (F.col("category_1") != "") & ~F.col("category_1").startswith(
        WITHDRAWN_PREFIX
    )


def is_classified() -> Column:
    """Check whether a detail row has a category."""
    return F.col("category_id") != UNCLASSIFIED_ID


def sale_amount() -> Column:
    """Return a detail row's exact sale amount: price times quantity."""
    return F.col("price") * F.col("qty")


def mall_platform() -> Column:
    """Return a detail row's platform (Tmall or Taobao), or '' if unknown."""
    return map_literals("grand", {"true": TMALL, "false": TAOBAO}, "")
