"""Build and refresh the category, segment and brand filter lists for each search index.

The three tables are stored at ``<root>/entries/kind=<kind>``. A refresh appends its entries under a unique
refresh ID, then commits that ID for each of its indexes in ``<root>/refreshes``. Readers only see committed
entries, so an index's three lists update atomically and are unchanged if the refresh fails before the commit.
Finally, the tables are rewritten to remove unreferenced entries.
"""

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import among
from marketloom.operators.joins import semi_join
from marketloom.plans.search.metadata import get_indexable_rows
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table

REFRESH_KEY_COLUMNS = ["index_category", "refresh_id"]


def build_filter_lists(df: DataFrame) -> DataFrame:
    """Return each index's categories and the distinct segments and brands within each category."""
    unpivot_expr = "stack(3, 'category', '', 'segment', category_3, 'brand', brand_cnen) AS (kind, member)"
    return (
        df.filter("category_2 != ''")
        .selectExpr("index_category", "category_2 AS category", unpivot_expr)
        .filter("kind = 'category' OR member != ''")
        .distinct()
    )


def refresh_dimensions(
    summary: DataFrame, root: str, *, categories: Collection[str] | None = None
) -> DataFrame:
    """Replace the filter lists for the selected indexes (default: all) and return the current lists.

    If a selected index has no rows in the summary, its lists are removed.
    """
    spark = summary.sparkSession
    refresh_id = F.lit(uuid4().hex)
    entries, refreshes = _get_dimension_tables(spark, root)
    is_initial_load = not entries.exists()
    indexable_rows = get_indexable_rows(summary).filter(
        among("index_category", categories)
    )
    entries.append(
        build_filter_lists(indexable_rows).withColumn("refresh_id", refresh_id)
    )
    active_refreshes = (
        entries.read()
        .filter(F.col("refresh_id") == refresh_id)
        .select(*REFRESH_KEY_COLUMNS)
        .distinct()
    )
    if refreshes.exists():
        active_refreshes = active_refreshes.unionByName(
            refreshes.read().filter(~among("index_category", categories))
        )
    refreshes.replace(active_refreshes)
    if not is_initial_load:
        entries.replace(
            semi_join(entries.read(), refreshes.read(), REFRESH_KEY_COLUMNS)
        )
    return read_dimensions(spark, root)


def read_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Read the current entries of all three filter lists."""
    entries, refreshes = _get_dimension_tables(spark, root)
    current_entries = semi_join(entries.read(), refreshes.read(), REFRESH_KEY_COLUMNS)
    return current_entries.select("index_category", "kind", "category", "member")


def search_index_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category, segment and brand filter lists for each search index."""
    return refresh_dimensions(
        load_table(spark, data_dir, "market_summary"),
        new_scratch_path(spark, "dimensions"),
    )


def _get_dimension_tables(
    spark: SparkSession, root: str
) -> tuple[StoredTable, StoredTable]:
    return StoredTable(spark, f"{root}/entries", ["kind"]), StoredTable(
        spark, f"{root}/refreshes"
    )
