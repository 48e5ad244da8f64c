"""Route documents to target tables by collection name."""

from collections.abc import Collection, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import among, case_when
from marketloom.functions.documents import object_fields, object_id
from marketloom.functions.text import contains_any
from marketloom.operators.compare import compare_counts
from marketloom.operators.frames import with_columns_evaluated_once
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import create_append_writer
from marketloom.sources.warehouse import load_table


class Route(NamedTuple):
    """Route collections whose name contains ``pattern`` to ``table``, storing the object id in ``id_column``."""

    pattern: str
    table: str
    id_column: str = "id"


# The first matching route wins, so list each pattern before any pattern that is a substring of it.
VIDEO_ROUTES = (
    Route("vid_shop", "shop_month"),
    Route("vid_brand", "brand_month"),
    Route("vid_goods_cate", "goods_category_month"),
    Route("vid_goods", "goods_month"),
    Route("vid_local", "local_month", id_column="mongo_id"),
)


def route_documents(
    documents: DataFrame,
    root_path: str,
    report_path: str,
    *,
    collections: Collection[str] | None = None,
    routes: Sequence[Route] = VIDEO_ROUTES,
) -> DataFrame:
    """Append each parseable document to its route's table at ``<root_path>/table=<name>``.

    Writes and returns a reconciliation report per collection. Collections with no route are marked as skipped.
    """
    collection_name = F.col("collection_name")
    load_id = uuid4().hex
    documents = documents.filter(among(collection_name, collections))
    target_table = case_when(
        (collection_name.contains(route.pattern), route.table) for route in routes
    )
    matched_pattern = case_when(
        (collection_name.contains(route.pattern), route.pattern) for route in routes
    )
    tagged_df = documents.withColumns(
        {"table": target_table, "route": matched_pattern, "load_id": F.lit(load_id)}
    )

    # Write tables that share a schema in one pass. The collection name predicate is pushed down to the scan.
    for id_column in dict.fromkeys(route.id_column for route in routes):
        patterns = [route.pattern for route in routes if route.id_column == id_column]
        routed_df = tagged_df.filter(
            contains_any(collection_name, patterns) & F.col("route").isin(patterns)
        )
        valid_df = with_columns_evaluated_once(
            routed_df, fields=object_fields("body")
        ).filter(F.isnotnull("fields"))
        output_df = valid_df.drop("body").withColumn(
            id_column, object_id(F.col("fields"))
        )
        create_append_writer(output_df, ["table"], regroup=False).parquet(root_path)

    loaded_df = documents.sparkSession.read.schema(
        "collection_name string, load_id string"
    ).parquet(root_path)
    loaded_df = loaded_df.filter(F.col("load_id") == load_id)
    report_df = compare_counts(documents, loaded_df, ["collection_name"])
    report_df = report_df.withColumn("target_table", target_table).selectExpr(
        "collection_name",
        "target_table",
        "nvl2(target_table, 'loaded', 'skipped') AS status",
        "source_count AS doc_count",
        "target_count AS loaded_count",
        "nvl2(target_table, source_count - target_count, 0) AS bad_count",
    )
    return write_csv(report_df, report_path)


def documents_routed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all collections and return each one's target table and loaded document count."""
    documents = load_table(spark, data_dir, "crawl_documents")
    return route_documents(
        documents, new_scratch_path(spark, "tables"), new_scratch_path(spark, "report")
    )
