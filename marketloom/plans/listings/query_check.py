"""Validate stored delivery queries before the deliveries are due."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.text import null_to_empty, trimmed
from marketloom.operators.frames import create_literal_df
from marketloom.runtime.execution import (
    SPARK_EXCEPTIONS,
    summarize_error,
    run_in_parallel,
)
from marketloom.sources.warehouse import load_table

DELIVERY_TABLES = (
    "market_summary",
    "sales_detail",
    "category_tree",
    "item_feed",
    "o2o_listings",
)
ANSI_SQL_CONFIG = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}


def check_queries(queries: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run each ``query_text`` against ``tables`` and return ``(query_id, query_name, status, error_text)``.

    The status is 'has_rows', 'empty' (including null or blank SQL) or 'failed'. Anything other than a single
    read-only query fails without being executed. Each distinct query runs once, limited to one row.
    """
    spark, queries = queries.sparkSession, queries.withColumn(
        "query_text", trimmed(null_to_empty("query_text"))
    )
    query_texts = [
        text for (text,) in queries.select("query_text").distinct().collect()
    ]
    with _isolated_session(spark, tables) as session:
        results = run_in_parallel(
            spark, *(partial(_check_query, session, text) for text in query_texts)
        )
    statuses = create_literal_df(
        spark, results, "query_text string, status string, error_text string"
    )
    return queries.join(statuses, "query_text").select(
        "query_id", "query_name", "status", "error_text"
    )


def configured_query_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored delivery query returns rows, is empty or fails."""
    tables = {name: load_table(spark, data_dir, name) for name in DELIVERY_TABLES}
    return check_queries(load_table(spark, data_dir, "delivery_queries"), tables)


@contextmanager
def _isolated_session(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[SparkSession]:
    """Yield a session with ``tables`` as its only temp views, isolated from the caller's views and config."""
    session = spark.newSession()
    global_views = {name: f"table_{uuid4().hex}" for name in tables}
    for key, value in ANSI_SQL_CONFIG.items():
        session.conf.set(key, value)
    try:
        for name, df in tables.items():
            df.createGlobalTempView(global_views[name])
            session.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{global_views[name]}"
            ).createTempView(name)
        yield session
    finally:
        for view in global_views.values():
            spark.catalog.dropGlobalTempView(view)


def _check_query(session: SparkSession, text: str) -> tuple[str, str, str | None]:
    if not text:
        return text, "empty", None
    try:
        # Spark executes commands eagerly, so reject them first: DESCRIBE QUERY only accepts queries.
        session.sql(f"DESCRIBE QUERY\n{text}")
        return (
            text,
            "has_rows" if session.sql(text).limit(1).collect() else "empty",
            None,
        )
    except SPARK_EXCEPTIONS as error:
        return text, "failed", summarize_error(error)
