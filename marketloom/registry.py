"""Discover the standard queries: public functions with the signature ``(spark, data_dir)``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("marketloom.plans", "marketloom.streaming")


def standard_queries() -> dict[str, Query]:
    """Return the queries by name. Each runs one job with its standard parameters against scratch targets."""
    queries = {}
    for package in map(import_module, QUERY_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module.name)).items():
                if _is_query(member) and member.__module__ == module.name:
                    queries[name] = member
    return queries


def sql_statement(query: Query) -> str | None:
    """Read a query's equivalent DuckDB SQL from ``<query name>.sql`` next to its module, if the file exists."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    )
