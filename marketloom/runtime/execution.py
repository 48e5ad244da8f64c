"""Parallel execution and failure isolation for a job's Spark actions."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.errors import IncompleteRunError

logger = logging.getLogger(__name__)

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)
MAX_PARALLEL_ACTIONS = 8


@dataclass(frozen=True)
class JobResult:
    """Output rows and failures of a job whose months, tables or categories can fail independently."""

    rows: DataFrame
    failures: dict[Any, str]

    def complete(self) -> DataFrame:
        """Return the rows, or raise ``IncompleteRunError`` if anything failed."""
        if self.failures:
            raise IncompleteRunError(self.failures)
        return self.rows


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when a small shuffle feeds a much more expensive stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message for use in reports."""
    message = str(error.java_exception if isinstance(error, Py4JJavaError) else error)
    return message.strip().partition("\n")[0] or type(error).__name__


def together_or_apart(
    units_df: DataFrame, action: Callable[[Any | None], Any]
) -> dict[Any, str]:
    """Process all work units (months, tables, categories), isolating failures per unit.

    ``action(None)`` processes every unit in one Spark job, reading the input once. If that fails,
    ``action(unit)`` is tried for each distinct value in the single column of ``units_df``.
    Returns the error message for each unit whose retry failed.
    """
    try:
        action(None)
        return {}
    except SPARK_EXCEPTIONS as error:
        logger.warning(
            "trying each %s alone after: %s",
            units_df.columns[0],
            summarize_error(error),
        )
        if units_df.isEmpty():
            raise
    failures = {}
    for (unit,) in units_df.distinct().toLocalIterator():
        try:
            action(unit)
        except SPARK_EXCEPTIONS as error:
            failures[unit] = summarize_error(error)
            logger.error("%s %s failed: %s", units_df.columns[0], unit, failures[unit])
    return failures


def filter_by_unit(df: DataFrame, column: str, unit: Any | None) -> DataFrame:
    """Filter to one :func:`together_or_apart` work unit, or return all rows if ``unit`` is ``None``."""
    return df if unit is None else df.filter(F.col(column) == unit)
