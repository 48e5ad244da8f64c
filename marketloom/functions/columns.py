"""Small building blocks for column expressions."""

from collections.abc import Callable, Collection, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a column name so Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


def map_literals(
    col: ColumnOrName, mapping: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Look up column values in a small, static mapping."""
    col = as_column(col)
    return case_when(
        ((col == key, result) for key, result in mapping.items()), otherwise
    )


def among(col: ColumnOrName, allowed_values: Collection[Any] | None) -> Column:
    """Check whether a value is in ``allowed_values``; passing ``None`` disables the filter."""
    return (
        F.lit(True)
        if allowed_values is None
        else as_column(col).isin(list(allowed_values))
    )


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` only once however often it is referenced."""
    return F.transform(F.array(expr), func)[0]
