"""Load data into tables in the session's catalog, such as a Hive metastore."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from enum import StrEnum
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.columns import quoted
from marketloom.operators.schema import require_columns
from marketloom.runtime.session import with_isolated_session

PARQUET = {"format": "parquet", "compression": "snappy"}


class LoadMode(StrEnum):
    """Save mode to use when the target table already exists."""

    APPEND = "append"
    OVERWRITE = "overwrite"
    ERROR = "error"


class LoadOutcome(StrEnum):
    """The effect of a load on its target table."""

    CREATED = "created"
    APPENDED = "appended"
    REPLACED = "replaced"
    REFUSED = "refused"


def load_into_catalog(
    source_df: DataFrame,
    table_name: str,
    mode: LoadMode | str = LoadMode.APPEND,
    *,
    files: int | None = 10,
    partition_by: Sequence[str] = (),
    location: str | None = None,
    storage: Mapping[str, object] = PARQUET,
) -> LoadOutcome:
    """Load rows into a catalog table, matching columns by name. Raises if the source and table columns differ.

    A missing table is created with the source schema, the format and options in ``storage``, and
    ``partition_by`` and ``location`` if given. An overwrite replaces all partitions. ``files`` sets the number
    of files written per partition; pass ``None`` to let Spark choose, which suits large loads.
    """
    mode = LoadMode(mode)
    spark = source_df.sparkSession
    df = (
        source_df.hint("rebalance", *partition_by)
        if files is None
        else source_df.repartition(files)
    )
    if not spark.catalog.tableExists(table_name):
        options = {} if location is None else {"path": location}
        df.write.saveAsTable(
            table_name, partitionBy=list(partition_by), **storage, **options
        )
        return LoadOutcome.CREATED
    if mode is LoadMode.ERROR:
        return LoadOutcome.REFUSED
    target_columns = spark.table(table_name).columns
    require_columns(source_df, target_columns)
    require_columns(spark.table(table_name), source_df.columns)
    df = df.selectExpr(*map(quoted, target_columns))
    if mode is LoadMode.APPEND:
        df.write.insertInto(table_name)
        return LoadOutcome.APPENDED
    # Dynamic partition overwrite would keep partitions that have no source rows. Set static mode in an isolated
    # session so that other writers in the caller's session do not lose partitions they intend to keep.
    df = with_isolated_session(
        df, {"spark.sql.sources.partitionOverwriteMode": "static"}
    )
    df.sparkSession.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    df.sparkSession.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    df.write.insertInto(table_name, overwrite=True)
    spark.catalog.refreshTable(table_name)
    return LoadOutcome.REPLACED


@contextmanager
def scratch_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table, if it was created, on exit."""
    table_name = f"scratch_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
