"""Directory-based Parquet tables, the output format of most jobs."""

import json
import secrets
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketloom.errors import MissingColumnsError, verify_row_count
from marketloom.functions.columns import map_literals, quoted
from marketloom.runtime.execution import run_in_parallel
from marketloom.runtime.filesystem import StoragePath
from marketloom.runtime.scratch import safety_copy, new_scratch_path

LAYOUT_FILE = "_layout.json"
ATTEMPT_ID_SETTING = "mapreduce.job.application.attempt.id"
# Spark writes both null and '' to the default partition, so '' gets its own placeholder to keep them distinct.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
EMPTY_PARTITION = "__EMPTY__"
# Dynamic overwrite only works per partition, so a full overwrite of an unpartitioned table uses this synthetic one.
WHOLE_TABLE_PARTITION = {"table_content": "current"}


class StoredTable:
    """A directory of Parquet files, optionally partitioned, that any Spark or Hive reader can use.

    The schema and partition columns are saved in a metadata file next to the data, so an empty table keeps
    its columns, a month key such as ``202601`` is read as a string, and older files return null for columns
    added later. ``partition_by`` may be omitted for an existing table. Concurrent writers are not supported.

    New data is staged and replaces the old only once it is complete, so a failed write leaves the table
    unchanged, and the DataFrame being written may read from the table itself.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] | None = None
    ):
        self.spark = spark
        self.path = path
        self._layout_file = StoragePath(spark, f"{path}/{LAYOUT_FILE}")
        stored_partition_by = self._stored_partitioning()
        if None not in (
            stored_partition_by,
            partition_by,
        ) and stored_partition_by != list(partition_by):
            raise ValueError(
                f"{path} is partitioned by {stored_partition_by}, not by {list(partition_by)}"
            )
        self.partition_by = list(stored_partition_by or partition_by or ())

    def exists(self) -> bool:
        return (
            self._layout_file.exists()
            or StoragePath(self.spark, self.path).any_data_entry() is not None
        )

    def schema(self) -> StructType:
        """Return the saved schema, or infer it from the files if the table was written by another tool."""
        if layout := self._layout():
            return StructType.fromJson(layout["schema"])
        inferred_schema = self.spark.read.parquet(self.path).schema
        partition_fields = {
            name: StructField(name, StringType()) for name in self.partition_by
        }
        return StructType(
            [partition_fields.get(field.name, field) for field in inferred_schema]
        )

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        schema = self.schema()
        rows = self.spark.read.schema(schema).parquet(self.path)
        rows = replace_partition_value(rows, self.partition_by, EMPTY_PARTITION, "")
        return rows.selectExpr(*map(quoted, schema.names))

    def create_if_absent(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._note_layout(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's data and schema with those of ``rows``."""
        synthetic_partition = {} if self.partition_by else WHOLE_TABLE_PARTITION
        partition_cols = [*self.partition_by, *synthetic_partition]
        df = _with_literal_columns(rows, synthetic_partition)
        if StoragePath(self.spark, self.path).any_data_entry() is None:
            create_overwrite_writer(
                df, self.path, partition_cols, regroup=not synthetic_partition
            ).parquet(self.path)
        elif self.partition_by or self._is_one_partition():
            validate_output_dir(self.spark, self.path)
            existing_partitions = (
                [tuple(synthetic_partition.values())]
                if synthetic_partition
                else self.read().select(*partition_cols).distinct().collect()
            )
            self._swap_in(
                df, partition_cols, existing_partitions, regroup=not synthetic_partition
            )
        else:
            # Dynamic overwrite cannot replace unpartitioned files from appends or other tools.
            # After this write, the data is in the synthetic partition.
            with safety_copy(df) as staged_df:
                create_overwrite_writer(
                    staged_df, self.path, partition_cols, regroup=False
                ).parquet(self.path)
        self._note_layout(rows.schema)

    def replace_verified(self, rows: DataFrame, same_count_as: DataFrame) -> None:
        """Overwrite the table and verify that the written row count matches that of ``same_count_as``.

        If the table already exists, the count of ``rows`` is also checked before writing.
        """
        if self.exists():
            verify_row_count(
                self.path, expected_count := same_count_as.count(), rows.count()
            )
            self.replace(rows)
        else:
            _, expected_count = run_in_parallel(
                self.spark, lambda: self.replace(rows), same_count_as.count
            )
        verify_row_count(self.path, expected_count, self.read().count())

    def append(self, rows: DataFrame, *, evolve: bool = False) -> None:
        """Append rows, matching columns by name and creating the table if it does not exist.

        ``evolve`` enables schema evolution: new columns are added to the table and missing columns are
        filled with null. Otherwise, any column mismatch raises ``MissingColumnsError``.
        """
        synthetic_partition = WHOLE_TABLE_PARTITION if self._is_one_partition() else {}
        rows = _with_literal_columns(self._fitted(rows, evolve), synthetic_partition)
        create_append_writer(
            rows,
            [*self.partition_by, *synthetic_partition],
            regroup=not synthetic_partition,
        ).parquet(self.path)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[tuple] = (), *, evolve: bool = False
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others untouched.

        If ``partitions`` is given, every row must belong to one of them, and any that receive no rows are truncated.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions")
        partitions = list(partitions)
        self._swap_in(
            self._fitted(rows, evolve),
            self.partition_by,
            partitions,
            regroup=len(partitions) != 1,
        )

    def update(self, rows: DataFrame) -> None:
        """Write back an updated version of the table's rows. Rows must not move between partitions."""
        if self.partition_by:
            self.replace_partitions(rows, evolve=True)
        else:
            self.replace(rows)

    def _swap_in(
        self,
        rows: DataFrame,
        partition_cols: Sequence[str],
        partitions: Iterable[tuple],
        regroup: bool,
    ) -> None:
        partition_dirs = [
            self._folder_of(partition_cols, partition) for partition in partitions
        ]
        old_files = {
            directory: StoragePath(self.spark, directory).any_data_entry()
            for directory in partition_dirs
        }
        writer = create_partitioned_writer(rows, partition_cols, regroup).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")
        # Dynamic overwrite skips partitions that receive no rows, so truncate any that still contain an old file.
        for directory, file_name in old_files.items():
            if (
                file_name is not None
                and StoragePath(self.spark, f"{directory}/{file_name}").exists()
            ):
                rows.drop(*partition_cols).limit(0).write.parquet(
                    directory, mode="overwrite"
                )

    def _is_one_partition(self) -> bool:
        return StoragePath(
            self.spark,
            self._folder_of(
                list(WHOLE_TABLE_PARTITION), tuple(WHOLE_TABLE_PARTITION.values())
            ),
        ).exists()

    def _stored_partitioning(self) -> list[str] | None:
        """Return the partition columns from the metadata or directory names, or ``None`` if there is no table."""
        if layout := self._layout():
            return layout["partition_by"]
        partition_cols, directory = [], self.path
        while "=" in (
            entry := StoragePath(self.spark, directory).any_data_entry() or ""
        ):
            partition_cols.append(entry.partition("=")[0])
            directory = f"{directory}/{entry}"
        return (
            [name for name in partition_cols if name not in WHOLE_TABLE_PARTITION]
            if partition_cols or entry
            else None
        )

    def _folder_of(self, partition_cols: Sequence[str], partition_values: tuple) -> str:
        placeholders = {None: NULL_PARTITION, "": EMPTY_PARTITION}
        escape = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        )
        escaped_values = (
            escape(str(placeholders.get(value, value))) for value in partition_values
        )
        return "/".join(
            [
                self.path,
                *(
                    f"{column}={escaped}"
                    for column, escaped in zip(
                        partition_cols, escaped_values, strict=True
                    )
                ),
            ]
        )

    def _fitted(self, rows: DataFrame, evolve: bool) -> DataFrame:
        """Align ``rows`` with the table's column order and types, filling missing columns with null."""
        if not self.exists():
            self._note_layout(rows.schema)
            return rows
        table_schema = self.schema()
        new_fields = [
            field for field in rows.schema if field.name not in table_schema.names
        ]
        if not evolve and (
            mismatched_cols := set(table_schema.names) ^ set(rows.columns)
        ):
            raise MissingColumnsError(sorted(mismatched_cols))
        schema = StructType(table_schema.fields + new_fields).toNullable()
        if new_fields or not self._layout_file.exists():
            self._note_layout(schema)
        return rows.to(schema)

    def _layout(self) -> dict:
        return json.loads(self._layout_file.read_text() or "{}")

    def _note_layout(self, schema: StructType) -> None:
        layout = {
            "partition_by": self.partition_by,
            "schema": schema.toNullable().jsonValue(),
        }
        self._layout_file.write_text(json.dumps(layout))


def create_partitioned_writer(
    rows: DataFrame, partition_by: Sequence[str], regroup: bool = True
) -> DataFrameWriter:
    """Create a writer that partitions its output by ``partition_by``.

    ``regroup`` rebalances the data, so each partition gets a few well-sized files and large partitions
    are split across tasks.
    """
    if not partition_by:
        return rows.write
    rows = replace_partition_value(rows, partition_by, "", EMPTY_PARTITION)
    return (
        rows.hint("rebalance", *partition_by) if regroup else rows
    ).write.partitionBy(*partition_by)


def create_append_writer(
    rows: DataFrame, partition_by: Sequence[str], regroup: bool = True
) -> DataFrameWriter:
    """Create a writer that appends to a directory.

    Hadoop commits all task output it finds under an attempt ID, including files left by a killed run,
    so every append uses its own attempt ID.
    """
    attempt_id = secrets.randbelow(1 << 31)
    return (
        create_partitioned_writer(rows, partition_by, regroup)
        .mode("append")
        .option(ATTEMPT_ID_SETTING, attempt_id)
    )


def create_overwrite_writer(
    rows: DataFrame, output_dir: str, partition_by: Sequence[str], regroup: bool = True
) -> DataFrameWriter:
    """Create a writer that overwrites previous output. Raise if the directory contains anything else."""
    validate_output_dir(rows.sparkSession, output_dir)
    return (
        create_partitioned_writer(rows, partition_by, regroup)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )


def validate_output_dir(spark: SparkSession, output_dir: str) -> None:
    """Raise ``FileExistsError`` unless every data entry is a Spark part file or a partition directory."""
    for name in StoragePath(spark, output_dir).data_entries():
        if not name.startswith("part-") and "=" not in name:
            raise FileExistsError(
                f"{output_dir} holds {name}, which is no earlier output; it is not replaced"
            )


def replace_partition_value(
    rows: DataFrame, partition_by: Sequence[str], old: str, new: str
) -> DataFrame:
    """Replace ``old`` with ``new`` in all string partition columns."""
    string_cols = [
        name
        for name, dtype in rows.dtypes
        if name in partition_by and dtype == "string"
    ]
    return rows.withColumns(
        {name: map_literals(name, {old: new}, F.col(name)) for name in string_cols}
    )


def append_to(
    path: str, rows: DataFrame, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Append rows to a table, creating it if it does not exist, and return its full contents."""
    table = StoredTable(rows.sparkSession, path, partition_by)
    table.append(rows)
    return table.read()


def create_working_copy(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write ``rows`` to a scratch table for a job that modifies its target, and return the path."""
    path = new_scratch_path(rows.sparkSession, name)
    StoredTable(rows.sparkSession, path, partition_by).replace(rows)
    return path


def _with_literal_columns(rows: DataFrame, values: Mapping[str, str]) -> DataFrame:
    return rows.withColumns({name: F.lit(value) for name, value in values.items()})
