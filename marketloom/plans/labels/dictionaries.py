"""Build lookup dictionaries from the versioned history, CSV files or dimension tables."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.delimited import cell, csv_fields
from marketloom.functions.text import compact_key, narrow_key, trimmed
from marketloom.operators.compare import compare_counts
from marketloom.operators.dedupe import first_per_key, last_per_key
from marketloom.operators.frames import create_literal_df, with_columns_evaluated_once
from marketloom.operators.schema import rename_columns
from marketloom.operators.sheets import (
    LINE_KEY_COLUMNS,
    get_data_lines,
    get_folder_lines,
)
from marketloom.plans.vocabulary import BRAND_LABELS
from marketloom.runtime.execution import JobResult, filter_by_unit, together_or_apart
from marketloom.runtime.scratch import new_scratch_path
from marketloom.sources.stored import StoredTable
from marketloom.sources.warehouse import load_table

KEY_COLUMNS = ("channel", "key1", "key2", "key3")
VALUE_COLUMNS = ("value1", "value2", "value3")
# The latest version takes precedence; the value columns are only tie-breakers.
VERSION_ORDER = ("create_time", *VALUE_COLUMNS)

ITEM_DICTIONARIES = ("item_brand", "item_category", "removed_item", "price_override")
NAME_DICTIONARIES = ("brand", "shop_brand", "b_category", "c_category", "c_subname")
DICTIONARY_KEYS = {
    **dict.fromkeys(NAME_DICTIONARIES, ("key1",)),
    **dict.fromkeys(ITEM_DICTIONARIES, ("channel", "key1")),
    "a_category": KEY_COLUMNS,
}
NON_EMPTY_KEY_DICTIONARIES = ("c_category", "c_subname")

# Characters removed from keys in hand-edited files: ASCII whitespace and non-breaking spaces.
FILE_KEY_WHITESPACE = " \t\n\v\f\r\N{NO-BREAK SPACE}"


def normalize_history_keys(history: DataFrame) -> DataFrame:
    """Return the history of known dictionaries, with brand keys normalised and unused key columns blank."""
    dict_name = F.col("dict_name")

    def blank_unused_key(column: str) -> Column:
        dictionaries_with_key = [
            dictionary for dictionary, keys in DICTIONARY_KEYS.items() if column in keys
        ]
        return F.when(dict_name.isin(dictionaries_with_key), F.col(column)).otherwise(
            ""
        )

    return (
        history.filter(
            dict_name.isin(*DICTIONARY_KEYS)
            & ~(dict_name.isin(*NON_EMPTY_KEY_DICTIONARIES) & (F.col("key1") == ""))
        )
        .withColumns({column: blank_unused_key(column) for column in KEY_COLUMNS})
        .withColumn(
            "key1",
            F.when(dict_name == "brand", compact_key("key1")).otherwise(F.col("key1")),
        )
    )


def get_latest_entries(history: DataFrame) -> DataFrame:
    """Return the latest entry for each dictionary and key."""
    return last_per_key(
        normalize_history_keys(history), ["dict_name", *KEY_COLUMNS], VERSION_ORDER
    )


def alias_value_columns(labels: Sequence[str]) -> list[Column]:
    """Alias the three value columns to the given label names."""
    return [
        F.col(value).alias(label)
        for value, label in zip(VALUE_COLUMNS, labels, strict=True)
    ]


def get_dictionary_entries(
    entries: DataFrame, dict_name: str, labels: Sequence[str]
) -> DataFrame:
    """Return the keys and labels of one dictionary."""
    return entries.filter(F.col("dict_name") == dict_name).select(
        *KEY_COLUMNS, *alias_value_columns(labels)
    )


def rebuild_dictionaries(
    history: DataFrame, root_path: str, names: Collection[str] = DICTIONARY_KEYS
) -> JobResult:
    """Overwrite each named dictionary's partition, ``<root_path>/dict_name=<name>``, with its latest entries.

    Unknown names, failed writes and row count mismatches are reported in the result and do
    not prevent the other dictionaries from being rebuilt.
    """
    known_names = [name for name in names if name in DICTIONARY_KEYS]
    failures = {
        name: "unknown dictionary" for name in names if name not in DICTIONARY_KEYS
    }
    history = history.filter(F.col("dict_name").isin(known_names))
    table = StoredTable(history.sparkSession, root_path, ["dict_name"])

    def write_partitions(name: str | None) -> None:
        partitions = [
            (known_name,) for known_name in known_names if name in (None, known_name)
        ]
        table.replace_partitions(
            get_latest_entries(filter_by_unit(history, "dict_name", name)), partitions
        )

    failures |= together_or_apart(
        create_literal_df(history.sparkSession, zip(known_names), "dict_name string"),
        write_partitions,
    )
    stored_entries = table.read().filter(F.col("dict_name").isin(known_names))
    expected_keys = (
        normalize_history_keys(history).select("dict_name", *KEY_COLUMNS).distinct()
    )
    for row in (
        compare_counts(expected_keys, stored_entries, ["dict_name"])
        .filter("source_count != target_count")
        .collect()
    ):
        failures.setdefault(
            row.dict_name, f"expected {row.source_count} rows, found {row.target_count}"
        )
    return JobResult(stored_entries, failures)


def load_csv_dictionary(
    lines: DataFrame, table_path: str, *, fields: Sequence[str], key: str
) -> DataFrame:
    """Overwrite an all-string dictionary table with the first CSV record for each normalised key.

    ``lines`` holds the numbered lines of the CSV files, and ``fields`` lists the field names, including ``key``.
    Line 1 is a header; records with an unexpected field count are skipped.
    """
    records = (
        with_columns_evaluated_once(
            get_data_lines(lines), cells=csv_fields("line_text")
        )
        .filter(F.size("cells") == len(fields))
        .select(
            *(trimmed(cell(index)).alias(name) for index, name in enumerate(fields)),
            *LINE_KEY_COLUMNS,
        )
        .withColumn(key, compact_key(key, FILE_KEY_WHITESPACE))
    )
    table = StoredTable(lines.sparkSession, table_path)
    table.replace(
        first_per_key(records, [key], LINE_KEY_COLUMNS).withColumn(
            "line_no", F.col("line_no").cast("string")
        )
    )
    return table.read()


def publish_dictionary(
    source: DataFrame,
    table_path: str,
    *,
    renames: Mapping[str, str],
    key: str,
    latest_by: str = "create_time",
) -> DataFrame:
    """Overwrite a dictionary with the renamed columns of a dimension table and validate its row count.

    ``key`` is one of the renamed columns and is normalised for case and full-width parentheses.
    The latest row per key is kept, and ``source_rows`` holds the key's row count before deduplication.
    """
    renamed = rename_columns(source, renames).select(*renames.values(), latest_by)
    versions = renamed.withColumn(key, narrow_key(key))
    entries = last_per_key(versions, [key], [latest_by], count_as="source_rows").drop(
        latest_by
    )
    table = StoredTable(source.sparkSession, table_path)
    table.replace_verified(entries, same_count_as=versions.select(key).distinct())
    return table.read()


def dictionary_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ten label dictionaries from the history, keeping the latest version of each key."""
    history = load_table(spark, data_dir, "mapping_history")
    return rebuild_dictionaries(
        history, new_scratch_path(spark, "dictionaries")
    ).complete()


def csv_dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a brand dictionary from CSV files, deduplicated by normalised brand name."""
    lines = get_folder_lines(load_table(spark, data_dir, "landing_lines"), "brand_dict")
    dictionary = load_csv_dictionary(
        lines,
        new_scratch_path(spark, "brands"),
        fields=["brand_key", *BRAND_LABELS],
        key="brand_key",
    )
    return dictionary.withColumn("line_no", F.col("line_no").cast("int"))


def dictionary_copy_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the brand history as a dictionary with keys normalised for case and full-width parentheses."""
    brands = load_table(spark, data_dir, "mapping_history").filter(
        F.col("dict_name") == "brand"
    )
    renames = {
        "key1": "brand_key",
        **dict(zip(VALUE_COLUMNS, BRAND_LABELS, strict=True)),
    }
    return publish_dictionary(
        brands, new_scratch_path(spark, "brands"), renames=renames, key="brand_key"
    )
