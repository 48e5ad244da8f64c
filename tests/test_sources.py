import gzip
import itertools
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from marketloom.errors import MissingColumnsError, VerificationError
from marketloom.operators.frames import create_literal_df
from marketloom.runtime.execution import SPARK_EXCEPTIONS
from marketloom.runtime.progress import ProgressStore
from marketloom.runtime.scratch import (
    materialize,
    release_materialized,
    safety_copy,
    get_checkpoint_dir,
)
from marketloom.sources.catalog import load_into_catalog, scratch_table_name
from marketloom.sources.csv_files import write_csv
from marketloom.sources.stored import StoredTable
from marketloom.sources.text_table import read_text_table, write_text_table
from marketloom.sources.wide_text import WideTextTable
from tests.support import (
    at,
    inject_failure,
    list_data_files,
    report,
    rows,
    settings,
    stored,
    values,
)

EDGE_CASE_STRINGS = [
    "",
    " ",
    '"',
    "\\",
    ",",
    "\0",
    "N",
    "#",
    "😀",
    "\N{BYTE ORDER MARK}",
]
TYPED_SCHEMA = "text string, number double, amount decimal(9,2), seen timestamp, day date, flag boolean"
TYPED_VALUES = (
    0.1 + 0.2,
    Decimal("-1.50"),
    at("2024-11-03 09:30:00.000001"),
    date(2024, 2, 29),
    True,
)


def months(spark, *records):
    return create_literal_df(spark, records, "pt_ym string, id int")


def test_partition_values_round_trip(spark, place):
    df = months(spark, *((month, 1) for month in ["0012", "", None, "a/b=c", "1e3"]))
    assert rows(StoredTable(spark, stored(df, place("t"), "pt_ym")).read()) == rows(df)


def test_empty_partitioned_table_preserves_schema(spark, place):
    assert (
        StoredTable(spark, stored(months(spark), place("t"), "pt_ym")).read().dtypes
        == months(spark).dtypes
    )


def test_discovers_partitioning_of_externally_written_table(spark, place):
    months(spark, ("202401", 1)).write.partitionBy("pt_ym").parquet(place("t"))
    StoredTable(spark, place("t")).append(months(spark, ("202402", 2)))
    assert rows(StoredTable(spark, place("t")).read(), "pt_ym", "id") == [
        ("202401", 1),
        ("202402", 2),
    ]
    assert spark.read.parquet(place("t")).count() == 2


def test_rejects_mismatched_partition_columns(spark, place):
    with pytest.raises(ValueError, match="partitioned by"):
        StoredTable(spark, stored(months(spark), place("t"), "pt_ym"), ["id"])
    months(spark, ("a", 1)).write.parquet(place("flat"))
    with pytest.raises(ValueError, match="partitioned by"):
        StoredTable(spark, place("flat"), ["pt_ym"])


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(spark, place):
    table = StoredTable(
        spark,
        stored(
            months(spark, ("a", 1), ("b/c", 2), ("", 3), ("d", 4)), place("t"), "pt_ym"
        ),
    )
    untouched_files = list_data_files(place("t/pt_ym=d"))
    table.replace_partitions(
        months(spark, ("a", 9)), [("a",), ("b/c",), ("",), ("absent",)]
    )
    assert rows(table.read()) == [("a", 9), ("d", 4)]
    assert list_data_files(place("t/pt_ym=d")) == untouched_files


@pytest.mark.parametrize("partition_by", [(), ("pt_ym",)])
@pytest.mark.parametrize("method", ["append", "update", "replace"])
def test_failed_write_leaves_table_unchanged(spark, place, partition_by, method):
    df = months(spark, ("a", 1), ("b", 2))
    table = StoredTable(spark, stored(df, place("t"), *partition_by))
    with pytest.raises(SPARK_EXCEPTIONS):
        getattr(table, method)(inject_failure(df, "id", "pt_ym = 'b'"))
    assert rows(table.read()) == rows(df)


def test_append_ignores_uncommitted_files_from_killed_job(spark, place):
    table = StoredTable(spark, stored(months(spark, ("a", 1)), place("t")))
    # Simulate the output of a task that finished just before its application was killed.
    months(spark, ("b", 2)).write.parquet(
        place("t/_temporary/0/task_202601010000_0001_m_000000")
    )
    table.append(months(spark, ("b", 2)))
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_append_rejects_missing_columns(spark, place):
    with pytest.raises(MissingColumnsError, match="id"):
        StoredTable(spark, stored(months(spark), place("t"))).append(
            months(spark).drop("id")
        )


def test_schema_evolution_is_opt_in_and_fills_missing_columns_with_null(spark, place):
    table = StoredTable(spark, stored(months(spark, ("a", 1)), place("t")))
    evolved_df = create_literal_df(spark, [("x", 2)], "note string, id int")
    with pytest.raises(MissingColumnsError):
        table.append(evolved_df)
    table.append(evolved_df, evolve=True)
    assert rows(table.read()) == [(None, 2, "x"), ("a", 1, None)]


def test_replace_verified_fails_on_row_count_mismatch(spark, place):
    with pytest.raises(VerificationError, match="expected 3 rows, found 2"):
        StoredTable(spark, place("t")).replace_verified(
            spark.range(2), same_count_as=spark.range(3)
        )
    table = StoredTable(spark, stored(spark.range(5), place("old")))
    with pytest.raises(VerificationError):
        table.replace_verified(spark.range(2), same_count_as=spark.range(3))
    assert table.read().count() == 5


@pytest.mark.parametrize(
    ("first_write", "partition_by"),
    [("replace", []), ("append", []), ("replace", ["pt_ym"])],
)
def test_table_can_be_overwritten_with_subset_of_itself(
    spark, place, first_write, partition_by
):
    table = StoredTable(spark, place("t"), partition_by)
    getattr(table, first_write)(months(spark, ("a", 1), ("b", 2)))
    table.replace(table.read().filter("id = 1"))
    table.append(months(spark, ("c", 3)))
    assert (
        rows(table.read())
        == rows(spark.read.parquet(place("t")), "pt_ym", "id")
        == [("a", 1), ("c", 3)]
    )
    table.replace(table.read().limit(0))
    assert table.read().isEmpty()


def test_truncated_progress_file_falls_back_to_previous_version(spark, tmp_path):
    progress = ProgressStore(spark, str(tmp_path / "note"))
    progress.write({"step": 1})
    # Simulate a crash partway through the second write.
    (tmp_path / "note.0.json").write_text('{"version": 2, "no')
    assert progress.read() == {"step": 1}
    progress.write({"step": 2})
    assert progress.read() == {"step": 2}


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_materialized_files(spark, place):
    staged_df = materialize(spark.range(3))
    table_df = StoredTable(spark, stored(spark.range(3), place("t"))).read()
    for df in (staged_df, table_df):
        release_materialized(df)
    assert table_df.count() == 3 and not any(
        Path(urlparse(uri).path).exists() for uri in staged_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)


def test_safety_copy_reports_backup_path_on_failure(spark):
    with pytest.raises(OSError) as exc_info, safety_copy(spark.range(3)):
        raise OSError("made-up failure")
    assert spark.read.parquet(exc_info.value.__notes__[0].split()[-1]).count() == 3


def test_csv_round_trip_is_lossless(spark, place):
    texts = {
        "".join(parts)
        for parts in itertools.product([*EDGE_CASE_STRINGS, "\r", "\n", "\t"], repeat=3)
    }
    df = create_literal_df(
        spark, [(None,) * 6, *((text, *TYPED_VALUES) for text in texts)], TYPED_SCHEMA
    )
    assert rows(write_csv(df, place("out"))) == rows(df)
    assert {record["text"] for record in report(place("out"))} == texts


def test_text_table_round_trip_is_lossless(spark, place):
    texts = [
        "".join(parts)
        for parts in itertools.product(reversed(EDGE_CASE_STRINGS), repeat=2)
    ]
    records = [*((text, *TYPED_VALUES, b"\t\xff" * 60) for text in texts), (None,) * 7]
    df = create_literal_df(spark, records, f"{TYPED_SCHEMA}, raw binary")
    write_text_table(df, place("out"), ["flag"])
    assert rows(read_text_table(spark, place("out"), df.schema, ["flag"])) == rows(df)


def test_catalog_load_respects_file_count_and_requires_all_columns(spark, place):
    df = months(spark, *(("a", i) for i in range(60)))
    with scratch_table_name(spark) as name:
        assert (
            load_into_catalog(df, name, "error", files=3, location=place("t"))
            == "created"
        )
        assert [
            path.endswith(".snappy.parquet") for path in list_data_files(place("t"))
        ] == [True] * 3
        with pytest.raises(MissingColumnsError):
            load_into_catalog(df.drop("id"), name, "overwrite")
        assert (
            load_into_catalog(df.select("id", "pt_ym"), name, "overwrite", files=None)
            == "replaced"
        )
        assert rows(spark.table(name)) == rows(df)
    assert not spark.catalog.tableExists(name)


def test_catalog_load_supports_partitioned_tables(spark, place):
    with scratch_table_name(spark) as name:
        load_into_catalog(
            months(spark, ("a", 1)),
            name,
            files=None,
            partition_by=["pt_ym"],
            location=place("t"),
        )
        load_into_catalog(months(spark, ("b", 2)), name)
        assert rows(spark.table(name), "pt_ym", "id") == [("a", 1), ("b", 2)]
    assert len(list_data_files(place("t/pt_ym=b"))) == 1


def test_catalog_overwrite_replaces_all_partitions_in_dynamic_mode_and_rejects_extra_columns(
    spark, place
):
    with scratch_table_name(spark) as name, settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        load_into_catalog(
            months(spark, ("a", 1)), name, partition_by=["pt_ym"], location=place("t")
        )
        with pytest.raises(MissingColumnsError, match="surplus"):
            load_into_catalog(
                months(spark, ("b", 2)).selectExpr("*", "1 AS surplus"),
                name,
                "overwrite",
            )
        load_into_catalog(months(spark, ("b", 2)), name, "overwrite")
        assert rows(spark.table(name), "pt_ym", "id") == [("b", 2)]


def test_catalog_overwrite_uses_current_database_without_changing_session_config(
    spark, place, monkeypatch
):
    session = spark.newSession()
    session.sql(f"CREATE DATABASE IF NOT EXISTS marts LOCATION '{place('marts')}'")
    session.catalog.setCurrentDatabase("marts")
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    monkeypatch.setattr(session.conf, "set", None)
    with scratch_table_name(session) as name:
        load_into_catalog(months(session, ("a", 1)), name, partition_by=["pt_ym"])
        assert rows(session.table(name), "pt_ym", "id") == [("a", 1)]
        load_into_catalog(months(session, ("b", 2)), name, "overwrite")
        assert rows(session.table(name), "pt_ym", "id") == [("b", 2)]


def test_wide_table_preserves_exact_field_names(spark, place):
    records = [
        (1, {"id": "x", "a.b": "y", "A b": "z"}),
        (2, {"a.b": "", "": "blank name", "late": None}),
    ]
    table = WideTextTable(spark, place("t"))
    for record in records:
        table.append(
            create_literal_df(spark, [record], "id int, fields map<string,string>")
        )
    cells = [
        (key, name, text)
        for key, fields in records
        for name, text in fields.items()
        if text is not None
    ]
    assert rows(table.read_cells("name", "text")) == sorted(cells)
    assert len(table.field_columns()) == 5


def test_csv_export_overwrites_previous_output(spark, place):
    write_csv(months(spark, ("a", 1)), place("out"), ["pt_ym"])
    assert values(
        write_csv(months(spark, ("b", 2)), place("out"), ["pt_ym"]), "pt_ym"
    ) == ["b"]


def test_overwrite_rejects_path_with_unrelated_files(spark, tmp_path):
    for i in range(600):
        (tmp_path / f"part-{i}").touch()
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(months(spark), str(tmp_path))
    with pytest.raises(FileExistsError):
        stored(months(spark), str(tmp_path / "notes.txt"))
    assert (tmp_path / "notes.txt").read_text() == "keep"
