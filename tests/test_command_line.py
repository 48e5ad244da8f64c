from marketloom import __main__ as command_line
from tests.support import rows


def test_list_command_prints_query_descriptions(capsys):
    command_line.main(["list"])
    assert (
        "\nreconcile_by_month: Row counts and sales amounts" in capsys.readouterr().out
    )


def test_files_can_be_ingested_and_queried(spark, tmp_path, place, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    (tmp_path / "landing" / "sku").mkdir(parents=True)
    (tmp_path / "landing" / "sku" / "new.tsv").write_text("SKU\tId\ngreen tea\t7.0\n")
    command_line.main(
        ["ingest", "landing_lines", place("landing"), "--data-dir", place("warehouse")]
    )
    command_line.main(
        [
            "run",
            "sku_dimension_reload",
            "--data-dir",
            place("warehouse"),
            "--output",
            place("out"),
        ]
    )
    assert rows(spark.read.parquet(place("out")), "sku_id", "sku_name") == [
        (7, "green tea")
    ]
