from pathlib import Path

import pytest

from marketloom.operators import ordering
from marketloom.operators.sheets import get_folder_lines
from marketloom.plans.sheets.brand_ranks import load_brand_ranks, write_status_report
from marketloom.plans.sheets.csv_uploads import (
    append_validated_files,
    csv_ragged_load,
    load_ragged_files,
)
from marketloom.plans.sheets.market_reports import (
    load_sheets_with_schema_merge,
    load_tagged_folder,
)
from marketloom.plans.sheets.platform_blocks import load_platform_blocks
from marketloom.plans.sheets.recognised_text import (
    export_markdown_tables,
    markdown_tables_parse,
    ranking_text_parse,
)
from marketloom.plans.sheets.shop_items import (
    load_one_line_items,
    load_three_line_items,
)
from marketloom.sources.stored import StoredTable
from tests.brute_force import BRUTE_FORCE
from tests.odd_warehouse import write_warehouse
from tests.support import assert_rows, create_landed_files_df, report, rows


@pytest.mark.parametrize(
    "query", [csv_ragged_load, ranking_text_parse, markdown_tables_parse]
)
def test_parses_records_and_sections_across_chunk_boundaries(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(ordering, "LINES_PER_CHUNK", 3)
    warehouse = write_warehouse(tmp_path, seed=2)
    assert_rows(query(spark, warehouse), BRUTE_FORCE[query.__name__](warehouse))


def test_generates_sequential_ids_only_for_files_without_id_column(spark, place):
    landing_df = create_landed_files_df(
        spark, drop={"own.csv": ["ID;x", "9"], "plain.csv": ["x", '"a;', 'b"', "c"]}
    )
    result = load_ragged_files(
        get_folder_lines(landing_df, "drop"), place("t"), delimiter=";"
    )
    assert rows(result.table_of("plain.csv"), "id", "x") == [("1", "a;b"), ("2", "c")]
    assert result.table_of("own.csv").first().asDict() == {"ID": "9", "x": ""}
    assert rows(spark.read.parquet(place("t/records")), "x") == [
        ("",),
        ("a;b",),
        ("c",),
    ]


def test_schema_merge_keeps_all_columns_of_very_wide_files(spark, place):
    files = {
        "a.tsv": ["\t".join(f"h{i}" for i in range(2001)), "x"],
        "b.tsv": ["h0", "y"],
    }
    wide_table = load_sheets_with_schema_merge(
        create_landed_files_df(spark, brand_tables=files), place("t")
    )
    assert (
        len(wide_table.field_columns()) == 2001
        and wide_table.read_cells("name", "cell").count() == 4002
    )


def test_rejected_files_and_skipped_records_are_reported(spark, place):
    StoredTable(spark, place("t")).create_if_absent("a string, b string")
    files = {
        "good.csv": ["b", " 1 ", "", "1,2"],
        "odd.csv": ["a,colour", "1,2"],
        "twice.csv": ["a,a"],
    }
    landing_df = create_landed_files_df(spark, drop=files)
    assert rows(
        append_validated_files(
            get_folder_lines(landing_df, "drop"), place("t"), place("r")
        )
    ) == [(None, "1")]
    rejected = {tuple(row.values()) for row in report(place("r/rejected_files"))}
    assert rejected == {("odd.csv", "colour", "false"), ("twice.csv", "", "true")}
    skipped = {
        (row["line_no"], row["problem"]) for row in report(place("r/skipped_records"))
    }
    assert skipped == {("3", "empty line"), ("4", "wrong width")}


def test_schema_merge_unions_headers_into_one_wide_table(spark, place):
    landing_df = create_landed_files_df(
        spark, brand_tables={"x/y/one.tsv": ["品牌", "A"], "header only.tsv": ["销量"]}
    )
    wide_df = (
        load_sheets_with_schema_merge(landing_df, place("t"))
        .read()
        .drop("file_path", "line_no")
    )
    assert wide_df.first().asDict() == {
        "category_1": "x",
        "category_2": "y",
        "category_3": "one",
        "品牌": "A",
        "销量": "",
    }


def test_tagged_folder_load_uses_custom_header_mapping_and_appends(spark, place):
    landing_df = create_landed_files_df(
        spark, mine={"kind/tea/top_2025.tsv": ["名次\tother", "1\tx"]}
    )
    options = {
        "folder": "mine",
        "headers": {"排名": "place", "名次": "place"},
        "default_platform": "京东",
    }
    load_tagged_folder(landing_df, place("t"), **options)
    loaded_df = load_tagged_folder(landing_df, place("t"), **options)
    assert (
        rows(loaded_df, "industry", "date_tag", "place", "platform")
        == [("tea", "2025", "1", "京东")] * 2
    )


def test_truncated_block_loads_as_one_tagged_row_per_table(spark, place):
    sheet = ["类目", "茶\t10\t4" + "\t" * 9 + "20"]
    tables = load_platform_blocks(
        create_landed_files_df(spark, platform_blocks={"食品/饮料.tsv": sheet}),
        place("t"),
    )
    columns = (
        "category_1",
        "category_2",
        "category_3",
        "overall_current_text",
        "tmall_change_pct",
    )
    assert rows(tables["sales"], *columns) == [("食品", "饮料", "茶", "10", "")]
    assert rows(tables["volume"], *columns) == [("食品", "饮料", "茶", "20", "")]


@pytest.mark.parametrize(
    ("load", "count"), [(load_one_line_items, "3"), (load_three_line_items, "1")]
)
def test_reports_every_shop_on_initial_load_and_reload(spark, place, load, count):
    landing_df = create_landed_files_df(
        spark, shops={"full.tsv": ["header", "", "", "name"], "empty.tsv": ["header"]}
    )
    for _ in range(2):
        load(landing_df, place("t"), place("r"), folder="shops")
        report_rows = {tuple(row.values()) for row in report(place("r"))}
        assert report_rows == {
            ("full", count, count, "true", ""),
            ("empty", "0", "0", "true", "no items"),
        }


def test_rankings_for_wrong_month_are_rejected_and_counted(spark, place):
    def make_sheet(month, *lines):
        return [f"排名\t品牌名称\t上轮排名\t{month}", "\t\t\t销量\t销售额", *lines]

    files = {
        "c/a.tsv": make_sheet("202508", "\tA", "1"),
        "c/b.tsv": make_sheet("202507", "1\tB"),
        "d/c.tsv": make_sheet("202508"),
    }
    landing_df = create_landed_files_df(spark, brand_ranks=files)
    loaded_df = load_brand_ranks(
        landing_df, place("t"), place("rejected"), month="202508", channel="京东"
    )
    assert rows(loaded_df, "ym", "channel", "brand", "rank_text") == [
        ("202508", "京东", "A", "1")
    ]
    assert {row["status"] for row in report(place("rejected"))} == {
        "bad_header",
        "no_data",
    }
    write_status_report(landing_df, place("r"), month="202508")
    assert report(place("r/overall")) == [
        {"overall_loaded": "1", "overall_failed": "2", "overall_rows": "1"}
    ]


def test_markdown_export_writes_platform_column_first(spark, place):
    export_markdown_tables(
        create_landed_files_df(
            spark, ocr_markdown={"a.md": ["### 京东", "|h|", "|-|", "|1|A|2万|3%|"]}
        ),
        place("out"),
    )
    assert any(
        "\n京东,1,A,2万,3%" in path.read_text(encoding="utf-8")
        for path in Path(place("out")).glob("part-*")
    )
