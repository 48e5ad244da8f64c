"""Tests for document jobs. The malformed document bodies are synthetic."""

from datetime import date

from marketloom.plans.documents.as_text import sync_as_readable_text
from marketloom.plans.documents.extracts import (
    profile_fields,
    flatten_shops,
    extract_document_ids,
)
from marketloom.plans.documents.routed import route_documents
from marketloom.plans.documents.typed import load_typed_documents
from marketloom.sources.stored import StoredTable
from tests.support import report, rows, table, values

OBJECT_ID = "0123456789abcdef01234567"


def documents(spark, **collections):
    bodies = [(name, body) for name, bodies in collections.items() for body in bodies]
    records = [
        {"doc_no": doc_no, "collection_name": name, "body": body}
        for doc_no, (name, body) in enumerate(bodies)
    ]
    return table(spark, "crawl_documents", *records)


def test_typed_load_conforms_to_target_schema(spark, place):
    StoredTable(spark, place("t"), ["pt_ym"]).create_if_absent(
        "`视频zb` float, sold long, live boolean, pt_ym string"
    )
    source_df = documents(
        spark,
        a_20250301=['{"视频占比": "0.5", "sold": 9007199254740993, "x": 1}', "{"],
        undated=["{}"],
    )
    loaded_df = load_typed_documents(source_df, place("t"), place("r"), channel="video")
    assert rows(loaded_df) == [(0.5, 9007199254740993, False, "202503")]
    assert report(place("r/rejected_collections")) == [{"collection_name": "undated"}]
    assert report(place("r/unreadable_documents")) == [
        {"collection_name": "a_20250301", "doc_no": "1"}
    ]


def test_routed_documents_are_tagged_and_keep_their_id(spark, place):
    body = f'{{"_id": {{"$oid": "{OBJECT_ID}"}}}}'
    source_df = documents(
        spark,
        vid_local_1=[body],
        vid_goods_cate_1=[body, None],
        vid_shop_1=[body],
        other=[body],
    )
    route_documents(
        source_df,
        place("t"),
        place("r"),
        collections=["vid_local_1", "vid_goods_cate_1", "other"],
    )
    local_df, goods_df = (
        StoredTable(spark, place(f"t/table={name}_month")).read()
        for name in ("local", "goods_category")
    )
    assert rows(local_df, "mongo_id", "route") == [(OBJECT_ID, "vid_local")]
    assert rows(goods_df, "id", "collection_name") == [(OBJECT_ID, "vid_goods_cate_1")]
    assert "id" not in local_df.columns and "mongo_id" not in goods_df.columns
    assert not StoredTable(spark, place("t/table=shop_month")).exists()
    assert [
        record["collection_name"]
        for record in report(place("r"))
        if record["status"] == "skipped"
    ] == ["other"]


def test_routed_load_counts_exclude_previous_runs(spark, place):
    for _ in range(2):
        counts_df = route_documents(
            documents(spark, vid_shop=["{}", "["]), place("t"), place("r")
        )
        assert rows(counts_df, "doc_count", "loaded_count", "bad_count") == [(2, 1, 1)]


def test_schema_evolution_adds_columns_and_preserves_existing_ones(spark, place):
    sync_as_readable_text(
        documents(spark, first=['{"old": 1.50}']), place("t"), place("r")
    )
    target_table = sync_as_readable_text(
        documents(spark, second=['{"new": [true]}', "[]"]), place("t"), place("r")
    )
    actual_rows = set(rows(target_table.read(), "collection_name", "old", "new"))
    assert actual_rows == {("first", "1.5", None), ("second", None, "[true]")}
    assert report(place("r")) == [
        {"collection_name": "second", "doc_no": "1", "field_name": ""}
    ]


def test_ids_are_extracted_from_nested_path_and_counted(spark, place):
    source_df = documents(
        spark,
        p_20250102x=['{"a": {"b": " 7 "}}', '{"a": 1}', '{"a": {"b": 8}'],
        p_20250103=["{}"],
    )
    date_range = {"first": date(2025, 1, 1), "last": date(2025, 1, 2)}
    ids_df = extract_document_ids(
        source_df, place("t"), place("r"), prefix="p", path="a.b", **date_range
    )
    assert rows(ids_df, "key_name", "item_id") == [("p", "7")]
    assert report(place("r")) == [{"inserted": "1", "skipped": "2"}]


def test_duplicate_field_names_count_once_at_any_depth(spark):
    profile_df = profile_fields(
        documents(spark, c=['{"a": 1, "a": 2, "b": {"x": 1, "x": 2}, "c": "3"}'])
    )
    assert rows(profile_df, "field_name", "kinds") == [
        ("a", "number"),
        ("b", "object"),
        ("c", "string"),
    ]
    assert values(profile_df, "present_count") == [1, 1, 1]


def test_json_values_are_converted_to_readable_text(spark, place):
    deep_object = '{"a":' * 600 + "1.0" + "}" * 600
    deep_array = "[" * 600 + "]" * 600
    expected = {
        "2.5e7": "25000000",
        "0.150": "0.15",
        "100.0": "100",
        "-0": "0",
        "0e10000": "0",
        "1e10000": "1" + "0" * 10_000,
        '{"$oid": "a1"}': "a1",
        '{"$oid": 1}': '{"$oid":1}',
        '{"$date": {"$numberLong": "-1"}}': "1969-12-31 23:59:59.999",
        '{"$date": "soon"}': '{"$date":"soon"}',
        '{"z": 1.50, "a": [null, "店😀"]}': '{"z":1.50,"a":[null,"店😀"]}',
        '[1.0, "a,\\"b", [null, {"$oid": "ab"}]]': '[1, a,"b, [null, ab]]',
        '"\\ud800"': "?",
        deep_object: deep_object,
        deep_array: deep_array,
    }
    bodies = [f'{{"v": {value}}}' for value in [*expected, "1e999999999"]]
    target_table = sync_as_readable_text(
        documents(spark, c=bodies), place("t"), place("r")
    )
    assert dict(rows(target_table.read(), "doc_no", "v")) == dict(
        enumerate([*expected.values(), None])
    )
    assert report(place("r")) == [
        {"collection_name": "c", "doc_no": str(len(expected)), "field_name": "v"}
    ]


def test_flattening_preserves_nested_number_precision(spark):
    body = (
        '{"shop": {"name": 1e400, "id": 12345678901234567890.5}, "tags": [25000000.5]}'
    )
    flattened_df = flatten_shops(documents(spark, c=[body]))
    assert rows(flattened_df) == [
        (0, "1e400", "12345678901234567890.5", None, "[25000000.5]")
    ]
