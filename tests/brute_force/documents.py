import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Context, Decimal

from tests.brute_force.basics import remove_separators, number, read, parse_date, trim

__all__ = [
    "documents_dated_key_harvest",
    "documents_evolving_sync",
    "documents_field_inventory",
    "documents_nested_extract",
    "documents_routed_load",
    "documents_typed_load",
]


def load_collections(data_dir, prefix="", parse_float=float):
    """Return {collection: {doc_no: document}}, with None for bodies that are not valid JSON objects."""
    collections = defaultdict(dict)
    for row in read(data_dir, "crawl_documents"):
        try:
            parsed = json.loads(
                row["body"] or "", parse_float=parse_float, parse_constant=int
            )
        except ValueError:
            parsed = None
        if row["collection_name"].startswith(prefix):
            collections[row["collection_name"]][row["doc_no"]] = (
                parsed if isinstance(parsed, dict) else None
            )
    return collections


def filter_readable(documents):
    return {
        doc_no: document
        for doc_no, document in documents.items()
        if document is not None
    }


def to_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), default=float)


def get_text_at_path(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return None if value is None else trim(to_text(value))


def documents_typed_load(data_dir):
    for name, documents in load_collections(data_dir, "vid_goods").items():
        field_names = {
            field
            for document in filter_readable(documents).values()
            for field in document
        }
        date_field = next(
            (
                field
                for field in ("tdate", "createdate", "create_time")
                if field in field_names
            ),
            None,
        )
        if date_field is None and not re.search(r"_[0-9]{8}\Z", name):
            continue
        for doc_no, document in filter_readable(documents).items():
            record = defaultdict(
                str, {field: to_text(value) or "" for field, value in document.items()}
            )
            day = parse_date(
                r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)", record[date_field]
            )
            sales = int(number(record["sales"]) or 0)
            yield (
                doc_no,
                "".join(re.findall("[0-9a-fA-F]{24}", record["_id"])[:1]),
                remove_separators(record["title"]),
                number(record["price"]) or 0.0,
                sales if -(2**31) <= sales < 2**31 else 0,
                remove_separators(record["直播占比"]),
                (
                    name[-8:-2]
                    if date_field is None
                    else f"{day.year:04}{day.month:02}" if day else ""
                ),
                name,
                "tiktok",
            )


def documents_routed_load(data_dir):
    routes = {
        "shop": "shop",
        "brand": "brand",
        "goods_cate": "goods_category",
        "goods": "goods",
        "local": "local",
    }
    for name, documents in load_collections(data_dir).items():
        total_count = len(documents)
        valid_count = len(filter_readable(documents))
        if tables := [
            f"{table}_month"
            for pattern, table in routes.items()
            if f"vid_{pattern}" in name
        ]:
            yield name, tables[
                0
            ], "loaded", total_count, valid_count, total_count - valid_count
        else:
            yield name, None, "skipped", total_count, 0, 0


def documents_evolving_sync(data_dir):
    def render(value):
        if isinstance(value, list):
            return "[" + ", ".join(map(render, value)) + "]"
        if isinstance(value, Decimal):
            return f"{value.normalize(Context(prec=400)):f}" if value else "0"
        if isinstance(value, dict) and list(value) == ["$oid"]:
            return value["$oid"]
        if isinstance(value, dict) and list(value) == ["$date"]:
            timestamp = value["$date"]
            if isinstance(timestamp, int):
                timestamp = (
                    datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=timestamp)
                ).isoformat()
            return f"{datetime.fromisoformat(timestamp).astimezone(UTC):%Y-%m-%d %H:%M:%S.%f}"[
                :-3
            ]
        return "null" if value is None else to_text(value)

    for documents in load_collections(data_dir, "vid_", Decimal).values():
        for doc_no, document in filter_readable(documents).items():
            yield from (
                (doc_no, field, render(value))
                for field, value in document.items()
                if value is not None
            )


def documents_dated_key_harvest(data_dir):
    for name, documents in load_collections(data_dir).items():
        if (
            parse_date(r"jdprice_(?P<y>\d{4})(?P<m>\d\d)(?P<d>\d\d)", name)
            and "20250101" <= name[8:16] <= "20251104"
        ):
            for doc_no, document in documents.items():
                if item_id := get_text_at_path(document, "itemid"):
                    yield doc_no, name, "jdprice", item_id


def documents_field_inventory(data_dir):
    json_types = {
        list: "array",
        bool: "boolean",
        int: "number",
        float: "number",
        dict: "object",
        str: "string",
    }
    for name, documents in load_collections(data_dir).items():
        valid_docs = filter_readable(documents).values()
        for field in {field for document in valid_docs for field in document}:
            values = [document[field] for document in valid_docs if field in document]
            type_names = ",".join(
                sorted(
                    {json_types[type(value)] for value in values if value is not None}
                )
            )
            yield name, field, len(values), values.count(None), len(valid_docs) - len(
                values
            ), type_names


def documents_nested_extract(data_dir):
    for documents in load_collections(data_dir, "vid_").values():
        for doc_no, document in documents.items():
            tags = (document or {}).get("tags")
            if isinstance(tags, list):
                tags = (
                    "["
                    + ", ".join(to_text(tag) for tag in tags if tag is not None)
                    + "]"
                )
            shop_values = [
                get_text_at_path(document, path)
                for path in ("shop.name", "shop.id", "shop.geo.city")
            ]
            yield doc_no, *shop_values, tags if isinstance(tags, str) else None
