import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.brute_force.basics import CALENDAR, MISSING, number, read, parse_date, trim

__all__ = [
    "csv_dictionary_load",
    "csv_ragged_load",
    "csv_validated_append",
    "header_name_cleaning",
    "markdown_tables_parse",
    "ranking_text_parse",
    "series_wide_import",
    "sheet_brand_ranks",
    "sheet_fixed_schema_load",
    "sheet_header_union_load",
    "sheet_load_status_report",
    "sheet_platform_blocks",
    "sheet_shop_items_load",
    "sheet_tagged_folder_load",
    "sheet_three_row_items",
]


def load_files(data_dir, folder):
    """Return {path: {line number: text}}, sorted by path and line number."""
    files = defaultdict(dict)
    for row in sorted(
        read(data_dir, "landing_lines"),
        key=lambda row: (row["file_path"], row["line_no"]),
    ):
        if row["folder"] == folder:
            files[row["file_path"]][row["line_no"]] = row["line_text"]
    return files


class Sheet:
    def __init__(self, path, lines, clean):
        self.path = path
        self.lines = {
            line: [clean(cell) for cell in text.split("\t")]
            for line, text in lines.items()
        }
        self.header = self.lines.get(1, [])
        self.data = [line for line in lines if line > 1]
        *folders, filename = path.split("/")
        self.folders = [*folders, "", ""]
        self.stem = filename.rsplit(".", 1)[0]

    def cell(self, line, column):
        index = ord(column) - ord("A") if isinstance(column, str) else column
        cells = self.lines.get(line, [])
        return cells[index] if index < len(cells) else ""

    def under(self, line, *headers, absent=""):
        positions = {name: index for index, name in enumerate(self.header)}
        return next(
            (self.cell(line, positions[name]) for name in headers if name in positions),
            absent,
        )


def load_sheets(data_dir, folder, clean=trim):
    return [
        Sheet(path, lines, clean)
        for path, lines in load_files(data_dir, folder).items()
        if path.endswith(".tsv")
    ]


def parse_csv_records(lines):
    """Yield (first line number, fields) for each CSV record, using a character-level state machine."""
    in_quotes, start_line, fields = False, None, []
    for line, text in lines.items():
        if in_quotes:
            fields[-1] += "\n"
        else:
            start_line, fields = line, [""]
        pos = 0
        while pos < len(text):
            if in_quotes and text[pos : pos + 2] == '""':
                fields[-1] += '"'
                pos += 1
            elif text[pos] == '"':
                in_quotes = not in_quotes
            elif text[pos] == "," and not in_quotes:
                fields.append("")
            else:
                fields[-1] += text[pos]
            pos += 1
        if not in_quotes:
            yield start_line, fields
    if in_quotes:
        yield start_line, fields


def parse_csv_line(text):
    return [trim(field) for field in next(parse_csv_records({1: text}))[1]]


def csv_dictionary_load(data_dir):
    entries = {}
    for path, lines in load_files(data_dir, "brand_dict").items():
        for line, text in lines.items():
            name, *labels = parse_csv_line(text)
            if line > 1 and len(labels) == 3:
                key = re.sub(r"[\s\xa0]", "", name.lower(), flags=re.ASCII)
                entries.setdefault(key, (key, *labels, path, line))
    return entries.values()


def csv_ragged_load(data_dir):
    for path, lines in load_files(data_dir, "csv_drop").items():
        header, *records = (fields for _, fields in parse_csv_records(lines))
        name_counts, used_names = Counter(), set()
        for column, raw_name in enumerate(header, 1):
            name = "_".join(re.findall("[A-Za-z0-9]+", raw_name)) or f"col_{column}"
            name = f"c_{name}" if name[0].isdigit() else name
            unique_name = f"{name}_{name_counts[name]}" if name_counts[name] else name
            name_counts[name] += 1
            while unique_name.lower() in used_names:
                unique_name += f"_{column}"
            used_names.add(unique_name.lower())
            for record_no, fields in enumerate(records, 1):
                yield path, record_no, column, unique_name, re.sub(
                    "[\r\n]", "", "".join(fields[column - 1 : column])
                )


def csv_validated_append(data_dir):
    columns = ["item_id", "item_name", "price", "qty", "shop", "note"]
    for path, lines in load_files(data_dir, "csv_drop").items():
        (_, header), *records = parse_csv_records(lines)
        names = [trim(name.replace("\N{BYTE ORDER MARK}", "")) for name in header]
        if len(set(names)) == len(names) and set(names) <= set(columns):
            for line, fields in records:
                if lines[line] and len(fields) == len(names):
                    record = dict(zip(names, fields, strict=True))
                    yield path, line, *(
                        trim(record.get(column, "")) or None for column in columns
                    )


def sheet_header_union_load(data_dir):
    sheets = load_sheets(data_dir, "brand_tables")
    columns = {name for sheet in sheets for name in sheet.header if name}
    for sheet in sheets:
        for line in sheet.data:
            if any(
                name and sheet.cell(line, index)
                for index, name in enumerate(sheet.header)
            ):
                for name in columns:
                    text = (
                        sheet.cell(line, sheet.header.index(name))
                        if name in sheet.header
                        else ""
                    )
                    yield sheet.path, line, name, *sheet.folders[:2], sheet.stem, text


def sheet_fixed_schema_load(data_dir):
    for sheet in load_sheets(data_dir, "platform_fixed"):
        for line in sheet.data:
            cells = [sheet.under(line, name) for name in ("类目名", "全类目名", "平台")]
            for measure in ("销售额", "销量"):
                rates = [
                    measure + rate for rate in ("占比", "同比增长率", "环比增长率")
                ]
                cells += [
                    sheet.under(line, measure),
                    *(sheet.under(line, rate, f"{rate} (%)") for rate in rates),
                ]
            if any(cells):
                yield sheet.path, line, sheet.folders[0], sheet.stem, *cells


def sheet_tagged_folder_load(data_dir):
    for sheet in load_sheets(data_dir, "trade_index", clean=str):
        for line in sheet.data:
            cells = [
                sheet.under(line, name)
                for name in ("排名", "品牌名称", "成交金额指数", "访客指数")
            ]
            platform = sheet.under(line, "平台", absent="淘宝")
            yield sheet.path, line, *sheet.folders[:2], sheet.stem.split("_")[
                -1
            ], *cells, platform


def sheet_platform_blocks(data_dir):
    platforms = [
        "所选类目整体",
        "天猫",
        "淘宝",
        "京东",
        "抖音",
        "得物",
        "小红书",
        "拼多多",
    ]
    for sheet in load_sheets(data_dir, "platform_blocks"):
        candidates = [
            line + offset
            for line in range(1, 16)
            if "类目" in sheet.cell(line, "A")
            for offset in range(1, 5)
        ]
        data_lines = [
            line
            for line in candidates
            if sheet.cell(line, "A")
            and not re.search("类目|平台", sheet.cell(line, "A"))
        ]
        for line in range(min(data_lines, default=3), max(sheet.lines) + 1, 4):
            name = (
                platforms[0]
                if "(所选类目整体)" in sheet.cell(line, "A")
                else sheet.cell(line, "A")
            )
            if name in ("", "-") or re.search("[小总合]计", name):
                continue
            for measure, start_column in (("sales", 1), ("volume", 11)):
                for column, platform in enumerate(platforms, start_column):
                    is_missing = platform == "拼多多" and sheet.cell(line, "I") in (
                        "",
                        "-",
                    )
                    metrics = [
                        "" if is_missing else sheet.cell(line + offset, column)
                        for offset in (0, 2, 3)
                    ]
                    yield sheet.path, line, measure, platform, name, *metrics


def sheet_three_row_items(data_dir):
    for sheet in load_sheets(data_dir, "shop_triples"):
        for line in range(2, max(sheet.lines) + 1, 3):
            name = sheet.cell(line + 2, "A")
            if name and not re.search(
                "(本页|全部)合计", f"{name} {sheet.cell(line, 'A')}"
            ):
                item_id = "".join(
                    re.findall("id=([0-9]+)", sheet.cell(line + 2, "I"))[:1]
                )
                metrics = [
                    (sheet.cell(line, column) or "0").replace(",", "")
                    for column in "EFGH"
                ]
                yield sheet.path, line, sheet.stem, item_id, name, *(
                    sheet.cell(line, c) for c in "BCD"
                ), *metrics


def sheet_shop_items_load(data_dir):
    for sheet in load_sheets(
        data_dir, "shop_items", clean=lambda text: trim(re.sub("[\r\n]", "", text))
    ):
        for line in sheet.data:
            item_id = "".join(re.findall("[0-9]", sheet.cell(line, "B")))
            yield sheet.path, line, sheet.stem, item_id, *(
                sheet.cell(line, column) for column in range(16)
            )


def extract_brand_lines(sheet):
    """Return the line numbers of a ranking sheet's data rows, or None if no valid header is found."""
    for header_line in (1, 2, 3):
        header = [sheet.cell(header_line, c) for c in "ABCD"] + [
            sheet.cell(header_line + 1, c) for c in "DE"
        ]
        if header == ["排名", "品牌名称", "上轮排名", "202507", "销量", "销售额"]:
            brands = {
                line: sheet.cell(line, "B")
                for line in sheet.lines
                if line > header_line + 1
            }
            return [
                line
                for line, brand in brands.items()
                if brand and not re.search("[总合]计", brand)
            ]
    return None


def sheet_brand_ranks(data_dir):
    for sheet in load_sheets(data_dir, "brand_ranks"):
        for line in extract_brand_lines(sheet) or []:
            cells = [
                sheet.cell(line, column) or sheet.cell(line + 1, column)
                for column in "BACDE"
            ]
            yield sheet.path, line, "202507", "天猫", sheet.folders[
                0
            ], sheet.stem, *cells


def sheet_load_status_report(data_dir):
    brand_lines = {
        sheet: extract_brand_lines(sheet)
        for sheet in load_sheets(data_dir, "brand_ranks")
    }
    for sheet, lines in brand_lines.items():
        row_counts = [
            len(brand_lines[other] or [])
            for other in brand_lines
            if other.folders[0] == sheet.folders[0]
        ]
        status = "bad_header" if lines is None else "loaded" if lines else "no_data"
        failed = row_counts.count(0)
        yield sheet.path, sheet.folders[0], status, len(lines or []), len(
            row_counts
        ) - failed, failed, sum(row_counts)


def header_name_cleaning(data_dir):
    def classify(character):
        if 0x4E00 <= ord(character) <= 0x9FA5:
            return "chinese"
        return (
            ("digit" if character.isdigit() else "latin")
            if character.isascii() and character.isalnum()
            else None
        )

    for row in read(data_dir, "landing_lines"):
        if row["line_no"] == 1 and row["file_path"].endswith(".tsv"):
            for column, header in enumerate(row["line_text"].split("\t"), 1):
                spaced_header = "".join(
                    " " * ({classify(prev), classify(char)} == {"chinese", "latin"})
                    + (char if classify(char) else " ")
                    for prev, char in zip(f" {header}", header, strict=False)
                )
                if trim(header):
                    yield row["folder"], row["file_path"], column, header, "_".join(
                        spaced_header.split()
                    )


def ranking_text_parse(data_dir):
    platforms = ["所选平台整体", "天猫", "淘宝", "京东", "抖音", "得物", "小红书"]

    def find_first(pattern, text):
        return "".join(re.findall(pattern, text, re.ASCII)[:1])

    for path, lines in load_files(data_dir, "ocr_text").items():
        platform = next(
            (name for name in platforms if name in " ".join(lines.values())),
            platforms[0],
        )
        for line, text in ((line, trim(text)) for line, text in lines.items()):
            if matched_platforms := [name for name in platforms if name in text]:
                platform = matched_platforms[0]
            elif rank := find_first(r"^\d+", text):
                fallback_brand = re.sub(
                    r"^\d+\s*\([^)]*\)\s*", "", text, flags=re.ASCII
                )
                fallback_brand = re.sub(
                    r"[\d.]+[万亿千百元]+.*$", "", fallback_brand, flags=re.ASCII
                )
                brand = trim(
                    find_first(r"\d+\s*\([^)]*\)\s*(\D+?)\s*[\d.]+", text)
                    or fallback_brand
                )
                amount = find_first(r"[\d.]+[万亿千百元]+", text)
                change = find_first(r"\(([0↑↓+-]\d*)\)", text)
                if brand or amount:
                    category = path.split("/")[0] if "/" in path else ""
                    yield path, line, category, platform, rank, change, brand, amount, find_first(
                        r"[+-]?[\d.]+%", text
                    )


def markdown_tables_parse(data_dir):
    for path, lines in load_files(data_dir, "ocr_markdown").items():
        platform, table_line_count = None, 0
        for line, text in ((line, trim(text)) for line, text in lines.items()):
            if text.startswith("### "):
                platform, table_line_count = trim(text[4:]), 0
            elif not text.startswith("|"):
                platform = None if table_line_count else platform
            elif platform is not None and text.endswith("|"):
                table_line_count += 1
                cells = [
                    trim(cell) for cell in text.split("|") if trim(cell).strip("-:")
                ]
                if table_line_count > 2 and len(cells) >= 4:
                    yield path, line, platform, *cells[:4], len(cells)


def series_wide_import(data_dir):
    def parse_value(text):
        numeric_text = re.sub('[",]', "", text)
        if number(numeric_text) is None:
            return -1.0 if text else MISSING
        return float(
            Decimal(numeric_text).quantize(
                Decimal("1e-10"), ROUND_HALF_UP, Context(prec=400)
            )
        )

    for path, lines in load_files(data_dir, "series_wide").items():
        rows_by_date = {}
        for fields in (
            parse_csv_line(text) for line, text in lines.items() if line > 1
        ):
            if day := parse_date(
                r"(?P<y>\d{4})([/-])(?P<m>\d\d?)\2(?P<d>\d\d?)\Z", fields[0]
            ):
                rows_by_date[day.isoformat()] = fields
        positions = {
            name: index
            for index, name in enumerate(parse_csv_line(lines.get(1, "")))
            if index
        }
        for name, index in positions.items():
            series = {
                ymd: parse_value(fields[index])
                for ymd, fields in rows_by_date.items()
                if index < len(fields)
            }
            yield from ((path, name, ymd, series.get(ymd, MISSING)) for ymd in CALENDAR)
