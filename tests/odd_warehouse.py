"""Generate a small warehouse of edge-case rows, sampled from short value lists to force key collisions.

All data is synthetic, including the truncated documents and malformed lines. Only the warehouse's
constraints are enforced: unique primary keys and no nulls in non-nullable columns.
"""

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.sources.warehouse import SCHEMAS
from tests.support import at

BOM = "\N{BYTE ORDER MARK}"
NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
TEXTS = [
    None,
    "",
    " ",
    "Shop",
    " shop ",
    "SHOP\t",
    "a,b",
    'say "hi"',
    '""',
    "back\\slash\\",
    "\\N",
    "NULL",
    "two\nlines",
    "cr\r\nlf\r",
    "😀 店",
    f"{BOM}marked",
    f"{NBSP}x",
    "#note",
    'nul\0"',
]
NUMBERS = [
    None,
    "",
    "12",
    "-3.5",
    "+.5",
    "7.",
    "1e3",
    "1.005",
    "-0.005",
    "0e99",
    "1e400",
    "1e-400",
    " 4 ",
    "4\n",
    "1,200",
    "NaN",
    "Infinity",
    "1d",
    "0x1F",
    "１２",
    "暂无",
    "9999999999.995",
]
TIMES = [
    None,
    at("2023-12-31 23:59:59.999999"),
    at("2024-01-01"),
    at("2024-03-01 00:30"),
    at("2024-11-03 08:30"),
    at("2024-11-03 09:30"),
    at("2024-12-15"),
    at("2025-10-01"),
    at("2025-11-01"),
    at("2025-12-01"),
    at("2026-01-01"),
]
MONTHS = [
    "202401",
    "202403",
    "202411",
    "202510",
    "202512",
    "202601",
    "",
    "002024",
    "202413",
    "a/b=c",
]
ITEMS = ["", "i1", "i1", "i2", "i3", "I3", "😀", "ｚ"]
PRICES = [
    None,
    Decimal("0.00"),
    Decimal("19.99"),
    Decimal("-5.50"),
    Decimal("100.10"),
    Decimal("999999.99"),
]
DOUBLES = [None, 0.0, 1.005, 2.5, -3.25, 40.0, 1e7, -1e7]
QUANTITIES = [None, 0.0, 1.005, 2.5, 40.0]
CHANNELS = ["天猫", "淘宝", "京东", "抖音", "拼多多", ""]
BRANDS = [
    "",
    "Acme",
    " ACME\t",
    f"acme{NBSP}",
    "星（Star）",
    "星(star)",
    "Other Brands",
    " ",
    "😀",
    "ｚ",
]
CATEGORIES = [
    "",
    "",
    "食品",
    "食品",
    "a/b",
    "A/B",
    "NULL-下架",
    "NULL-删",
    "NULL-x",
    "😀",
    "ｚ",
]
NAMES = ["", "n1", "n2", "NULL", "n"]
KEYWORDS = ["软膏", "膏", "a%", "a.", "Ab", "ab", " ab ", "abcd", "bc", "😀", "\n"]
CELLS = [
    "",
    "",
    " ",
    "1",
    " 2,300 ",
    ",",
    "-",
    "x",
    "总计",
    "本页合计",
    f"{WIDE_SPACE}y",
    'q"',
    "a\rb",
    "id=x&id=42",
]
NUMBER_CELLS = [text for text in NUMBERS if text is not None and "\n" not in text]
CSV_FRAGMENTS = [",", ",", ",", '"', '""', " ", "A", "\\", "NULL", NBSP, "\r", '"x,y"']
DAYS = [
    "2025/1/2",
    "2025-01-02",
    " 2025-1-3",
    "2025-02-30",
    "2025/1-4",
    "1928-01-01",
    "2025-12-31",
    "2026-01-01",
]
EXTENSIONS = {
    **dict.fromkeys(["brand_dict", "csv_drop", "series_wide", "ohlc"], "csv"),
    **dict.fromkeys(["id_lists", "ocr_text", "ocr_markdown"], "txt"),
}
PATHS = [
    "top",
    "a/one",
    "a/v1.2_2025-06",
    "a/b/two_x",
    "a/b/c/deep",
    "b/one",
    "é 😀/[x]",
]


def write_warehouse(output_dir: Path, seed: int | None) -> str:
    """Write all tables to a directory as Parquet. The tables are empty if ``seed`` is None."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [] if seed is None else getattr(_TableGenerator(seed), name)()
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _RandomValueGenerator(random.Random):
    def draw(self, count, *column_values):
        rows = [tuple(map(self.choice, column_values)) for _ in range(count)]
        return rows + rows[: count // 10]

    def joined(self, fragments, max_count, separator=""):
        return separator.join(self.choices(fragments, k=self.randint(0, max_count)))


class _TableGenerator(_RandomValueGenerator):
    """Generate table rows. Each method is named after the table it populates."""

    def sales_detail(self):
        rows = self.draw(
            600,
            ["t1", "t1ty", "t1hy", "t2hy", "ty", "", "007", "a/b ty"],
            ["mall", "b2c", "video"],
            [1, 2, 3],
            [None, 100, 101, 102, 103, 104, 555, 999999999],
            [None, *ITEMS],
            TEXTS,
            TEXTS,
            TEXTS,
            TIMES,
            PRICES,
            [None, 0, 1, 3, -2],
            PRICES,
            NUMBERS,
            NUMBERS,
            [None, "true", "false", "TRUE"],
            [None, "", "1", "+01", "2", "1.0", " 1", "99999999999999999999"],
        )
        return [(7 * index - 20, *row) for index, row in enumerate(rows)]

    def detail_replica(self):
        rows = []
        for (
            key,
            table,
            channel,
            industry,
            _,
            item,
            _,
            _,
            _,
            added_at,
            price,
            qty,
            *_,
        ) in self.sales_detail():
            row = [
                key,
                table,
                channel,
                industry,
                item,
                added_at,
                price,
                qty,
                f"{added_at:%Y%m}" if added_at else "",
            ]
            if table in ("t1", "t1ty"):
                rows.append(row)
            elif table != "t2hy":
                index, candidates = self.choice(
                    [
                        (0, [None, 1]),
                        (1, ["gone"]),
                        (4, ITEMS),
                        (6, PRICES),
                        (8, MONTHS),
                    ]
                )
                drifted_row = [*row[:index], self.choice(candidates), *row[index + 1 :]]
                rows += self.choices(
                    [row, row, drifted_row], k=self.choice([0, 1, 1, 2])
                )
        return rows

    def category_tree(self):
        month_keys = ["2024-3", "2024-03", "2024-11", None]
        weights = self.draw(
            60, [None, 1, 2, 999999999], month_keys, ["c", "aa", "C"], NUMBERS
        )
        return [
            (1, "industry", "One", None, None, None),
            (2, "industry", None, None, None, None),
            (10, "sub_industry", "Ten", 1, None, [*weights, None]),
            (11, "sub_industry", "", 2, None, []),
            (100, "category", "fits", 1, 10, None),
            (101, "category", "other industry's sub", 1, 11, None),
            (102, "category", "unnamed parents", 2, 11, None),
            (103, "category", "no sub", 2, None, None),
            (104, "category", "no industry node", 3, 10, None),
        ]

    def o2o_listings(self):
        names = [
            None,
            "😀" * 255,
            "😀" * 256,
            *(self.joined([*KEYWORDS, " ", "x", "x\ty"], 4) for _ in range(60)),
        ]
        return self.draw(
            600,
            [None, -5, *range(40)],
            ["eleme", "eleme", "mt_durg", ""],
            ["202508", "202509", "202510", "202511", "202512", "202601", "202601", ""],
            *[TEXTS] * 5,
            [None, "😀" * 42, "x" * 43, *ITEMS, *map(str, range(30))],
            names + TEXTS,
            [*DOUBLES * 20, math.nan],
            DOUBLES,
            DOUBLES,
            QUANTITIES,
            TIMES,
        )

    def keyword_rules(self):
        rules = self.draw(12, ["c1", "c2", "c3", ""], KEYWORDS, ["", "", *KEYWORDS])
        return [*rules, ("never", "zzz", ""), ("second only", "", "Shop")]

    def item_feed(self):
        channels = ["tmall", "taobao", "jd", "jd", "", "01"]
        ids = [None, *ITEMS, *TEXTS[-4:]]
        return self.draw(
            400, ids, MONTHS, channels, *[TEXTS] * 6, *[NUMBERS] * 3, TEXTS, TIMES[:3]
        )

    def market_summary(self):
        return self.draw(
            500,
            ITEMS + list("abcdefghijklmnopqrstuvwx"),
            [*MONTHS, "9" * 48],
            ["feed_a", "feed_b", "feed_c"],
            CHANNELS,
            NAMES,
            TEXTS[1:],
            *[BRANDS] * 3,
            *[NAMES] * 7,
            *[CATEGORIES] * 3,
            *[BRANDS] * 3,
            [*DOUBLES, math.nan, math.inf],
            DOUBLES,
        )

    def mapping_history(self):
        versions = [BRANDS, NAMES, NAMES, TIMES[1:4]]
        item_level_types = ["item_brand", "item_category", "removed_item", "unknown"]
        return [
            *self.draw(14, ["brand"], CHANNELS, BRANDS, NAMES, NAMES, *versions),
            *self.draw(
                10,
                ["shop_brand", "b_category", "c_category", "c_subname"],
                CHANNELS,
                *[NAMES] * 3,
                *versions,
            ),
            *self.draw(150, ["a_category"], CHANNELS, *[NAMES] * 3, *versions),
            *self.draw(100, item_level_types, CHANNELS, ITEMS, NAMES, NAMES, *versions),
            *self.draw(
                60,
                ["price_override"],
                CHANNELS,
                ITEMS,
                NAMES,
                NAMES,
                NUMBERS[1:],
                *versions[1:],
            ),
        ]

    def indicator_series(self):
        gap_days = [str(date(2020, 1, 1) + timedelta(days)) for days in (0, 400, 801)]
        days = [
            "1927-12-31",
            "1928-01-01",
            "2023-02-03",
            "2023-02-28",
            "2024-02-10",
            "2024-02-29",
            "2025-02-28",
        ]
        days += ["2025-12-31", "2026-01-01", "2025-02-30", "2025-3-1", "", "soon"]
        values = [
            -99999999.0,
            -99999999.0,
            -1.0,
            0.0,
            1e-11,
            2.5,
            7.25,
            -0.0000005,
            3e15,
            math.nan,
            math.inf,
        ]
        names = ["a", "b", "利率(3-5年)", "c (x) d", "e(1÷2)"]
        fixed_rows = [
            (ymd, "a", 4.0 + index) for index, ymd in enumerate(gap_days + days[2:6])
        ]
        return [
            *self.draw(110, days, names, values),
            *fixed_rows,
            ("2025-01-01", "never", -99999999.0),
        ]

    def factor_defs(self):
        formulas = [
            "a-b-2",
            "a ÷ b * -(利率(3-5年) – 1.5e1) + +a",
            "c (x) d / e(1÷2)",
            "a / unknown",
            "--b",
            "1 + 2",
            "a ** b",
            "(a + b",
            "a + b)",
            "(a) b",
            "a(",
            "()",
            "",
            "a − never",
            "a (本期) ÷ a(上期) − 1 环比",
            "利率(3-5年)(本期) – 利率(3-5年) (上期)",
            "b(本期) / b(上期)",
            "a(本期) / b(上期)",
            "a  (本期)",
            "a 本期",
            "a(本期) 2",
            "a(本期)(1)",
            "a(上期)",
            "a（本月）- a (上年同月） 差额",
            "b(本月) / b(上年同月)",
            "a(本月) + a(本期)",
            "a 近三月",
        ]
        return [
            *((f"f{index}", formula) for index, formula in enumerate(formulas)),
            ("f0", "a+b"),
        ]

    def crawl_documents(self):
        fields = {
            "_id": [
                '{"$oid": "67748580abdeef00b2d0600c"}',
                '"ObjectId(67748580ABDEEF00B2D0600CFF)"',
                "7",
                "null",
            ],
            "title": [
                '" a\\tb\\n"',
                '"\\u9716 😀"',
                "null",
                "12",
                "true",
                '""',
                '"{\\"a\\": 1}"',
            ],
            "price": [
                "1.50",
                '"2.5e1"',
                '"--"',
                '" 3"',
                "true",
                "-0.0",
                "1.5E-5",
                "0.1234567890123456789012",
            ],
            "sales": [
                "7",
                '"-8.9"',
                "2.5e3",
                "2147483648",
                "-2147483648",
                '"1e1"',
                "123456789012345678901234567890",
            ],
            "itemid": [
                '" 12 "',
                "12",
                '" "',
                "null",
                "true",
                "1.5",
                '[1, "a"]',
                '{"b": 1, "a": null}',
            ],
            "shop": [
                '{"name": " 店 ", "id": 5, "geo": {"city": "x"}}',
                '{"name": {"z": 1}, "id": null, "geo": "x"}',
                '"{\\"name\\": \\"quoted\\"}"',
                '[{"name": "listed"}]',
                '{"name": "null", "geo": null}',
                "{}",
            ],
            "tags": [
                "[]",
                '["a", null, 3, true]',
                '" [x] "',
                "5",
                '[["a", 1], {"k": "v"}]',
                "[null]",
            ],
            "直播占比": ['"28%"', "28"],
            "updated": [
                '{"$date": "2025-09-04T01:15:00.25+08:00"}',
                '{"$date": 1700000000123}',
            ],
            **dict.fromkeys(
                ["Title", "shop.name", "备注 2", "doc_no", "", "a`b", "end"],
                ["1", "null", '"x"'],
            ),
        }
        dates = [
            '"2025-02-03 08:30:00"',
            '"2025-02-30"',
            '"2025-2-3"',
            "null",
            "20250203",
        ]
        collections = {
            "vid_goods_20250905": ["tdate", "create_time"],
            "vid_goods_cate_x": ["createdate"],
            "vid_goods_20251301": [],
            "vid_goods_copy": [],
            "x_vid_local": [],
            "vid_brand_vid_shop": [],
            "VID_SHOP": [],
            "": [],
            "jdprice_20250101": [],
            "jdprice_20251104_b": [],
            "jdprice_20251105": [],
            "jdprice_20250230": [],
        }
        malformed = [
            None,
            "",
            "[]",
            "null",
            "7",
            '{"a": 1',
            '{"a": 1} x',
            '{"a": 1},{"b": 2}',
            "{'a': 1}",
            '{"a": NaN}',
        ]
        rows = []
        for doc_no in range(400):
            name = self.choice(list(collections))
            field_values = fields | dict.fromkeys(collections[name], dates)
            sampled_fields = self.sample(list(field_values), self.randint(0, 12))
            members = [
                f'"{field}": {self.choice(field_values[field])}'
                for field in sampled_fields
            ]
            body = (
                self.choice([*malformed, '[{"a": 1}]'])
                if doc_no % 6 == 0
                else " {" + ", ".join(members) + "}\n"
            )
            rows.append((doc_no, name, body))
        return rows

    def delivery_queries(self):
        queries = [
            None,
            " \n",
            "-- only a remark",
            "SELECT NULL FROM item_feed; -- done",
            "SELECT 1; SELECT 2",
            "SELEC 1",
            "SELECT * FROM market_summary WHERE shop = 'N1'",
            "SELECT CAST(pt_channel AS INT) FROM market_summary",
            "SELECT \"shop\" FROM market_summary WHERE shop = 'n1'",
            "SELECT nope FROM item_feed",
            "SELECT * FROM x",
            "DROP VIEW item_feed",
            "WITH a AS (SELECT 1) INSERT INTO item_feed SELECT * FROM item_feed",
            "SELECT 1) UNION (SELECT 2",
            "SELECT * FROM keyword_rules",
            "SHOW TABLES",
            "SELECT ';', '${x}'",
        ]
        return [
            (query_id, f"query {query_id % 5}", query)
            for query_id, query in enumerate(queries * 2)
        ]

    def landing_lines(self):
        generator = _FileGenerator(self.random())
        rows = [("sku", "notes.txt", 1, "Id"), ("sku", "notes.txt", 2, "1")]
        for folder in (
            name for name in vars(_FileGenerator) if not name.startswith("_")
        ):
            for index, stem in enumerate(
                PATHS[: 3 if folder == "series_wide" else None]
            ):
                # Truncate one file after line 1, omit line 1 from another, and omit a later line from a third.
                lines, omitted_line = getattr(generator, folder)()[
                    : 1 if index == 1 else None
                ], {4: 1, 5: 5}.get(index)
                path = f"{stem}.{EXTENSIONS.get(folder, 'tsv')}"
                rows += [
                    (folder, path, line, text)
                    for line, text in enumerate(lines, 1)
                    if line != omitted_line
                ]
        self.shuffle(rows)
        return rows


class _FileGenerator(_RandomValueGenerator):
    """Generate landing files. Each public method returns one file's lines for the folder it is named after."""

    def _named(self, column_values, optional_columns=()):
        names = [
            name
            for name in column_values
            if name not in optional_columns or self.random() < 0.6
        ]
        self.shuffle(names)
        rows = self.draw(25, *(column_values[name] for name in names))
        return ["\t".join(names), *("\t".join(row).rstrip("\t") for row in rows)]

    def _loose(self, header_lines, width, first_cells=CELLS):
        return [
            *header_lines,
            *(
                f"{self.choice(first_cells)}\t" + self.joined(CELLS, width, "\t")
                for _ in range(24)
            ),
        ]

    def id_lists(self):
        return self.choices(
            ["1", " 2\t", "03", "+4", "5.0", "-5", "", f"{BOM}6", "7", "8"], k=5
        )

    def brand_dict(self):
        return [self.choice(BRANDS) + self.joined(CSV_FRAGMENTS, 9) for _ in range(40)]

    def csv_drop(self):
        valid_headers = [f'{BOM}"item_id", qty ,note', "note", "shop,price"]
        header = self.choice(
            [
                *valid_headers,
                *valid_headers,
                "qty,qty",
                "item_id,colour",
                'Id,,a,a,a_1,A,9 x,"名,称"',
            ]
        )
        return [header, *(self.joined(CSV_FRAGMENTS, 5) for _ in range(24))]

    def rules_brand(self):
        results = dict.fromkeys(["结果_brand_cnen", "brand_cn", "结果_brand_en"], NAMES)
        return self._named(
            {"条件_brandname": ["", "Acme", "星（Star）", " "], **results},
            ["结果_brand_en"],
        )

    def rules_category(self):
        keys = {
            "条件_channel": CHANNELS,
            "条件_a_root": NAMES[:4],
            "条件_b_category2": ["NULL", "NULL", "n1", ""],
        }
        other_columns = [
            "条件_a_mid",
            "条件_a_sub",
            "结果_category_1",
            "结果_category_2",
            "结果_category_3",
        ]
        return self._named(keys | dict.fromkeys(other_columns, NAMES))

    def rules_item(self):
        labels = self.choice(
            [
                ["brand_cnen", "brand_cn", "brand_en"],
                ["category_1", "category_2", "brand_cn"],
            ]
        )
        months = {
            "条件_ymbegin": [self.choice(["", "202403"])],
            "ymend": self.choice([["202512"], ["202411"], MONTHS]),
        }
        results = {f"结果_{label}": NAMES for label in labels}
        return self._named(
            {**months, "条件_channel": CHANNELS, "条件_item_id": ITEMS, **results}
        )

    def sku(self):
        integers = [
            *NUMBER_CELLS,
            "2147483648",
            "-9223372036854775808.9",
            "9223372036854775808",
        ]
        timestamps = [
            "",
            "2024-02-29 01:02:03",
            " 2024-03-10 02:30:00.5 ",
            "2023-02-29 00:00:00",
            "2024-01-01",
        ]
        other_columns = {
            "SKU": CELLS,
            "Imported": ["", " YES ", "1", "True", "是"],
            "CreateTime": timestamps,
            "Extra": CELLS,
        }
        return self._named(
            dict.fromkeys(["Id", "CategoryId", "Package", "Size"], integers)
            | other_columns,
            ["SKU", "Size"],
        )

    def catalog(self):
        data_types = [
            "VARCHAR",
            "nchar",
            "Numeric",
            "bit",
            "money",
            "datetime2",
            "time",
            " int",
            "xml",
        ]
        sizes = ["", "0", "1", "+08", "255", "256", "65535", "65536", "-1", "1.0", " 5"]
        return [
            "\t".join(row)
            for row in self.draw(40, NAMES, [*ITEMS, "a`b"], data_types, *[sizes] * 3)
        ]

    def brand_tables(self):
        headers = [
            "品牌Brand名",
            "a",
            "A",
            " a ",
            "",
            "a.b",
            "category_1",
            "%",
            "__1号x__",
        ]
        return self._loose([self.joined(headers, 6, "\t")], 5)

    def platform_fixed(self):
        headers = [
            "类目名",
            " 平台 ",
            "销量",
            "销量占比",
            "销量占比 (%)",
            "销售额同比增长率 (%)",
            "",
            "其他",
        ]
        return self._loose([self.joined(headers, 9, "\t")], 9)

    def trade_index(self):
        return self._named(
            dict.fromkeys(["排名", "品牌名称", "平台", "x"], CELLS), ["平台"]
        )

    def platform_blocks(self):
        return self._loose(
            [], 20, ["", "-", "类目", "平台", "茶", "茶", "小计", "x(所选类目整体)"]
        )

    def shop_triples(self):
        return self._loose([], 12)

    def shop_items(self):
        return self._loose([], 18)

    def brand_ranks(self):
        header = ["排名\t品牌名称\t 上轮排名\t202507", "\t\t\t销量\t销售额\tx"]
        return self._loose(["title"] * self.randint(0, 3) + header, 5)

    def ocr_text(self):
        fragments = [
            "1 ",
            "23",
            " (↑1) ",
            "(新)",
            "(0)",
            "Acme ",
            "3M ",
            "1.2亿",
            " +5.3%",
            "9元 x",
            " ",
            "３",
        ]
        return [self.joined([*fragments * 8, "京东", "淘宝"], 6) for _ in range(40)]

    def ocr_markdown(self):
        other_lines = [
            "### 天猫",
            " ###  a b ",
            "###",
            "|",
            "| cut",
            "",
            "text",
            "|---|:-:|---|---|",
            "| 1 | - | b | c |",
        ]
        return self.choices([*other_lines, *[" | 1 | a | b || c | d | "] * 9], k=60)

    def series_wide(self):
        cells = [*NUMBER_CELLS, '"1,234.5"', '""""', "0.00000000005", "1e30", '" "']
        return [
            f'{BOM}日期, a ,"b, c",a',
            *(f"{self.choice(DAYS)}," + self.joined(cells, 4, ",") for _ in range(12)),
        ]

    def ohlc(self):
        days = [*DAYS, "1990-12-19", "2025-09-16", "0001-01-01", "2025-01-05 "]
        return [
            ",".join(
                [self.choice(days), *self.choices(NUMBER_CELLS, k=self.randint(0, 7))]
            )
            for _ in range(24)
        ]
