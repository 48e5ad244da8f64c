import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketloom.errors import MissingColumnsError
from marketloom.operators import gram_votes
from marketloom.operators.dedupe import first_per_key, last_per_key, deduplicate_by_key
from marketloom.operators.formulas import (
    compile_formula,
    evaluate_formula,
    read_arithmetic,
)
from marketloom.operators.frames import create_literal_df
from marketloom.operators.graph import connected_components
from marketloom.operators.joins import lookup_join, upsert, semi_join, anti_join
from marketloom.operators.keywords import KeywordRules
from marketloom.operators.ordering import (
    with_descending_rank,
    with_row_numbers,
    with_running_aggregates,
)
from marketloom.operators.schema import align_to_schema, rename_columns
from marketloom.operators.series import expand_to_daily_calendar
from tests.support import at, rows, settings


def test_joins_never_match_null_keys_and_compare_key_columns_separately(spark):
    left = create_literal_df(
        spark, [("a", "bc"), ("ab", "c"), ("a", None)], "x string, y string"
    )
    right = create_literal_df(
        spark, [("a", "bc", 1), ("a", None, 2)], "x string, y string, found int"
    )
    assert rows(lookup_join(left, right, ["x", "y"])) == [
        ("a", None, None),
        ("ab", "c", None),
        ("a", "bc", 1),
    ]
    assert rows(semi_join(left, right, ["x", "y"])) == [("a", "bc")]
    assert rows(anti_join(left, right, ["x", "y"])) == [("a", None), ("ab", "c")]


def test_join_keys_of_different_types_are_compared_by_value(spark):
    left = create_literal_df(spark, [(1,), (2,), (None,)], "key int")
    right = create_literal_df(spark, [(1.0,), (2.5,), (1e30,)], "key double")
    assert rows(semi_join(left, right, ["key"])) == [(1,)]


def test_upsert_preserves_unmatched_rows_and_columns(spark):
    target_df = create_literal_df(
        spark, [(1, "a", "x"), (2, "b", "y")], "key int, kept string, changed string"
    )
    updates_df = create_literal_df(
        spark, [(2, None, 7), (3, "z", 8)], "key int, changed string, added int"
    )
    assert set(rows(upsert(target_df, updates_df, ["key"]))) == {
        (1, "a", "x", None),
        (2, "b", None, 7),
        (3, None, "z", 8),
    }


def test_deduplication_breaks_ties_on_remaining_columns(spark):
    versions = [
        (1, 5, "b"),
        (1, 5, "a"),
        (1, None, "z"),
        (None, 1, "n"),
        (None, 1, "n"),
    ]
    df = create_literal_df(spark, versions, "key int, time int, `a.b` string")
    assert rows(last_per_key(df, ["key"], ["time"], count_as="n")) == [
        (None, 1, "n", 2),
        (1, 5, "b", 3),
    ]
    assert rows(
        first_per_key(
            df.filter("key IS NOT NULL AND time IS NOT NULL"), ["key"], ["time"]
        )
    ) == [(1, 5, "a")]
    assert rows(deduplicate_by_key(df, "key"), "key") == [(None,), (None,), (1,)]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20], ids=["joined", "broadcast"])
@pytest.mark.parametrize("rule_count", [0, 40])
def test_keyword_rules_match_brute_force(spark, broadcast_bytes, rule_count):
    rng = random.Random(rule_count)

    def random_word(max_length):
        return "".join(rng.choices("ab%.😀\n", k=rng.randint(0, max_length)))

    rules = [
        ("always", "", ""),
        *((f"c{i % 9}", random_word(5), random_word(2)) for i in range(rule_count)),
    ]
    texts = [None, "", "x" * 5000 + "ab", *(random_word(12) for _ in range(300))]
    rules_df = create_literal_df(
        spark, rules, "category string, keyword1 string, keyword2 string"
    )
    keyword_rules = KeywordRules(rules_df, broadcast_bytes)
    results = keyword_rules.with_categories(
        create_literal_df(spark, zip(texts), "text string"), "text"
    ).collect()
    assert len(results) == len(texts)
    for text, categories in results:
        expected = {
            name
            for name, kw1, kw2 in rules
            if text is not None and kw1 in text and kw2 in text
        }
        assert categories == sorted(expected)


def test_running_aggregates_carry_across_chunks(spark):
    rng = random.Random(3)
    data = [
        (key, pos, rng.choice([None] * 9 + [1, 2]))
        for key in "ab"
        for pos in rng.sample(range(400), 150)
    ]
    df = create_literal_df(spark, data, "key string, at int, value int")
    value = F.col("value")
    actual_df = with_running_aggregates(
        df,
        ["key"],
        "at",
        F.floor(F.col("at") / 7),
        sums={"sum": value},
        latest={"last": value},
    )
    window = Window.partitionBy("key").orderBy("at")
    expected_df = df.select(
        "*", F.zeroifnull(F.sum(value).over(window)), F.last(value, True).over(window)
    )
    assert rows(actual_df) == rows(expected_df)


def test_descending_rank_matches_window_rank(spark):
    rng = random.Random(4)
    amounts = [
        (i % 2, Decimal(rng.randint(-30, 30) * rng.choice([1, 1000])) / 100)
        for i in range(400)
    ]
    df = create_literal_df(spark, amounts, "key int, amount decimal(38,2)")
    expected_df = df.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("amount")))
    )
    assert rows(with_descending_rank(df, ["key"], "amount", "rank")) == rows(
        expected_df
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    keys_df = spark.range(3000).select(F.md5(F.col("id").cast("string")).alias("key"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = rows(with_row_numbers(keys_df, ["key"]))
    assert [row_number for _, row_number in numbered_rows] == list(range(1, 3001))


@pytest.mark.parametrize("batch_size", ["3", "10000"])
def test_connected_components_on_path_star_and_cycle_graphs(spark, batch_size):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(300, 400)),
    ]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (700, 700), (None, 1)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        actual = rows(
            connected_components(create_literal_df(spark, edges, "a int, b int"))
        )
    components = [range(200), [*range(300, 400), 999], range(500, 503)]
    assert actual == sorted(
        (node, min(component)) for component in components for node in component
    )


def test_formula_evaluation_matches_python_arithmetic(spark):
    rng = random.Random(6)
    variables = {"a": 1.5, "b(1-2)": -4.0, "c d": 0.3}

    def random_formula(depth):
        if depth == 0:
            return rng.choice([*variables.items(), ("2", 2.0), (".5e1", 5.0)])
        (x, left), (y, middle), (z, right) = (
            random_formula(depth - 1) for _ in range(3)
        )
        forms = [
            (f"({x}-{y} - {z})", left - middle - right),
            (f"(-{x} + {y}*+{z})", -left + middle * right),
        ]
        return rng.choice(
            [*forms, (f"({x} / {y} * {z})", left / middle * right)]
            if abs(middle) > 1e-9
            else forms
        )

    expected = dict(random_formula(rng.randint(1, 3)) for _ in range(200)) | {
        "a / (2 - 2) * 0": None,
        "1 / 1e10": 1e-10,
    }
    compiled_df = create_literal_df(spark, zip(expected), "text string").select(
        "text", compile_formula("text").alias("formula")
    )
    lookup = F.create_map(*(F.lit(part) for item in variables.items() for part in item))
    inputs = F.transform("formula.operands", lambda name: lookup[name])
    assert (
        dict(
            compiled_df.select(
                "text", evaluate_formula("formula.program", inputs)
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "formula", ["", "a +", "* a", "(a", "a)", "()", "(a)(b)", "(a) b", "a(b", "a ** b"]
)
def test_malformed_formulas_raise_value_error(formula):
    with pytest.raises(ValueError):
        read_arithmetic(formula)


@pytest.mark.parametrize(
    ("hold", "expected"), [(False, [None, 2, None, 4]), (True, [None, 2, 2, 4])]
)
def test_daily_calendar_covers_date_range_for_every_series(spark, hold, expected):
    observations = [
        ("a", date(2024, 2, 26), 1),
        ("a", date(2024, 2, 28), 2),
        ("a", date(2024, 3, 1), 4),
    ]
    df = create_literal_df(spark, observations, "name string, day date, value int")
    series_df = create_literal_df(spark, [("a",), ("empty",)], "name string")
    daily_rows = sorted(
        expand_to_daily_calendar(
            df, series_df, date(2024, 2, 27), date(2024, 3, 1), hold=hold
        ).collect()
    )
    assert [row.ymd for row in daily_rows] == [
        "2024-02-27",
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
    ] * 2
    assert [row.value for row in daily_rows] == [*expected, None, None, None, None]


def test_unseen_text_falls_back_to_most_frequent_label(spark):
    examples = [
        ("甲绿茶", "tea"),
        ("乙绿茶", "tea"),
        ("甲面霜", "cream"),
        ("乙面霜", "cream"),
        ("丙面霜", "cream"),
    ]
    model = gram_votes.train(
        create_literal_df(spark, examples, "text string, label string")
    )
    texts_df = create_literal_df(
        spark, [("丁 绿茶 礼盒",), ("lamp",), ("",)], "text string"
    )
    assert dict(rows(gram_votes.predict(texts_df, model))) == {
        "丁 绿茶 礼盒": "tea",
        "lamp": "cream",
        "": "cream",
    }


def test_align_to_schema_casts_fills_defaults_and_orders_columns(spark):
    source_schema = "`Q.ty` string, FLAG string, big double, name string"
    source_df = create_literal_df(spark, [(" 12.7 ", "YES", 3e10, None)], source_schema)
    target_schema = "flag boolean, qty short, big int, name string, seen timestamp, tags array<int>, pair struct<a: date>"
    aligned_df = align_to_schema(
        source_df, target_schema, renames={"q.TY": "qty"}, trim=True
    )
    assert rows(aligned_df) == [
        (True, 12, 0, "", at("1970-01-01"), [], {"a": date(1970, 1, 1)})
    ]


def test_align_to_schema_reports_all_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        align_to_schema(
            spark.range(1), "id long, a int, b int", required=["ID", "a", "b"]
        )
    assert exc_info.value.columns == ["a", "b"]


def test_renamed_column_replaces_existing_column_with_same_name(spark):
    renamed_df = rename_columns(
        create_literal_df(spark, [(1, 2, 3)], "old int, new int, other int"),
        {"OLD": "New"},
    )
    assert renamed_df.first().asDict() == {"New": 1, "other": 3}


def test_exponent_sign_is_parsed_as_part_of_numeric_literal():
    assert read_arithmetic("A*1e-5") == read_arithmetic("A*0.00001")
    assert read_arithmetic("rate-5")[0] == ["rate"]
