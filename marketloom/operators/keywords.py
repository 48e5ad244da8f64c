"""Keyword rule matching that avoids a cross join between rules and texts."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, as_column
from marketloom.functions.text import character_ngrams, digest
from marketloom.operators.joins import lookup_join

MAX_BROADCAST_BYTES = 16 << 20
# Fixed overhead added to each rule's text size, so the broadcast threshold also caps the rule count.
BYTES_PER_RULE = 64
ANCHOR_LENGTH = 3


class KeywordRules:
    """Categorize text with ``(category, keyword1, keyword2)`` rules that require both keywords to match.

    Keywords are case-sensitive literals. An empty keyword matches any text; null text matches nothing.

    Rule sets up to ``max_broadcast_bytes`` are broadcast and matched with an Aho-Corasick automaton,
    which scans each text once without a shuffle. Larger rule sets fall back to a distributed join
    that produces the same result.
    """

    def __init__(
        self, rules: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        rules = rules.select("category", "keyword1", "keyword2").dropna()
        size_bytes = rules.agg(
            F.sum(F.octet_length(F.concat(*rules.columns)) + BYTES_PER_RULE)
        ).first()[0]
        self._rules = rules
        self._scan = None
        if (size_bytes or 0) <= max_broadcast_bytes:
            self._scan = _make_scan_udf(
                rules.sparkSession.sparkContext.broadcast(
                    set(map(tuple, rules.collect()))
                )
            )

    def with_categories(self, df: DataFrame, text: ColumnOrName) -> DataFrame:
        """Add a ``categories`` array of distinct matching categories, empty if no rule matches."""
        if self._scan is not None:
            return df.withColumn("categories", self._scan(text))
        df = df.withColumn("_digest", digest(text))
        matches_df = _join_on_anchors(
            df.select("_digest", as_column(text).alias("_text")).distinct(), self._rules
        )
        categories = F.coalesce("categories", F.array().cast("array<string>"))
        return (
            lookup_join(df, matches_df, ["_digest"])
            .withColumn("categories", categories)
            .drop("_digest")
        )

    def categorize(self, df: DataFrame, text: ColumnOrName) -> DataFrame:
        """Return one row per input row and matching ``category``."""
        return (
            self.with_categories(df, text)
            .withColumn("category", F.explode("categories"))
            .drop("categories")
        )


class _KeywordAutomaton:
    """Match each rule's longer keyword with Aho-Corasick, then the shorter one with a substring check."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        rules_by_keyword = defaultdict(set)
        for category, *keywords in rules:
            shorter, longer = sorted(keywords, key=len)
            rules_by_keyword[longer].add((category, shorter))
        self._unconditional = {category for category, _ in rules_by_keyword.pop("", ())}
        self._keywords = ahocorasick.Automaton()
        for keyword, candidates in rules_by_keyword.items():
            self._keywords.add_word(keyword, (keyword, tuple(candidates)))
        self._keywords.make_automaton()

    def categories(self, text: str | None) -> list[str]:
        if text is None:
            return []
        hits = (
            dict(hit for _, hit in self._keywords.iter(text))
            if len(self._keywords)
            else {}
        )
        matched = {
            category
            for rules in hits.values()
            for category, shorter in rules
            if shorter in text
        }
        return sorted(matched | self._unconditional)


def _make_scan_udf(rules: Broadcast) -> Callable[[ColumnOrName], Column]:
    @F.arrow_udf("array<string>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match_categories = _KeywordAutomaton(rules.value).categories
        for texts in batches:
            encoded = texts.dictionary_encode(null_encoding="encode")
            matches = [
                match_categories(text) for text in encoded.dictionary.to_pylist()
            ]
            yield pa.array(matches, pa.list_(pa.string())).take(encoded.indices)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter inferred from its result.
    return scan.asNondeterministic()


def _join_on_anchors(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Join text n-grams to the prefix (anchor) of each rule's longer keyword, then check both keywords."""
    keyword1 = F.col("keyword1")
    keyword2 = F.col("keyword2")
    longer = F.when(F.length(keyword1) >= F.length(keyword2), keyword1).otherwise(
        keyword2
    )
    rule_anchors_df = rules.distinct().withColumn(
        "_anchor", F.substring(longer, 1, ANCHOR_LENGTH)
    )
    ngrams = [
        character_ngrams("_text", length) for length in range(1, ANCHOR_LENGTH + 1)
    ]
    text_anchors_df = texts.withColumn(
        "_anchor", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), *ngrams)))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast the text anchors.
    return (
        text_anchors_df.drop("_text")
        .hint("merge")
        .join(rule_anchors_df, "_anchor")
        .join(texts, "_digest")
        .filter(F.contains("_text", keyword1) & F.contains("_text", keyword2))
        .groupBy("_digest")
        .agg(F.array_sort(F.collect_set("category")).alias("categories"))
    )
