"""Small test corpora. All words, insults, addresses and benchmark items in them are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "x",
    "12 34 !!",
    "😀 語 é ß İ",
    "a  b \n c\n\n d ",
    "nul\0here",
    "a <|endoftext|> b",
    "e ́ f\N{NO-BREAK SPACE} g\x1c h\x85 i",
    "It 's THEY'RE ΟΔΟΣ Σ",
]
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "id",
    "rank",
    "host",
    "rule",
    "verdict",
    "key",
    "size",
    "digest",
    "row",
    "group",
    "number",
    "count",
    "fold",
    "toxic",
    "cell",
    "start",
    "length",
    "offset",
    "ids",
    "item_id",
    "slab",
    "_lookup_key",
    "a.b",
]


class TextGenerator(random.Random):
    """Generate text from a synthetic vocabulary with Zipf-distributed word frequencies."""

    def __init__(
        self,
        seed: int = 0,
        syllables: str = "ka lo mi ne su ta ri po de fu",
        words: int = 2000,
    ):
        super().__init__(seed)
        self.words = [
            "".join(self.choices(syllables.split(), k=self.randint(1, 4)))
            for _ in range(words)
        ]
        self._weights = [1 / rank for rank in range(3, words + 3)]

    def text(self, num_words: int) -> str:
        return " ".join(self.choices(self.words, self._weights, k=num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for _ in range(num_edits):
            pos = self.randrange(len(words) + 1)
            words[pos : pos + self.randint(0, 1)] = self.choices(
                self.words, k=self.randint(0, 2)
            )
        return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_df(spark: SparkSession, records, schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        create_literal_df(spark, records, schema).repartition(3)
    )


def documents(spark: SparkSession, records) -> DataFrame:
    return create_df(spark, records, "doc_id long, text string")
