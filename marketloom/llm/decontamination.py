"""Detect benchmark contamination in training documents.

Benchmark items are indexed as excerpts. Documents are split into passages that overlap by one excerpt
length, so a leaked excerpt is always fully contained in some passage. Each passage is run as a BM25 query,
and every retrieved item is verified by the n-gram overlap of its question and answer with the surrounding
text. Documents are processed map-side and are never shuffled.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marketloom.llm.files import FileSet
from marketloom.llm.tasks import (
    BroadcastModel,
    select_texts_with_ids,
    lengths_to_offsets,
    concat_ranges,
    batches_to_rows,
    sorted_distinct,
    text_blocks,
)
from marketloom.llm.wand import Bm25Index, CollectionStatistics
from marketloom.operators.joins import lookup_join
from marketloom.runtime.scratch import (
    materialize,
    release_materialized,
    new_scratch_path,
)

WORD_PATTERN = re.compile(r"\w+")
EXCERPT_WORDS = 64
PASSAGE_STRIDE = 128
PASSAGE_WORDS = PASSAGE_STRIDE + EXCERPT_WORDS
INDEX_BYTES = 4 << 20
# Split at the last question mark or, failing that, the last sentence boundary that is followed by more words.
QUESTION_ANSWER_PATTERN = r"(?sU)^(.*\?(?=.*\w)|.*[.!\n](?=\s*\w)|.*)(.*)"

ITEM_COLUMNS = ["item_id", "question", "answer"]
WORD_COUNTS_SCHEMA = "word string, holders long, shard long, entries long, words long"
OVERLAP_FIELDS = [
    (name, pa.float64())
    for name in ("overlap", "question_overlap", "answer_overlap", "bm25_share")
]
LEAKS_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), *OVERLAP_FIELDS, ("passage_start", pa.int64())])
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a passage as a leak of a benchmark item."""

    # Minimum BM25 score to retrieve an excerpt, as a fraction of the excerpt's score against itself.
    min_bm25_share: float = 0.5
    # Minimum fraction of the combined question and answer word n-grams that must occur in the text.
    min_overlap: float = 0.5
    gram_words: int = 3
    # Shorter items are skipped because they are indistinguishable from ordinary prose.
    min_item_words: int = 5


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into question and answer. The answer follows the last question mark, or else is the last sentence."""
    question, answer = (
        F.regexp_extract("text", QUESTION_ANSWER_PATTERN, group) for group in (1, 2)
    )
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per document row and benchmark item ``(item_id, question, answer)`` found in it.

    Each row has both IDs, the n-gram overlap ratios for the item, its question and its answer, the
    ``bm25_share``, and the word offset of the best-matching passage (the earliest one on ties).
    Matching ignores case and punctuation.

    Clean, null and empty texts, rows with a null ID, and an empty benchmark all produce no rows.
    A question or answer with no words has a null overlap. Items are deduplicated.
    """
    doc_leaks = select_texts_with_ids(docs).select(
        "doc_id", _build_leaks_column(items, criteria, index_bytes).alias("leaks")
    )
    return doc_leaks.select("doc_id", F.inline("leaks"))


def remove_contaminated_docs(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows whose ``text`` contains a benchmark item (see :func:`find_leaks`), preserving all columns."""
    return docs.where(F.size(_build_leaks_column(items, criteria, index_bytes)) == 0)


def _build_leaks_column(
    items: DataFrame, criteria: LeakCriteria, index_bytes: int
) -> Column:
    """Build an array column of the benchmark items found in ``text``."""
    load_indexes = _make_index_loader(items, criteria, index_bytes)

    @F.arrow_udf(from_arrow_type(LEAKS_TYPE))
    def find_leaked_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            leaks_by_row = [[] for _ in range(len(texts))]
            for finder in load_indexes():
                for row_slice, block in text_blocks(texts):
                    for doc_idx, leak in finder.leaks(block):
                        leaks_by_row[row_slice.start + doc_idx].append(leak)
            yield pa.array(leaks_by_row, LEAKS_TYPE)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter derived from its result.
    return find_leaked_items.asNondeterministic()(F.col("text").cast("string"))


def _make_index_loader(
    items: DataFrame, criteria: LeakCriteria, index_bytes: int
) -> Callable[[], Iterable["_LeakFinder"]]:
    """Return a function that tasks call to load the benchmark indexes one at a time.

    The benchmark is collected and broadcast only if its measured size is under ``index_bytes``. Otherwise,
    executors index it in shards of about that size and write them to shared storage. Both find the same leaks.
    """
    spark = items.sparkSession
    text_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("question", "answer")
    ]
    items = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    size_bytes = (
        items.agg(
            F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
        ).first()[0]
        or 0
    )
    if size_bytes < index_bytes:
        broadcast_finder = BroadcastModel(spark, _LeakFinder(items.collect(), criteria))
        return lambda: [broadcast_finder.value]

    files = FileSet(spark, new_scratch_path(spark, "benchmark"))
    _write_index_shards(
        items.withColumn(
            "shard", F.pmod(F.xxhash64(*ITEM_COLUMNS), size_bytes // index_bytes + 1)
        ),
        criteria,
        files,
    )
    file_names = sorted(row.file for row in files.manifest(spark).collect())

    def load_index_shards() -> Iterator[_LeakFinder]:
        for name in file_names:
            with files.open(name) as source:
                yield cloudpickle.loads(source.read())

    return load_index_shards


def _write_index_shards(
    items: DataFrame, criteria: LeakCriteria, files: FileSet
) -> None:
    """Write one index per ``shard`` of the items, weighted by global BM25 statistics across all shards."""

    def compute_shard_stats(shard: pa.Table) -> pa.Table:
        tokenized = _tokenize_items(
            batches_to_rows(shard.select(ITEM_COLUMNS).to_batches()), criteria
        )
        stats = CollectionStatistics.of(
            [
                excerpt
                for question, answer, _ in tokenized
                for excerpt in _split_into_excerpts(question + answer)
            ]
        )
        words = pa.array(stats.holders.keys(), pa.string())
        doc_freqs = pa.array(stats.holders.values(), pa.int64())
        shard_metadata = {
            "shard": shard["shard"][0].as_py(),
            "entries": stats.entries,
            "words": stats.words,
        }
        metadata_cols = {
            name: np.full(len(words), value) for name, value in shard_metadata.items()
        }
        return pa.table({"word": words, "holders": doc_freqs, **metadata_cols})

    word_counts = materialize(
        items.groupBy("shard").applyInArrow(compute_shard_stats, WORD_COUNTS_SCHEMA)
    )
    shard_sizes = word_counts.select("shard", "entries", "words").distinct()
    total_excerpts, total_words = shard_sizes.agg(
        F.zeroifnull(F.sum("entries")), F.zeroifnull(F.sum("words"))
    ).first()
    global_doc_freqs = word_counts.groupBy("word").agg(
        F.sum("holders").alias("holders")
    )
    vocabularies = lookup_join(
        word_counts.select("shard", "word"), global_doc_freqs, ["word"]
    )

    def write_shard(shard: pa.Table, vocabulary: pa.Table) -> pa.Table:
        global_stats = CollectionStatistics(
            total_excerpts,
            total_words,
            dict(batches_to_rows(vocabulary.select(["word", "holders"]).to_batches())),
        )
        with files.create(".index") as (name, stream):
            stream.write(
                cloudpickle.dumps(
                    _LeakFinder(
                        batches_to_rows(shard.select(ITEM_COLUMNS).to_batches()),
                        criteria,
                        global_stats,
                    )
                )
            )
        return pa.table({"file": [name]})

    files.commit(
        items.groupBy("shard")
        .cogroup(vocabularies.groupBy("shard"))
        .applyInArrow(write_shard, "file string")
    )
    release_materialized(word_counts)


class _LeakFinder:
    def __init__(
        self,
        items: Iterable[tuple[int, str, str]],
        criteria: LeakCriteria,
        global_stats: CollectionStatistics | None = None,
    ):
        # Sort by length so that adjacent items have similar impact scores, which keeps the block-max bounds tight.
        self._items = sorted(
            _tokenize_items(items, criteria),
            key=lambda item: (len(item[0]) + len(item[1]), item[:2]),
        )
        excerpts = [
            _split_into_excerpts(question + answer)
            for question, answer, _ in self._items
        ]
        self._item_of = [
            item_idx
            for item_idx, item_excerpts in enumerate(excerpts)
            for _ in item_excerpts
        ]
        self._index = Bm25Index(list(chain.from_iterable(excerpts)), global_stats)
        self._criteria = criteria

    def leaks(self, texts: Sequence[str]) -> Iterator[tuple[int, tuple]]:
        """Yield ``(text index, best match)`` for each benchmark item found in each text."""
        words = [_words(text) for text in texts]
        lengths = np.array([len(doc_words) for doc_words in words])
        passage_offsets = lengths_to_offsets(lengths // PASSAGE_STRIDE + 1)
        passage_ids, term_ids = self._passage_terms(words, lengths, passage_offsets)

        best_matches = {}
        for passage_id, excerpt_id, score in self._index.search(
            passage_ids, term_ids, self._criteria.min_bm25_share
        ):
            doc_idx = int(np.searchsorted(passage_offsets, passage_id, "right")) - 1
            start = int(passage_id - passage_offsets[doc_idx]) * PASSAGE_STRIDE
            question, answer, item_id = self._items[
                item_idx := self._item_of[excerpt_id]
            ]
            item_length = len(question) + len(answer)
            context_words = words[doc_idx][
                max(start - item_length, 0) : start + PASSAGE_WORDS + item_length
            ]
            overlaps = _compute_ngram_overlaps(
                question, answer, context_words, self._criteria.gram_words
            )
            rank_key = overlaps[0], round(score, 9)
            if (
                overlaps[0] >= self._criteria.min_overlap
                and rank_key > best_matches.get((doc_idx, item_idx), [()])[0]
            ):
                best_matches[doc_idx, item_idx] = rank_key, (
                    item_id,
                    *overlaps,
                    rank_key[1],
                    start,
                )
        return ((doc_idx, leak) for (doc_idx, _), (_, leak) in best_matches.items())

    def _passage_terms(
        self, words: list[list[str]], lengths: np.ndarray, passage_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (passage, indexed term) pairs as two arrays, sorted by passage."""
        term_ids = self._index.terms_of(chain.from_iterable(words))
        is_indexed = term_ids >= 0
        vocab_size = max(self._index.term_count, 1)
        passage_idx, word_offsets = np.divmod(
            concat_ranges(0, lengths)[is_indexed], PASSAGE_STRIDE
        )
        pairs = (
            np.repeat(passage_offsets[:-1], lengths)[is_indexed] + passage_idx
        ) * vocab_size + term_ids[is_indexed]
        prev_passage_pairs = (
            pairs[(passage_idx > 0) & (word_offsets < EXCERPT_WORDS)] - vocab_size
        )
        return np.divmod(
            sorted_distinct(np.concatenate([pairs, prev_passage_pairs])), vocab_size
        )


def _words(text: str) -> list[str]:
    return WORD_PATTERN.findall(text.casefold())


def _tokenize_items(
    items: Iterable[tuple[int, str, str]], criteria: LeakCriteria
) -> list[tuple[list[str], list[str], int]]:
    """Return ``(question words, answer words, item_id)`` for each item that meets the minimum length."""
    tokenized = (
        (_words(question), _words(answer), item_id)
        for item_id, question, answer in items
    )
    return [
        item
        for item in tokenized
        if len(item[0]) + len(item[1]) >= max(criteria.min_item_words, 1)
    ]


def _split_into_excerpts(words: list[str]) -> list[list[str]]:
    """Split ``words`` evenly into the fewest excerpts of at most ``EXCERPT_WORDS`` words."""
    num_excerpts = -(-len(words) // EXCERPT_WORDS)
    return [
        words[start:stop]
        for start, stop in pairwise(
            len(words) * i // num_excerpts for i in range(num_excerpts + 1)
        )
    ]


def _compute_ngram_overlaps(
    question: list[str], answer: list[str], text: list[str], ngram_size: int
) -> tuple[float | None, ...]:
    """Return the fraction of n-grams found in ``text`` for the whole item, the question and the answer."""

    def get_ngrams(words: list[str], n: int) -> set[tuple[str, ...]]:
        return set(zip(*(words[shift:] for shift in range(n)), strict=False))

    match_counts, totals = [], []
    for part in (question, answer):
        part_ngrams = get_ngrams(part, n := min(ngram_size, len(part)))
        match_counts.append(len(part_ngrams & get_ngrams(text, n)))
        totals.append(len(part_ngrams))
    ratios = [
        matches / total if total else None
        for matches, total in zip(match_counts, totals, strict=True)
    ]
    return sum(match_counts) / sum(totals), *ratios
