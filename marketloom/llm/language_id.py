"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Every letter is a random
vector of +1 and -1. An n-gram *binds* its letters: each is rotated by its distance from the end, and they are
multiplied. A text *bundles* its n-grams by adding them, a language's prototype bundles its texts, and a text
is assigned to the prototype with the highest cosine similarity.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.tasks import BroadcastModel, WordCache, text_blocks

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
MIN_SCORE, FULL_LENGTH = 0.25, 400
SPACE, CODE_POINT_BITS = ord(" "), 21
# Batch sizes for bundling letters and binding n-gram vectors, independent of text length.
LETTERS_AT_ONCE, GRAMS_AT_ONCE = 1 << 19, 1 << 9
TEXT_BATCH_SIZE = 512
# Vectors of rare n-grams stay int8, so four times as many fit in the same memory.
RARE_NGRAM_BATCH_SIZE = 4 * GRAMS_AT_ONCE
# Buffer this many count rows across blocks to avoid binding the same n-gram again for each block.
COUNT_BATCH_SIZE = 1 << 16
# Adding a single vector costs about as much as this many rows of a matrix product.
ROWS_PER_ADDITION = 4
# This many vectors of +1 and -1 can be summed without overflowing int8.
VECTORS_PER_SUM = np.iinfo(np.int8).max


class NgramCounts(NamedTuple):
    """Counts of integer-encoded n-grams per group of texts. A (group, n-gram) pair may have several rows."""

    groups: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


class TextVectorizer:
    """Encodes texts as vectors. Case is ignored, and every run of non-letters counts as one space."""

    def __init__(self, dimensions: int = 2048, ngram_size: int = 3, seed: int = 0):
        if not 1 <= ngram_size <= 63 // CODE_POINT_BITS:
            raise ValueError("an n-gram has one to three letters")
        self.dimensions = dimensions
        self._gram_letters = ngram_size
        self._seed = seed

    def letter_vector(self, letter: str) -> np.ndarray:
        """Return a seeded random vector for any Unicode letter, identical on every machine."""
        return (
            np.random.default_rng([self._seed, ord(letter)]).integers(
                0, 2, self.dimensions, np.int8
            )
            * 2
            - 1
        )

    def bundle(
        self, texts: Sequence[str], groups: np.ndarray, group_count: int
    ) -> np.ndarray:
        """Sum the n-gram vectors of each group's texts into one row. Groups with no letters get a zero vector."""
        return self.bundle_blocks([(texts, groups)], group_count)

    def bundle_blocks(
        self, blocks: Iterable[tuple[Sequence[str], np.ndarray]], group_count: int = 0
    ) -> np.ndarray:
        """Apply :meth:`bundle` across ``(texts, groups)`` blocks, adding rows as new groups appear."""
        bundles = np.zeros((group_count, self.dimensions))
        for batch in _rebatch_counts(
            chain.from_iterable(self._count(*block) for block in blocks)
        ):
            if (missing_rows := batch.groups.max(initial=-1) + 1 - len(bundles)) > 0:
                bundles = np.pad(bundles, [(0, missing_rows), (0, 0)])
            self._add(bundles, batch)
        return bundles

    def _count(self, texts: Sequence[str], groups: np.ndarray) -> Iterator[NgramCounts]:
        letters, text_indices = self._letters(texts)
        overlap = self._gram_letters - 1
        for start in range(0, len(letters) - overlap, LETTERS_AT_ONCE):
            chunk = slice(start, start + LETTERS_AT_ONCE + overlap)
            yield self._count_part(letters[chunk], text_indices[chunk], groups)

    def _count_part(
        self, letters: np.ndarray, text_indices: np.ndarray, groups: np.ndarray
    ) -> NgramCounts:
        """Count n-grams by sorting (group, n-gram) keys, packed into small integers over the observed alphabet."""
        alphabet = np.flatnonzero(np.bincount(letters))
        overlap = self._gram_letters - 1
        dtype = np.min_scalar_type(
            (int(groups.max()) + 1) * len(alphabet) ** self._gram_letters
        )
        rank_lookup = np.zeros(alphabet[-1] + 1, dtype)
        rank_lookup[alphabet] = np.arange(len(alphabet))
        ranks = rank_lookup.take(letters)
        size = len(letters) - overlap
        keys = groups.astype(dtype).take(text_indices[:size])
        for shift in range(self._gram_letters):
            keys *= len(alphabet)
            keys += ranks[shift : shift + size]
        keys, counts = np.unique(
            keys[text_indices[:size] == text_indices[overlap:]], return_counts=True
        )
        grams = np.zeros(len(keys), np.int64)
        for distance in range(self._gram_letters):
            keys, ranks = np.divmod(keys, len(alphabet))
            grams |= alphabet.take(ranks) << CODE_POINT_BITS * distance
        return NgramCounts(keys.astype(np.int32), grams, counts.astype(np.int32))

    def _add(self, bundles: np.ndarray, found: NgramCounts) -> None:
        """Bind each distinct n-gram once and add its vector to the groups that contain it.

        Rare n-grams are added directly because their count matrix would be very sparse.
        """
        gram_ids, unique_grams = pd.factorize(found.grams, size_hint=GRAMS_AT_ONCE)
        is_rare = np.bincount(gram_ids, found.counts) * ROWS_PER_ADDITION < len(bundles)
        for mask, batch_size, add in (~is_rare, GRAMS_AT_ONCE, _add_product), (
            is_rare,
            RARE_NGRAM_BATCH_SIZE,
            _accumulate_vectors,
        ):
            grams = unique_grams[mask]
            indices = np.where(mask, mask.cumsum(dtype=np.int32) - 1, -1).take(gram_ids)
            for start in range(0, len(grams), batch_size):
                rows = np.flatnonzero(
                    (indices >= start) & (indices < start + batch_size)
                )
                batch = NgramCounts(
                    found.groups[rows], indices[rows] - start, found.counts[rows]
                )
                add(bundles, self._bind(grams[start : start + batch_size]), batch)

    def _letters(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of all texts, with spaces around words, and each code point's text index."""
        padded = [
            f" {text.lower()} " if any(map(str.isalpha, text)) else "" for text in texts
        ]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), [len(text) for text in padded]
        )
        is_letter = self._is_letter.take(codes)
        keep = np.ones(len(codes), bool)
        keep[1:] = (
            is_letter[1:] | is_letter[:-1] | (text_indices[1:] != text_indices[:-1])
        )
        return np.maximum(codes * is_letter, SPACE)[keep], text_indices[keep]

    def _bind(self, grams: np.ndarray) -> np.ndarray:
        vectors = np.empty((len(grams), self.dimensions), np.int8)
        codes = (grams[:, None] >> CODE_POINT_BITS * np.arange(self._gram_letters)) % (
            1 << CODE_POINT_BITS
        )
        for start in range(0, len(grams), GRAMS_AT_ONCE):
            chunk = slice(start, start + GRAMS_AT_ONCE)
            alphabet, indices = np.unique(codes[chunk], return_inverse=True)
            letter_vectors = np.array(
                [self._letter_vectors[chr(code)] for code in alphabet.tolist()]
            )
            vectors[chunk] = letter_vectors.take(indices[:, 0], axis=0)
            for distance in range(1, self._gram_letters):
                vectors[chunk] *= np.roll(letter_vectors, distance, axis=1).take(
                    indices[:, distance], axis=0
                )
        return vectors

    @cached_property
    def _is_letter(self) -> np.ndarray:
        return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))

    @cached_property
    def _letter_vectors(self) -> WordCache:
        return WordCache(self.letter_vector, capacity=16_000)


class LanguageModel:
    """A picklable model with one unit-length prototype per language, for up to ``MAX_LANGUAGES`` languages."""

    def __init__(
        self, vectorizer: TextVectorizer, languages: Sequence[str], bundles: np.ndarray
    ):
        self.profiler = vectorizer
        self.languages = list(languages)
        self.prototypes = bundles / np.linalg.norm(bundles, axis=1, keepdims=True)

    def identify(self, spark: SparkSession, text: Column) -> Column:
        """Return a ``(lang, score)`` struct with the nearest language and its cosine similarity, clipped at 0.

        Ties go to the language that sorts first. The result is ``(und, 0)`` if the text is null or has
        no letters, or if the model has no languages.
        """
        broadcast = BroadcastModel(spark, self)

        @F.arrow_udf("lang string, score double")
        def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for _, texts in chain.from_iterable(map(_blocks, batches)):
                yield broadcast.value.nearest(texts)

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for every field and filter that uses it.
        return language.asNondeterministic()(text.cast("string"))

    def nearest(self, texts: Sequence[str]) -> pa.StructArray:
        """Compute the :meth:`identify` result for a block of texts inside a task."""
        bundles = self.profiler.bundle(texts, np.arange(len(texts)), len(texts))
        norms = np.linalg.norm(bundles, axis=1)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            cosines = (
                bundles[norms > 0] @ self.prototypes.T / norms[norms > 0, None]
            ).round(12)
            labels[norms > 0] = np.array(self.languages, object)[cosines.argmax(axis=1)]
            scores[norms > 0] = cosines.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame, vectorizer: TextVectorizer | None = None
) -> LanguageModel:
    """Fit a prototype for each ``lang`` from the full ``text`` of all its rows, including duplicates.

    Vectors are pre-aggregated per partition, so only one per task and language is shuffled. Rows with a null
    language or no letters are ignored. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    vectorizer = vectorizer or TextVectorizer()
    broadcast = BroadcastModel(docs.sparkSession, vectorizer)
    if docs.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def bundle_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        label_ids = {}

        def encode_labels(languages: pa.Array) -> np.ndarray:
            return np.array(
                [
                    label_ids.setdefault(language, len(label_ids))
                    for language in languages.to_pylist()
                ]
            )

        bundles = broadcast.value.bundle_blocks(
            (texts, encode_labels(batch["lang"][rows]))
            for batch in batches
            for rows, texts in _blocks(batch["text"])
        )
        for language, bundle in zip(label_ids, bundles, strict=False):
            if bundle.any():
                yield pa.record_batch(
                    {"lang": [language], "bundle": [bundle.astype(np.int64)]}
                )

    examples = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    components = (
        examples.mapInArrow(bundle_by_language, "lang string, bundle array<long>")
        .select("lang", F.posexplode("bundle").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    bundles = (
        components["value"].to_numpy().reshape(-1, vectorizer.dimensions).astype(float)
    )
    return LanguageModel(vectorizer, components["lang"].unique().to_pylist(), bundles)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep the rows of ``docs`` whose ``text`` is in one of ``languages``, preserving all columns.

    ``languages`` defaults to all of the model's languages. Texts that are null, have no letters or score
    below ``min_score`` against every prototype are dropped. Short texts inherently score lower, so the
    threshold is scaled in proportion to length for texts under ``FULL_LENGTH`` characters.
    """
    allowed_languages = F.lit(
        list(model.languages if languages is None else languages)
    ).cast("array<string>")
    prediction = model.identify(docs.sparkSession, F.col("text"))
    threshold = min_score * F.least(F.length("text") / FULL_LENGTH, F.lit(1.0))

    def is_accepted(result: Column) -> Column:
        return F.array_contains(allowed_languages, result["lang"]) & (
            result["score"] >= threshold
        )

    return docs.where(F.exists(F.array(prediction), is_accepted))


def _blocks(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    return text_blocks(
        texts, LETTERS_AT_ONCE, row_bytes=LETTERS_AT_ONCE // TEXT_BATCH_SIZE
    )


def _rebatch_counts(parts: Iterable[NgramCounts]) -> Iterator[NgramCounts]:
    """Concatenate consecutive parts until a batch reaches ``COUNT_BATCH_SIZE`` rows. The last may be smaller."""
    batch = None
    for part in parts:
        batch = (
            part
            if batch is None
            else NgramCounts(*map(np.concatenate, zip(batch, part, strict=True)))
        )
        if len(batch.grams) >= COUNT_BATCH_SIZE:
            yield batch
            batch = None
    if batch is not None:
        yield batch


def _add_product(bundles: np.ndarray, vectors: np.ndarray, found: NgramCounts) -> None:
    """Add count-weighted ``vectors`` to ``bundles`` with one matrix product. float32 is exact up to ``2 ** 24``."""
    dtype = np.float32 if found.counts.sum() <= 1 << 24 else np.float64
    counts = np.zeros(len(bundles) * len(vectors), dtype)
    np.add.at(
        counts, found.groups * len(vectors) + found.grams, found.counts.astype(dtype)
    )
    bundles += counts.reshape(len(bundles), -1) @ vectors.astype(dtype)


def _accumulate_vectors(
    bundles: np.ndarray, vectors: np.ndarray, found: NgramCounts
) -> None:
    """Add each n-gram's row of ``vectors`` to its group's bundle, once per occurrence."""
    groups = found.groups.repeat(found.counts)
    gram_ids = found.grams.repeat(found.counts)
    for start, stop in pairwise(
        np.flatnonzero(np.diff(groups, prepend=-1, append=-1)).tolist()
    ):
        for batch_start in range(start, stop, VECTORS_PER_SUM):
            indices = gram_ids[batch_start : min(batch_start + VECTORS_PER_SUM, stop)]
            bundles[groups[start]] += vectors.take(indices, axis=0).sum(
                axis=0, dtype=np.int8
            )
