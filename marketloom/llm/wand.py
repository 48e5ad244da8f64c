"""A BM25 inverted index that uses block-max WAND to retrieve all documents that meet a score threshold.

The traversal follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011).
Blocks are fixed ranges of document IDs, as in Dimopoulos et al. (SIGIR 2013), so block upper bounds can be
computed for many queries at once and most queries are pruned without advancing a cursor.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from typing import Self

import numpy as np

from marketloom.llm.tasks import lengths_to_offsets, concat_ranges

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 4
# Approximate limit on the block maxima read per batch of queries when computing upper bounds.
BOUNDS_BATCH_SIZE = 1 << 19
# Floating-point sums of the same impacts vary slightly with term order.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CollectionStatistics:
    """A collection's document count (``entries``), token count (``words``) and document frequencies (``holders``)."""

    entries: int
    words: int
    holders: Mapping[str, int]

    @classmethod
    def of(cls, entries: Sequence[Sequence[str]]) -> Self:
        return cls(
            len(entries),
            sum(map(len, entries)),
            Counter(chain.from_iterable(map(set, entries))),
        )


class Bm25Index:
    """An index of tokenized documents (``entries``). Scores are normalized by each document's score against itself.

    Pass the full collection's ``stats`` to make an index over a subset return the same scores as a full index.
    """

    def __init__(
        self,
        entries: Sequence[Sequence[str]],
        stats: CollectionStatistics | None = None,
    ):
        stats = stats or CollectionStatistics.of(entries)
        self._terms = {
            word: term
            for term, word in enumerate(dict.fromkeys(chain.from_iterable(entries)))
        }
        self.term_count = len(self._terms)
        self._block_count = len(entries) // BLOCK_ENTRIES + 1
        stride = self._block_count * BLOCK_ENTRIES

        doc_lengths = np.array([len(doc) for doc in entries], np.int64)
        doc_ids = np.repeat(np.arange(len(entries)), doc_lengths)
        postings, tf = np.unique(
            self.terms_of(chain.from_iterable(entries)) * stride + doc_ids,
            return_counts=True,
        )
        terms, doc_ids = np.divmod(postings, stride)
        doc_freqs = np.array([stats.holders[word] for word in self._terms], np.int64)
        idf = np.log1p((stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_lengths = doc_lengths * stats.entries / max(stats.words, 1)
        impacts = (
            idf[terms]
            * tf
            * (K1 + 1)
            / (tf + K1 * (1 - B + B * relative_lengths[doc_ids]))
        )
        impacts /= np.bincount(doc_ids, impacts)[doc_ids]

        list_starts = lengths_to_offsets(np.bincount(terms, minlength=self.term_count))
        self._starts = list_starts.tolist()
        self._entries = doc_ids.tolist()
        self._impacts = impacts.tolist()
        self._list_maxima = np.maximum.reduceat(impacts, list_starts[:-1]).tolist()
        offsets = np.flatnonzero(np.diff(postings // BLOCK_ENTRIES, prepend=-1))
        self._block_starts = np.searchsorted(offsets, list_starts)
        self._blocks = doc_ids[offsets] // BLOCK_ENTRIES
        self._block_maxima = np.maximum.reduceat(impacts, offsets)

    def terms_of(self, words: Iterable[str]) -> np.ndarray:
        """Return the term ID of each word, or -1 if it is out of vocabulary."""
        return np.fromiter(map(self._terms.get, words, repeat(-1)), np.int64)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query_id, doc_id, score)`` for every score that meets ``threshold``, which must be positive.

        ``queries`` and ``terms`` are parallel arrays of each query's distinct terms, sorted by query ID.
        """
        threshold -= ROUNDING_TOLERANCE
        query_ids, term_counts = np.unique(queries, return_counts=True)
        offsets = lengths_to_offsets(term_counts)
        batch_size = max(
            BOUNDS_BATCH_SIZE // (self._block_count * term_counts.max(initial=1)), 1
        )
        for start in range(0, len(query_ids), batch_size):
            end = min(start + batch_size, len(query_ids))
            is_candidate = (
                self._block_bounds(
                    term_counts[start:end], terms[offsets[start] : offsets[end]]
                )
                >= threshold
            )
            for i in np.flatnonzero(is_candidate.any(axis=1)) + start:
                query_terms = terms[offsets[i] : offsets[i + 1]]
                blocks = np.flatnonzero(is_candidate[i - start])
                for doc_id, score in self._wand(
                    query_terms.tolist(), blocks.tolist(), threshold
                ):
                    yield int(query_ids[i]), doc_id, score

    def _block_bounds(self, term_counts: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Compute the score upper bound for each query and block by summing the terms' block maxima."""
        starts = self._block_starts[terms]
        lengths = self._block_starts[terms + 1] - starts
        offsets = np.repeat(
            np.repeat(np.arange(len(term_counts)) * self._block_count, term_counts),
            lengths,
        )
        idx = concat_ranges(starts, lengths)
        bounds = np.bincount(
            offsets + self._blocks[idx],
            self._block_maxima[idx],
            len(term_counts) * self._block_count,
        )
        return bounds.reshape(len(term_counts), self._block_count)

    def _wand(
        self, terms: list[int], candidate_blocks: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        cursors = [(-1, self._starts[term], term) for term in terms]
        target = 0
        while (
            block_idx := bisect_left(candidate_blocks, target // BLOCK_ENTRIES)
        ) < len(candidate_blocks):
            target = max(target, candidate_blocks[block_idx] * BLOCK_ENTRIES)
            cursors = sorted(self._advanced(cursors, target))
            pivot = self._pivot(cursors, threshold)
            if pivot is None:
                return
            if pivot > target:
                target = pivot
                continue
            if (
                score := sum(
                    self._impacts[pos] for doc_id, pos, _ in cursors if doc_id == pivot
                )
            ) >= threshold:
                yield pivot, min(score, 1.0)
            target += 1

    def _advanced(
        self, cursors: list[tuple[int, int, int]], target: int
    ) -> Iterator[tuple[int, int, int]]:
        """Advance each ``(doc_id, pos, term)`` cursor to its first ``doc_id >= target``, dropping exhausted cursors."""
        for _, pos, term in cursors:
            end = self._starts[term + 1]
            if (pos := bisect_left(self._entries, target, pos, end)) < end:
                yield self._entries[pos], pos, term

    def _pivot(
        self, cursors: list[tuple[int, int, int]], threshold: float
    ) -> int | None:
        """Return the first document ID at which the cumulative posting list maxima reach the threshold, if any."""
        upper_bound = 0.0
        for doc_id, _, term in cursors:
            if (upper_bound := upper_bound + self._list_maxima[term]) >= threshold:
                return doc_id
        return None
