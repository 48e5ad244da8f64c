"""Word shingling and prefix filtering bounds for Jaccard similarity joins."""

from dataclasses import dataclass

import numpy as np
import xxhash

from marketloom.llm.hashing import extend_hashes, hash_words
from marketloom.llm.tasks import sorted_distinct

LENGTH_BITS = 6


@dataclass(frozen=True)
class SimilarityCriteria:
    """The shingle size (``words``) and minimum Jaccard similarity (``min_percent``) for two texts to match."""

    words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity a percentage above 0"
            )

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit keys of a text's shingles.

        A text shorter than the shingle size yields one shingle, or none if it has no words.
        Words are separated by ASCII whitespace, and only A-Z are lowercased. The top bits of a key encode the
        shingle's length, so that long shingles, which tend to be rare, sort first.
        """
        words = text.encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        hashes = hash_words(words)
        word_lengths = np.fromiter(map(len, words), np.uint64, len(words))
        count = max(len(words) - self.words + 1, 1)
        keys = hashes[:count]
        lengths = word_lengths[:count].copy()
        for shift in range(1, len(words) - count + 1):
            keys = extend_hashes(keys, hashes[shift : shift + count])
            lengths += word_lengths[shift : shift + count]
        inverted_lengths = ~np.minimum(lengths, (1 << LENGTH_BITS) - 1)
        return sorted_distinct(
            inverted_lengths << np.uint64(64 - LENGTH_BITS)
            | keys >> np.uint64(LENGTH_BITS)
        )

    def is_halfway(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sets are within half the maximum Jaccard distance allowed for a match."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 200 * overlap >= (100 + self.min_percent) * (
            len(left) + len(right) - overlap
        )

    def spare_tokens(self, size: int) -> int:
        """Return how many prefix tokens a set of this size may skip (a few percent of the set)."""
        return size * self.min_percent**2 * (100 - self.min_percent) // 4_000_000

    def prefix_length(self, size: int) -> int:
        """Return the prefix length needed to find all of a set's matches, under any global token ordering.

        A matching set lacks at most ``size - min_overlap`` of its tokens, so the two prefixes share more
        tokens than both sets together may skip.
        """
        min_overlap = -(-size * self.min_percent // 100)
        max_match_size = size * 100 // self.min_percent
        return (
            size
            - min_overlap
            + 1
            + self.spare_tokens(size)
            + self.spare_tokens(max_match_size)
        )


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash of a shingle set. Equal sets have equal fingerprints."""
    return xxhash.xxh3_128_digest(shingles.tobytes())
