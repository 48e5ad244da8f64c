"""64-bit hashes of words and word sequences, deterministic across machines."""

from collections.abc import Iterable

import numpy as np
import xxhash

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Iterable[str | bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one more word."""
    mixed = prefix_hashes * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += word_hashes
    mixed *= HASH_MULTIPLIER
    return mixed
