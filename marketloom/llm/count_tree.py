"""Jaccard set similarity join using an R-tree over count vectors.

Based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes"
(ICDE 2017). Tokens are hashed into groups, and each set is represented by its per-group counts. For two sets,
the intersection size is at most the sum of the element-wise minima, and the union size is at least the sum of
the maxima. A bounding box's corners give the same bounds for all sets inside it, so whole subtrees can be pruned.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from marketloom.llm.tasks import lengths_to_offsets, concat_ranges

GROUPS = 64
FAN_OUT = 16
PROBE_BATCH_SIZE = 16


def count_vector(tokens: np.ndarray) -> np.ndarray:
    """Count a set's hashed tokens per group."""
    return np.bincount(
        (tokens % np.uint64(GROUPS)).astype(np.intp), minlength=GROUPS
    ).astype(np.int32)


def find_majority_tokens(token_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the tokens that occur in more than half of the sets."""
    tokens, counts = np.unique(np.concatenate(token_sets), return_counts=True)
    return tokens[2 * counts > len(token_sets)]


class CountTree:
    """A bulk-loaded R-tree. Node ``n`` has up to ``FAN_OUT`` children, starting at ``n * FAN_OUT`` in the next level."""

    def __init__(self, points: np.ndarray):
        self._order = _bulk_load_order(points, np.arange(len(points)))
        lower_bounds = upper_bounds = points[self._order]
        self._levels = [(lower_bounds, upper_bounds)]
        while len(lower_bounds) > FAN_OUT:
            offsets = np.arange(0, len(lower_bounds), FAN_OUT)
            lower_bounds = np.minimum.reduceat(lower_bounds, offsets)
            upper_bounds = np.maximum.reduceat(upper_bounds, offsets)
            self._levels.insert(0, (lower_bounds, upper_bounds))

    def candidates(self, probes: np.ndarray, min_percent: int) -> Iterator[np.ndarray]:
        """For each probe, yield the indices of the points whose similarity upper bound is at least ``min_percent``."""
        for start in range(0, len(probes), PROBE_BATCH_SIZE):
            batch = probes[start : start + PROBE_BATCH_SIZE]
            probe_idx = np.arange(len(batch))
            nodes = np.zeros(len(batch), np.int64)
            for lower_bounds, upper_bounds in self._levels:
                child_counts = np.minimum(FAN_OUT, len(lower_bounds) - nodes * FAN_OUT)
                probe_idx = np.repeat(probe_idx, child_counts)
                nodes = concat_ranges(nodes * FAN_OUT, child_counts)
                probe_vectors = batch[probe_idx]
                max_intersection = np.minimum(probe_vectors, upper_bounds[nodes]).sum(
                    axis=1
                )
                min_union = np.maximum(probe_vectors, lower_bounds[nodes]).sum(axis=1)
                is_candidate = 100 * max_intersection >= min_percent * min_union
                probe_idx = probe_idx[is_candidate]
                nodes = nodes[is_candidate]
            yield from np.split(
                self._order[nodes], np.searchsorted(probe_idx, np.arange(1, len(batch)))
            )


class SimilarityVerifier:
    """Exact Jaccard similarity checks between sets of sorted, distinct tokens.

    Each set is stored as its symmetric difference from the majority tokens. This preserves the distances
    between sets and reduces near-duplicates to the few tokens that differ.
    """

    def __init__(self, token_sets: Sequence[np.ndarray]):
        self._sizes = np.array([len(tokens) for tokens in token_sets])
        majority_tokens = find_majority_tokens(token_sets)
        diffs = [
            np.setxor1d(token_set, majority_tokens, assume_unique=True)
            for token_set in token_sets
        ]
        self._lengths = np.array([len(diff) for diff in diffs])
        self._starts = lengths_to_offsets(self._lengths)
        tokens, self._edits = np.unique(np.concatenate(diffs), return_inverse=True)
        self._marked = np.zeros(len(tokens), bool)

    def similar(
        self, probe_idx: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to set ``probe_idx`` is at least ``min_percent``."""
        probe_diff = self._edits[self._starts[probe_idx] : self._starts[probe_idx + 1]]
        lengths = self._lengths[candidates]
        self._marked[probe_diff] = True
        cumulative_hits = lengths_to_offsets(
            self._marked[self._edits[concat_ranges(self._starts[candidates], lengths)]]
        )
        self._marked[probe_diff] = False
        distances = (
            len(probe_diff)
            + lengths
            - 2 * np.diff(cumulative_hits[lengths_to_offsets(lengths)])
        )
        total_sizes = self._sizes[probe_idx] + self._sizes[candidates]
        return candidates[
            100 * (total_sizes - distances) >= min_percent * (total_sizes + distances)
        ]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order the points by bisecting along the widest dimension, at subtree boundaries, until each part fits in a leaf."""
    if len(indices) <= FAN_OUT:
        return indices
    indices = indices[
        np.argsort(
            points[indices, np.ptp(points[indices], axis=0).argmax()], kind="stable"
        )
    ]
    subtree_size = FAN_OUT
    while subtree_size * FAN_OUT < len(indices):
        subtree_size *= FAN_OUT
    split_idx = subtree_size * max(len(indices) // (2 * subtree_size), 1)
    return np.concatenate(
        [
            _bulk_load_order(points, indices[:split_idx]),
            _bulk_load_order(points, indices[split_idx:]),
        ]
    )
