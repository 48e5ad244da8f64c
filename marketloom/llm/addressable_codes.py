"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): integer compression with random access.

Level 0 stores the lowest bits of every value, level 1 the next bits of the values that need more, and so
on. Each level's continuation bitmap flags the values that extend to the next level. A value's index on that
level is its rank (the number of set bits before it), which a rank directory yields after scanning at most
512 bits. A lookup therefore reads a few words per level, without decoding neighbouring values.

Binary layout, in little-endian 64-bit words::

    number of levels, then (chunk width, number of chunks) for each level
    for each level: chunks, packed 64 // width per word, least significant bits first
                    then, except on the last level: continuation bitmap, rank directory
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

WORD = np.dtype("<u8")
RANK_BITS = 512
# Per-value overhead in bits: the continuation flag plus its share of the rank directory.
FLAG_COST = 1 + 64 / RANK_BITS

ReadWords = Callable[[int, int], np.ndarray]


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimise the encoded size of unsigned 32-bit ``values``."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_offset = [
        len(values),
        *(
            np.count_nonzero(values >= 1 << bit_offset)
            for bit_offset in range(1, max_bits)
        ),
    ]
    best_plans = {max_bits: (0.0, [])}
    for bit_offset in reversed(range(max_bits)):
        candidates = []
        for width in range(1, max_bits - bit_offset + 1):
            remaining_cost, widths = best_plans[bit_offset + width]
            candidates.append(
                (
                    counts_by_offset[bit_offset]
                    * (64 / (64 // width) + FLAG_COST * bool(widths))
                    + remaining_cost,
                    [width, *widths],
                )
            )
        best_plans[bit_offset] = min(candidates)
    return best_plans[0][1]


def encode(values: np.ndarray, widths: list[int] | None = None) -> np.ndarray:
    """Encode unsigned 32-bit ``values`` into 64-bit words, using the optimal chunk widths by default."""
    widths = widths or find_optimal_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"chunks of {widths} bits cannot hold {values.max()}")
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        chunks = _pad_to_rows(values & np.uint32((1 << width) - 1), 64 // width)
        words = np.zeros(len(chunks), WORD)
        for slot, column in enumerate(chunks.T):
            words |= column.astype(WORD) << np.uint64(slot * width)
        sections.append(words)
        if level < len(widths):
            continuation_mask = (values := values >> np.uint32(width)) > 0
            bitmap = np.packbits(
                _pad_to_rows(continuation_mask, RANK_BITS), axis=1, bitorder="little"
            ).view(WORD)
            popcounts = np.bitwise_count(bitmap).sum(axis=1, dtype=WORD)
            sections += [bitmap.ravel(), np.cumsum(popcounts) - popcounts]
            values = values.compress(continuation_mask)
    return np.concatenate([np.array(header, WORD), *sections])


@dataclass(frozen=True)
class _LevelLayout:
    """Chunk width and section offsets (in words) for one level. The last level has only a chunks section."""

    width: int
    chunks: int
    bitmap: int
    ranks: int


class DirectlyAddressableCodes:
    """Random-access decoder that fetches words through ``read(first_word, count)``, which may be file-backed."""

    def __init__(self, read: ReadWords):
        self._read, self._levels = read, []
        header = read(1, 2 * int(read(0, 1)[0])).reshape(-1, 2).tolist()
        self._length = header[0][1]
        level_offset = 1 + 2 * len(header)
        for width, count in header:
            bitmap_offset = level_offset + -(-count // (64 // width))
            num_blocks = -(-count // RANK_BITS)
            self._levels.append(
                _LevelLayout(
                    width,
                    level_offset,
                    bitmap_offset,
                    ranks_offset := bitmap_offset + num_blocks * RANK_BITS // 64,
                )
            )
            level_offset = ranks_offset + num_blocks

    def __len__(self) -> int:
        return self._length

    def values(self, start: int, count: int = 1) -> np.ndarray:
        """Decode ``count`` values starting at index ``start``."""
        if not 0 <= start <= start + count <= self._length:
            raise IndexError(f"no {count} values at {start} among {self._length}")
        return self._from_level(0, start, count)

    def _from_level(self, level_index: int, start: int, count: int) -> np.ndarray:
        if not count:
            return np.empty(0, np.uint32)
        level = self._levels[level_index]
        first_word, offset = divmod(start, chunks_per_word := 64 // level.width)
        words = self._read(
            level.chunks + first_word, -(-(offset + count) // chunks_per_word)
        )
        chunks = np.empty((len(words), chunks_per_word), np.uint32)
        for slot in range(chunks_per_word):
            chunks[:, slot] = words >> np.uint64(slot * level.width) & np.uint64(
                (1 << level.width) - 1
            )
        values = chunks.ravel()[offset : offset + count]
        if level_index + 1 < len(self._levels):
            block, offset = divmod(start, RANK_BITS)
            bitmap = self._read(
                level.bitmap + block * RANK_BITS // 64, -(-(offset + count) // 64)
            )
            flags = np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
            rank = int(self._read(level.ranks + block, 1)[0]) + int(
                np.count_nonzero(flags[:offset])
            )
            continuation_indices = np.flatnonzero(flags[offset : offset + count])
            values[continuation_indices] |= self._from_level(
                level_index + 1, rank, len(continuation_indices)
            ) << np.uint32(level.width)
        return values


def _pad_to_rows(values: np.ndarray, row_length: int) -> np.ndarray:
    """Reshape ``values`` into rows of ``row_length``, zero-padding the last row."""
    return np.pad(values, (0, -len(values) % row_length)).reshape(-1, row_length)
