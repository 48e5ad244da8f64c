"""A blocked Bloom filter built from native Spark functions, used to prefilter rows before an exact join."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block is one cache line of eight 64-bit lanes, and a key sets one bit in each lane.
LANES = [f"lane{i}" for i in range(8)]
BLOCK_BITS = 64 * len(LANES)
MAX_BLOCKS = 1 << 20
BITS_PER_KEY = 16


class BlockedBloomFilter:
    """A Bloom filter over one column, sized for ``count`` keys and stored as a table with one row per block.

    The table is capped at ``MAX_BLOCKS`` rows (64 MB of bits), so it is safe to broadcast. Exceeding that
    capacity only raises the false positive rate. The probe side needs a column of the same name and type.
    """

    def __init__(
        self,
        keys: DataFrame,
        column: str,
        count: int,
        bits_per_key: float = BITS_PER_KEY,
    ):
        num_blocks = min(
            max(math.ceil(count * bits_per_key / BLOCK_BITS), 1), MAX_BLOCKS
        )
        key_hash = F.xxhash64(column)
        one = F.lit(1).cast("long")
        block_id = F.pmod(F.hash(column), num_blocks)
        bit_positions = {
            lane: F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i, lane in enumerate(LANES)
        }
        self._table = keys.groupBy(block_id.alias("block")).agg(
            *(
                F.bit_or(F.call_function("shiftleft", one, bit)).alias(lane)
                for lane, bit in bit_positions.items()
            )
        )
        self._passes: Column = (block_id == F.col("block")) & (
            F.least(*(F.getbit(*pair) for pair in bit_positions.items())) == 1
        )

    def possible_hits(self, probe_df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives, without shuffling them."""
        return probe_df.join(F.broadcast(self._table), self._passes, "left_semi")

    def certain_misses(self, probe_df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return probe_df.join(F.broadcast(self._table), self._passes, "left_anti")
