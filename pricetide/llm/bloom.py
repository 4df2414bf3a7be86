"""A blocked Bloom filter, built in Spark and probed by tasks with one memory access per key.

A block is one cache line of eight 64-bit words, and a key sets one bit in each word of its block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
_BIT_INDEX_WIDTH = 6


@dataclass(frozen=True)
class BloomSize:
    """Bloom filter sizing parameters.

    The false positive rate is about 0.4% at 12 bits per key, and rises once the filter size is
    capped by `max_bytes`.
    """

    bits_per_key: float = 12
    max_bytes: int = 128 << 20

    def blocks(self, num_keys: int) -> int:
        target_bytes = min(num_keys * self.bits_per_key / 8, self.max_bytes)
        return max(1, math.ceil(target_bytes / _BLOCK_BYTES))


def _hash_columns(key: Column) -> list[Column]:
    return [
        F.xxhash64(key).alias("place"),
        F.xxhash64(F.lit("bits"), key).alias("bits"),
    ]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A broadcast Bloom filter that uses two independent 64-bit hashes per key.

    The `place` hash selects the block, and the `bits` hash selects the bits within it.
    """

    blocks: int
    words: Broadcast

    @classmethod
    def of(
        cls, keys_df: DataFrame, column: str, size: BloomSize
    ) -> "BlockedBloomFilter":
        """Build a filter from a key column, for use with `might_contain`."""
        return cls.of_hashes(keys_df.select(*_hash_columns(F.col(column))), size)

    @classmethod
    def of_hashes(cls, hashes_df: DataFrame, size: BloomSize) -> "BlockedBloomFilter":
        """Build a filter from hashed keys.

        Blocks are aggregated in Spark, so only the filter is collected to the driver.
        """
        num_blocks = size.blocks(hashes_df.count())
        word_aggs = (
            F.expr(
                f"bit_or(shiftleft(1L, int(shiftright(bits, {_BIT_INDEX_WIDTH * word}) & 63)))"
            )
            for word in range(_WORDS_PER_BLOCK)
        )
        blocks_df = hashes_df.groupBy(F.pmod("place", F.lit(num_blocks))).agg(
            *word_aggs
        )
        block_ids, *word_columns = blocks_df.toArrow().columns
        words = np.zeros((num_blocks, _WORDS_PER_BLOCK), np.int64)
        for word, values in enumerate(word_columns):
            words[block_ids.to_numpy(), word] = values.to_numpy()
        return cls(num_blocks, hashes_df.sparkSession.sparkContext.broadcast(words))

    def passes(self, block_hashes: np.ndarray, bit_hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashed keys that may be in the filter. For use inside tasks."""
        bit_indices = (
            bit_hashes[:, None] >> _BIT_INDEX_WIDTH * np.arange(_WORDS_PER_BLOCK)
        ) & 63
        return ((self.words.value[block_hashes % self.blocks] >> bit_indices) & 1).all(
            axis=1
        )

    def might_contain(self, key: Column) -> Column:
        """Test `key` for membership. May give false positives, but no false negatives or nulls."""

        def probe(block_hashes: pa.Array, bit_hashes: pa.Array) -> pa.Array:
            return pa.array(self.passes(block_hashes.to_numpy(), bit_hashes.to_numpy()))

        return F.arrow_udf(probe, "boolean")(*_hash_columns(key))
