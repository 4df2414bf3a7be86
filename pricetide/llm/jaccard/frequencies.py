"""Compute corpus-wide shingle frequencies and distribute them to each block of texts.

Shingles are hashed into as many buckets as there are blocks. A block sends its counts to each
bucket in one packed row, and receives responses only for shingles that occur more than once. This
shuffles about four bytes per shingle, and even a very common shingle takes one entry per block.

With a very large number of blocks, these rows would be almost empty. Blocks and buckets are then
each divided into groups of about sqrt(blocks), and a *relay* pre-aggregates one block group's
counts for one bucket group. This keeps rows densely packed: for 100 TB of text in 4 MB blocks, no
block, relay or bucket sends or receives more than 5,000 rows. The results are the same either way.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.ragged import pack, run_start_mask, unpack

COUNTS_SCHEMA = "receiver long, sender long, keys binary, counts binary"

_LEVELS_SCHEMA = "receiver long, sender long, keys binary, levels binary"
_FINGERPRINT_BITS = np.uint64(32)


@dataclass(frozen=True)
class _ExchangeHop:
    """Encodes and decodes requests and responses for receivers that each cover `span` buckets.

    A key is a bucket id plus a 32-bit fingerprint. Rows sent to a single bucket omit the bucket id.
    """

    span: int

    @property
    def key_type(self) -> type:
        return np.uint32 if self.span == 1 else np.uint64

    def rows(
        self, sender: int, sorted_keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        receivers = (sorted_keys >> _FINGERPRINT_BITS).view(np.int64) // self.span
        run_starts = np.flatnonzero(run_start_mask(receivers))
        offsets = np.append(run_starts, len(receivers))
        return pa.table(
            {
                "receiver": receivers[run_starts],
                "sender": np.full(len(run_starts), sender),
                "keys": pack(sorted_keys.astype(self.key_type), offsets),
                "counts": pack(counts.astype(np.uint32), offsets),
            }
        )

    def keys_in(self, rows: pa.Table) -> np.ndarray:
        keys, offsets = unpack(rows["keys"], self.key_type)
        if self.span > 1:
            return keys
        buckets = np.repeat(
            rows["receiver"].to_numpy().view(np.uint64), np.diff(offsets)
        )
        return (buckets << _FINGERPRINT_BITS) | keys

    def answers(self, rows: pa.Table, levels: np.ndarray) -> pa.Table:
        """Build response rows containing only the keys whose frequency level is above 0."""
        keys, offsets = unpack(rows["keys"], self.key_type)
        repeated = np.flatnonzero(levels)
        offsets = np.searchsorted(repeated, offsets)
        columns = {
            "receiver": rows["receiver"],
            "sender": rows["sender"],
            "keys": pack(keys[repeated], offsets),
            "levels": pack(levels[repeated], offsets),
        }
        return pa.table(columns).filter(np.diff(offsets) > 0)

    def levels(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        indices = pc.index_in(keys, value_set=pa.array(self.keys_in(responses)))
        return (
            pa.array(unpack(responses["levels"], np.uint8)[0])
            .take(indices)
            .fill_null(0)
            .to_numpy()
        )


_BUCKET_HOP = _ExchangeHop(span=1)


def _aggregate_bucket(rows: pa.Table) -> pa.Table:
    fingerprints, counts = (
        unpack(rows[name], np.uint32)[0] for name in ("keys", "counts")
    )
    shingle_ids = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
    levels = np.log2(np.bincount(shingle_ids, counts)).astype(np.uint8)
    return _BUCKET_HOP.answers(rows, levels[shingle_ids])


def _relay_counts(rows: pa.Table, hop: _ExchangeHop) -> pa.Table:
    keys, key_indices = np.unique(hop.keys_in(rows), return_inverse=True)
    counts = np.bincount(key_indices, unpack(rows["counts"], np.uint32)[0])
    return _BUCKET_HOP.rows(rows["relay"][0].as_py(), keys, counts)


def _relay_responses(
    rows: pa.Table, responses: pa.Table, hop: _ExchangeHop
) -> pa.Table:
    return hop.answers(rows, _BUCKET_HOP.levels(hop.keys_in(rows), responses))


class FrequencyExchange:
    """Exchanges shingle frequencies between blocks, via relays if `blocks` > `direct_blocks`.

    Shingles that collide on bucket and fingerprint are counted together, which can add join
    candidates but never drops any.
    """

    def __init__(self, blocks: int, direct_blocks: int) -> None:
        self._buckets = blocks
        self._leg = (
            _BUCKET_HOP
            if blocks <= direct_blocks
            else _ExchangeHop(math.isqrt(blocks) + 1)
        )

    def count(self, block_id: int, shingles: np.ndarray) -> pa.Table:
        """Build a block's `COUNTS_SCHEMA` rows. `shingles` lists each shingle once per text."""
        return self._leg.rows(
            block_id, *np.unique(self._keys(shingles), return_counts=True)
        )

    def answer(self, counts_df: DataFrame) -> DataFrame:
        """Aggregate all `COUNTS_SCHEMA` rows into responses, each for the block in its `sender`."""
        hop = self._leg
        if hop.span == 1:
            return counts_df.groupBy("receiver").applyInArrow(
                _aggregate_bucket, _LEVELS_SCHEMA
            )
        group_start = F.col("sender") - F.col("sender") % hop.span
        by_relay = counts_df.withColumn(
            "relay", group_start + F.col("receiver")
        ).groupBy("relay")
        responses_df = (
            by_relay.applyInArrow(lambda rows: _relay_counts(rows, hop), COUNTS_SCHEMA)
            .groupBy("receiver")
            .applyInArrow(_aggregate_bucket, _LEVELS_SCHEMA)
        )
        cogrouped = by_relay.cogroup(responses_df.groupBy("sender"))
        return cogrouped.applyInArrow(
            lambda rows, responses: _relay_responses(rows, responses, hop),
            _LEVELS_SCHEMA,
        )

    def levels(self, shingles: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Look up each shingle's frequency level, floor(log2(count)), in a block's responses."""
        return self._leg.levels(self._keys(shingles), responses)

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        bucket = (
            (shingles >> _FINGERPRINT_BITS) * np.uint64(self._buckets)
        ) >> _FINGERPRINT_BITS
        return (bucket << _FINGERPRINT_BITS) | shingles.astype(np.uint32)
