"""Vectorized word tokenization and hashing over UTF-8 bytes."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetide.llm.ragged import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack,
    ranges,
    unpack,
)


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")
# UTF-8 continuation bytes.
CONTINUATION = build_byte_mask(rb"[\x80-\xBF]")

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span.

    Spans are read in 8-byte chunks, so `data` must have 8 bytes of trailing padding.
    """
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
        tail_chunks = (
            chunks[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        tail_hashes = mix64(mix64(tail_chunks) + offsets.view(np.uint64))
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
    return mix64(hashes + lengths.view(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position, zero-padding the end."""
    windows = hashes + np.uint64(width)
    for offset in range(1, width):
        windows *= GOLDEN_RATIO
        windows[:-offset] += hashes[offset:]
    return mix64(windows)


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts, as byte spans into the newline-terminated texts in `data`."""

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_mask: bytes, lower: bool = False) -> "Words":
        """Tokenize texts into maximal runs of bytes matching `byte_mask`.

        Texts must be non-null. `lower` only lowercases ASCII letters.
        """
        texts = texts.cast(pa.string())
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, "", "\n"
        )
        values, text_bounds = unpack(terminated, np.uint8)
        data = values.tobytes() + b"\n" * 8
        is_word_byte = np.frombuffer(data.translate(byte_mask), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each word's parent text."""
        return lengths_to_parent_indices(self.counts())

    def remaining(self) -> np.ndarray:
        """Count the words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def spelled(self, indices: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of the words at the given indices."""
        lengths = self.ends[indices] - self.starts[indices]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            ranges(self.starts[indices], lengths)
        ]
        return pack(word_bytes, lengths_to_offsets(lengths))

    def places_of(self, byte_mask: bytes) -> np.ndarray:
        """Return the offsets in `data` of all bytes matching `byte_mask`."""
        is_match = np.frombuffer(
            self.data.translate(byte_mask), bool, self.text_bounds[-1]
        )
        return np.flatnonzero(is_match)

    def count_bytes(self, byte_mask: bytes) -> np.ndarray:
        """Count the bytes matching `byte_mask` in each text."""
        return np.diff(np.searchsorted(self.places_of(byte_mask), self.text_bounds))
