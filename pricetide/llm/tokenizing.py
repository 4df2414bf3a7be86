"""Tokenize documents and split the token IDs into chunks that fit a training sequence."""

import json
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pricetide.llm.columns import iter_text_slices, text_column
from pricetide.llm.ragged import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack,
    ranges,
    unpack,
)
from pricetide.llm.words import build_byte_mask

TOKEN_ID_DTYPE = "<u4"

_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 32 << 20
_WORDS_PER_ENCODE_CALL = 200
_WORD_DELIMITERS = " \n.,;:!?"
_IS_WORD_DELIMITER = np.frombuffer(
    build_byte_mask(f"[{_WORD_DELIMITERS}]".encode()), bool
)
_IS_ASCII_ALPHANUMERIC = np.frombuffer(build_byte_mask(rb"[0-9A-Za-z]"), bool)
# Represents a space in a byte-level vocabulary.
_SPACE_MARKER = "\u0120"


def _splits_at_words(config: dict) -> bool:
    """Check for a plain byte-level tokenizer, whose tokens never cross word boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            set(token["content"]) & set(_WORD_DELIMITERS)
            or token["lstrip"]
            or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return offsets where text can be split without changing its plain byte-level tokenization."""

    def byte_at(offsets: np.ndarray) -> np.ndarray:
        return data.take(offsets, mode="clip")

    delimiters = np.flatnonzero(_IS_WORD_DELIMITER[data])
    after_word = _IS_ASCII_ALPHANUMERIC[byte_at(delimiters - 1)]
    spaces = delimiters[~after_word & (data[delimiters] <= ord(" "))]
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    maybe_after_space = (byte_at(spaces - 2) == 0xC2) | np.isin(
        byte_at(spaces - 3), (0xE1, 0xE2, 0xE3)
    )
    after_non_space = spaces[(byte_at(spaces - 1) > ord(" ")) & ~maybe_after_space]
    boundaries = np.concatenate([delimiters[after_word], after_non_space])
    line_starts = boundaries[data[boundaries] == ord("\n")] + 1
    return np.concatenate(
        [boundaries, line_starts[_IS_ASCII_ALPHANUMERIC[byte_at(line_starts)]]]
    )


class WordCachingTokenizer:
    """A tokenizer wrapper that caches token IDs per distinct word without changing the output.

    Texts are split into words only if the wrapped tokenizer splits at the same boundaries.
    Otherwise, each text is cached as a single word.
    """

    def __init__(self, tokenizer_json: str, splits_at_words: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_words = splits_at_words
        vocab = self._tokenizer.get_vocab()
        self._spaced_ids = [
            vocab[token] for token in vocab if token.startswith(_SPACE_MARKER)
        ]
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs for all texts, and each text's offsets into it."""
        data, text_offsets = unpack(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._splits_at_words:
            is_boundary[_find_word_boundaries(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, token_offsets = unpack(
            self._ids_of(pack(data, word_offsets)), TOKEN_ID_DTYPE
        )
        return ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = encoded.dictionary[n_cached:].cast(pa.string())
        is_batchable = pc.and_(
            pc.match_substring_regex(new_words, r"^ \pL+$"), self._splits_at_words
        )
        new_ids = pa.concat_arrays(
            [
                self._encode_apart(
                    new_words.filter(pc.invert(is_batchable)).to_pylist()
                ),
                self._encode_joined(
                    new_words.filter(is_batchable).to_numpy(zero_copy_only=False)
                ),
            ]
        )
        ordered_ids = new_ids.take(pc.sort_indices(pc.sort_indices(is_batchable)))
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids, ordered_ids]
        )
        return self._ids.take(encoded.indices[n_cached:])

    def _encode_apart(self, words: Sequence[str]) -> pa.Array:
        ids, counts = array("I"), []
        for word in words:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [word], add_special_tokens=False
            )
            ids.extend(encoding.ids)
            counts.append(len(encoding))
        return pack(np.array(ids, TOKEN_ID_DTYPE), lengths_to_offsets(counts))

    def _encode_joined(self, words: Sequence[str]) -> pa.Array:
        """Batch-encode space-prefixed alphabetic words, using the spaces to recover boundaries."""
        starts = range(0, len(words), _WORDS_PER_ENCODE_CALL)
        joined = [
            "".join(words[start : start + _WORDS_PER_ENCODE_CALL]) for start in starts
        ]
        ids, _ = unpack(self._encode_apart(joined), TOKEN_ID_DTYPE)
        return pack(
            ids, np.append(np.flatnonzero(np.isin(ids, self._spaced_ids)), len(ids))
        )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_chunks = -(-token_counts // max_tokens)
    doc_indices = lengths_to_parent_indices(n_chunks)
    chunk_indices = ranges(np.zeros_like(n_chunks), n_chunks)
    ends = (
        token_counts[doc_indices]
        - (n_chunks[doc_indices] - 1 - chunk_indices) * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pack(ids, lengths_to_offsets(lengths)),
        }
    )


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str | Path, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each full `text`, append `eos_id` and split into chunks of at most `max_tokens`.

    Only documents over the limit are split, and every chunk after the first is full. The output
    columns are `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (packed little-endian uint32). Null or empty text yields only `eos_id`. Each
    row is a document, so null and duplicate `doc_id`s pass through. Other columns are ignored.

    `tokenizer_file` is the path to a `tokenizers` JSON file on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    splits_at_words = _splits_at_words(json.loads(tokenizer_json))
    broadcast_json = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or WordCachingTokenizer(
                broadcast_json.value, splits_at_words
            )
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = tokenizer.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    texts = documents.select("doc_id", text_column().alias("text"))
    schema = (
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return texts.mapInArrow(tokenize_partition, schema)
