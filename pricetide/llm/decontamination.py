"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams (windows) are broadcast as a hash index. Documents are scanned against
it map-side, and every hash match is verified word by word to rule out collisions.

A benchmark that is too large for one broadcast is split into shards. A Bloom filter over all its
windows then rules out most documents, and only the candidates are scanned against each shard.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.frames import unique_column_name
from pricetide.llm.bloom import BlockedBloomFilter, BloomSize
from pricetide.llm.columns import (
    map_texts,
    replace_spans,
    iter_text_slices,
    text_column,
    with_struct_fields,
)
from pricetide.llm.ragged import to_list_array, to_struct_array, ranges, run_start_mask
from pricetide.llm.words import ALPHANUMERIC, CONTINUATION, Words, mix64, window_hashes
from pricetide.workspace import materialize_as_table

_SLOTS_PER_WINDOW = 16
_NO_WORD, _UNKNOWN_WORD = -1, -2
_OVERLAP_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start: long, end: long, first_word: long, words: long>>"
)


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for benchmark overlap detection. Only `window_words` affects the result.

    `shard_bytes` is the size of the benchmark text per broadcast; its index takes about ten times
    as much memory. `screen` sizes the Bloom prefilter. It uses many bits per key because every
    window of a document is a potential false positive.
    """

    window_words: int = 10
    shard_bytes: int = 4 << 20
    screen: BloomSize = BloomSize(bits_per_key=64)


class _WindowIndex(NamedTuple):
    """Inverted index from distinct windows, sorted by hash, to the items that contain them."""

    occupied: np.ndarray
    hashes: np.ndarray
    spellings: np.ndarray
    vocabulary: pa.Array
    widths: list[int]
    item_bounds: np.ndarray
    item_numbers: np.ndarray
    item_ids: pa.Array


def _window_word_ids(
    word_ids: np.ndarray, starts: np.ndarray, widths: np.ndarray, window_words: int
) -> np.ndarray:
    """Return one row of vocabulary ids per window, padded with `_NO_WORD`."""
    columns = [
        np.where(offset < widths, word_ids.take(starts + offset, mode="clip"), _NO_WORD)
        for offset in range(window_words)
    ]
    return np.column_stack(columns)


def _hash_slots(hashes: np.ndarray, size: int) -> np.ndarray:
    return hashes.view(np.int64) & (size - 1)


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.of(texts, ALPHANUMERIC, lower=True)


def _item_windows(
    words: Words, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start word index and width of each item window, sorted by hash."""
    word_hashes = words.hashes()
    widths = np.minimum(words.counts(), window_words)[words.owners()]
    hashes = np.zeros_like(word_hashes)
    for width in np.unique(widths).tolist():
        hashes[widths == width] = window_hashes(word_hashes, width)[widths == width]
    starts = np.flatnonzero(words.remaining() >= widths)
    starts = starts[np.argsort(hashes[starts])]
    return hashes[starts], starts, widths[starts]


def _build_index(items: pa.Table, window_words: int) -> _WindowIndex:
    words = _tokenize_words(items["text"].combine_chunks())
    hashes, starts, widths = _item_windows(words, window_words)
    encoded = words.spelled(np.arange(len(words.starts))).dictionary_encode()
    window_word_ids = _window_word_ids(
        encoded.indices.to_numpy(), starts, widths, window_words
    )
    run_starts = np.flatnonzero(run_start_mask(*window_word_ids.T))
    occupied = np.zeros(1 << (_SLOTS_PER_WINDOW * len(run_starts)).bit_length(), bool)
    occupied[_hash_slots(hashes, len(occupied))] = True
    return _WindowIndex(
        occupied,
        hashes[run_starts],
        window_word_ids[run_starts],
        encoded.dictionary,
        np.unique(widths).tolist(),
        np.append(run_starts, len(starts)),
        words.owners()[starts].astype(np.int32),
        items["item_id"].combine_chunks(),
    )


def _find_hash_hits(words: Words, index: _WindowIndex) -> np.ndarray:
    """Return hash matches as three rows: start word index, width and window position in `index`."""
    word_hashes = words.hashes()
    remaining = words.remaining()
    hits = [np.empty((3, 0), np.int64)]
    for width in index.widths:
        hashes = window_hashes(word_hashes, width)
        is_candidate = index.occupied[_hash_slots(hashes, len(index.occupied))] & (
            remaining >= width
        )
        starts = np.flatnonzero(is_candidate)
        first_match = np.searchsorted(index.hashes, hashes[starts])
        match_counts = (
            np.searchsorted(index.hashes, hashes[starts], side="right") - first_match
        )
        windows = ranges(first_match, match_counts)
        hits.append(
            np.stack(
                [np.repeat(starts, match_counts), np.full_like(windows, width), windows]
            )
        )
    return np.concatenate(hits, axis=1)


def _find_verified_hits(words: Words, index: _WindowIndex) -> np.ndarray:
    """Return the hash hits whose words match the indexed window, discarding hash collisions."""
    starts, widths, windows = hits = _find_hash_hits(words, index)
    candidate_positions = np.unique(ranges(starts, widths))
    word_ids = np.full(len(words.starts), _UNKNOWN_WORD, np.int32)
    if len(candidate_positions):
        vocab_ids = pc.index_in(
            words.spelled(candidate_positions), value_set=index.vocabulary
        )
        word_ids[candidate_positions] = vocab_ids.fill_null(_UNKNOWN_WORD).to_numpy()
    window_word_ids = _window_word_ids(
        word_ids, starts, widths, index.spellings.shape[1]
    )
    return hits[:, (window_word_ids == index.spellings[windows]).all(axis=1)]


def _build_hit_spans(
    words: Words, hit_words: np.ndarray, text_indices: np.ndarray
) -> pa.ListArray:
    """Merge consecutive matched words into a list of spans for each text."""
    run_starts = np.flatnonzero(
        run_start_mask(text_indices, hit_words - np.arange(len(hit_words)))
    )
    lengths = np.diff(run_starts, append=len(hit_words))
    first_words = hit_words[run_starts]
    span_text_indices = text_indices[run_starts]
    continuation_offsets = words.places_of(CONTINUATION)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(words.text_bounds[span_text_indices])
    spans = to_struct_array(
        start=to_code_point_offsets(words.starts[first_words]) - text_starts,
        end=to_code_point_offsets(words.ends[first_words + lengths - 1]) - text_starts,
        first_word=first_words - words.bounds[span_text_indices],
        words=lengths,
    )
    return to_list_array(spans, span_text_indices, len(words.counts()))


def _collect_item_ids(
    texts: np.ndarray, windows: np.ndarray, index: _WindowIndex, earlier: pa.Array
) -> pa.Array:
    """Return each text's matched item ids, merged with `earlier`, deduplicated and sorted."""
    texts, windows = np.unique(np.stack([texts, windows]), axis=1)
    counts = index.item_bounds[windows + 1] - index.item_bounds[windows]
    ids = index.item_ids.take(
        index.item_numbers[ranges(index.item_bounds[windows], counts)]
    )
    pairs = pa.table(
        {
            "text": np.concatenate(
                [np.repeat(texts, counts), pc.list_parent_indices(earlier)]
            ),
            "id": pa.concat_arrays(
                [ids.cast(pa.string()), earlier.flatten().cast(pa.string())]
            ),
        }
    )
    distinct_pairs = (
        pairs.drop_null().group_by(["text", "id"], use_threads=False).aggregate([])
    )
    sorted_pairs = distinct_pairs.sort_by([("text", "ascending"), ("id", "ascending")])
    return to_list_array(
        sorted_pairs["id"].combine_chunks(),
        sorted_pairs["text"].to_numpy(),
        len(earlier),
    )


def _scan_shard(
    texts: pa.Array, earlier: pa.StructArray, index: _WindowIndex
) -> pa.Array:
    """Compute each text's overlap with one shard and merge it with earlier shards' results."""
    words = _tokenize_words(texts)
    starts, widths, windows = _find_verified_hits(words, index)
    prev_spans = pc.struct_field(earlier, "spans")
    prev_starts, prev_widths = (
        prev_spans.flatten().field(name).to_numpy() for name in ("first_word", "words")
    )
    prev_starts = (
        prev_starts + words.bounds[pc.list_parent_indices(prev_spans).to_numpy()]
    )
    hit_words = np.union1d(ranges(starts, widths), ranges(prev_starts, prev_widths))

    def to_text_indices(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(words.bounds, positions, side="right") - 1

    return to_struct_array(
        n_words=words.counts(),
        n_hit=np.diff(np.searchsorted(hit_words, words.bounds)),
        item_ids=_collect_item_ids(
            to_text_indices(starts),
            windows,
            index,
            pc.struct_field(earlier, "item_ids"),
        ),
        spans=_build_hit_spans(words, hit_words, to_text_indices(hit_words)),
    )


def _overlap_column(items: DataFrame, earlier: Column, window_words: int) -> Column:
    sc = items.sparkSession.sparkContext
    broadcast_index = sc.broadcast(tuple(_build_index(items.toArrow(), window_words)))

    def scan_batch(texts: pa.Array, prev_overlap: pa.Array) -> pa.Array:
        return _scan_shard(texts, prev_overlap, _WindowIndex(*broadcast_index.value))

    return map_texts(scan_batch, _OVERLAP_SCHEMA, text_column(), earlier)


def _bloom_filter_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes.view(np.int64), mix64(hashes).view(np.int64)


def _count_words_if_clean(
    texts: pa.Array, bloom: BlockedBloomFilter, widths: Sequence[int]
) -> pa.Array:
    words = _tokenize_words(texts)
    word_hashes = words.hashes()
    remaining = words.remaining()
    text_indices = words.owners()
    is_candidate = np.zeros(len(texts), bool)
    for width in widths:
        might_match = bloom.passes(
            *_bloom_filter_keys(window_hashes(word_hashes, width))
        )
        is_candidate[text_indices[might_match & (remaining >= width)]] = True
    return pa.array(words.counts(), mask=is_candidate)


def _bloom_prefilter(items: DataFrame, settings: OverlapSettings) -> Column:
    """Return a text's word count if the Bloom filter rules out overlap with `items`, else null."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            for text_slice in iter_text_slices(texts):
                hashes, _, widths = _item_windows(
                    _tokenize_words(texts[text_slice]), settings.window_words
                )
                yield pa.record_batch(
                    [*_bloom_filter_keys(hashes), widths], ["place", "bits", "width"]
                )

    windows = items.mapInArrow(hash_windows, "place long, bits long, width long")
    windows = materialize_as_table(windows, "benchmark_windows")
    bloom = BlockedBloomFilter.of_hashes(windows, settings.screen)
    widths = [width for (width,) in windows.select("width").distinct().collect()]
    return map_texts(
        lambda texts: _count_words_if_clean(texts, bloom, widths), "long", text_column()
    )


def _with_overlap(
    documents: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> tuple[DataFrame, str]:
    """Add an overlap struct column to `documents` and return the result and the column's name."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_column().alias("text")
    ).distinct()
    (total_bytes,) = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))
    ).first()
    num_shards = math.ceil((total_bytes or 1) / settings.shard_bytes)
    col_name = unique_column_name("overlap", documents)
    overlap_type = f"struct<{_OVERLAP_SCHEMA}>"
    result_col = F.col(col_name)
    null_overlap = F.lit(None).cast(overlap_type)
    if num_shards == 1:
        return (
            documents.withColumn(
                col_name, _overlap_column(items, null_overlap, settings.window_words)
            ),
            col_name,
        )

    item_shard = F.pmod(F.xxhash64(*items.columns), F.lit(num_shards))
    items = materialize_as_table(
        items.withColumn("shard", item_shard), "items", ["shard"]
    )
    prefiltered = documents.withColumn(col_name, _bloom_prefilter(items, settings))
    candidates = prefiltered.where(result_col.isNull()).withColumn(
        col_name, null_overlap
    )
    for shard in range(num_shards):
        overlap = _overlap_column(
            items.where(F.col("shard") == shard), result_col, settings.window_words
        )
        candidates = materialize_as_table(
            candidates.withColumn(col_name, overlap), "suspects"
        )
    no_overlap = F.struct(result_col, F.lit(0), F.array(), F.array()).cast(overlap_type)
    return (
        prefiltered.where(result_col.isNotNull())
        .withColumn(col_name, no_overlap)
        .union(candidates),
        col_name,
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Annotate each row with the overlap of its full `text` with `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased. A
    window is `window_words` consecutive words of an item, or the entire item if it is shorter.
    Adds the following columns, replacing any existing columns with the same names:

    - `n_words` and `n_hit`: the total word count and the number of words in any matched window
    - `item_ids`: the distinct ids of the items with a matched window, as sorted strings
    - `spans`: the runs of matched words, with `start` and exclusive `end` in code points

    Null and empty texts in either input have no words. Items with a null id still match but are
    omitted from `item_ids`. Duplicate documents are preserved. The documents are never shuffled.
    They are read once, or twice if the benchmark is sharded, regardless of the number of shards.
    """
    scanned, col_name = _with_overlap(documents, benchmark, settings)
    return with_struct_fields(scanned, F.col(col_name)).drop(col_name)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return the rows where `find_contamination` finds no overlap, keeping the input schema."""
    scanned, col_name = _with_overlap(documents, benchmark, settings)
    return scanned.where(F.col(col_name)["n_hit"] == 0).drop(col_name)


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Remove the `find_contamination` spans from `text`, keeping all rows. Null text stays null."""
    scanned, col_name = _with_overlap(documents, benchmark, settings)
    return scanned.withColumn(
        "text", replace_spans("text", F.col(col_name)["spans"], "")
    ).drop(col_name)
