"""Build an index of shingle sets and signatures for the distinct texts in a corpus.

Texts are hash-partitioned into blocks. Each block first counts its shingles, then computes its
signatures using the corpus-wide shingle frequencies.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.columns import iter_text_slices, text_column
from pricetide.llm.jaccard.frequencies import COUNTS_SCHEMA, FrequencyExchange
from pricetide.llm.jaccard.settings import JoinSettings
from pricetide.llm.jaccard.signatures import SharedTokens, min_overlap, signatures
from pricetide.llm.ragged import (
    to_list_array,
    to_struct_array,
    lengths_to_parent_indices,
    pack,
    ranges,
    run_start_mask,
)
from pricetide.llm.words import NON_SPACE, Words, window_hashes
from pricetide.workspace import materialize_as_table

_INDEX_SCHEMA = (
    "digest binary, text_id long, size long, commonness float, shared binary, "
    "signatures array<struct<signature: long, largest_partner: long>>"
)


def text_digest() -> Column:
    """Return the key that identifies a distinct text: the first 128 bits of its SHA-256."""
    return F.unhex(F.substring(F.sha2(text_column(), 256), 1, 32))


def _shingle_sets_for_slice(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, NON_SPACE, lower=True)
    hashes = words.hashes()
    word_counts = words.counts()
    shingles = window_hashes(hashes, width)
    is_start = words.remaining() >= width
    for count in np.unique(word_counts[(word_counts > 0) & (word_counts < width)]):
        starts = words.bounds[:-1][word_counts == count]
        short_text_hashes = hashes[ranges(starts, np.full_like(starts, count))]
        shingles[starts], is_start[starts] = (
            window_hashes(short_text_hashes, count)[::count],
            True,
        )
    shingles = shingles[is_start]
    text_indices = words.owners()[is_start]
    for text_shingles in np.split(
        shingles, np.flatnonzero(run_start_mask(text_indices))
    ):
        text_shingles.sort()
    distinct_mask = run_start_mask(text_indices, shingles)
    return shingles[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(texts)
    )


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the count per text."""
    texts = texts.combine_chunks()
    shingles, sizes = zip(
        *(
            _shingle_sets_for_slice(texts[part], width)
            for part in iter_text_slices(texts)
        )
    )
    return np.concatenate(shingles), np.concatenate(sizes)


def _count_block_shingles(
    texts: pa.Table, exchange: FrequencyExchange, settings: JoinSettings
) -> pa.Table:
    shingles, _ = shingle_sets(texts["text"], settings.shingle_words)
    return exchange.count(texts["block"][0].as_py(), shingles)


def _compute_block_signatures(
    texts: pa.Table,
    responses: pa.Table,
    exchange: FrequencyExchange,
    settings: JoinSettings,
) -> pa.Table:
    # Sort so that text ids are deterministic across task retries.
    texts = texts.sort_by("digest")
    shingles, sizes = shingle_sets(texts["text"], settings.shingle_words)
    levels = exchange.levels(shingles, responses)
    shared = SharedTokens(lengths_to_parent_indices(sizes), levels, shingles).where(
        levels > 0
    )
    can_match = np.bincount(shared.owners, minlength=len(sizes)) >= min_overlap(
        sizes, settings
    )
    shared = shared.where(can_match[shared.owners])
    shared = shared.where(np.lexsort((shared.levels, shared.owners)))

    text_indices, keys, overlaps = signatures(shared, sizes, settings)
    max_pair_sizes = overlaps * (100 + settings.min_percent) // settings.min_percent
    postings = to_struct_array(
        signature=keys.view(np.int64),
        largest_partner=max_pair_sizes - sizes[text_indices],
    )
    mean_levels = np.bincount(shared.owners, shared.levels, len(sizes)) / np.maximum(
        sizes, 1
    )
    row_numbers = np.arange(len(sizes) + 1)
    return pa.table(
        {
            "digest": texts["digest"],
            "text_id": (texts["block"][0].as_py() << 32) + row_numbers[:-1],
            "size": sizes,
            "commonness": mean_levels.astype(np.float32),
            "shared": pack(shared.tokens, np.searchsorted(shared.owners, row_numbers)),
            "signatures": to_list_array(postings, text_indices, len(sizes)),
        }
    )


def index_texts(
    documents: DataFrame, text_bytes: int, settings: JoinSettings
) -> DataFrame:
    """Materialize an index with one row per distinct text. `text_bytes` bounds their total size.

    Each row has a `digest`, a `text_id`, the `size` of its shingle set, and `commonness`, the mean
    frequency level of its shingles. Texts that could match another also have their `shared`
    shingles and their `signatures`, each with the maximum set size that it can match.
    """
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_blocks = max(num_partitions, math.ceil(text_bytes / settings.block_bytes))
    # Deduplicate texts before the shuffle so that exact duplicates do not skew a block.
    texts = (
        documents.select(text_column().alias("text"))
        .groupBy(F.pmod(F.xxhash64("text"), F.lit(num_blocks)).alias("block"))
        .agg(F.collect_set("text").alias("texts"))
        .select("block", F.explode_outer("texts").alias("text"))
    )
    exchange = FrequencyExchange(num_blocks, settings.direct_blocks)
    counts = texts.groupBy("block").applyInArrow(
        lambda block: _count_block_shingles(block, exchange, settings), COUNTS_SCHEMA
    )
    index = (
        texts.withColumn("digest", text_digest())
        .groupBy("block")
        .cogroup(exchange.answer(counts).groupBy("sender"))
        .applyInArrow(
            lambda block, responses: _compute_block_signatures(
                block, responses, exchange, settings
            ),
            _INDEX_SCHEMA,
        )
    )
    return materialize_as_table(index, "shingle_index")
