"""Partition candidates into bounded-size tiles and compute their exact overlap.

Texts that share a signature are grouped under a *hub*, the one with the highest `commonness`.
Near-duplicates share many signatures but few hubs, so each set is shuffled only a few times and
candidate pairs are never materialized as rows. Large groups are split into slices, and a *tile*
holds one or two slices.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.frames import alias_columns
from pricetide.llm.jaccard.settings import JoinSettings
from pricetide.llm.ragged import lengths_to_parent_indices, run_start_mask, unpack
from pricetide.operators.joins import salted_join
from pricetide.workspace import materialize_as_table

LINKS_SCHEMA = "left long, right long, n_common long, n_union long"

_MATRIX_COLUMNS = 2048


def build_candidate_groups(index: DataFrame) -> DataFrame:
    """Materialize a table of each `hub` with the `text_id` and `size` of its other candidates.

    A text is filtered out if even the smallest set with the signature is too large to match it.
    """
    postings = index.select("text_id", "size", "commonness", F.inline("signatures"))
    hub = F.max(F.struct("commonness", "text_id"))["text_id"]
    hubs = (
        postings.groupBy("signature")
        .agg(*alias_columns(hub=hub, smallest=F.min("size"), texts=F.count("*")))
        .where(F.col("texts") > 1)
    )
    candidates = salted_join(postings, hubs, ["signature"]).where(
        (F.col("largest_partner") >= F.col("smallest"))
        & (F.col("text_id") != F.col("hub"))
    )
    return materialize_as_table(
        candidates.select("hub", "text_id", "size").distinct(), "groups"
    )


def slice_count(condition: Column, settings: JoinSettings) -> Column:
    """Return an aggregate for the number of slices needed by group members matching `condition`."""
    num_texts = F.count_if(condition)
    num_shingles = F.sum(F.when(condition, F.col("size")))
    num_slices = F.ceil(
        F.greatest(
            num_texts / settings.slice_texts, num_shingles / settings.slice_shingles
        )
    )
    return F.least(num_slices, num_texts)


def _slice_id(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("text_id"), num_slices)


def _with_hubs(tiles: DataFrame) -> DataFrame:
    hubs = tiles.select("hub", "tile", F.col("hub").alias("text_id")).distinct()
    return tiles.unionByName(hubs)


def single_slice_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per slice of a group, each including the hub. Total output size is linear."""
    tile_id = _slice_id(F.col("slices")).alias("tile")
    return _with_hubs(members.select("hub", tile_id, "text_id"))


def paired_slice_tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build tiles that pair each `is_open` member with the hub and every other group member."""
    is_open, open_slices, other_slices = map(
        F.col, ("is_open", "open_slices", "other_slices")
    )
    slice_counts = members.groupBy("hub").agg(
        slice_count(is_open, settings).alias("open_slices"),
        slice_count(~is_open, settings).alias("other_slices"),
    )
    num_slices = open_slices + other_slices
    slice_id = F.when(is_open, _slice_id(open_slices)).otherwise(
        open_slices + _slice_id(other_slices)
    )
    partner_slices = F.sequence(
        F.lit(0), F.when(is_open, num_slices).otherwise(open_slices) - 1
    )
    tile_id = F.least(slice_id, "partner") * num_slices + F.greatest(
        slice_id, "partner"
    )
    return _with_hubs(
        salted_join(members, slice_counts.where(open_slices > 0), ["hub"])
        .withColumn("partner", F.explode(partner_slices))
        .select("hub", tile_id.alias("tile"), "text_id")
    )


def _intersection_sizes(sets: pa.ChunkedArray) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying set-by-token incidence matrices."""
    tokens, offsets = unpack(sets, np.uint64)
    order = np.argsort(tokens)
    is_first = run_start_mask(tokens[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_indices = lengths_to_parent_indices(np.diff(offsets))[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    chunk_starts = np.flatnonzero(run_start_mask(columns // _MATRIX_COLUMNS))
    for start, end in pairwise([*chunk_starts, len(columns)]):
        chunk_columns = columns[start:end] - columns[start]
        matrix = np.zeros((len(sets), chunk_columns[-1] + 1), np.float32)
        matrix[set_indices[start:end], chunk_columns] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps


def find_tile_links(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    """Return the unique pairs of texts in a tile that meet the similarity threshold."""
    ids = tile["text_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    n_common = _intersection_sizes(tile["shared"])
    n_union = sizes[:, None] + sizes - n_common
    pairs = np.nonzero(
        (100 * n_common >= settings.min_percent * n_union) & (ids[:, None] < ids)
    )
    left, right = (ids[indices] for indices in pairs)
    return pa.table(
        {
            "left": left,
            "right": right,
            "n_common": n_common[pairs],
            "n_union": n_union[pairs],
        }
    )


def verify_tiles(
    tiles: DataFrame,
    index: DataFrame,
    verify_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Join tiles to their shingle sets and apply `verify_fn` to each tile."""
    sets = index.where(F.octet_length("shared") > 0).select("text_id", "size", "shared")
    return (
        tiles.join(sets, "text_id")
        .groupBy("hub", "tile")
        .applyInArrow(verify_fn, schema)
    )
