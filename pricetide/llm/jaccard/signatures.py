"""Prefix filtering: any two sets that meet the similarity threshold share a signature.

All sets sort their tokens in the same global order, rarest first. Tokens are grouped into classes
by frequency, and each class is hash-partitioned into cells. In class k, a signature is any k tokens
from one cell. If a set has c tokens of such a cell in its prefix and shares none of those
signatures with another set, at least c - k + 1 of them are missing from the other set. The prefix
is extended until these mismatches exceed what the threshold allows. Frequent tokens therefore
generate candidates only when they co-occur.

This is the partitioned k-wise scheme of Wang et al., "Local Similarity Search for Unstructured
Text" (SIGMOD 2016). Here the number of cells grows with set size, so that the number of signatures
stays linear in set size.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np

from pricetide.llm.jaccard.settings import JoinSettings
from pricetide.llm.ragged import lengths_to_offsets, run_start_mask


class SharedTokens(NamedTuple):
    """Tokens that occur in more than one set, sorted by set, level and token.

    A token's level is floor(log2(frequency)).
    """

    owners: np.ndarray
    levels: np.ndarray
    tokens: np.ndarray

    def where(self, indexer: np.ndarray) -> "SharedTokens":
        return SharedTokens(*(column[indexer] for column in self))


class Signatures(NamedTuple):
    """Signature keys by set. `overlaps` bounds the overlap of pairs that first match on the key."""

    owners: np.ndarray
    keys: np.ndarray
    overlaps: np.ndarray


def min_overlap(sizes: np.ndarray, settings: JoinSettings) -> np.ndarray:
    """Return the minimum overlap for a match, which is also the minimum size of a matching set."""
    return -(-sizes * settings.min_percent // 100)


def _cell_counts(sizes: np.ndarray, settings: JoinSettings) -> np.ndarray:
    """Return the cells per class (a power of two, or 0), given the size of a pair's smaller set.

    Each cell of class k can hold k - 1 common tokens without producing a shared signature. The
    total across all cells must stay below the pair's overlap. Sets too small for even one cell use
    only single-token signatures.
    """
    undetected_per_cell = max(1, sum(range(len(settings.class_floors) + 1)))
    max_cells = np.maximum(min_overlap(sizes, settings) - 1, 0) // undetected_per_cell
    return (np.int64(1) << np.frexp(max_cells)[1]) >> 1


def _prefix_signatures(
    shared: SharedTokens,
    sizes: np.ndarray,
    cell_counts: np.ndarray,
    settings: JoinSettings,
) -> Iterator[Signatures]:
    set_indices, levels, tokens = shared
    cells = cell_counts[set_indices]
    classes = 1 + np.searchsorted(
        settings.class_floors, np.int64(1) << levels, side="right"
    )
    classes[cells == 0] = 1
    cells = np.where(
        classes > 1, ((tokens >> np.uint64(33)).view(np.int64) * cells) >> 31, 0
    )

    cell_order = np.lexsort((cells, classes, set_indices))
    ranks = np.empty_like(cell_order)
    positions = np.arange(len(cell_order))
    ranks[cell_order] = positions
    cell_starts = run_start_mask(
        set_indices[cell_order], classes[cell_order], cells[cell_order]
    )
    rank_in_cell = (positions - np.maximum.accumulate(positions * cell_starts))[ranks]

    # Assuming no earlier signature matched, each token that completes one adds a mismatch.
    ends_signature = rank_in_cell >= classes - 1
    counts = np.bincount(set_indices, minlength=len(sizes))
    mismatches = lengths_to_offsets(ends_signature)
    overlaps = counts[set_indices] - (
        mismatches[:-1] - mismatches[lengths_to_offsets(counts)[set_indices]]
    )
    in_prefix = ends_signature & (overlaps >= min_overlap(sizes, settings)[set_indices])

    for k in range(1, len(settings.class_floors) + 2):
        end_indices = np.flatnonzero(in_prefix & (classes == k))
        max_lag = rank_in_cell[end_indices].max(initial=0)
        for lags in combinations(range(1, max_lag + 1), k - 1):
            valid_ends = end_indices[rank_in_cell[end_indices] >= max(lags, default=0)]
            keys = sum(
                (tokens[cell_order[ranks[valid_ends] - lag]] for lag in lags),
                tokens[valid_ends],
            )
            yield Signatures(set_indices[valid_ends], keys, overlaps[valid_ends])


def signatures(
    shared: SharedTokens, sizes: np.ndarray, settings: JoinSettings
) -> Signatures:
    """Compute the signatures for sets of the given `sizes`, sorted by set.

    Tokens unique to a set sort first. They count toward its prefix but are not indexed. Signatures
    are also generated for each smaller cell count that a matching set could have.
    """
    cell_counts = _cell_counts(sizes, settings)
    min_cell_counts = _cell_counts(min_overlap(sizes, settings), settings)
    batches = list(_prefix_signatures(shared, sizes, cell_counts, settings))
    while (is_pending := cell_counts > min_cell_counts).any():
        cell_counts = cell_counts // 2
        batches += _prefix_signatures(
            shared.where(is_pending[shared.owners]), sizes, cell_counts, settings
        )
    set_indices, keys, overlaps = map(np.concatenate, zip(*batches))
    order = np.lexsort((-overlaps, keys, set_indices))
    distinct = order[run_start_mask(set_indices[order], keys[order])]
    return Signatures(set_indices[distinct], keys[distinct], overlaps[distinct])
