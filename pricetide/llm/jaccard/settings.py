"""Similarity and partitioning settings for the Jaccard join."""

from dataclasses import dataclass


@dataclass(frozen=True)
class JoinSettings:
    """Jaccard join configuration. Only `shingle_words` and `min_percent` affect the result.

    `class_floors` holds document frequency thresholds: shingles are indexed individually below the
    first, in pairs from the first, in triples from the second, and so on. A task holds about
    `block_bytes` of text at a time, or two slices of a candidate group, each limited by
    `slice_texts` and `slice_shingles`. With more than `direct_blocks` blocks of text, shingle
    counts are shuffled through intermediate relays.
    """

    shingle_words: int = 5
    min_percent: int = 80
    class_floors: tuple[int, ...] = (64, 4096)
    block_bytes: int = 4 << 20
    direct_blocks: int = 1 << 17
    slice_texts: int = 512
    slice_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent from 1 to 100"
            )
