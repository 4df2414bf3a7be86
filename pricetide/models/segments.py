"""Segment products by how their discount grows with age, using deterministic k-means.

MLlib's k-means is initialized from random rows, so its clusters depend on the partitioning. This
implementation starts from equal-sized clusters ordered by the sum of the profile's features, and
can only improve on them. Each iteration is one Spark aggregation returning a few values per cluster.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.analytics.star import AGE_COLUMN, with_product_labels
from pricetide.errors import ConvergenceError
from pricetide.frames import alias_columns
from pricetide.functions.exact import mean
from pricetide.functions.predicates import all_not_null
from pricetide.operators.ranking import with_row_number
from pricetide.schema import FACT

Point = tuple[float, ...]

# Profile features: the mean discount over each of these inclusive age ranges.
PROFILE_AGE_RANGES = {
    "discount_0_6_pct": (0, 6),
    "discount_7_12_pct": (7, 12),
    "discount_13_24_pct": (13, 24),
}

# K-means has converged once at most this fraction of the products would change cluster.
REASSIGNMENT_TOLERANCE = 0.005
MAX_ITERATIONS = 500


class _Clustering(NamedTuple):
    """A cluster assignment expression and the centroid of each non-empty cluster."""

    group: Column
    centres: dict[int, Point]


def build_erosion_profiles(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Build a profile for each stored product that has discounts in all three age ranges."""
    means = {
        name: mean("discount_pct", F.col(AGE_COLUMN).between(*age_range)).as_double()
        for name, age_range in PROFILE_AGE_RANGES.items()
    }
    max_age = max(upper for _, upper in PROFILE_AGE_RANGES.values())
    profiles = (
        warehouse[FACT.name]
        .where(F.col(AGE_COLUMN).between(0, max_age))
        .groupBy("product_key")
        .agg(*alias_columns(**means))
        .where(all_not_null(*PROFILE_AGE_RANGES))
    )
    return with_product_labels(profiles, warehouse)


def _squared_distance(centre: Point) -> Column:
    return sum(
        (F.col(name) - value) ** 2 for name, value in zip(PROFILE_AGE_RANGES, centre)
    )


def _nearest(centres: Sequence[Point]) -> Column:
    """Return the 1-based index of the nearest centroid."""
    distances = F.array(*map(_squared_distance, centres))
    return F.array_position(distances, F.array_min(distances))


def _ntile_from_position(position: Column, row_count: int, num_buckets: int) -> Column:
    """Compute `ntile` from a row number. The first buckets absorb the remainder."""
    bucket_size, remainder = divmod(row_count, num_buckets)
    return F.greatest(
        F.ceil(position / (bucket_size + 1)),
        F.ceil((position - remainder) / bucket_size),
    )


def _assign_clusters(
    profiles: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[_Clustering, int]:
    """Return the clustering defined by `cluster` and the number of reassigned products."""
    # Decimal sums are independent of row order, which keeps the centroids deterministic.
    means = [
        F.avg(F.col(name).cast("decimal(24,14)")).cast("double")
        for name in PROFILE_AGE_RANGES
    ]
    cluster_stats = (
        profiles.withColumns({"group": cluster, "earlier": previous_cluster})
        .groupBy("group")
        .agg(F.count_if(F.col("group") != F.col("earlier")).alias("moved"), *means)
        .collect()
    )
    centres = {row.group: tuple(row[2:]) for row in sorted(cluster_stats)}
    return _Clustering(cluster, centres), sum(row.moved for row in cluster_stats)


def _reseed_empty_clusters(
    profiles: DataFrame, centres: list[Point], num_clusters: int
) -> list[Point]:
    """Reseed each empty cluster with the profile farthest from its nearest centroid."""
    while len(centres) < num_clusters:
        min_distance = F.array_min(F.array(*map(_squared_distance, centres)))
        outlier = (
            profiles.select(*PROFILE_AGE_RANGES)
            .orderBy(min_distance.desc(), *PROFILE_AGE_RANGES)
            .first()
        )
        centres.append(tuple(outlier))
    return centres


def _fit_k_means(profiles: DataFrame, num_clusters: int) -> _Clustering:
    distinct_profiles = (
        profiles.select(*PROFILE_AGE_RANGES).distinct().take(num_clusters + 1)
    )
    if len(distinct_profiles) <= num_clusters:
        points = sorted(map(tuple, distinct_profiles)) or [
            (0.0,) * len(PROFILE_AGE_RANGES)
        ]
        return _Clustering(_nearest(points), dict(enumerate(points, start=1)))

    row_count = profiles.count()
    initial_cluster = _ntile_from_position(F.col("position"), row_count, num_clusters)
    clustering, _ = _assign_clusters(profiles, initial_cluster, initial_cluster)
    for _ in range(MAX_ITERATIONS):
        centres = _reseed_empty_clusters(
            profiles, list(clustering.centres.values()), num_clusters
        )
        next_clustering, num_reassigned = _assign_clusters(
            profiles, _nearest(centres), clustering.group
        )
        if (
            len(clustering.centres) == num_clusters
            and num_reassigned <= REASSIGNMENT_TOLERANCE * row_count
        ):
            return clustering
        clustering = next_clustering
    raise ConvergenceError(
        f"the segments were still changing after {MAX_ITERATIONS} steps"
    )


def product_erosion_segments(
    warehouse: Mapping[str, DataFrame], num_segments: int = 4
) -> DataFrame:
    """Return the erosion profiles with a `segment`, numbered from least to most discounted."""
    profiles = build_erosion_profiles(warehouse)
    ranked = with_row_number(
        profiles, [sum(map(F.col, PROFILE_AGE_RANGES)), "product_key"], "position"
    )
    cluster, centres = _fit_k_means(ranked, num_segments)
    sorted_labels = sorted(
        centres, key=lambda label: (sum(centres[label]), centres[label])
    )
    segment = F.array_position(F.lit(sorted_labels), cluster.cast("int")).cast("int")
    return ranked.select(*profiles.columns, segment.alias("segment"))
