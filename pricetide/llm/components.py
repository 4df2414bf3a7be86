"""Connected components of a graph of any size and shape."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.frames import alias_columns
from pricetide.operators.joins import salted_join
from pricetide.workspace import materialize_as_table

EDGES_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def compute_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Link each non-root node of an in-memory graph to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})


def _contract_edges(edges: pa.Table) -> pa.Table:
    return compute_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    endpoints_df = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    roles = F.sum(1 - F.col("is_root")) + F.max("is_root")
    return (
        not endpoints_df.groupBy("end")
        .agg(roles.alias("roles"))
        .where(F.col("roles") > 1)
        .count()
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots get no row.

    `edges` holds undirected edges in the long columns `node` and `root`. Each iteration contracts
    partitions of about `edges_per_task` edges into stars, then points every edge at its root's root
    (pointer jumping). Edges are partitioned by their larger endpoint, so the center of a large star
    does not cause skew.
    """
    endpoint_cols = alias_columns(
        node=F.greatest("node", "root"), root=F.least("node", "root")
    )
    edges = materialize_as_table(edges.select(*endpoint_cols).distinct(), "edges")
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    while True:
        partitioned_df = edges.withColumn(
            "share", F.pmod(F.xxhash64("node"), F.lit(num_partitions))
        )
        contracted_df = partitioned_df.groupBy("share").applyInArrow(
            _contract_edges, EDGES_SCHEMA
        )
        edges = materialize_as_table(contracted_df, "edges")
        if _has_converged(edges):
            return edges
        parents_df = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
        edges = salted_join(edges, parents_df, ["root"], "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )
