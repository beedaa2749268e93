"""Connected components of a graph whose nodes are 64-bit integers.

Each iteration contracts every node into the node with the lowest hash in its neighbourhood. This
shrinks any graph by a constant factor, including long chains and large stars. See Lacki, Mirrokni
and Wlodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.llm.frames import left_join_lookup, settle, share_package

EDGE_SCHEMA = "node long, other long"


class DisjointSets:
    """Vectorized union-find over the distinct values of an array."""

    def __init__(self, values: np.ndarray):
        self._nodes, self._numbers = np.unique(values, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of values, given as indices into the input array."""
        left = self._roots[self._numbers[left]]
        right = self._roots[self._numbers[right]]
        while (is_disjoint := left != right).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def edges(self) -> pa.Table:
        """Return an EDGE_SCHEMA edge from each non-root node to the smallest node in its set."""
        non_root = self._roots != np.arange(len(self._roots))
        return pa.table(
            {"node": self._nodes[non_root], "other": self._nodes[self._roots[non_root]]}
        )


def connected_components(
    edges: DataFrame, task_edges: int = 1_000_000, seed: int = 0
) -> DataFrame:
    """Map each node (`key`) of an EDGE_SCHEMA edge list to its component's `representative`.

    A node missing from the result is its own representative. The graph is contracted until at most
    `task_edges` edges remain, which are then processed in a single task.
    """
    share_package(edges.sparkSession)
    edges = settle(edges)
    if edges.count() <= task_edges:
        star_edges = edges.groupBy(F.lit(True)).applyInArrow(
            _contract_to_star_edges, EDGE_SCHEMA
        )
        return settle(star_edges.toDF("key", "representative"))

    endpoints = F.array("node", "other")
    neighbours = edges.withColumn("key", F.explode(endpoints)).withColumn(
        "leader", F.explode(endpoints)
    )
    min_hash_neighbour = F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias(
        "leader"
    )
    leaders = settle(neighbours.groupBy("key").agg(min_hash_neighbour))
    for endpoint in edges.columns:
        edges = (
            left_join_lookup(edges, F.col(endpoint), leaders)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    canonical_edges = edges.select(
        F.greatest("node", "other"), F.least("node", "other")
    )
    contracted = (
        canonical_edges.toDF("node", "other")
        .filter(F.col("node") != F.col("other"))
        .distinct()
    )
    components = connected_components(contracted, task_edges, seed + 1)
    representative = F.coalesce("representative", "leader").alias("representative")
    return settle(
        left_join_lookup(leaders, F.col("leader"), components).select(
            "key", representative
        )
    )


def _contract_to_star_edges(edges: pa.Table) -> pa.Table:
    union_find = DisjointSets(
        np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    )
    union_find.unite(
        np.arange(edges.num_rows), np.arange(edges.num_rows) + edges.num_rows
    )
    return union_find.edges()
