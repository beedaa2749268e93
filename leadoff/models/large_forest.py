"""A random forest for large datasets, trained with one Spark job per level across all trees.

Tasks count the labels in their blocks of binned rows. The counts are shuffled by tree, and the task
that sums a tree's counts chooses its splits. Bootstrap samples are regenerated on every pass, so a
row needs only one byte per feature, regardless of the number of trees.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.models.bins import build_binned_blocks, compute_cut_points, read_blocks
from leadoff.models.class_trees import TreeGrower, Tree
from leadoff.workspace import share_package

# Rows are resampled and counted in chunks of this size, which fit in the CPU cache.
_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class LargeForest:
    trees: list[Tree]
    n_features: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        n_rows: int,
        trees: int,
        depth: int,
        min_leaf_rows: int,
        seed: int,
    ) -> "LargeForest":
        cut_points = compute_cut_points(train_df, n_rows, seed)
        grower = TreeGrower(
            len(cut_points), max(map(len, cut_points)) + 1, min_leaf_rows, seed
        )

        def build_chunks(
            partition_id: int, bins: np.ndarray, labels: np.ndarray
        ) -> list[tuple]:
            n = math.ceil(len(labels) / _CHUNK_SIZE)
            return [
                ((partition_id, i), bins.T[i::n].copy(), labels[i::n].copy())
                for i in range(n)
            ]

        blocks = read_blocks(
            build_binned_blocks(train_df, cut_points, build_chunks)
        ).flatMap(iter)
        forest = active = dict.fromkeys(range(trees), Tree.leaves(0, np.zeros(1)))
        if not depth:
            base_rate = np.array(train_df.agg(F.avg("label")).first())
            forest = dict.fromkeys(forest, Tree.leaves(0, base_rate))
        for _ in range(depth):
            updated = _deepen_trees(blocks, grower, active) if active else {}
            active = {
                i: tree
                for i, tree in updated.items()
                if len(tree.left) > len(forest[i].left)
            }
            forest = forest | updated

        thresholds = np.full((len(cut_points), 256), np.inf)
        for row, feature_cuts in zip(thresholds, cut_points):
            row[: len(feature_cuts)] = feature_cuts
        unbinned = [
            tree._replace(cut=thresholds[tree.feature, tree.cut])
            for tree in forest.values()
        ]
        return cls(unbinned, len(cut_points))

    @property
    def shares(self) -> np.ndarray:
        """Feature importances: normalized gain per feature, averaged over trees with a split."""
        gains = [
            np.bincount(tree.feature, tree.gain, self.n_features) for tree in self.trees
        ]
        return np.mean(
            [gain / gain.sum() for gain in gains if gain.any()] or gains, axis=0
        )

    def probability(self, spark: SparkSession, vector: Column) -> Column:
        share_package(spark)
        trees_bc = spark.sparkContext.broadcast(self.trees)
        n_features = self.n_features

        @F.arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            values = vectors.flatten().to_numpy()
            offsets = np.arange(len(vectors)) * n_features
            total = sum(
                tree.share.take(tree.descend(values, offsets))
                for tree in trees_bc.value
            )
            return pa.array(total / len(trees_bc.value))

        return predict_probability(vector_to_array(vector))

    def save(self, spark: SparkSession, path: str) -> None:
        columns = dict(zip(Tree._fields, map(list, zip(*self.trees))))
        df = spark.createDataFrame(
            pa.table({"number": range(len(self.trees)), **columns})
        )
        df.withColumn("n_features", F.lit(self.n_features)).write.parquet(
            path, mode="overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LargeForest":
        table = spark.read.parquet(path).toArrow().sort_by("number")
        columns = (
            [cell.values.to_numpy() for cell in table[name]] for name in Tree._fields
        )
        return cls(
            [Tree(*fields) for fields in zip(*columns)], table["n_features"][0].as_py()
        )


def _deepen_trees(
    blocks: RDD, grower: TreeGrower, trees: dict[int, Tree]
) -> dict[int, Tree]:
    trees_bc = blocks.context.broadcast(trees)

    def count_labels(partition: Iterator[tuple]) -> Iterator[tuple[int, np.ndarray]]:
        partition_blocks = list(partition)
        return (
            (i, grower.counts(i, tree, partition_blocks))
            for i, tree in trees_bc.value.items()
        )

    def split_nodes(tree_counts: tuple[int, np.ndarray]) -> tuple[int, Tree]:
        tree_id, counts = tree_counts
        return tree_id, grower.deepened(tree_id, trees_bc.value[tree_id], counts)

    n_partitions = min(len(trees), blocks.context.defaultParallelism)
    counts_rdd = blocks.mapPartitions(count_labels).reduceByKey(
        partial(np.add, dtype=np.int64), n_partitions
    )
    updated = counts_rdd.map(split_nodes).collectAsMap()
    trees_bc.unpersist()
    return updated
