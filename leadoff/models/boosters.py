"""Train the per-fold boosted models and the full-data model together.

Each tree level takes one Spark job for all models, which aggregates histograms over cached blocks
of binned rows. Only the histograms, whose size is independent of the row count, are collected to
the driver. Data that fits in a single task needs no cross-task aggregation, so each model instead
gets its own task, which trains many rounds at a time. Both modes produce identical trees.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.concurrency import run_concurrently
from leadoff.models.bins import build_binned_blocks, compute_cut_points, read_blocks
from leadoff.models.draws import draw_row_sample_masks
from leadoff.models.fitting import MAX_ROWS_PER_TASK
from leadoff.models.residuals import (
    Block,
    FoldLearner,
    OwnBins,
    BlockResiduals,
    RegressionTreeBuilder,
    compute_level_histograms,
)
from leadoff.models.trees import boosted_ensemble
from leadoff.workers import freeze_loaded_objects

# Margins are re-cached every round. At the start of each interval of rounds ("stretch") they are
# recomputed from the previous interval's snapshot, and once per cycle of intervals ("era") from the
# materialised blocks. This keeps the RDD lineage short without writing checkpoints.
_ROUNDS_PER_STRETCH, _STRETCHES_PER_ERA = 16, 16
# Above this many partitions, partial sums are combined on the executors first.
_MAX_DIRECT_REDUCE_PARTITIONS = 32
# Minimum and maximum rows per task, as multiples of MAX_ROWS_PER_TASK.
_LEAST_SHARE, _MOST_SHARE = 1 / 8, 4
_NO_FOLD = -1


class Boosters:
    """Trains one model per held-out `fold` below `n_folds`, plus one on the full training matrix.

    `learner_params` are passed to FoldLearner. Tasks are planned for the fraction `core_share` of
    the cluster's cores. Use as a context manager to unpersist the cached blocks on exit.
    """

    def __init__(
        self,
        matrix: DataFrame,
        n_folds: int,
        max_rounds: int,
        row_share: float,
        core_share: float = 1.0,
        **learner_params,
    ):
        self._spark = matrix.sparkSession
        seed = learner_params["seed"]
        fold_sizes = dict(matrix.groupBy("fold").count().collect())
        n_rows = sum(fold_sizes.values())
        folds = [*range(n_folds), _NO_FOLD]
        self._held_out = np.array([fold_sizes[fold] for fold in range(n_folds)])

        def compute_fold_cuts(fold: int) -> list[np.ndarray]:
            train_df = matrix.filter(F.col("fold") != fold)
            return compute_cut_points(train_df, n_rows - fold_sizes.get(fold, 0), seed)

        fold_cuts = run_concurrently(
            self._spark, [partial(compute_fold_cuts, fold) for fold in folds]
        )
        self._cuts = [np.unique(np.concatenate(cuts)) for cuts in zip(*fold_cuts)]
        self._learners = [
            FoldLearner(fold, self._own_bin(cuts), **learner_params)
            for fold, cuts in zip(folds, fold_cuts)
        ]
        self._trees = [[] for _ in folds]
        self._losses = np.empty((len(folds), 0))

        def make_block(
            partition_id: int,
            bins: np.ndarray,
            labels: np.ndarray,
            fold_ids: np.ndarray,
        ) -> Block:
            """Build a Block. `fold_ids` also covers the partition's rows preceding this block."""
            fold_ids = fold_ids.astype(np.min_scalar_type(-n_folds - 1))
            prior_folds, block_folds = np.split(fold_ids, [len(fold_ids) - len(labels)])
            offsets = np.array(
                [np.count_nonzero(prior_folds != fold) for fold in folds]
            )
            masks = draw_row_sample_masks(
                seed, partition_id, len(fold_ids), max_rounds, row_share
            )[:, offsets.min() :]
            mask_offsets = dict(zip(folds, (offsets - offsets.min()).tolist()))
            return Block(
                bins,
                2 * labels - 1,
                block_folds,
                masks,
                np.array([len(block_folds)]),
                skipped=mask_offsets,
            )

        self.is_spread = n_rows > MAX_ROWS_PER_TASK
        if self.is_spread:
            n_cores = math.ceil(
                core_share * self._spark.sparkContext.defaultParallelism
            )
            chunks = _build_balanced_partitions(matrix, n_rows, self._cuts, n_cores)
            self._blocks = _persist_blocks(chunks.map(lambda chunk: make_block(*chunk)))
        else:
            self._blocks = read_blocks(
                build_binned_blocks(matrix, self._cuts, make_block), 1
            )
        self._latest = self._stretch = self._blocks
        self._max_rounds = max_rounds

    def __enter__(self) -> "Boosters":
        return self

    def __exit__(self, *_) -> None:
        for cached in {self._latest, self._stretch, self._blocks}:
            cached.unpersist()

    def grow(self, rounds: int) -> None:
        """Train every model until it has at least `rounds` trees."""
        if rounds > len(self._trees[0]):
            grow = self._grow_by_levels if self.is_spread else self._grow_by_models
            self._losses = np.hstack([self._losses, grow(rounds)])

    def mean_losses(self, rounds: int) -> list[float]:
        """Return the unweighted mean held-out log loss across folds for rounds 1 to `rounds`."""
        self.grow(rounds)
        return (
            (self._losses[:-1, :rounds] / self._held_out[:, None]).mean(axis=0).tolist()
        )

    def final_model(self, rounds: int) -> GBTClassificationModel:
        """Return the full-data model, truncated to `rounds` trees.

        No tree depends on a later one, so any truncation is valid. Rounds that are already trained
        do not need the cached blocks, so this can be called after the `with` block exits.
        """
        self.grow(rounds)
        weights = [self._learners[-1].weight(round_idx) for round_idx in range(rounds)]
        return boosted_ensemble(
            self._spark, self._trees[-1][:rounds], weights, self._cuts
        )

    def _own_bin(self, fold_cuts: list[np.ndarray]) -> np.ndarray:
        upper_edges = np.full((len(self._cuts), max(map(len, self._cuts)) + 1), np.inf)
        for feature_edges, cuts in zip(upper_edges, self._cuts):
            feature_edges[: len(cuts)] = cuts
        return np.array(
            [np.searchsorted(*pair) for pair in zip(fold_cuts, upper_edges)], np.uint8
        )

    def _grow_by_models(self, rounds: int) -> np.ndarray:
        def train_model(
            learner: FoldLearner, trees: list, blocks: Iterator[Block]
        ) -> Iterator[tuple]:
            merged_block, new_trees = Block.joined(blocks), []
            block = merged_block.after([learner], [trees], rounds)
            fold_bins = OwnBins(learner, merged_block.bins)
            while block.rounds < rounds:
                builder = RegressionTreeBuilder(learner, block.rounds)
                residuals = BlockResiduals(block, learner, *block.margins, fold_bins)
                while builder.wanted:
                    builder.deepen(residuals.histograms(builder.tree, builder.wanted))
                new_trees.append(builder.tree)
                block = block.after([learner], [[builder.tree]], rounds)
            yield new_trees, merged_block.held_out_losses(
                learner, trees + new_trees, len(trees)
            )

        models = zip(self._learners, self._trees)
        model_rdds = [
            self._blocks.mapPartitions(partial(train_model, *model)) for model in models
        ]
        trees_per_model, losses = zip(*self._blocks.context.union(model_rdds).collect())
        self._trees = [
            trees + new_trees for trees, new_trees in zip(self._trees, trees_per_model)
        ]
        return np.array(losses)

    def _grow_by_levels(self, rounds: int) -> np.ndarray:
        learners = self._learners
        start_round = len(self._trees[0])
        for round_idx in range(start_round, rounds):
            previous_rdds = {self._latest, self._stretch}
            self._advance(round_idx)
            self._add_trees(round_idx)
            for stale_rdd in previous_rdds - {self._stretch, self._blocks}:
                stale_rdd.unpersist()
        trees_bc = self._blocks.context.broadcast(self._trees)

        def compute_losses(block: Block) -> np.ndarray:
            return np.array(
                [
                    block.held_out_losses(*m, start_round)
                    for m in zip(learners, trees_bc.value)
                ]
            )

        return _tree_sum(self._blocks.map(compute_losses))

    def _advance(self, rounds: int) -> None:
        learners = self._learners
        interval_offset = rounds % _ROUNDS_PER_STRETCH

        def update_margins(source: RDD, start_round: int, horizon: int) -> RDD:
            models_bc = source.context.broadcast(
                (learners, [trees[start_round:] for trees in self._trees])
            )
            return source.map(lambda block: block.after(*models_bc.value, horizon))

        interval_end = rounds - interval_offset + _ROUNDS_PER_STRETCH
        if interval_offset:
            self._latest = _persist_blocks(
                update_margins(self._latest, rounds - 1, interval_end)
            )
            return
        reset_lineage = rounds % (_ROUNDS_PER_STRETCH * _STRETCHES_PER_ERA) == 0
        snapshot = (
            (self._blocks, 0)
            if reset_lineage
            else (self._stretch, rounds - _ROUNDS_PER_STRETCH)
        )
        self._stretch = _persist_blocks(update_margins(*snapshot, self._max_rounds))
        full_blocks = update_margins(self._stretch, rounds, interval_end)
        self._latest = _persist_blocks(
            full_blocks.flatMap(lambda block: block.slices(learners))
        )

    def _add_trees(self, number: int) -> None:
        learners = self._learners
        builders = [
            RegressionTreeBuilder(learner, number) for learner in self._learners
        ]

        def compute_histograms(
            requests: list[tuple], blocks: Iterator[Block]
        ) -> list[np.ndarray]:
            freeze_loaded_objects()
            return [compute_level_histograms(learners, requests, blocks)]

        while any(sizes := [len(builder.wanted) for builder in builders]):
            requests = [(builder.tree, builder.wanted) for builder in builders]
            histograms = _tree_sum(
                self._latest.mapPartitions(partial(compute_histograms, requests))
            )
            for builder, model_histograms in zip(
                builders, np.split(histograms, np.cumsum(sizes))
            ):
                if builder.wanted:
                    builder.deepen(model_histograms)
        self._trees = [
            [*trees, builder.tree] for trees, builder in zip(self._trees, builders)
        ]


def _build_balanced_partitions(
    matrix: DataFrame, n_rows: int, cuts: list[np.ndarray], n_cores: int
) -> RDD:
    """Repartition contiguous chunks of binned rows evenly across cores.

    This avoids stragglers, since each tree level waits for its slowest task. A chunk holds its
    source partition id, its bins and labels, and the partition's fold ids up to the chunk's end.
    """
    n_partitions = matrix.rdd.getNumPartitions()
    load = n_rows / MAX_ROWS_PER_TASK
    n_tasks = min(
        n_cores * math.ceil(load / _MOST_SHARE / n_cores),
        math.floor(load / _LEAST_SHARE),
    )

    def split_partition(
        partition_id: int, bins: np.ndarray, labels: np.ndarray, fold_ids: np.ndarray
    ) -> list:
        steps = np.clip(
            np.arange(n_tasks + 1) * n_partitions - partition_id * n_tasks, 0, n_tasks
        )
        offsets = (steps * len(labels) // n_tasks).tolist()
        return [
            (
                (task_id, partition_id),
                (partition_id, bins[:, start:end], labels[start:end], fold_ids[:end]),
            )
            for task_id, (start, end) in enumerate(zip(offsets, offsets[1:]))
            if start < end
        ]

    keyed_chunks = read_blocks(
        build_binned_blocks(matrix, cuts, split_partition)
    ).flatMap(iter)
    return keyed_chunks.repartitionAndSortWithinPartitions(
        n_tasks, lambda key: key[0]
    ).values()


def _persist_blocks(blocks: RDD) -> RDD:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _tree_sum(partial_sums: RDD) -> np.ndarray:
    depth = 1 if partial_sums.getNumPartitions() <= _MAX_DIRECT_REDUCE_PARTITIONS else 2
    return partial_sums.treeReduce(np.add, depth)
