"""Gradient-boosted trees with logistic loss, trained for fixed rounds or with early stopping."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.models.boosters import Boosters
from leadoff.models.fitting import fit_slots, build_training_matrix
from leadoff.models.inputs import ModelInputs
from leadoff.models.trees import TreeModel
from leadoff.operators.ordering import NumberedRows
from leadoff.operators.splits import SEED, TEST, assign_stratified_folds, split_in_order

log = logging.getLogger(__name__)

FINAL_FOLDS = 5


@dataclass(frozen=True)
class RoundSearch:
    """The held-out log loss after each round, from round 1 until the search stopped."""

    losses: tuple[float, ...]

    @property
    def best_round(self) -> int:
        return self.losses.index(min(self.losses)) + 1

    @property
    def last_round(self) -> int:
        return len(self.losses)


def search_rounds(
    get_losses: Callable[[int], Sequence[float]],
    initial_rounds: int,
    max_rounds: int,
    patience: int,
    rounds_are_dear: bool = False,
) -> RoundSearch:
    """Evaluate the loss until it has not improved for `patience` consecutive rounds.

    If an attempt ends too early, it is extended as far as `patience` requires, and by at least a
    quarter. Set `rounds_are_dear` when rounds are expensive relative to the overhead of an attempt,
    which lowers that minimum to a sixteenth. Attempt lengths affect only the cost, not the result.
    """
    rounds = min(initial_rounds, max_rounds)
    growth_divisor = 16 if rounds_are_dear else 4
    while True:
        losses, best_idx = tuple(get_losses(rounds)), 0
        for idx, loss in enumerate(losses):
            if loss < losses[best_idx]:
                best_idx = idx
            if idx - best_idx >= patience:
                return RoundSearch(losses[: idx + 1])
        if rounds == max_rounds:
            return RoundSearch(losses)
        rounds = min(
            max(best_idx + 1 + patience, rounds + rounds // growth_divisor), max_rounds
        )


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. `rounds` is the tree count for `fit` and the limit for a search.

    No shrinkage is applied to the first tree, so leaves need enough rows to be reliable at full
    weight. With `missing_apart`, missing values are kept distinct from all numbers, not imputed.
    """

    rounds: int = 500
    rate: float = 0.05
    depth: int = 5
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 20
    patience: int = 20
    seed: int = SEED
    missing_apart: bool = False

    def fit(self, df: DataFrame, inputs: ModelInputs, key: Sequence[str]) -> TreeModel:
        inputs = self._treated(inputs)
        matrix = build_training_matrix(df, inputs, key, df.count())
        with fit_slots, self._boosters(
            matrix.withColumn("fold", F.lit(0)), 0
        ) as boosters:
            boosters.grow(self.rounds)
        return TreeModel(inputs, boosters.final_model(self.rounds))

    def fit_tuned(
        self, df: DataFrame, inputs: ModelInputs, key: Sequence[str]
    ) -> TreeModel:
        """Fit a cross-validated final model, or one round if there are under FINAL_FOLDS rows."""
        if df.limit(FINAL_FOLDS).count() < FINAL_FOLDS:
            return replace(self, rounds=1, row_share=1.0).fit(df, inputs, key)
        return self.fit_cross_validated(df, inputs, key, FINAL_FOLDS)[0]

    def fit_cross_validated(
        self, df: DataFrame, inputs: ModelInputs, key: Sequence[str], n_folds: int
    ) -> tuple[TreeModel, RoundSearch]:
        """Select the number of rounds by mean loss over random folds, then refit on all rows."""
        return self.fit_on_folds(
            assign_stratified_folds(df, key, n_folds, self.seed), inputs, key, n_folds
        )

    def fit_on_folds(
        self,
        folded_rows: NumberedRows,
        inputs: ModelInputs,
        key: Sequence[str],
        n_folds: int,
        core_share: float = 1.0,
    ) -> tuple[TreeModel, RoundSearch]:
        """Like `fit_cross_validated`, for rows already split by `assign_stratified_folds`.

        When fits run concurrently, planning for only a `core_share` of the cluster avoids
        launching many short tasks.
        """
        inputs = self._treated(inputs)
        matrix = build_training_matrix(
            folded_rows.rows, inputs, key, folded_rows.size, keep=["fold"]
        )
        return self._search(matrix, inputs, n_folds, core_share)

    def fit_early_stopped(
        self, df: DataFrame, inputs: ModelInputs, order_by: Sequence[str]
    ) -> tuple[TreeModel, RoundSearch]:
        """Select the number of rounds on the last 20% by `order_by`, then refit on all rows."""
        split_df = split_in_order(df, order_by)
        inputs = self._treated(inputs)
        matrix = build_training_matrix(
            split_df, inputs, order_by, split_df.count(), keep=["split"]
        )
        folded_df = matrix.withColumn(
            "fold", (F.col("split") != TEST).cast("int")
        ).drop("split")
        return self._search(folded_df, inputs, 1)

    def _treated(self, inputs: ModelInputs) -> ModelInputs:
        return inputs.with_missing_apart() if self.missing_apart else inputs

    def _search(
        self,
        matrix: DataFrame,
        inputs: ModelInputs,
        n_folds: int,
        core_share: float = 1.0,
    ) -> tuple[TreeModel, RoundSearch]:
        """Hold out each `fold` below `n_folds` and truncate the full model at the best round."""
        with fit_slots, self._boosters(matrix, n_folds, core_share) as boosters:
            search_args = 2 * self.patience + 1, self.rounds, self.patience
            search = search_rounds(
                boosters.mean_losses, *search_args, boosters.is_spread
            )
        log.info("lowest held-out loss after round %d", search.best_round)
        return TreeModel(inputs, boosters.final_model(search.best_round)), search

    def _boosters(
        self, matrix: DataFrame, n_folds: int, core_share: float = 1.0
    ) -> Boosters:
        if not all(
            0 < value <= 1 for value in (self.rate, self.row_share, self.feature_share)
        ):
            raise ValueError(f"the rate and both shares must lie in (0, 1]: {self}")
        if min(self.rounds, self.min_leaf_rows) < 1 or self.depth < 0:
            raise ValueError(f"rounds, leaf rows or depth are too small: {self}")
        return Boosters(
            matrix,
            n_folds,
            self.rounds,
            self.row_share,
            core_share,
            rate=float(self.rate),
            depth=self.depth,
            feature_share=self.feature_share,
            min_leaf_rows=self.min_leaf_rows,
            seed=self.seed,
        )
