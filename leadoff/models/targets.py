"""The two prediction targets: a run in a half-inning, and a run in the whole inning."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from leadoff.features.halves import HALF_PREFIXES, unpivot_halves, build_inning_labels
from leadoff.models.encoding import PitcherEncoder
from leadoff.models.inputs import ModelInputs
from leadoff.sources.schemas import PREDICTORS

GAME_ORDER = ("game_date", "game_pk")
# Inputs for models that do not use the pitcher encoder.
ZERO_FILLED_INPUTS = ModelInputs.of(PREDICTORS, fill=0.0)


@dataclass(frozen=True)
class Target:
    """A prediction target. `prefixes` has one feature column prefix per half-inning in a row."""

    name: str
    prefixes: tuple[str, ...]
    predictors: tuple[str, ...] = PREDICTORS

    def learning_from(self, predictors: Sequence[str]) -> "Target":
        return replace(self, predictors=tuple(predictors))

    @property
    def inputs(self) -> ModelInputs:
        names = (*self.predictors, "pitcher_te")
        return ModelInputs.of(
            [prefix + name for prefix in self.prefixes for name in names], fill=0.0
        )

    def fit_encoder(self, df: DataFrame) -> PitcherEncoder:
        """Fit the encoder on each pitcher's half-inning labels, never on whole-inning labels."""
        is_whole_inning = len(self.prefixes) > 1
        return PitcherEncoder.fit(
            unpivot_halves(df, ["pitcher", "label"]) if is_whole_inning else df
        )

    def encode(self, df: DataFrame, encoder: PitcherEncoder) -> DataFrame:
        return reduce(encoder.apply, self.prefixes, df)


HALF = Target("half", ("",))
WHOLE = Target("whole", tuple(HALF_PREFIXES.values()))


def build_whole_inning_rows(
    halves_df: DataFrame, predictors: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Combine labelled half-innings into unencoded rows for the WHOLE target."""
    return build_inning_labels(halves_df, [*predictors, "pitcher"], order_by)
