"""Fitted preprocessing for model inputs: feature order, imputation and scaling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from leadoff.operators.columns import double_literal_sql, nan_to_null_sql
from leadoff.sources.schemas import SchemaError

FEATURES = "features"
# Wildcard feature list that selects every column except _NON_FEATURE_COLUMNS.
ALL_COLUMNS = ("*",)
_NON_FEATURE_COLUMNS = ("label", "pitcher", "game_date")
# Sentinel for missing values. Depending on its sign, it sorts below or above all real values.
_EXTREME_VALUE = 1e308


def resolve_feature_names(
    df: DataFrame, requested: Sequence[str], also_not: Sequence[str] = ()
) -> tuple[str, ...]:
    """Expand the wildcard and validate that each requested column can be used as a feature."""
    if tuple(requested) == ALL_COLUMNS:
        requested = [
            name
            for name in df.columns
            if name not in (*_NON_FEATURE_COLUMNS, *also_not)
        ]
    dtypes = {field.name: field.dataType for field in df.schema}
    supported = NumericType | BooleanType
    if invalid_cols := [
        name for name in requested if not isinstance(dtypes.get(name), supported)
    ]:
        raise SchemaError(
            f"features are absent, or neither numeric nor boolean: {invalid_cols}"
        )
    if "label" in requested:
        raise SchemaError("the label cannot be a feature")
    return tuple(requested)


@dataclass(frozen=True)
class Feature:
    """A model input. Missing values are imputed with `fill`, if set, before scaling."""

    name: str
    fill: float | None = None
    centre: float | None = 0.0
    scale: float = 1.0

    def sql(self, has_column: bool = True) -> str:
        expr = nan_to_null_sql(self.name) if has_column else double_literal_sql(None)
        if self.fill is not None:
            expr = f"coalesce({expr}, {double_literal_sql(self.fill)})"
        if (self.centre, self.scale) != (0.0, 1.0):
            expr = f"({expr} - {double_literal_sql(self.centre)}) / {double_literal_sql(self.scale)}"
        return expr


class _Moments(NamedTuple):
    mean: float | None
    deviation: float


@dataclass(frozen=True)
class ModelInputs:
    """An ordered feature list that is fitted on training data and then applied to any DataFrame.

    Columns are resolved by name, and an absent column is treated as all null. This prevents
    training-serving skew in feature order and missing-value handling.

    MLlib's trees do not support missing values. With `missing_apart`, each feature is encoded three
    times: with nulls below all values, with nulls above them, and as a null indicator. A single
    split can then send nulls to either side or isolate them. See Twala, Jones and Hand, "Good
    Methods for Coping with Missing Data in Decision Trees" (2008).
    """

    features: tuple[Feature, ...]
    missing_apart: bool = False

    @classmethod
    def of(cls, names: Sequence[str], fill: float | None = None) -> "ModelInputs":
        return cls(tuple(Feature(name, fill) for name in names))

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(feature.name for feature in self.features)

    def renamed(self, name_mapping: Mapping[str, str]) -> "ModelInputs":
        features = (
            replace(f, name=name_mapping.get(f.name, f.name)) for f in self.features
        )
        return replace(self, features=tuple(features))

    def with_missing_apart(self) -> "ModelInputs":
        return ModelInputs(
            tuple(replace(feature, fill=None) for feature in self.features), True
        )

    def mean_filled(self, df: DataFrame, fallback: float | None = 0.0) -> "ModelInputs":
        """Impute each feature with its mean in `df`, or with `fallback` if it is all null."""
        return ModelInputs(
            tuple(
                replace(
                    feature, fill=fallback if moments.mean is None else moments.mean
                )
                for feature, moments in zip(self.features, self._moments(df))
            )
        )

    def standardized(self, df: DataFrame) -> "ModelInputs":
        """Scale the imputed features to mean 0 and population standard deviation 1 in `df`."""
        return ModelInputs(
            tuple(
                replace(feature, centre=moments.mean, scale=moments.deviation or 1.0)
                for feature, moments in zip(self.features, self._moments(df))
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace or add each feature's column."""
        return df.withColumns(dict(zip(self.names, map(F.expr, self._values(df)))))

    def vector(self, df: DataFrame) -> Column:
        """Assemble the FEATURES vector column for MLlib."""
        exprs = self._values(df)
        if self.missing_apart:
            exprs = [
                encoded
                for x in exprs
                for encoded in (
                    f"nvl({x}, {-_EXTREME_VALUE})",
                    f"nvl({x}, {_EXTREME_VALUE})",
                    f"double({x} IS NULL)",
                )
            ]
        vector = array_to_vector(F.expr(f"array({', '.join(exprs)})"))
        return vector.alias(FEATURES, metadata={"ml_attr": {"num_attrs": len(exprs)}})

    def weighted_sum_sql(self, df: DataFrame, weights: Sequence[float]) -> str:
        terms = zip(weights, self._values(df), strict=True)
        return " + ".join(
            f"{double_literal_sql(weight)} * ({expr})" for weight, expr in terms
        )

    def _values(self, df: DataFrame) -> list[str]:
        available_cols = set(df.columns)
        return [
            feature.sql(feature.name in available_cols) for feature in self.features
        ]

    def _moments(self, df: DataFrame) -> list[_Moments]:
        """Compute each feature's mean and population standard deviation.

        Constant columns are detected by min = max, as rounding error can make their stddev nonzero.
        """
        unscaled = ModelInputs(tuple(Feature(f.name, f.fill) for f in self.features))
        array_sql = f"array({', '.join(unscaled._values(df))})"
        stats_df = (
            df.selectExpr(f"posexplode({array_sql}) AS (place, x)")
            .groupBy("place")
            .agg(
                F.expr("if(min(x) = max(x), min(x), avg(x))"),
                F.expr("if(min(x) < max(x), stddev_pop(x), 0D)"),
            )
        )
        moments_by_index = {i: _Moments(*moments) for i, *moments in stats_df.collect()}
        return [
            moments_by_index.get(i, _Moments(None, 0.0))
            for i in range(len(self.features))
        ]
