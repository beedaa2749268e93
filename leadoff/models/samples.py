"""Load training samples from a file with arbitrary headers, with or without key columns.

Training adds its own columns, such as `fold` and `weight`. To avoid collisions, the caller's
features use internal aliases until a model is fitted, and their original names are then restored.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.functions.halves import BOT, TOP
from leadoff.models.inputs import ALL_COLUMNS, resolve_feature_names
from leadoff.operators.columns import rename_conflicting_columns, quoted
from leadoff.operators.ordering import (
    FILE_POSITION,
    FILE_POSITION_SQL,
    number_in_file_order,
)
from leadoff.sources.feeds import Source
from leadoff.sources.schemas import (
    LABELLED_HALVES,
    PREDICTORS,
    TRAINING_HALVES,
    MissingColumnsError,
)
from leadoff.sources.tables import read_table
from leadoff.workspace import materialize

SAMPLE_KEY = ("sample_id",)
SAMPLE_ORDER = ("game_date", "game_pk", "inning_topbot", "sample_id")
_KEY_COLUMNS = {"sample_id", "game_pk", "inning_topbot"}


@dataclass(frozen=True)
class Samples:
    """Training rows with the SAMPLE_ORDER columns, `pitcher`, `label` and the features.

    `order` is the chronological sort key. `names` maps each feature's alias to its original name.
    """

    rows: DataFrame
    names: Mapping[str, str]
    order: tuple[str, ...] = SAMPLE_ORDER

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.names)

    @classmethod
    def read(
        cls, spark: SparkSession, source: Source, features: Sequence[str]
    ) -> "Samples":
        """Read a file using its key columns, falling back to row position if it has none."""
        all_declared = set(features) <= set(TRAINING_HALVES.columns)
        try:
            return cls.keyed(
                read_table(spark, source, TRAINING_HALVES, not all_declared), features
            )
        except MissingColumnsError as error:
            if not _KEY_COLUMNS <= set(error.names):
                raise
        return cls.read_by_position(spark, source, features)

    @classmethod
    def keyed(cls, halves_df: DataFrame, features: Sequence[str]) -> "Samples":
        """Build samples from a DataFrame with SAMPLE_ORDER. '*' excludes half-inning identifiers."""
        halves_df = rename_conflicting_columns(halves_df, ["pitcher_te"], "file_")
        feature_cols = resolve_feature_names(
            halves_df, features, also_not=(*_KEY_COLUMNS, "team")
        )
        names, exprs = _alias_feature_columns({name: name for name in feature_cols})
        return cls(
            halves_df.selectExpr(*SAMPLE_ORDER, "pitcher", "label", *exprs), names
        )

    @classmethod
    def read_by_position(
        cls, spark: SparkSession, source: Source, features: Sequence[str] = ALL_COLUMNS
    ) -> "Samples":
        """Read any file with `pitcher` and `label` whose rows are in chronological order.

        `sample_id` is the 1-based row number. Rows 1 and 2 are the top and bottom of `game_pk` 1,
        and so on. Multiple files are ordered by name. A predictor can be requested by its
        schema name even if the file uses the provider's header.
        """
        df = read_table(
            spark, source, LABELLED_HALVES, extras=True, marks=[FILE_POSITION_SQL]
        )
        df = rename_conflicting_columns(
            _cast_numeric_strings(df), ["pitcher_te"], "file_"
        )
        headers = {TRAINING_HALVES.column_for(header): header for header in df.columns}
        feature_cols = resolve_feature_names(
            df, [headers.get(name, name) for name in features], [FILE_POSITION]
        )
        feature_names = feature_cols if tuple(features) == ALL_COLUMNS else features
        names, exprs = _alias_feature_columns(dict(zip(feature_names, feature_cols)))

        projected_df = df.selectExpr(FILE_POSITION, "pitcher", "label", *exprs)
        synthetic_keys = {
            "game_pk": F.expr("(sample_id + 1) div 2"),
            "inning_topbot": F.when(F.col("sample_id") % 2 == 1, TOP).otherwise(BOT),
            "game_date": F.lit(None).cast("date"),
        }
        keyed_df = number_in_file_order(projected_df, "sample_id").withColumns(
            synthetic_keys
        )
        return cls(materialize(keyed_df), names, SAMPLE_KEY)


def _alias_feature_columns(
    headers: Mapping[str, str],
) -> tuple[dict[str, str], list[str]]:
    """Given each feature's header, return an alias-to-name mapping and the select expressions."""
    names = {
        name if name in PREDICTORS else f"feature_{i}": name
        for i, name in enumerate(headers)
    }
    return names, [
        f"{quoted(headers[name])} AS {alias}" for alias, name in names.items()
    ]


def _cast_numeric_strings(df: DataFrame) -> DataFrame:
    """Cast string columns to double if all their non-null values are numeric.

    Numeric columns are inferred as strings when values are padded, or in JSON when all are null.
    """
    strings = {
        name: F.col(quoted(name)) for name, dtype in df.dtypes if dtype == "string"
    }
    doubles = {name: column.try_cast("double") for name, column in strings.items()}
    lossless_checks = [
        F.count(doubles[name]) == F.count(strings[name]) for name in strings
    ]
    is_numeric = df.select(*lossless_checks).first() if strings else ()
    return df.withColumns(dict(compress(doubles.items(), is_numeric)))
