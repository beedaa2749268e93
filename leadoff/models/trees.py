"""Tree ensembles bundled with their feature order and imputation values, and the random forest."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.models.fitting import (
    MAX_ROWS_PER_TASK,
    fit,
    fit_slots,
    build_training_matrix,
)
from leadoff.models.inputs import Feature, ModelInputs
from leadoff.models.large_forest import LargeForest
from leadoff.models.residuals import means, variances
from leadoff.operators.splits import SEED
from leadoff.sources import files
from leadoff.sources.tables import create_small_dataframe
from leadoff.workspace import new_run_dir

_MODEL_CLASSES = {
    "boosted": GBTClassificationModel,
    "forest": RandomForestClassificationModel,
    "large_forest": LargeForest,
}
# Row limit for MLlib forests, as a fraction of MAX_ROWS_PER_TASK. MLlib's per-row cost is high.
_SMALL_FOREST_SHARE = 1 / 10


# PySpark evaluates a model's cached properties after each fit, and `trees` builds a Python wrapper
# for every tree with about 70 JVM calls. A plain property defers that work until it is accessed.
class _BoostedEnsemble(GBTClassificationModel):
    trees = property(GBTClassificationModel.trees.func)


class _ForestEnsemble(RandomForestClassificationModel):
    trees = property(RandomForestClassificationModel.trees.func)


class ForestEstimator(RandomForestClassifier):
    def _create_model(self, java_model) -> RandomForestClassificationModel:
        return _ForestEnsemble(java_model)


def boosted_ensemble(
    spark: SparkSession,
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    cuts: Sequence[np.ndarray],
) -> GBTClassificationModel:
    """Convert trees fitted on binned features to an MLlib model via its persistence format."""

    def build_metadata_json(class_name: str, **extra) -> str:
        header = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": class_name.partition(".")[2],
        }
        params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(
            {"class": f"org.apache.spark.ml.{class_name}", **header, **params, **extra}
        )

    path = new_run_dir(spark)
    nodes = np.concatenate(trees)
    dimensions = {"numFeatures": len(cuts), "numTrees": len(trees)}
    model_metadata = build_metadata_json(
        "classification.GBTClassificationModel", **dimensions
    )
    files.write_text(spark, f"{path}/metadata/part-00000", model_metadata)
    tree_metadata = build_metadata_json("regression.DecisionTreeRegressionModel")
    metadata_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    schema = {"_1": "int", "_2": "string", "_3": "double"}
    create_small_dataframe(spark, metadata_rows, schema).write.parquet(
        f"{path}/treesMetadata"
    )

    splits = nodes[["feature", "cut", "left"]].tolist()
    columns = {
        "tree": np.repeat(np.arange(len(trees)), [len(tree) for tree in trees]),
        "id": np.concatenate([np.arange(len(tree)) for tree in trees]),
        "prediction": means(nodes["totals"]),
        "impurity": variances(nodes["totals"]),
        "threshold": [
            cuts[feature][cut] if left else 0.0 for feature, cut, left in splits
        ],
        "child": nodes["left"].copy(),
        **{name: nodes[name].copy() for name in ("feature", "gain")},
        **dict(zip(("size", "total", "squares"), nodes["totals"].T.copy())),
    }
    node_sql = """struct(
        int(id) AS id, prediction, impurity, array(size, total, squares) AS impurityStats,
        bigint(size) AS rawCount, if(child > 0, gain, -1D) AS gain,
        if(child > 0, child, -1) AS leftChild, if(child > 0, child + 1, -1) AS rightChild,
        struct(
            if(child > 0, feature, -1) AS featureIndex,
            if(child > 0, array(threshold), array()) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    ) AS nodeData"""
    nodes_df = spark.createDataFrame(pa.table(columns)).coalesce(1)
    nodes_df.selectExpr("int(tree) AS treeID", node_sql).write.parquet(f"{path}/data")
    return _BoostedEnsemble(GBTClassificationModel.read()._jread.load(path))


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble and its inputs. Without training data, `ensemble` is None and scores are null."""

    inputs: ModelInputs
    ensemble: (
        GBTClassificationModel | RandomForestClassificationModel | LargeForest | None
    )

    @property
    def n_trees(self) -> int:
        if isinstance(self.ensemble, LargeForest):
            return len(self.ensemble.trees)
        return len(self.ensemble.treeWeights) if self.ensemble else 0

    def renamed(self, name_mapping: Mapping[str, str]) -> "TreeModel":
        return replace(self, inputs=self.inputs.renamed(name_mapping))

    def score(self, df: DataFrame, output_col: str = "p_run") -> DataFrame:
        """Add the predicted probability of label 1 as `output_col`."""
        if self.ensemble is None:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        if isinstance(self.ensemble, LargeForest):
            vector = self.inputs.vector(df)
            return df.withColumn(
                output_col, self.ensemble.probability(df.sparkSession, vector)
            )
        # Pack the input columns into a struct to avoid name collisions with MLlib's columns.
        packed_df = df.select(F.struct("*").alias("row"), self.inputs.vector(df))
        scored_df = self.ensemble.transform(packed_df)
        return scored_df.select(
            "row.*", vector_to_array("probability")[1].alias(output_col)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its fraction of the total split gain."""
        names = self.inputs.names
        if self.ensemble is None:
            return dict.fromkeys(names, 0.0)
        is_large = isinstance(self.ensemble, LargeForest)
        importances = (
            self.ensemble.shares
            if is_large
            else self.ensemble.featureImportances.toArray()
        )
        return dict(
            zip(names, importances.reshape(len(names), -1).sum(axis=1).tolist())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the model at `path`. The metadata is written last, as a commit marker."""
        files.write_text(spark, f"{path}/model.json", "")
        model_type = next(
            (
                name
                for name, t in _MODEL_CLASSES.items()
                if isinstance(self.ensemble, t)
            ),
            None,
        )
        if model_type == "large_forest":
            self.ensemble.save(spark, f"{path}/trees")
        elif model_type:
            self.ensemble.write().overwrite().save(f"{path}/trees")
        metadata = {"kind": model_type, **asdict(self.inputs)}
        files.write_text(spark, f"{path}/model.json", json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        text = files.read_text(spark, f"{path}/model.json")
        if not text:
            raise FileNotFoundError(f"{path} holds no completely saved model")
        metadata = json.loads(text)
        model_type = metadata.pop("kind")
        features = metadata.pop("features")
        inputs = ModelInputs(
            tuple(Feature(**feature) for feature in features), **metadata
        )
        if model_type == "large_forest":
            return cls(inputs, LargeForest.load(spark, f"{path}/trees"))
        return cls(
            inputs, model_type and _MODEL_CLASSES[model_type].load(f"{path}/trees")
        )


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. The depth limit keeps model size independent of data size.

    Depth and leaf size were tuned on held-out log loss. A depth of 30 (MLlib's maximum) with
    one-row leaves gives fully grown trees. MLlib fits up to 50,000 rows; larger inputs use
    LargeForest, which follows the same algorithm with its own random sampling.
    """

    trees: int = 200
    depth: int = 12
    min_leaf_rows: int = 20
    seed: int = SEED

    def fit(self, df: DataFrame, inputs: ModelInputs, key: Sequence[str]) -> TreeModel:
        n_rows = df.count()
        matrix = build_training_matrix(df, inputs, key, n_rows)
        if n_rows > _SMALL_FOREST_SHARE * MAX_ROWS_PER_TASK:
            with fit_slots:
                return TreeModel(
                    inputs, LargeForest.fit(matrix, n_rows, **asdict(self))
                )
        estimator = ForestEstimator(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
        )
        return TreeModel(inputs, fit(estimator, matrix))
