"""PCA whitening: centre embeddings, project onto principal components and scale to unit variance.

Components are computed by Lanczos bidiagonalisation of the centred rows, which are materialised
once as dense blocks. Each iteration is a single shuffle-free pass over the blocks that returns one
short vector per task, so no covariance matrix is built and no state grows with the row count.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from leadoff.llm.frames import settle, share_package
from leadoff.llm.lanczos import truncated_svd
from leadoff.sources import files

# Variances below this fraction of the largest are rounding error and cannot be scaled to 1.
_ZERO_TOLERANCE = 1e-11
_BLOCK_ENTRIES = 2**17


@dataclass(frozen=True)
class Whitener:
    """A whitening transform fitted to `size` vectors with per-dimension `sums` (exact for integers).

    Row `i` of `components` is the unit eigenvector of the population covariance (divisor `size`)
    with eigenvalue `variances[i]`. `total_variance` is the trace. `identity_error` is the maximum
    measured absolute difference between the covariance of the whitened vectors and the identity.
    """

    size: int
    sums: tuple[int | float, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @classmethod
    def fit(cls, df: DataFrame, n_components: int) -> "Whitener":
        """Fit the leading principal components of the `vector` column, including duplicate rows.

        Vectors that are null or contain a null or non-finite entry are skipped, and shorter vectors
        are zero-padded. Zero-variance directions are dropped, so there are no components if the
        input is empty or all vectors are equal. Repeated eigenvalues get an arbitrary orthogonal
        basis of their eigenspace. Each component's largest-magnitude entry is positive.
        """
        share_package(df.sparkSession)
        vectors = df.select("vector").filter(_is_valid_vector())
        size, sums = vectors.count(), _sums(vectors)
        empty_model = cls(size, sums, np.empty((0, len(sums))), np.empty(0), 0.0, 0.0)
        if not sums:
            return empty_model
        centred = _CentredRowMatrix(vectors, empty_model.mean)
        (sum_squares,) = centred.summed(lambda x: np.square(x).sum())
        if (
            sum_squares
            <= size * np.square(empty_model.mean * np.finfo(float).eps * 4).sum()
        ):
            return empty_model

        eigenvalues, components = truncated_svd(
            centred.products, len(sums), sum_squares, n_components
        )
        has_variance = eigenvalues > _ZERO_TOLERANCE * eigenvalues[0]
        variances = eigenvalues[has_variance] / size
        components = components[has_variance]
        largest = np.take_along_axis(
            components, np.abs(components).argmax(axis=1)[:, None], axis=1
        )
        components *= np.sign(largest)
        covariance = centred.covariance_along(components.T / np.sqrt(variances), size)
        error = np.abs(covariance - np.eye(len(variances))).max()
        return cls(
            size, sums, components, variances, float(sum_squares / size), float(error)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new JSON file so that later vectors and queries get the identical transform.

        Vectors whitened by different fits are not comparable, so this never overwrites a file.
        """
        files.write_text_atomic(
            spark, path, json.dumps(vars(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitener":
        if (text := files.read_text(spark, path)) is None:
            raise FileNotFoundError(f"no whitener at {path}")
        stored = json.loads(text)
        variances = np.array(stored["variances"])
        components = np.reshape(
            stored["components"], (len(variances), len(stored["sums"]))
        )
        arrays = {
            "sums": tuple(stored["sums"]),
            "components": components,
            "variances": variances,
        }
        return cls(**stored | arrays)

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.size for total in self.sums])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a `whitened` column with one entry per component, or null if `vector` is invalid.

        Entries beyond the fitted dimensions are ignored. All other columns are preserved.
        """
        share_package(df.sparkSession)
        mean = self.mean
        projection = self.components.T / np.sqrt(self.variances)

        def whiten(vectors: pa.Array) -> pa.Array:
            whitened = (_to_matrix(vectors, len(mean)) - mean) @ projection
            offsets = np.arange(len(vectors) + 1) * projection.shape[1]
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        valid_vector = F.when(_is_valid_vector(), F.col("vector"))
        return df.withColumn(
            "whitened", F.arrow_udf(whiten, "array<double>")(valid_vector)
        )


class _CentredRowMatrix:
    """Mean-centred vectors, checkpointed as dense blocks so that every pass is repeatable."""

    def __init__(self, vectors: DataFrame, mean: np.ndarray):
        self._width = width = len(mean)
        block_rows = math.ceil(_BLOCK_ENTRIES / width)

        def centre_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), block_rows):
                    block = (
                        _to_matrix(batch["vector"][start : start + block_rows], width)
                        - mean
                    )
                    yield pa.record_batch({"block": [block.tobytes()]})

        n_cores = vectors.sparkSession.sparkContext.defaultParallelism
        self._blocks = settle(
            vectors.mapInArrow(centre_batches, "block binary")
        ).coalesce(n_cores)

    def products(self, v: np.ndarray, w: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_products(x: np.ndarray) -> np.ndarray:
            u = x @ v - x @ w
            return np.append(x.T @ u, u @ u)

        totals = self.summed(compute_products)
        return totals[-1], totals[:-1]

    def covariance_along(self, projection: np.ndarray, n_rows: int) -> np.ndarray:
        mean = self.summed(lambda x: (x @ projection).sum(axis=0)) / n_rows

        def compute_scatter_matrix(x: np.ndarray) -> np.ndarray:
            deviations = x @ projection - mean
            return deviations.T @ deviations

        return self.summed(compute_scatter_matrix).reshape(len(mean), -1) / n_rows

    def summed(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply `func` to every block and return the flattened sum of the results."""
        width = self._width

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                block.as_buffer() for batch in batches for block in batch["block"]
            )
            results = (
                np.ravel(func(np.frombuffer(block).reshape(-1, width)))
                for block in blocks
            )
            if (first := next(results, None)) is not None:
                yield pa.record_batch({"total": [sum(results, first).tobytes()]})

        totals = self._blocks.mapInArrow(sum_partition, "total binary").collect()
        return sum(np.frombuffer(total) for (total,) in totals)


def _is_valid_vector() -> Column:
    # Spark orders NaN above infinity.
    is_finite = F.forall("vector", lambda entry: F.abs(entry.cast("double")) < math.inf)
    return is_finite.eqNullSafe(True)


def _sums(vectors: DataFrame) -> tuple[int | float, ...]:
    is_integral = isinstance(vectors.schema[0].dataType.elementType, IntegralType)
    sql_type, python_type = (
        ("decimal(28, 0)", int) if is_integral else ("double", float)
    )
    entries = vectors.select(F.posexplode("vector").alias("place", "entry"))
    sums = entries.groupBy("place").agg(F.sum(F.col("entry").cast(sql_type))).collect()
    return tuple(python_type(total) for _, total in sorted(sums))


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
