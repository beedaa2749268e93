"""Discretise features into bin indices, packed into blocks for cheap repeated training passes."""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.models.draws import derive_sample_seed
from leadoff.models.inputs import FEATURES
from leadoff.workspace import materialize, share_package

_BINS, _SAMPLED_ROWS = 32, 10_000
_MAX_BLOCKS_PER_TASK = 4


def compute_cut_points(matrix: DataFrame, n_rows: int, seed: int) -> list[np.ndarray]:
    """Return candidate split thresholds per feature: quantiles of a bounded sample, as in MLlib."""
    if n_rows == 0:
        raise ValueError("there are no rows to learn from")
    fraction = min(_SAMPLED_ROWS / n_rows, 1.0)
    sample = matrix.select(FEATURES)
    if fraction < 1:
        # `DataFrame.sample` would select different rows than MLlib does.
        spark, jdf = matrix.sparkSession, sample._jdf
        sampled_rdd = jdf.javaRDD().sample(False, fraction, derive_sample_seed(seed))
        sample = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, jdf.schema()), spark
        )
    values = as_matrix(
        sample.select(vector_to_array(FEATURES)).toArrow()[0].combine_chunks()
    )
    return [
        _compute_quantile_cuts(column, fraction * n_rows, min(_BINS, n_rows))
        for column in values.T
    ]


def build_binned_blocks(
    matrix: DataFrame, cuts: Sequence[np.ndarray], make_block: Callable
) -> DataFrame:
    """Bin a training matrix and materialise one block per non-empty partition.

    Each block is the result of `make_block(partition_id, bins, labels, *extra_columns)`, where
    `bins[feature, row]` is the number of that feature's `cuts` below the value.
    """
    share_package(matrix.sparkSession)
    bin_dtype = np.min_scalar_type(max(map(len, cuts)))

    def bin_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        partition_ids, vectors, *extras = batch.columns
        values = as_matrix(vectors)
        labels, *extras = (
            column.to_numpy(zero_copy_only=False).copy() for column in extras
        )
        if not np.isfinite(values).all():
            raise ValueError("features must be finite")
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("label must be 0 or 1")
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(cuts, values.T)], bin_dtype
        )
        return [
            partition_ids.to_numpy()[:1].copy(),
            bins,
            labels.astype(np.int8),
            *extras,
        ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if binned := [bin_batch(batch) for batch in batches if len(batch)]:
            partition_ids, *columns = (
                np.concatenate(chunks, axis=-1) for chunks in zip(*binned)
            )
            yield pa.record_batch(
                {"block": [pickle.dumps(make_block(int(partition_ids[0]), *columns))]}
            )

    extra_cols = [name for name in matrix.columns if name not in (FEATURES, "label")]
    df = matrix.select(
        F.spark_partition_id(), vector_to_array(FEATURES), "label", *extra_cols
    )
    blocks = df.toDF("_partition", FEATURES, "label", *extra_cols).mapInArrow(
        pack_partition, "block binary"
    )
    return materialize(blocks)


def read_blocks(blocks: DataFrame, n_tasks: int | None = None) -> RDD:
    """Deserialise blocks into an RDD, by default coalescing up to a few blocks per task.

    Launching a task costs about as much as scanning a block, so coalescing amortises the overhead.
    """
    if n_tasks is None:
        n_blocks = blocks.rdd.getNumPartitions()
        n_cores = blocks.rdd.context.defaultParallelism
        n_tasks = math.ceil(
            n_blocks / min(math.ceil(n_blocks / n_cores), _MAX_BLOCKS_PER_TASK)
        )
    return blocks.coalesce(n_tasks).rdd.map(lambda row: pickle.loads(row[0]))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_quantile_cuts(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Return the midpoints that split `expected_size` values into equal-frequency bins.

    If the sample is smaller than expected, the shortfall is treated as zeros.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 100 * np.finfo(
        float
    ).eps * counts.sum():
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, n_zeros)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= n_bins:
        return midpoints
    cum_counts = np.cumsum(counts).tolist()
    cut_indices = []
    target = stride = expected_size / n_bins
    for idx, (count, next_count) in enumerate(zip(cum_counts, cum_counts[1:])):
        if abs(count - target) < abs(next_count - target):
            cut_indices.append(idx)
            target += stride
    return midpoints[cut_indices]
