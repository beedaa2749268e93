"""Exact top-k inner product search using M-trees over bounded-size shards.

Vectors are hash-partitioned into shards and queries into blocks. Each task searches one shard's
tree for one block of queries and emits only the top k matches per query for the final merge.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadoff.llm.frames import share_package
from leadoff.llm.mtree import OVERFLOW, MTree

_MATCH_SCHEMA = "query_id long, query_hash long, vec_id long, score long"
_MIN_SHARD_ROWS = 4096


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x), or to null if it is null or non-finite."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        # Spark orders NaN above infinity.
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 65_536,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top `k` vectors per query as query_id, rank (1-based), vec_id and score.

    Both inputs need an integer `vec_id` and an integer array `vector`. A query never matches a
    vector with the same id, and ties are broken by the smaller id. Shorter vectors are zero-padded.

    Rows with a null id, vector or component are skipped. Vectors may be of any size, but the search
    fails if a score in the result overflows 64 bits. Duplicate queries are deduplicated, while
    duplicate vectors remain separate candidates. The result is empty if either input is empty.
    Other columns are ignored, regardless of their names.
    """
    share_package(vectors.sparkSession)
    n_vectors = vectors.count()
    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        n_vectors // _MIN_SHARD_ROWS,
    )
    n_shards = max(math.ceil(n_vectors / shard_rows), parallelism, 1)
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries).drop("copies")
    index_df = vectors.select(
        "*",
        _hash_bucket(n_shards).alias("shard"),
        _explode_buckets(n_blocks).alias("block"),
    )
    query_df = queries.select(
        "*",
        _explode_buckets(n_shards).alias("shard"),
        _hash_bucket(n_blocks).alias("block"),
    )
    matches = (
        index_df.groupBy("shard", "block")
        .cogroup(query_df.groupBy("shard", "block"))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k), _MATCH_SCHEMA
        )
    )
    window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
    error_msg = F.format_string(
        "the product of %d and %d overflows 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.abs("score") < OVERFLOW, F.col("score")).otherwise(
        F.raise_error(error_msg)
    )
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return (
        df.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
        .groupBy("vec_id", "vector")
        .agg(F.count("*").alias("copies"))
        .withColumn("hash", F.xxhash64("vec_id", "vector"))
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod("hash", F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    query_idx = ids = scores = np.empty(0, np.int64)
    if shard.num_rows and block.num_rows:
        matrix = _to_padded_matrix(
            pa.concat_arrays([*shard["vector"].chunks, *block["vector"].chunks])
        )
        # Cap duplicates at k, since no query can return more than k copies of a row.
        row_idx = np.repeat(
            np.arange(shard.num_rows), np.minimum(shard["copies"].to_numpy(), k)
        )
        tree = MTree(shard["vec_id"].to_numpy()[row_idx], matrix[row_idx])
        query_idx, ids, scores = tree.search(
            matrix[shard.num_rows :], k, block["vec_id"].to_numpy()
        )
    columns = [
        block["vec_id"].take(query_idx),
        block["hash"].take(query_idx),
        ids,
        scores,
    ]
    return pa.table(columns, ["query_id", "query_hash", "vec_id", "score"])


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
