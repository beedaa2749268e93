"""Tests for top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leadoff.llm.mtree import MTree
from leadoff.llm.vector_search import quantize, top_inner_products


def brute_force_top_k(ids, vectors, query, query_id, k) -> list[tuple[int, int]]:
    scores = (sum(int(x) * int(y) for x, y in zip(vector, query)) for vector in vectors)
    ranked = sorted(
        (-score, vec_id) for vec_id, score in zip(ids, scores) if vec_id != query_id
    )
    return [(vec_id, -score) for score, vec_id in ranked[:k]]


@settings(database=None, deadline=None)
@given(
    seed=st.integers(0, 999),
    size=st.integers(1, 150),
    dimensions=st.integers(0, 5),
    spread=st.sampled_from([0, 1, 50, 10**9]),
    k=st.integers(1, 8),
)
def test_mtree_matches_brute_force_including_ties(seed, size, dimensions, spread, k):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(size)
    vectors = rng.integers(-spread, spread + 1, (size, dimensions))
    tree = MTree(ids, vectors, page_size=4)
    assert list(zip(*tree.search(vectors[:12], k, ids[:12]))) == [
        (query_idx, *match)
        for query_idx, (query_id, query) in enumerate(zip(ids[:12], vectors))
        for match in brute_force_top_k(ids, vectors, query, query_id, k)
    ]


def test_large_query_batch_returns_correct_matches_per_query():
    vectors = np.random.default_rng(3).integers(-4, 5, (2_500, 6))
    vectors[::3] = vectors[0]
    ids = np.arange(len(vectors))
    query_indices, match_ids, scores = MTree(ids, vectors, page_size=16).search(
        vectors, 3, ids
    )
    products = vectors @ vectors.T
    np.fill_diagonal(products, -1_000)
    assert query_indices.tolist() == np.repeat(ids, 3).tolist()
    assert (
        match_ids.tolist()
        == np.argsort(-products, kind="stable")[:, :3].ravel().tolist()
    )
    assert scores.tolist() == products[query_indices, match_ids].tolist()


def test_mtree_prunes_most_comparisons_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centres = rng.choice([-500, 500], (40, 24))
    vectors = centres[rng.integers(0, 40, 8_000)] + rng.integers(-20, 20, (8_000, 24))
    tree = MTree(np.arange(8_000), vectors, page_size=32)
    tree.search(vectors[:20], 5, np.arange(20))
    assert tree.comparisons < 20 * 8_000 / 5


def test_sharded_search_is_exact_and_skips_invalid_rows(spark):
    rng = np.random.default_rng(2)
    valid_rows = [(n, rng.integers(-9, 9, 3).tolist()) for n in range(120)]
    valid_rows += [(n, [9, 9, 9]) for n in range(120, 180)] + [(200, []), (210, [5])]
    valid_rows += [(220, [-20, 1, 1, 7])] * 7 + [(340, [256 * 2e7])]
    invalid_rows = [
        (None, [99]),
        (300, None),
        (310, [1, None]),
        (320, [math.nan]),
        (330, [-math.inf]),
    ]
    ids, raw_vectors = zip(*valid_rows, *invalid_rows)
    raw_df = spark.createDataFrame(pa.table({"vec_id": ids, "raw": raw_vectors}))
    conflicting_columns = dict.fromkeys(
        ["shard", "hash", "copies", "rank"], F.lit("extra")
    )
    vectors_df = raw_df.withColumns(
        {"vector": quantize(F.col("raw"), 1), **conflicting_columns}
    )

    matches_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 4, 50, block_rows=8
    )
    assert sorted(matches_df.collect()) == [
        (query_id, rank, *match)
        for query_id, query in dict(valid_rows).items()
        if query_id % 10 == 0
        for rank, match in enumerate(
            brute_force_top_k(*zip(*valid_rows), query, query_id, 4), 1
        )
    ]


def test_int64_overflow_raises_only_for_returned_scores(spark):
    rows = [[4e9, 4e9, 0], [4e9, 1 - 4e9, 0], [-4e9, 0, 0], [1, 1, 1e30], [-1, 0, 1]]
    raw_df = spark.createDataFrame(pa.table({"vec_id": range(5), "raw": rows}))
    vectors_df = raw_df.withColumn("vector", quantize(F.col("raw"), 1))
    matches_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id = 0"), 3, shard_rows=2
    )
    assert [row[2:] for row in sorted(matches_df.collect())] == [
        (3, 8e9),
        (1, 4e9),
        (4, -4e9),
    ]
    for query_id, k in ((0, 4), (4, 1)):
        with pytest.raises(PySparkException, match="overflows 64 bits"):
            top_inner_products(
                vectors_df, vectors_df.filter(f"vec_id = {query_id}"), k
            ).collect()


@pytest.mark.parametrize(("size", "n_found"), [(0, 0), (1, 0), (3, 6)])
def test_returns_all_matches_when_table_has_fewer_than_k_rows(spark, size, n_found):
    vectors_df = spark.range(size).selectExpr("id AS vec_id", "array(id) AS vector")
    assert len(top_inner_products(vectors_df, vectors_df, 5).collect()) == n_found
