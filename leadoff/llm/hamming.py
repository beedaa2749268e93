"""Similarity self-join that links all 64-bit fingerprints within a given Hamming distance.

Each fingerprint is indexed under its value in every bit partition, and probes the values within
that partition's threshold. A skewed bucket is split into a grid of bounded-size cells, such that
every probe is still compared with every index entry. Tasks verify the full distance and emit only
a spanning forest of the matches, never all matching pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.llm.arrays import slice_by_size, concat_ranges
from leadoff.llm.components import EDGE_SCHEMA, DisjointSets
from leadoff.llm.frames import prepare_lookup_table, share_package
from leadoff.llm.pigeonhole import Partition, choose_partitions

_SHARD_ROWS = 100_000
_CANDIDATE_BATCH_SIZE = 1_000_000


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    sample_size: int = 1024,
    cell_rows: int = 1024,
) -> DataFrame:
    """Return EDGE_SCHEMA edges between distinct `fingerprint` values within `max_distance`.

    The edges give the same connected components as the full set of matching pairs. Partitions and
    thresholds are fitted to a sample of at most `sample_size` rows. A cell holds about `cell_rows`
    index entries and as many probes. Neither setting affects which fingerprints are connected.
    """
    share_package(fingerprints.sparkSession)
    total = fingerprints.count()
    partitions = _fit_partitions(fingerprints, total, max_distance, sample_size)
    cells = _assign_grid_cells(_generate_probes(fingerprints, partitions), cell_rows)
    estimated_rows = (
        total * sum(len(partition.flips()) + 1 for partition in partitions) / 2
    )
    shard = F.pmod("cell", F.lit(max(math.ceil(estimated_rows / _SHARD_ROWS), 1)))
    return cells.groupBy(shard).applyInArrow(
        lambda rows: _verify_candidates(rows, max_distance), EDGE_SCHEMA
    )


def _fit_partitions(
    fingerprints: DataFrame, total: int, max_distance: int, sample_size: int
) -> list[Partition]:
    def fit_sample(sample: pa.Table) -> pa.Table:
        partitions = choose_partitions(
            sample["fingerprint"].to_numpy(), total, max_distance
        )
        return pa.Table.from_pylist([partition._asdict() for partition in partitions])

    if not total:
        return choose_partitions(np.empty(0, np.int64), total, max_distance)
    sample = fingerprints.orderBy(F.xxhash64("fingerprint")).limit(sample_size)
    partitions_df = sample.groupBy(F.lit(True)).applyInArrow(
        fit_sample, "bits array<long>, threshold long"
    )
    return [Partition(*row) for row in partitions_df.collect()]


def _generate_probes(fingerprints: DataFrame, partitions: list[Partition]) -> DataFrame:
    """Return each `bucket` a fingerprint probes, with `filed` marking those it is indexed in."""
    flip_structs = [
        f"named_struct('mask', {partition.mask}L, 'flip', {flip}L)"
        for partition in partitions
        for flip in partition.flips()
    ]
    exploded = fingerprints.select(
        "fingerprint", F.inline(F.expr(f"array({', '.join(flip_structs)})"))
    )
    index_key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    probe_key = index_key.bitwiseXOR(F.col("flip"))
    # Matching is symmetric, so only the fingerprint with the lower key needs to probe.
    return exploded.filter(probe_key >= index_key).select(
        "fingerprint",
        F.xxhash64("mask", probe_key).alias("bucket"),
        (probe_key == index_key).alias("filed"),
    )


def _assign_grid_cells(probes: DataFrame, cell_rows: int) -> DataFrame:
    """Replicate probes down one column of their bucket's grid, and index entries along one row."""
    grids = probes.groupBy("bucket").agg(
        F.ceil(F.count_if("filed") / cell_rows).alias("height"),
        F.ceil(F.count("*") / cell_rows).alias("width"),
    )
    height = F.col("height")
    width = F.col("width")
    replica = F.col("copy")
    skewed_buckets = prepare_lookup_table(grids.filter(width > 1), width=3)
    with_grid = (
        probes.join(skewed_buckets, "bucket", "left")
        .fillna(1, ["height", "width"])
        .filter(height > 0)
    )
    n_replicas = height + F.when(F.col("filed"), width - 1).otherwise(0)

    index_row, probe_column = (
        F.pmod(F.xxhash64("fingerprint"), dim) for dim in (height, width)
    )
    is_probe = replica < height
    row = F.when(is_probe, replica).otherwise(index_row)
    column = (
        probe_column + F.when(is_probe, 0).otherwise(replica - height + 1)
    ) % width
    return with_grid.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    ).select(
        "fingerprint",
        F.xxhash64("bucket", row, column).alias("cell"),
        is_probe.alias("probing"),
        (F.col("filed") & (row == index_row)).alias("filed"),
    )


def _verify_candidates(rows: pa.Table, max_distance: int) -> pa.Table:
    fingerprints = rows["fingerprint"].to_numpy()
    cells = rows["cell"].to_numpy()
    probes, entries = (
        np.flatnonzero(rows[role].to_numpy()) for role in ("probing", "filed")
    )
    entries = entries[np.argsort(cells[entries])]
    starts = np.searchsorted(cells[entries], cells[probes])
    sizes = np.searchsorted(cells[entries], cells[probes], "right") - starts
    union_find = DisjointSets(fingerprints)
    for batch in slice_by_size(sizes, _CANDIDATE_BATCH_SIZE):
        left = np.repeat(probes[batch], sizes[batch])
        right = entries[concat_ranges(starts[batch], sizes[batch])]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        union_find.unite(left[is_match], right[is_match])
    return union_find.edges()
