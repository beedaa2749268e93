"""Compute the n-gram counts for a Kneser-Ney model, one order at a time.

The highest-order n-grams are counted directly from the texts. Each aggregated shard is written out
and emits two kinds of partial counts for the next lower order: every n-gram is one left extension
of its suffix and one continuation of its prefix. Records are pre-aggregated before each shuffle and
partitioned by the hash of the full n-gram, which avoids skew from frequent words or contexts.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.llm.arrays import distinct, hash_fields
from leadoff.llm.blocks import BLOCK_SCHEMA, Exchange, decode_blocks
from leadoff.llm.frames import settle
from leadoff.llm.hash_arrays import ShardedHashTable, write_shard
from leadoff.llm.words import Words, iter_text_slices

# Fields stored per n-gram. The highest order stores only `count`, the number of occurrences; for
# lower orders it is the number of distinct left extensions. The other fields describe the n-gram as
# a context: the sum of its continuations' counts, and how many have a count of 1, 2, or more.
COUNT_FIELDS = ("count", "total", "once", "twice", "more")
# Id 0 is reserved for unknown words.
_START_ID, _FIRST_WORD_ID = 1, 2
_END_HASH = 0
_OUTPUT_SCHEMA = f"{BLOCK_SCHEMA}, tally array<long>"


class CountStats(NamedTuple):
    """Summary of a table's counts: their sum, how many are nonzero, and how many are 1, 2, 3, 4."""

    total: int
    seen: int
    n1: int
    n2: int
    n3: int
    n4: int


class CountTable(NamedTuple):
    table: ShardedHashTable
    tally: CountStats


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased word hashes, with an end token per text, and the text boundaries."""
    words = Words(texts, lower=True)
    hashes = np.insert(words.hashes(), words.bounds[1:], _END_HASH)
    return hashes, words.bounds + np.arange(len(words.bounds))


def padded_ids(
    ids: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with start tokens, and return the ids and the non-padding positions."""
    ids = np.insert(ids, np.repeat(bounds[:-1], order - 1), _START_ID)
    return ids, np.flatnonzero(ids != _START_ID)


def count_vocabulary(texts: DataFrame, uri: str, num_shards: int) -> CountTable:
    """Count tokens and assign their ids. Frequent tokens get small ids, which compress well."""
    exchange = Exchange(num_shards)

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, _ in _tokenize_batches(batches):
            hashes, counts = np.unique(hashes, return_counts=True)
            yield exchange.send(np.stack([hashes.view(np.int64), counts]), hashes)

    def reduce_shard(blocks: pa.Table) -> pa.Table:
        (hashes, counts), _ = _sum_by_key(decode_blocks(blocks), 1)
        shard_id = blocks["shard"][0].as_py()
        ids = (
            np.argsort(np.lexsort([hashes, -counts])) * num_shards
            + shard_id
            + _FIRST_WORD_ID
        )
        write_shard(
            uri, shard_id, hashes.view(np.uint64), np.stack([counts, ids]), num_shards
        )
        return _build_shard_output(shard_id, counts, [])

    output_df = settle(
        exchange.by_shard(texts.mapInArrow(emit_counts, BLOCK_SCHEMA)).applyInArrow(
            reduce_shard, _OUTPUT_SCHEMA
        )
    )
    return _counts(output_df, uri, num_shards, width=2)


def count_ngrams(
    texts: DataFrame, vocabulary: ShardedHashTable, order: int, uri: str
) -> list[CountTable]:
    """Return the count tables for n = 1 to `order`, each written to `{uri}/{n}`."""
    exchange = Exchange(vocabulary.shards)

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, bounds in _tokenize_batches(batches):
            ids, positions = padded_ids(vocabulary.look_up(hashes)[1], bounds, order)
            ngrams = [ids[positions - lag] for lag in reversed(range(order))]
            yield _partition_records(
                [*ngrams, np.ones_like(positions)], order, exchange
            )

    blocks_df = texts.mapInArrow(emit_counts, BLOCK_SCHEMA)
    tables = []
    for n in range(order, 0, -1):
        output_df = _write_ngram_order(blocks_df, n, f"{uri}/{n}", exchange)
        width = 1 if n == order else len(COUNT_FIELDS)
        tables.insert(0, _counts(output_df, f"{uri}/{n}", exchange.shards, width))
        blocks_df = output_df.filter(F.col("tally").isNull()).drop("tally")
    return tables


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            yield tokenize(batch["text"][chunk])


def _write_ngram_order(
    blocks_df: DataFrame, n: int, uri: str, exchange: Exchange
) -> DataFrame:
    """Aggregate and write the shards of order `n`, and emit partial counts for order `n - 1`."""

    def reduce_shard(shard: pa.Table) -> pa.Table:
        records, hashes = _sum_by_key(decode_blocks(shard), n)
        shard_id = shard["shard"][0].as_py()
        write_shard(uri, shard_id, hashes, records[n:], exchange.shards)
        counts, next_blocks = records[n].copy(), []
        if n > 1:
            records = records[: n + 1].compress(counts > 0, axis=1)
            *ngrams, count = records
            suffix_fields = [*ngrams[1:], 1, 0, 0, 0, 0]
            context_fields = [*ngrams[:-1], 0, count, count == 1, count == 2, count > 2]
            for fields in (suffix_fields, context_fields):
                next_blocks.append(
                    _partition_records(np.broadcast_arrays(*fields), n - 1, exchange)
                )
        return _build_shard_output(shard_id, counts, next_blocks)

    return settle(
        exchange.by_shard(blocks_df).applyInArrow(reduce_shard, _OUTPUT_SCHEMA)
    )


def _sum_by_key(records: Sequence[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Group by the first `n` fields and sum the rest. Return the records and their key hashes."""
    hashes = hash_fields(records[:n])
    unique_idx, group_ids = distinct(hashes)
    summed = np.stack([field[unique_idx] for field in records])
    for field_idx in range(n, len(records)):
        summed[field_idx] = np.bincount(group_ids, records[field_idx])
    return summed, hashes[unique_idx]


def _partition_records(
    records: Sequence[np.ndarray], n: int, exchange: Exchange
) -> pa.RecordBatch:
    records, hashes = _sum_by_key(records, n)
    # Sorting by the first field more than halves that field's compressed size.
    order = np.argsort(records[0])
    return exchange.send(records.take(order, axis=1), hashes[order])


def _build_shard_output(
    shard_id: int, counts: np.ndarray, next_blocks: list[pa.RecordBatch]
) -> pa.Table:
    """Combine one row of the shard's CountStats with its blocks for the next lower order."""
    count_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
    stats = np.array([counts.sum(), np.count_nonzero(counts), *count_of_counts])
    stats_row = pa.table(
        {"shard": [shard_id], "block": pa.nulls(1, pa.binary()), "tally": [stats]}
    )
    return pa.concat_tables(
        [stats_row, *map(pa.table, next_blocks)], promote_options="default"
    )


def _counts(output_df: DataFrame, uri: str, num_shards: int, width: int) -> CountTable:
    sums = [
        F.coalesce(F.sum(F.col("tally")[i]), F.lit(0))
        for i in range(len(CountStats._fields))
    ]
    num_written, *stats = output_df.agg(F.count("tally"), *sums).first()
    return CountTable(
        ShardedHashTable(uri, num_shards, width, num_written < num_shards),
        CountStats(*stats),
    )
