"""Exact BM25 search over a sharded corpus: blocks of seeds query each shard's inverted index.

Term weights use corpus-wide statistics, so per-shard results can be merged by score. No term, shard
or document is pruned, so the cost grows with the number of seeds times the number of documents.

A search shuffles each document once and writes each seed once. Each shard builds its index once and
streams the seeds from the shared directory.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.llm.arrays import concat_ranges, release_memory, run_bounds
from leadoff.llm.bm25 import TERM_HASH_BITS, Bm25Index, CorpusStatistics, Terms
from leadoff.llm.frames import settle, share_package
from leadoff.llm.posted import PostedTable, tasks_can_read_shared_folder
from leadoff.llm.tokens import release_encoder
from leadoff.operators.selection import top_rows

# Estimated size of a row in a shard or block. Includes fixed overhead, even for rows without terms.
INDEX_BYTES_SQL = "length(terms) + length(counts) + 256"
SHARD_BYTES = 24 * 2**20
_LEAST_SHARDS, _SMALLEST_SHARD = 12, 2**20
# `is_seed` refers to the neighbour. `score` is in quantized weight units, and `rank` is 1-based
# within the shard. `lead` is the score in thousandths of the seed's lowest candidate score there.
_CANDIDATE_SCHEMA = (
    "seed long, neighbour long, is_seed boolean, score long, rank long, lead long"
)

# Takes a shard's documents and blocks of seeds, and returns rows matching _CANDIDATE_SCHEMA.
type _ShardSearch = Callable[[pa.Table, Iterable[pa.Table]], pa.Table]


class NeighbourSearch:
    """BM25 search over any subset of a `corpus` that has the binary columns of `Terms`.

    Document shards and seed blocks are each limited to roughly `shard_bytes`. If only Spark can
    read the shared directory, seed blocks are shuffled to the shards instead, with the same results.
    """

    def __init__(self, corpus: DataFrame, depth: int, shard_bytes: int = SHARD_BYTES):
        share_package(corpus.sparkSession)
        self._depth = depth
        self._shard_bytes = shard_bytes
        self._statistics = corpus.sparkSession.sparkContext.broadcast(
            _statistics(corpus)
        )
        self.posts_seeds = tasks_can_read_shared_folder(corpus.sparkSession)

    def offers(self, df: DataFrame, total_bytes: int, seed_bytes: int) -> DataFrame:
        """Return the top candidates per shard for each `is_seed` row, as _CANDIDATE_SCHEMA rows.

        Each shard returns up to 1% of its documents or `depth`, whichever is larger, so a seed's
        global top `depth` are always included. Rows are identified by `number`, and the smaller one
        wins ties. A candidate shares at least one term with its seed and is never the seed itself.
        `total_bytes` and `seed_bytes` are sums of INDEX_BYTES_SQL.
        """
        return self._visit(df, total_bytes, seed_bytes, 1, lambda offers: offers)

    def claims(
        self, df: DataFrame, total_bytes: int, seed_bytes: int, reach: int = 1
    ) -> DataFrame:
        """Return each neighbour's best row from `offers`, by lowest `rank`, then highest `lead`.

        `reach` multiplies the per-shard candidate limit. The extra candidates are bucketed by rank
        with pseudo-random tie-breaking, which spreads documents across seeds with similar rankings.
        """
        best_df = self._visit(
            df, total_bytes, seed_bytes, reach, _best_candidate_per_document
        )
        if self.posts_seeds:
            # Each shard has processed all seeds, so there is already one row per neighbour.
            return best_df
        return top_rows(best_df, ["neighbour"], ["rank", F.desc("lead"), "seed"], 1)

    def _visit(
        self,
        df: DataFrame,
        total_bytes: int,
        seed_bytes: int,
        reach: int,
        keep: Callable,
    ) -> DataFrame:
        statistics, depth = self._statistics, self._depth
        min_shards = min(_LEAST_SHARDS, total_bytes // _SMALLEST_SHARD)
        shards = max(math.ceil(total_bytes / self._shard_bytes), min_shards, 1)
        home_shard = F.pmod("number", shards).cast("int").alias("home")
        df = df.select("number", "is_seed", "terms", "counts", home_shard)

        def search(docs: pa.Table, seed_blocks: Iterable[pa.Table]) -> pa.Table:
            return _search_shard(
                docs, seed_blocks, statistics.value, depth, reach, keep
            )

        if self.posts_seeds:
            return _search_with_shared_seeds(df, shards, self._shard_bytes, search)
        num_blocks = max(math.ceil(seed_bytes / self._shard_bytes), 1)
        return _search_with_shuffled_seeds(df, shards, num_blocks, search)


def _search_with_shared_seeds(
    df: DataFrame, shards: int, block_bytes: int, search: _ShardSearch
) -> DataFrame:
    seeds = PostedTable.of(df.filter("is_seed").select("number", "terms", "counts"))
    by_shard = df.repartitionById(shards, "home").groupBy("home")
    return by_shard.applyInArrow(
        lambda docs: search(docs, seeds.blocks(block_bytes)), _CANDIDATE_SCHEMA
    )


def _search_with_shuffled_seeds(
    df: DataFrame, shards: int, num_blocks: int, search: _ShardSearch
) -> DataFrame:
    def search_group(group: pa.Table) -> pa.Table:
        docs = group.filter(pc.equal(group["home"], group["shard"]))
        return search(docs, [group.filter(group["asks"])])

    def search_block(block_id: int) -> DataFrame:
        is_query = F.col("is_seed") & (
            F.pmod(F.xxhash64("number"), num_blocks) == block_id
        )
        shard_ids = F.when(is_query, F.sequence(F.lit(0), F.lit(shards - 1))).otherwise(
            F.array("home")
        )
        exploded_df = df.select(
            "*", is_query.alias("asks"), F.explode(shard_ids).alias("shard")
        )
        by_shard = exploded_df.repartitionById(shards, "shard").groupBy("shard")
        return by_shard.applyInArrow(search_group, _CANDIDATE_SCHEMA)

    # Materialize blocks sequentially so that only one block's shuffle files are on disk at a time.
    return reduce(
        DataFrame.union,
        [*map(settle, map(search_block, range(1, num_blocks))), search_block(0)],
    )


def _statistics(corpus: DataFrame) -> CorpusStatistics:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two slots hold the document count and the total word count.
        totals = np.zeros(2**TERM_HASH_BITS + 2, np.int64)
        for batch in batches:
            terms = Terms.of_rows(batch, np.arange(len(batch)))
            np.add.at(totals, terms.hashes >> 32 - TERM_HASH_BITS, 1)
            totals[-2:] += len(batch), int(terms.counts.sum())
        slots = np.flatnonzero(totals)
        yield pa.record_batch({"slot": slots.astype(np.int32), "total": totals[slots]})

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {c: [batch[c].to_numpy().tobytes()] for c in batch.column_names}
            )

    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    terms_df = corpus.select("terms", "counts").coalesce(parallelism)
    partial_df = terms_df.mapInArrow(count_terms, "slot int, total long")
    totals_df = partial_df.groupBy("slot").agg(
        F.sum("total").cast("float").alias("total")
    )
    totals = np.zeros(2**TERM_HASH_BITS + 2, np.float32)
    # Stream batches to the driver: collecting them all would use several times the array's memory.
    for slots, sums in totals_df.mapInArrow(
        serialize, "slot binary, total binary"
    ).toLocalIterator():
        totals[np.frombuffer(slots, np.int32)] = np.frombuffer(sums, np.float32)
    num_docs, num_words = totals[-2:].tolist()
    return CorpusStatistics(
        int(num_docs), num_words / num_docs if num_words else 1.0, totals[:-2]
    )


def _search_shard(
    docs: pa.Table,
    seed_blocks: Iterable[pa.Table],
    statistics: CorpusStatistics,
    depth: int,
    reach: int,
    keep: Callable,
) -> pa.Table:
    release_encoder()
    release_memory()
    order = np.argsort(docs["number"].to_numpy())
    doc_ids = docs["number"].to_numpy()[order]
    candidates = np.empty((5, 0), np.int64)
    if len(docs):
        index = Bm25Index(Terms.of_rows(docs, order), statistics)
        base_k = max(depth, len(docs) // 100)
        for seeds in seed_blocks:
            seed_ids = seeds["number"].to_numpy()
            excluded_idx = (
                pc.index_in(seed_ids, pa.array(doc_ids)).fill_null(-1).to_numpy()
            )
            queries = Terms.of_rows(seeds, np.arange(len(seeds)))
            for matches in index.search(queries, excluded_idx, reach * base_k):
                matches[0] = seed_ids[matches[0]]
                candidates = keep(
                    np.hstack(
                        [
                            candidates,
                            _bucket_ranks(
                                _add_rank_and_margin(matches), base_k, doc_ids
                            ),
                        ]
                    )
                )
        del index
    seed_ids, doc_idx, *metrics = candidates
    release_memory()
    pair_columns = seed_ids, doc_ids[doc_idx], docs["is_seed"].take(order[doc_idx])
    return pa.table(
        [*pair_columns, *metrics],
        ["seed", "neighbour", "is_seed", "score", "rank", "lead"],
    )


def _add_rank_and_margin(found: np.ndarray) -> np.ndarray:
    """Append rank and margin (`lead`) to matches that are grouped by query and sorted best first."""
    seed_ids, _, scores = found
    bounds = run_bounds(seed_ids)
    sizes = np.diff(bounds)
    margins = 1000 * scores // np.repeat(scores[bounds[1:] - 1], sizes)
    return np.vstack([found, concat_ranges(np.ones_like(sizes), sizes), margins])


def _bucket_ranks(offers: np.ndarray, base_k: int, doc_ids: np.ndarray) -> np.ndarray:
    """Round ranks above `base_k` up to 2, 4, 8, ... times `base_k`.

    Their margins are replaced with a hash of the seed and document ids, used as a tie-breaker.
    """
    seed_ids, doc_idx, _, ranks, margins = offers
    tail_idx = np.flatnonzero(ranks > base_k)
    ranks[tail_idx] = base_k << np.ceil(np.log2(ranks[tail_idx] / base_k)).astype(int)
    hashes = (seed_ids[tail_idx] << 32 ^ doc_ids[doc_idx[tail_idx]]).view(np.uint64)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ hashes >> 30) * multiplier
    margins[tail_idx] = hashes >> 33
    return offers


def _best_candidate_per_document(offers: np.ndarray) -> np.ndarray:
    seed_ids, doc_idx, _, ranks, margins = offers
    min_ranks = np.full(doc_idx.max(initial=0) + 1, ranks.max(initial=0))
    np.minimum.at(min_ranks, doc_idx, ranks)
    tied = np.flatnonzero(ranks == min_ranks[doc_idx])
    order = tied[np.lexsort([seed_ids[tied], -margins[tied], doc_idx[tied]])]
    return offers[:, order[run_bounds(doc_idx[order])[:-1]]]
