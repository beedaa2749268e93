"""Pack documents into training sequences so that related documents share a context window.

Each sequence starts with a seed document and is filled with the seed's top unused BM25 neighbours
from the whole corpus. Texts are read once. The search uses only their terms and sequence filling
only their lengths, so token ids stay in their original partitions. See Zhao et al., "Analysing the
Impact of Sequence Composition on Language Model Pre-Training" (2024).
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.llm.arrays import concat_ranges
from leadoff.llm.bm25 import Terms
from leadoff.llm.columns import text_or_empty
from leadoff.llm.filling import NARROWING, fill_sequences
from leadoff.llm.frames import prepare_lookup_table, settle, share_package
from leadoff.llm.neighbours import INDEX_BYTES_SQL, SHARD_BYTES, NeighbourSearch
from leadoff.llm.posted import PostedTable
from leadoff.llm.tokens import TextEncoder, worker_encoder
from leadoff.llm.words import iter_text_slices
from leadoff.operators.ordering import number_rows

# Smaller than elsewhere because the worker also holds the tokenizer and its word cache.
_BATCH_BYTES = 2 * 2**20
# `slot` is a monotonically_increasing_id: the bits above these hold the document's partition id.
_POSITION_BITS = 33


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = SHARD_BYTES,
    depth: int = 24,
    left_over: float = 0.0,
) -> DataFrame:
    """Pack documents into sequences and return one row per document segment.

    The output columns are doc_id, start, length, doc_tokens, sequence_id, offset and ids. A
    document is its token ids followed by `end_id`, `doc_tokens` in total. A segment holds `length`
    tokens from `start`, stored in `ids` as little-endian 32-bit integers, and begins at `offset` in
    its sequence. Sequence ids are unique but not consecutive, and at most one sequence is short.

    A seed's query contains all its words and every unused document is a candidate, so the cost is
    quadratic in corpus size. The per-shard candidate limit is at least `depth`, and a seed whose
    candidates are assigned to other seeds searches again. Searches repeat until no incomplete
    sequence has a neighbour, unless `left_over` allows a fraction of the texts to stay unmatched;
    see `fill_sequences` for details. The result depends only on the input rows and these settings,
    not on row order, partitioning or the cluster.

    A null or empty text yields only `end_id`, and a very long text spans multiple sequences. Each
    row is a separate document regardless of its id; a hash of id and text breaks ties. Exact
    duplicates of a seed's text are never its candidates. Other columns are ignored, and empty input
    yields no segments.
    """
    spark = docs.sparkSession
    share_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    id_dtype = np.min_scalar_type(max(_vocabulary_size(spark, tokenizer_json), end_id))
    tokenized_df = _tokenize_documents(docs, tokenizer_json, id_dtype.type(end_id))
    tokenized_df = settle(
        tokenized_df.withColumn("slot", F.monotonically_increasing_id())
    )
    searcher = NeighbourSearch(tokenized_df, depth, shard_bytes)
    unused_df = tokenized_df.select("slot", "terms", "counts")

    def prune_unused(slots_df: DataFrame) -> None:
        nonlocal unused_df
        num_partitions = math.ceil(unused_df.rdd.getNumPartitions() / NARROWING)
        unused_df = settle(
            unused_df.join(prepare_lookup_table(slots_df, width=1), "slot", "left_semi")
        )
        unused_df = unused_df.coalesce(num_partitions)

    def search(
        roles_df: DataFrame, total_bytes: int, seed_bytes: int, reach: int
    ) -> DataFrame:
        return searcher.claims(
            unused_df.join(roles_df, "slot"), total_bytes, seed_bytes, reach
        )

    tokens_sql = f"length(ids) div {id_dtype.itemsize} AS tokens"
    sort_key_sql = "xxhash64(doc_id, content) AS draw"
    sizes_df = tokenized_df.selectExpr(
        "slot", "content", sort_key_sql, f"{INDEX_BYTES_SQL} AS bytes", tokens_sql
    )
    numbered_df = number_rows(sizes_df, ["draw", "slot"], "number")
    segments_df = fill_sequences(
        numbered_df, search, sequence_length, left_over, prune_unused
    )
    if searcher.posts_seeds:
        return _slice_token_ids_without_shuffle(tokenized_df, segments_df, id_dtype)
    return _slice_token_ids(
        tokenized_df,
        prepare_lookup_table(segments_df, width=len(segments_df.columns)),
        id_dtype,
    )


def assemble_sequences(segments_df: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, unpadded `ids`, and its segments' `doc_ids`."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    columns = ids.alias("ids"), F.col("pieces.doc_id").alias("doc_ids")
    return (
        segments_df.groupBy("sequence_id").agg(ordered).select("sequence_id", *columns)
    )


def _vocabulary_size(spark: SparkSession, tokenizer_json: Broadcast) -> int:
    """Get the vocabulary size from a worker, which has to load the tokenizer anyway.

    Loading it on the driver would use memory that the process never releases.
    """

    def get_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch(
                {"size": [worker_encoder(tokenizer_json.value).vocabulary_size]}
            )

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(get_size, "size long")
        .collect()[0]
        .size
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: Broadcast, end_id: np.integer
) -> DataFrame:
    """Return each document's doc_id, text hash (`content`), token `ids` and `Terms` columns."""
    docs = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("content"), "text")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json.value)
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], _BATCH_BYTES):
                doc_ids, hashes, texts = batch[chunk].columns
                ids = _token_ids(texts, encoder, end_id)
                terms = Terms.of_texts(texts).columns()
                yield pa.record_batch(
                    {"doc_id": doc_ids, "content": hashes, "ids": ids, **terms}
                )

    doc_id_field = f"doc_id {docs.schema[0].dataType.simpleString()}"
    schema = f"{doc_id_field}, content long, ids binary, terms binary, counts binary"
    return docs.mapInArrow(tokenize, schema)


def _token_ids(texts: pa.Array, encoder: TextEncoder, end_id: np.integer) -> pa.Array:
    ids, bounds = encoder.encode(texts)
    ids, suffix = ids.astype(end_id.dtype), end_id.tobytes()
    return pa.array(
        [ids[a:b].tobytes() + suffix for a, b in zip(bounds, bounds[1:])], pa.binary()
    )


def _slice_token_ids_without_shuffle(
    tokenized_df: DataFrame, segments_df: DataFrame, id_dtype: np.dtype
) -> DataFrame:
    """Slice token ids like `_slice_token_ids`, but without shuffling them.

    Each partition reads its own segments from the shared directory.
    """
    shared_table = PostedTable.of(
        segments_df.withColumn("home", F.shiftright("slot", _POSITION_BITS)), "home"
    )

    def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_segments = lru_cache(1)(
            lambda partition_id: shared_table.part("home", partition_id).sort_by("slot")
        )
        for batch in batches:
            for chunk in iter_text_slices(batch["ids"], _BATCH_BYTES):
                for partition_id in np.unique(
                    batch["slot"][chunk].to_numpy() >> _POSITION_BITS
                ).tolist():
                    yield from _slice_partition_token_ids(
                        batch[chunk], read_segments(partition_id), id_dtype
                    ).to_batches()

    doc_id_field = f"doc_id {tokenized_df.schema['doc_id'].dataType.simpleString()}"
    segment_fields = (
        "start long, length long, doc_tokens long, sequence_id long, offset long"
    )
    schema = f"{doc_id_field}, {segment_fields}, ids binary"
    return tokenized_df.select("doc_id", "slot", "ids").mapInArrow(
        slice_batches, schema
    )


def _slice_partition_token_ids(
    docs: pa.RecordBatch, segments: pa.Table, id_dtype: np.dtype
) -> pa.Table:
    """Return the segments of `docs` with their token ids. `segments` must be sorted by slot."""
    segment_slots = segments["slot"].to_numpy()
    doc_slots = docs["slot"].to_numpy()
    starts, ends = (
        np.searchsorted(segment_slots, doc_slots, side) for side in ("left", "right")
    )
    sizes = ends - starts
    matched = segments.take(concat_ranges(starts, sizes))
    doc_idx = np.arange(len(docs)).repeat(sizes)
    doc_token_ids = [np.frombuffer(ids, id_dtype) for ids in docs["ids"].to_pylist()]
    spans = zip(
        doc_idx.tolist(), matched["start"].to_pylist(), matched["length"].to_pylist()
    )
    ids = [
        doc_token_ids[i][start : start + n].astype("<u4").tobytes()
        for i, start, n in spans
    ]
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            **{name: matched[name] for name in ("start", "length")},
            "doc_tokens": np.array([len(tokens) for tokens in doc_token_ids])[doc_idx],
            **{name: matched[name] for name in ("sequence_id", "offset")},
            "ids": pa.array(ids, pa.binary()),
        }
    )


def _slice_token_ids(
    tokenized_df: DataFrame, segments_df: DataFrame, id_dtype: np.dtype
) -> DataFrame:
    """Join segments to their documents and slice out each segment's token ids."""

    def cast_to_uint32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["ids"], _BATCH_BYTES):
                id_arrays = (
                    np.frombuffer(ids, id_dtype)
                    for ids in batch["ids"][chunk].to_pylist()
                )
                uint32_ids = pa.array(
                    [ids.astype("<u4").tobytes() for ids in id_arrays], pa.binary()
                )
                yield batch[chunk].drop_columns("ids").append_column("ids", uint32_ids)

    id_bytes = id_dtype.itemsize
    doc_tokens = (F.length("ids") / id_bytes).cast("long").alias("doc_tokens")
    ids = F.substring(
        "ids", F.col("start") * id_bytes + 1, F.col("length") * id_bytes
    ).alias("ids")
    joined_df = tokenized_df.join(segments_df, "slot")
    joined_df = joined_df.select(
        "doc_id", "start", "length", doc_tokens, "sequence_id", "offset", ids
    )
    return joined_df.mapInArrow(cast_to_uint32, joined_df.schema.toNullable())
