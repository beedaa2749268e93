"""Substring deduplication: remove passages that occur more than once in a corpus.

Every window of consecutive words gets a 64-bit Rabin-Karp hash. Each batch of documents
deduplicates its hashes before the shuffle, which limits skew: a passage found in a third of all
documents costs its shard only one record per batch. Each shard then finds its duplicate hashes.
Those windows are regrouped by batch and merged into maximal intervals, which are removed from the
texts.

A second, independent hash guards against collisions. It determines the window's shard, and 16 of
its bits are shuffled with the first hash. Because shard size is bounded, the false positive rate
per window stays near 2**-59 at the default size, regardless of corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.llm.arrays import (
    hash_fields,
    mix_bits,
    concat_ranges,
    run_bounds,
    run_sums,
)
from leadoff.llm.blocks import BLOCK_SCHEMA, Exchange, decode_blocks
from leadoff.llm.columns import document_key
from leadoff.llm.frames import (
    left_join_lookup,
    prepare_lookup_table,
    estimate_shard_count,
    share_package,
    unique_column_name,
    with_struct_fields,
)
from leadoff.llm.words import Words, text_function, iter_text_slices

# Odd, so that it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_CHECK_BITS = 16
# Record layout: record type, batch id, word position within the batch, then either a window's hash
# and check bits or the two halves of a document key.
_DOCUMENT, _SINGLE, _REPEATED = range(3)
_INTERVALS_TYPE = "array<struct<start: long, end: long>>"
_MERGED_SCHEMA = f"key struct<id: long, content: long>, intervals {_INTERVALS_TYPE}"
_RESULT_TYPE = (
    f"struct<text: string, n_words: long, n_removed: long, removed: {_INTERVALS_TYPE}>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, shard_bytes: int = 8 * 2**20
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that occurs more than once.

    All occurrences are removed, including repeats within one document. Adds n_words (before
    removal), n_removed and `removed`, the half-open intervals [start, end) of word positions.
    The remaining text keeps its whitespace. Each shard handles windows from `shard_bytes` of text.

    Null text becomes an empty string. Texts shorter than a window are unchanged. Every row is a
    separate document regardless of id, so duplicate rows count as repeats of each other. Empty
    input gives empty output. Long texts are not truncated. Other columns are preserved unless
    an output column has the same name.
    """
    share_package(docs.sparkSession)
    exchange = Exchange(estimate_shard_count(docs, shard_bytes))
    # Windows are identified by position within a batch, so a retried task must form the same batches.
    keyed_df = docs.select(document_key().alias("key"), "text").select("key.*", "text")
    windows_df = keyed_df.sortWithinPartitions("id", "content").mapInArrow(
        lambda batches: _shuffle_write_windows(batches, window, exchange), BLOCK_SCHEMA
    )
    repeated_df = exchange.by_shard(windows_df).applyInArrow(
        lambda blocks: _emit_repeated_windows(decode_blocks(blocks), exchange),
        BLOCK_SCHEMA,
    )
    intervals_col = unique_column_name(docs, "intervals")
    intervals_df = (
        exchange.by_shard(repeated_df)
        .applyInArrow(
            lambda blocks: _merge_windows(decode_blocks(blocks), window), _MERGED_SCHEMA
        )
        .dropDuplicates(["key"])
        .toDF("key", intervals_col)
    )
    joined_df = left_join_lookup(
        docs,
        document_key(),
        prepare_lookup_table(intervals_df, width=4 * F.size(intervals_col) + 6),
    )
    return with_struct_fields(
        joined_df, text_function(_remove_intervals, _RESULT_TYPE)("text", intervals_col)
    ).drop(intervals_col)


def compute_window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Compute the polynomial hash of the window at each start, vectorized with prefix sums."""
    powers = np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(word_hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.cumulative_sum(word_hashes * powers, include_initial=True)
    return (prefix_sums[starts + window] - prefix_sums[starts]) * inverse_powers[starts]


def flag_duplicate_hashes(
    hashes: np.ndarray, check_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of duplicate (hash, check) pairs: all occurrences, and all but one each."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    is_candidate = np.zeros(len(hashes), bool)
    is_candidate[1:] = sorted_hashes[1:] == sorted_hashes[:-1]
    is_candidate[:-1] |= is_candidate[1:]
    candidates = order[is_candidate]
    candidates = candidates[np.lexsort([check_hashes[candidates], hashes[candidates]])]
    previous = candidates[:-1]
    current = candidates[1:]
    is_match = (hashes[previous] == hashes[current]) & (
        check_hashes[previous] == check_hashes[current]
    )
    is_redundant = np.zeros(len(hashes), bool)
    is_redundant[current[is_match]] = True
    is_repeated = is_redundant.copy()
    is_repeated[previous[is_match]] = True
    return is_repeated, is_redundant


def _shuffle_write_windows(
    batches: Iterator[pa.RecordBatch], window: int, exchange: Exchange
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )
    for batch_id, docs in enumerate(slices, TaskContext.get().partitionId() << 32):
        words = Words(docs["text"])
        doc_starts = words.bounds[:-1]
        keys = [docs[name].to_numpy() for name in ("id", "content")]
        records = np.stack(np.broadcast_arrays(_DOCUMENT, batch_id, doc_starts, *keys))
        yield exchange.send(records, hash_fields(records[1:2]))

        window_starts = concat_ranges(
            doc_starts, np.maximum(words.counts - window + 1, 0)
        )
        word_hashes = words.hashes()
        hashes = mix_bits(compute_window_hashes(word_hashes, window_starts, window))
        check_hashes = mix_bits(
            compute_window_hashes(hash_fields([word_hashes]), window_starts, window)
        )
        is_repeated, is_redundant = flag_duplicate_hashes(hashes, check_hashes)
        # Redundant occurrences are known duplicates, so zero their hashes and send them to any shard.
        record_types = np.where(is_repeated, _REPEATED, _SINGLE)
        payload = [
            values.view(np.int64) * ~is_redundant
            for values in (hashes, check_hashes >> 64 - _CHECK_BITS)
        ]
        records = np.stack(
            np.broadcast_arrays(record_types, batch_id, window_starts, *payload)
        )
        check_hashes[is_redundant] = hash_fields(records[1:3, is_redundant])
        yield exchange.send(records, check_hashes)


def _emit_repeated_windows(records: np.ndarray, exchange: Exchange) -> pa.Table:
    """Find one shard's repeated windows and repartition them, with document records, by batch."""
    record_types, _, _, hashes, check_bits = records
    window_indices = np.flatnonzero(record_types != _DOCUMENT)
    record_types[
        window_indices[
            flag_duplicate_hashes(hashes[window_indices], check_bits[window_indices])[0]
        ]
    ] = _REPEATED
    hashes[window_indices] = check_bits[window_indices] = 0
    records = records.compress(record_types != _SINGLE, axis=1)
    return pa.table(exchange.send(records, hash_fields(records[1:2])))


def _merge_windows(records: np.ndarray, window: int) -> pa.Table:
    """Merge overlapping or adjacent repeated windows per document. Expects complete batches."""
    record_types, batch_ids, positions, _, _ = records
    order = np.lexsort([2 * positions + (record_types != _DOCUMENT), batch_ids])
    is_window = record_types[order] != _DOCUMENT
    positions = positions[order]
    merges_with_next = is_window[1:] & is_window[:-1] & (np.diff(positions) <= window)
    first_windows = np.flatnonzero(is_window & ~np.append(False, merges_with_next))
    last_windows = np.flatnonzero(is_window & ~np.append(merges_with_next, False))

    doc_records = np.flatnonzero(~is_window)
    parent_docs = doc_records[np.searchsorted(doc_records, first_windows) - 1]
    endpoints = [
        positions[first_windows] - positions[parent_docs],
        positions[last_windows] + window - positions[parent_docs],
    ]
    offsets = run_bounds(parent_docs)
    keys = pa.StructArray.from_arrays(
        records[3:, order[parent_docs[offsets[:-1]]]], ["id", "content"]
    )
    intervals = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    return pa.table(
        {"key": keys, "intervals": pa.ListArray.from_arrays(offsets, intervals)}
    )


def _remove_intervals(texts: pa.Array, interval_lists: pa.Array) -> pa.Array:
    """Remove the word intervals from the texts, along with each interval's trailing whitespace."""
    words = Words(texts)
    intervals = interval_lists.flatten()
    text_indices = np.repeat(
        np.arange(len(texts)), interval_lists.value_lengths().fill_null(0)
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    start_words, end_words = (
        words.bounds[text_indices] + endpoint.to_numpy()
        for endpoint in intervals.flatten()
    )
    start_bytes = words.starts[start_words].tolist()
    end_bytes = np.append(words.starts, len(words.data))[end_words].tolist()
    cleaned_texts = []
    for lo, hi, text_start, next_text_start in zip(
        offsets, offsets[1:], words.origins, words.origins[1:]
    ):
        retained_spans = zip(
            [text_start, *end_bytes[lo:hi]], [*start_bytes[lo:hi], next_text_start - 1]
        )
        cleaned_texts.append(
            b"".join(words.data[start:stop] for start, stop in retained_spans)
        )
    fields = {
        "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": run_sums(end_words - start_words, offsets, np.int64),
        "removed": pa.ListArray.from_arrays(offsets, intervals),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
