"""Build and merge sorted, compressed spill runs of (token pair, document) records.

A pair packs an A id and a B id into one integer, with A in the upper bits, so pairs sort by A id
and then B id. A run is an Arrow stream of zstd-compressed pages, which a merge reads one at a time.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from leadoff.llm.arrays import run_bounds

ID_BITS, DOCUMENT_BITS = 20, 16
# Records are partitioned by the last digit of their A id in this base.
RADIX = 16
_PAIR_BITS = 2 * ID_BITS
_PAGE_RECORDS = 2**13
_OPTIONS = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
_PAIR_COUNTS_SCHEMA = pa.schema(
    {"pair": pa.int64(), "documents": pa.int64(), "is_best": pa.bool_()}
)


class SpillRun(NamedTuple):
    """The run-length encoded records of one radix partition.

    `pairs` holds each pair with its document frequency. `postings` holds the delta-encoded document
    indices in the same order, each with the pair's frequency in that document.
    """

    digit: int
    pairs: bytes
    postings: bytes


def encode_record_keys(
    a_ids: np.ndarray, b_ids: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Pack each link into an integer key that sorts by radix digit, pair and document."""
    a_ids = a_ids.astype(np.int64)
    return (
        (a_ids % RADIX << ID_BITS | a_ids) << ID_BITS | b_ids
    ) << DOCUMENT_BITS | doc_indices


def build_spill_runs(keys: np.ndarray) -> Iterator[SpillRun]:
    """Sort record keys in place and yield one run per non-empty radix partition."""
    keys.sort()
    partition_offsets = np.searchsorted(
        keys, np.arange(RADIX + 1) << _PAIR_BITS + DOCUMENT_BITS
    )
    for digit in np.flatnonzero(np.diff(partition_offsets)).tolist():
        partition_keys = keys[partition_offsets[digit] : partition_offsets[digit + 1]]
        key_offsets = run_bounds(partition_keys)
        unique_keys = partition_keys[key_offsets[:-1]]
        pairs = unique_keys >> DOCUMENT_BITS & 2**_PAIR_BITS - 1
        pair_offsets = run_bounds(pairs)
        pair_counts = pa.table(
            {"pair": pairs[pair_offsets[:-1]], "documents": np.diff(pair_offsets)}
        )
        doc_deltas = np.diff(unique_keys.astype(np.uint16), prepend=np.uint16(0))
        link_counts = np.diff(key_offsets)
        postings = pa.table(
            {
                "step": doc_deltas,
                "links": link_counts.astype(np.min_scalar_type(link_counts.max())),
            }
        )
        yield SpillRun(
            digit,
            _written(pair_counts.schema, pair_counts.to_batches(_PAGE_RECORDS)),
            _written(postings.schema, postings.to_batches()),
        )


def merge(runs: Sequence[bytes]) -> bytes:
    """Merge runs, summing document counts per pair and flagging each A id's most frequent pairs."""
    pages = (
        pa.record_batch(list(zip(*page)), _PAIR_COUNTS_SCHEMA)
        for page in batched(
            _sum_pairs_and_flag_max(heapq.merge(*map(_iter_pair_counts, runs))),
            _PAGE_RECORDS,
        )
    )
    return _written(_PAIR_COUNTS_SCHEMA, pages)


def read_run_columns(run: bytes) -> list[np.ndarray]:
    return [column.to_numpy() for column in pa.ipc.open_stream(run).read_all().columns]


def compute_document_contributions(
    merged_columns: Sequence[np.ndarray], run: SpillRun
) -> dict[str, np.ndarray]:
    """Compute per-document partial sums over the run's links, given the merged run's columns."""
    all_pairs, doc_counts, is_best = merged_columns
    (pairs, run_doc_counts), (doc_deltas, link_counts) = read_run_columns(
        run.pairs
    ), read_run_columns(run.postings)
    pair_indices = np.searchsorted(all_pairs, pairs)
    doc_indices = np.cumsum(doc_deltas, dtype=np.uint16).astype(np.intp)
    sums = np.zeros((2, doc_indices.max() + 1), np.int64)
    for total, values in zip(
        sums, (is_best[pair_indices].astype(np.int64), doc_counts[pair_indices])
    ):
        np.add.at(total, doc_indices, np.repeat(values, run_doc_counts) * link_counts)
    linked_docs = np.flatnonzero(sums[1])
    return {
        "place": linked_docs,
        "n_best": sums[0, linked_docs],
        "count_sum": sums[1, linked_docs],
    }


def _iter_pair_counts(run: bytes) -> Iterator[tuple[int, int]]:
    for page in pa.ipc.open_stream(run):
        yield from zip(
            page["pair"].to_numpy().tolist(), page["documents"].to_numpy().tolist()
        )


def _sum_pairs_and_flag_max(
    records: Iterable[tuple[int, int]],
) -> Iterator[tuple[int, int, bool]]:
    """Sum sorted records by pair, buffering each A id's pairs to flag those with the max count."""
    get_count = itemgetter(1)
    pair_totals = (
        (pair, sum(map(get_count, group)))
        for pair, group in groupby(records, itemgetter(0))
    )
    for _, a_id_pairs in groupby(pair_totals, lambda record: record[0] >> ID_BITS):
        a_id_pairs = list(a_id_pairs)
        max_count = max(map(get_count, a_id_pairs))
        yield from (
            (pair, doc_count, doc_count == max_count) for pair, doc_count in a_id_pairs
        )


def _written(schema: pa.Schema, pages: Iterable[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema, options=_OPTIONS) as writer:
        for page in pages:
            writer.write(page)
    return sink.getvalue().to_pybytes()
