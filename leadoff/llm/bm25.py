"""Word-level BM25: term extraction and a per-shard inverted index with exact top-k search.

A term is the 32-bit hash of a word, with A-Z lowercased and ASCII punctuation treated as spaces.
Weights are quantized to multiples of 1/64, so scores do not depend on summation order.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadoff.llm.arrays import (
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    run_bounds,
    run_sums,
)
from leadoff.llm.words import Words, encode_utf8

# Document frequencies are bucketed by this many leading hash bits to bound the table size.
TERM_HASH_BITS = 22
WEIGHT_STEPS, _WEIGHT_BITS = 64, 12
# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_POSTING_DTYPE = np.dtype([("document", np.int32), ("weight", np.float32)], align=True)
# Scanning one posting costs about as much as this many cells of a matrix product.
_CELLS_PER_POSTING = 160
# Limits on worker memory usage. They do not affect scores.
_MATRIX_CELLS = 2**23
_STEP_CELLS = 2**21
_STEP_POSTINGS = 2**18


class Terms(NamedTuple):
    """Text `t` has the distinct terms `hashes[bounds[t]:bounds[t + 1]]`, with frequencies `counts`."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Terms":
        normalized = pa.array(
            [text.translate(_PUNCTUATION_TO_SPACES) for text in encode_utf8(texts)],
            pa.large_binary(),
        )
        words = Words(normalized, lower=True)
        keys = np.sort(words.owners() << 32 | (words.hashes() >> 32).view(np.int64))
        run_offsets = run_bounds(keys)
        keys = keys[run_offsets[:-1]]
        counts = np.minimum(np.diff(run_offsets), 2**16 - 1)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
        return cls(keys.astype(np.uint32), counts.astype(np.uint16), offsets)

    @classmethod
    def of_rows(cls, rows: pa.Table | pa.RecordBatch, indices: np.ndarray) -> "Terms":
        """Deserialize the terms of the rows at `indices`, in that order."""
        hashes, counts = (
            b"".join([column[index].as_buffer() for index in indices.tolist()])
            for column in (rows["terms"], rows["counts"])
        )
        offsets = sizes_to_offsets(
            pc.binary_length(rows["terms"]).to_numpy()[indices] // 4
        )
        return cls(
            np.frombuffer(hashes, np.uint32), np.frombuffer(counts, np.uint16), offsets
        )

    def columns(self) -> dict[str, pa.Array]:
        """Serialize the terms to the binary columns that `of_rows` reads."""
        spans = list(zip(self.bounds, self.bounds[1:]))
        return {
            name: pa.array(
                [values[start:end].tobytes() for start, end in spans], pa.binary()
            )
            for name, values in (("terms", self.hashes), ("counts", self.counts))
        }


class CorpusStatistics(NamedTuple):
    """A corpus's document count, mean document length in words, and document frequencies."""

    size: int
    mean_length: float
    holders: np.ndarray

    def rarity(self, hashes: np.ndarray) -> np.ndarray:
        doc_freqs = np.minimum(self.holders[hashes >> 32 - TERM_HASH_BITS], self.size)
        return np.log1p((self.size - doc_freqs + 0.5) / (doc_freqs + 0.5))


class Bm25Index:
    """An inverted index of all terms in `documents`, with BM25 weights based on `corpus_stats`."""

    def __init__(self, documents: Terms, corpus_stats: CorpusStatistics):
        self.size = len(documents.bounds) - 1
        if self.size > 2 ** (32 - _WEIGHT_BITS):
            raise ValueError(f"{self.size} documents are too many for one shard")
        keys = np.empty((len(documents.hashes), 2), "<u4")
        for chunk in slice_by_size(np.diff(documents.bounds), _STEP_POSTINGS):
            term_slice = slice(
                documents.bounds[chunk.start], documents.bounds[chunk.stop]
            )
            keys[term_slice, 0], keys[term_slice, 1] = (
                _build_weighted_postings(documents, chunk, corpus_stats),
                documents.hashes[term_slice],
            )
        keys.view("<u8").ravel().sort()

        offsets = run_bounds(keys[:, 1])
        self._terms = pa.array(keys[offsets[:-1], 1])
        # A trailing empty posting list represents all terms that are not in this index.
        self._bounds = np.append(offsets, offsets[-1])
        self._holders = np.diff(self._bounds)
        # Overwrite the sort keys with the postings in place.
        keys.view(np.float32)[:, 1] = keys[:, 0] & 2**_WEIGHT_BITS - 1
        keys[:, 0] >>= _WEIGHT_BITS
        self._lists = memoryview(keys.view(np.uint64).ravel())

    def search(
        self, queries: Terms, own: np.ndarray, depth: int
    ) -> Iterator[np.ndarray]:
        """Yield arrays with rows (query, document, score) for each query's top `depth` documents.

        A query uses all of its terms and matches every document that shares at least one. Document
        `own[query]` is excluded unless that index is negative. Ties go to the earlier document.
        """
        for chunk, scores in self._scores(queries):
            indexed_queries = np.flatnonzero(own[chunk] >= 0)
            scores[indexed_queries, own[chunk][indexed_queries]] = 0
            query_indices, doc_indices = _top_k_indices(scores, depth)
            yield np.stack(
                [
                    query_indices + chunk.start,
                    doc_indices,
                    scores[query_indices, doc_indices].astype(int),
                ]
            )

    def _scores(self, queries: Terms) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of the queries with their `scores[query, document]` matrices.

        Terms shared by many queries and documents are scored with a dense matrix product, and the
        rest by scanning their posting lists.
        """
        term_ids = (
            pc.index_in(queries.hashes, self._terms)
            .fill_null(len(self._terms))
            .to_numpy()
        )
        scan_costs = self._holders * np.bincount(term_ids, minlength=len(self._holders))
        dense_terms = np.flatnonzero(
            scan_costs * _CELLS_PER_POSTING > self.size * (len(queries.bounds) - 1)
        )
        dense_terms = dense_terms[
            np.argsort(-scan_costs[dense_terms], kind="stable")[
                : _MATRIX_CELLS // self.size
            ]
        ]
        term_to_row = np.full(len(self._holders), -1, np.int32)
        term_to_row[dense_terms] = np.arange(len(dense_terms))
        weight_matrix = np.zeros((len(dense_terms), self.size), np.float32)
        for row, term_id in zip(weight_matrix, dense_terms[:, None]):
            row.put(*self._postings(term_id))

        for chunk in slice_by_size(
            np.diff(queries.bounds) + self.size + len(dense_terms), _STEP_CELLS
        ):
            terms_by_query = np.split(
                term_ids, queries.bounds[chunk.start : chunk.stop + 1]
            )[1:-1]
            # Rare terms map to row -1, so they all land in an extra last column that is ignored.
            query_matrix = np.zeros(
                (len(terms_by_query), len(dense_terms) + 1), np.float32
            )
            for query_vector, query_terms in zip(query_matrix, terms_by_query):
                query_vector[term_to_row[query_terms]] = 1
            scores = query_matrix[:, :-1] @ weight_matrix
            for row, query_terms in zip(scores, terms_by_query):
                np.add.at(
                    row, *self._postings(query_terms[term_to_row[query_terms] < 0])
                )
            yield chunk, scores

    def _postings(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document indices and weights of the terms' concatenated posting lists."""
        spans = zip(
            self._bounds[term_ids].tolist(), self._bounds[term_ids + 1].tolist()
        )
        postings = np.frombuffer(
            b"".join([self._lists[start:end] for start, end in spans]), _POSTING_DTYPE
        )
        return postings["document"], postings["weight"]


def _build_weighted_postings(
    documents: Terms, chunk: slice, corpus_stats: CorpusStatistics
) -> np.ndarray:
    """Pack the document index (high bits) and quantized weight (low bits) of each term in `chunk`."""
    offsets = documents.bounds[chunk.start : chunk.stop + 1]
    term_slice = slice(offsets[0], offsets[-1])
    terms_per_doc = np.diff(offsets)
    term_freqs = documents.counts[term_slice]
    doc_lengths = run_sums(term_freqs, offsets - offsets[0])
    length_norm = np.repeat(
        _K1 * (1 - _B + _B * doc_lengths / corpus_stats.mean_length), terms_per_doc
    )
    weights = (
        corpus_stats.rarity(documents.hashes[term_slice])
        * term_freqs
        * (_K1 + 1)
        / (term_freqs + length_norm)
    )
    quantized_weights = np.clip(
        np.rint(weights * WEIGHT_STEPS), 1, 2**_WEIGHT_BITS - 1
    ).astype(np.int64)
    return (
        np.repeat(np.arange(chunk.start, chunk.stop) << _WEIGHT_BITS, terms_per_doc)
        | quantized_weights
    )


def _top_k_indices(scores: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's `depth` highest positive scores."""
    thresholds = np.ones((len(scores), 1), np.float32)
    n_groups = 16 * depth
    if n_grouped_cols := scores.shape[1] // n_groups * n_groups:
        # At least `depth` scores reach the `depth`-th largest group maximum, so prune those below.
        group_maxima = (
            scores[:, :n_grouped_cols].reshape(len(scores), -1, n_groups).max(axis=1)
        )
        thresholds = np.maximum(
            np.partition(group_maxima, -depth)[:, -depth, None], thresholds
        )
    rows, columns = np.divmod(np.flatnonzero(scores >= thresholds), scores.shape[1])
    order = np.lexsort([-scores[rows, columns], rows])
    row_offsets = run_bounds(rows)
    top_k = order[
        concat_ranges(row_offsets[:-1], np.minimum(np.diff(row_offsets), depth))
    ]
    return rows[top_k], columns[top_k]
