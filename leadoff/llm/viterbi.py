"""Batched Viterbi decoding with a constant penalty for every label switch."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from leadoff.llm.arrays import sizes_to_offsets, concat_ranges


class Spans(NamedTuple):
    """Ordered runs of items with the same label; span `i` covers `starts[i]:ends[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    labels: np.ndarray


def decode_spans(
    blocks: Iterable[np.ndarray], offsets: np.ndarray, penalty: float
) -> Spans:
    """Return the spans that maximise the sum of `scores[label, item]` minus `penalty` per switch.

    Scores are streamed in `blocks` of consecutive items, and only two values per item are retained
    after each block. Sequence `s` covers items `offsets[s]:offsets[s + 1]`. Ties are broken in
    favour of not switching, then of the smaller label. A score of negative infinity disallows a
    label, but every item must allow at least one.
    """
    best_labels, span_starts = np.hstack(
        [np.empty((2, 0), np.int64), *_iter_backpointers(blocks, offsets, penalty)]
    )
    non_empty = offsets[1:] > offsets[:-1]
    seq_starts = offsets[:-1][non_empty]
    ends = offsets[1:][non_empty]
    span_batches = [np.empty((3, 0), np.int64)]
    while len(ends):
        starts = span_starts[ends - 1]
        span_batches.append(np.stack([starts, ends, best_labels[ends - 1]]))
        seq_starts, ends = seq_starts[starts > seq_starts], starts[starts > seq_starts]
    spans = np.hstack(span_batches)
    return Spans(*spans[:, np.argsort(spans[0])])


def _iter_backpointers(
    blocks: Iterable[np.ndarray], offsets: np.ndarray, penalty: float
) -> Iterator[np.ndarray]:
    """Yield the last label of the best path ending at each item, and the start of its span."""
    start = 0
    prev_path_scores = None
    prev_span_starts = None
    for scores in blocks:
        item_idx = np.arange(start, start + scores.shape[1], dtype=np.int32)
        local_offsets = np.unique(np.clip(offsets - start, 0, len(item_idx)))
        initial_span_starts = start
        if start not in offsets:
            switch_score = prev_path_scores.max() - penalty
            initial_span_starts = np.where(
                prev_path_scores < switch_score, start, prev_span_starts
            )
            scores = scores.copy()
            scores[:, 0] += np.maximum(prev_path_scores, switch_score)
        path_scores = _compute_path_scores(scores, local_offsets, penalty)
        # A label starts a new span whenever its path trailed the best one by more than the penalty.
        span_starts = np.zeros(path_scores.shape, np.int32)
        span_starts[:, 1:] = (path_scores < path_scores.max(axis=0) - penalty)[
            :, :-1
        ] * item_idx[1:]
        span_starts[:, local_offsets[:-1]] = item_idx[local_offsets[:-1]]
        span_starts[:, 0] = initial_span_starts
        span_starts = np.maximum.accumulate(span_starts, axis=1)
        best_labels = path_scores.argmax(axis=0)
        yield np.stack([best_labels, span_starts[best_labels, item_idx - start]])
        start = start + len(item_idx)
        prev_path_scores = path_scores[:, -1]
        prev_span_starts = span_starts[:, -1]


def _compute_path_scores(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the score of the best path ending at each item with each label.

    Items are packed in time-major order, longest sequence first, so a single slice operation
    advances all sequences by one step.
    """
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths))
    steps = concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = sizes_to_offsets(np.bincount(steps))
    packed_idx = step_offsets[steps] + np.repeat(ranks, lengths)
    path_scores = np.empty(scores.shape)
    path_scores[:, packed_idx] = scores
    boundaries = step_offsets.tolist()
    for prev_start, start, end in zip(boundaries, boundaries[1:], boundaries[2:]):
        prev_scores = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_scores, prev_scores.max(axis=0) - penalty
        )
    return path_scores.take(packed_idx, axis=1)
