"""NumPy helpers shared by the corpus operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_fields(fields: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays of 64-bit integers into one hash per index."""
    hashes = np.uint64(0x9E3779B97F4A7C15)
    for field in fields:
        hashes = mix_bits(hashes + field.view(np.uint64))
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, then the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size into one array."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each run of rows. The runs must cover all rows and may be empty."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and each value's factorized code."""
    codes, uniques = pd.factorize(values)
    indices = np.empty(len(uniques), np.int64)
    indices[codes] = np.arange(len(values))
    return indices, codes


def group_indices_by_value(values: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return each distinct integer with the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    offsets = run_bounds(values[order]).tolist()
    return [
        (int(values[order[start]]), order[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `max_size`; a larger item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, since their allocators cannot share it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
