"""Lookup tables from 64-bit hashes to a few counts, stored as sorted arrays in mappable files.

Each shard is one Arrow file. A directory indexed by the leading bits of the hash points into the
sorted array, which therefore stores only the remaining bits. The lowest few are implied by the
shard id and are omitted too, so all 64 bits still take part in a match. There are few distinct rows
of counts, so they are dictionary-encoded. The dictionary indices and the low bits of the hashes are
bit-packed.

Files are memory-mapped if their directory is mounted on the worker, so its processes share them.
Files in any other filesystem that Arrow supports are read into a small cache, which is only
suitable for tasks that each access a few shards.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from leadoff.llm.arrays import (
    sizes_to_offsets,
    distinct,
    hash_fields,
    group_indices_by_value,
)
from leadoff.llm.blocks import assign_shards

# Half of the default Linux limit on memory mappings per process.
MAX_MAPPED_FILES = 32_768
_ENTRIES_PER_BUCKET = 8


@dataclass(frozen=True)
class ShardedHashTable:
    """A table with `width` counts per entry, stored in the directory at `uri`.

    An empty shard has no file. A missing file is an error unless `has_empty_shards` is set.
    """

    uri: str
    shards: int
    width: int
    has_empty_shards: bool

    @property
    def mounted(self) -> bool:
        return self.uri.startswith("file:")

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return `counts[field, i]` for each `hashes[i]`, with zeros for missing hashes."""
        unique_indices, inverse = distinct(hashes)
        hashes = hashes[unique_indices]
        counts = np.zeros((len(hashes), self.width), np.int64)
        for shard_id, indices in group_indices_by_value(
            assign_shards(hashes, self.shards)
        ):
            if shard := self._shard(shard_id):
                found, shard_counts = shard.look_up(
                    hashes[indices], self.shards, self.width
                )
                counts[indices[found]] = shard_counts
        return counts.take(inverse, axis=0).T

    def _shard(self, shard_id: int) -> "_Shard | None":
        load = _mmap_shard if self.mounted else _fetch_shard
        try:
            return load(_shard_uri(self.uri, shard_id))
        except FileNotFoundError:
            if self.has_empty_shards:
                return None
            raise


@dataclass(frozen=True)
class _Shard:
    """The arrays of one shard.

    For each entry, `tails` holds the 32 hash bits after the bucket prefix, and `endings` packs the
    hash's low bits followed by the entry's row index in `counts`.
    """

    directory: np.ndarray
    tails: np.ndarray
    endings: np.ndarray
    counts: np.ndarray

    def look_up(
        self, hashes: np.ndarray, shards: int, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search each hash's bucket, returning a mask of the hashes found and their counts."""
        counts = self.counts.reshape(-1, width)
        bucket_bits = (len(self.directory) - 1).bit_length() - 1
        row_bits = _row_bits(len(counts))
        buckets, tails, low_bits = _split_hashes(hashes, bucket_bits, shards)
        starts, ends = (
            self.directory[idx].astype(np.int64) for idx in (buckets, buckets + 1)
        )
        entries = _binary_search_last(
            lambda idx: self.tails.take(idx, mode="clip") <= tails, starts, ends
        )
        found = (starts < ends) & (self.tails.take(entries, mode="clip") == tails)
        endings = _bit_unpack(self.endings, entries)
        # Hashes rarely share both a bucket and a tail; only then are the low bits searched too.
        if len(overshot := np.flatnonzero(found & (endings >> row_bits > low_bits))):

            def is_at_or_before_target(idx: np.ndarray) -> np.ndarray:
                low_bits_le_target = (
                    _bit_unpack(self.endings, idx) >> row_bits <= low_bits[overshot]
                )
                return low_bits_le_target | (self.tails[idx] < tails[overshot])

            refined_entries = _binary_search_last(
                is_at_or_before_target, starts[overshot], entries[overshot] + 1
            )
            found[overshot] = self.tails[refined_entries] == tails[overshot]
            endings[overshot] = _bit_unpack(self.endings, refined_entries)
        found &= endings >> row_bits == low_bits
        return found, counts.take(endings[found] & 2**row_bits - 1, axis=0)


def write_shard(
    uri: str, shard_id: int, hashes: np.ndarray, counts: np.ndarray, shards: int
) -> None:
    """Write the distinct hashes and their `counts[field, entry]` as shard `shard_id` of `shards`.

    The write is idempotent.
    """
    order = np.argsort(hashes)
    bucket_bits = max(1, (len(hashes) // _ENTRIES_PER_BUCKET).bit_length())
    buckets, tails, low_bits = _split_hashes(hashes[order], bucket_bits, shards)
    unique_indices, row_ids = distinct(hash_fields(counts))
    shard = _Shard(
        directory=sizes_to_offsets(
            np.bincount(buckets, minlength=2**bucket_bits)
        ).astype(np.uint32),
        tails=tails,
        endings=_bit_pack(low_bits << _row_bits(len(unique_indices)) | row_ids[order]),
        counts=counts[:, unique_indices].T.ravel(),
    )
    columns = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in vars(shard).items()
    }
    batch = pa.record_batch(columns)
    filesystem, path = _resolve_filesystem(_shard_uri(uri, shard_id))
    filesystem.create_dir(os.path.dirname(path))
    temp_path = f"{path}.{uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, path)


def _split_hashes(
    hashes: np.ndarray, bucket_bits: int, shards: int
) -> tuple[np.ndarray, ...]:
    """Split each hash into its bucket (leading `bucket_bits`), tail (next 32 bits) and low bits.

    Hashes in one shard are at least `shards` apart, so no two differ only in the bits below that,
    and those bits are dropped.
    """
    implied_bits = shards.bit_length() - 1
    mask = 2 ** (32 - bucket_bits) - 1
    tails = (hashes >> (32 - bucket_bits)).astype(np.uint32)
    low_bits = ((hashes & mask) >> implied_bits).view(np.int64)
    return (hashes >> (64 - bucket_bits)).view(np.int64), tails, low_bits


def _binary_search_last(
    predicate: Callable[[np.ndarray], np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the last index in each range where `predicate` is true, or the range's start if none."""
    indices = starts
    last_indices = np.maximum(ends - 1, starts)
    for power in reversed(range(int((last_indices - starts).max()).bit_length())):
        candidates = np.minimum(indices + 2**power, last_indices)
        indices = indices + (candidates - indices) * predicate(candidates)
    return indices


def _row_bits(n_rows: int) -> int:
    return (n_rows - 1).bit_length()


def _bit_pack(values: np.ndarray) -> np.ndarray:
    """Pack integers below 2^56 at the bit width of the largest, storing that width in the last byte."""
    width = int(values.max(initial=0)).bit_length()
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    return np.append(np.packbits(bits, bitorder="little"), np.uint8([0] * 7 + [width]))


def _bit_unpack(packed: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Unpack the integers at `indices`. An index past the end gives an unspecified value."""
    width = int(packed[-1])
    words = np.ndarray(len(packed) - 7, "<i8", packed, strides=1)
    bit_offsets = indices * width
    return (
        words[np.minimum(bit_offsets >> 3, len(words) - 1)] >> (bit_offsets & 7)
        & 2**width - 1
    )


def _shard_uri(uri: str, shard_id: int) -> str:
    return f"{uri}/{shard_id}.arrow"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


@lru_cache(maxsize=MAX_MAPPED_FILES)
def _mmap_shard(uri: str) -> _Shard:
    with pa.memory_map(_resolve_filesystem(uri)[1]) as source:
        return _read(source)


@lru_cache(maxsize=32)
def _fetch_shard(uri: str) -> _Shard:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as source:
        return _read(source)


def _read(source: pa.NativeFile) -> _Shard:
    batch = pa.ipc.open_file(source).get_batch(0)
    return _Shard(
        **{name: batch[name].values.to_numpy() for name in batch.column_names}
    )
