"""Vectorised word splitting for batches of texts, without creating a Python object per word."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from leadoff.llm.arrays import sizes_to_offsets, mix_bits, slice_by_size, release_memory
from leadoff.llm.frames import share_package

BATCH_BYTES = 4 * 2**20
_SHORT_WORD_BYTES = 16
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LENGTH_SALTS = mix_bits(np.arange(1, _SHORT_WORD_BYTES + 2, dtype=np.uint64))


class Words:
    """The whitespace-delimited words of a batch of texts, stored as offsets into one buffer.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has words `bounds[t]:bounds[t + 1]`. `data`
    holds the UTF-8 encoded texts, each starting at `origins[t]` and followed by a space. A null
    text has no words. If `lower` is set, A-Z are lowercased.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        encoded = encode_utf8(texts)
        data = b" ".join([b"", *encoded, b" " * _SHORT_WORD_BYTES])
        self.data = data.lower() if lower else data
        self.codes = np.frombuffer(self.data, np.uint8)
        self.origins = (
            sizes_to_offsets(np.array([len(text) + 1 for text in encoded])) + 1
        )
        is_space = (self.codes == ord(" ")) | (
            (self.codes >= ord("\t")) & (self.codes <= ord("\r"))
        )
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spell(self, indices: np.ndarray) -> list[bytes]:
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end] for start, end in spans]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Short words, the common case, are read as two integers."""
        lengths = self.ends - self.starts
        read_lengths = np.minimum(lengths, _SHORT_WORD_BYTES)
        head_lengths = np.minimum(read_lengths, 8)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        head = uint64_view[self.starts] & _LOW_BYTE_MASKS[head_lengths]
        tail = (
            uint64_view[self.starts + 8] & _LOW_BYTE_MASKS[read_lengths - head_lengths]
        )
        hashes = mix_bits(mix_bits(head ^ _LENGTH_SALTS[read_lengths]) ^ tail)
        long_idx = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
        hashes[long_idx] = np.fromiter(
            map(xxhash.xxh64_intdigest, self.spell(long_idx)), np.uint64
        )
        return hashes


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, sized to bound the memory needed to process each slice."""
    release_memory()
    yield from slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)
    release_memory()


def text_function(
    compute: Callable[..., pa.Array], returns: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that runs `compute` on size-bounded slices of texts and extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = iter_text_slices(columns[0], batch_bytes)
        return pa.concat_arrays(
            [compute(*[column[part] for column in columns]) for part in slices]
        )

    share_package(SparkSession.active())
    return F.arrow_udf(apply, returns)
