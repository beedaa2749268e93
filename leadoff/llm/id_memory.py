"""A word-to-token-id cache that avoids tokenizing the same word repeatedly."""

from collections.abc import Callable

import numpy as np

from leadoff.llm.arrays import sizes_to_offsets, distinct, concat_ranges
from leadoff.llm.words import Words

# Maps a list of words to their concatenated token ids and the number of ids per word.
type Encode = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class TokenIdCache:
    """Caches token ids by 64-bit word hash. Resets once cached words plus ids exceed `capacity`."""

    def __init__(self, encode: Encode, id_type: np.dtype, capacity: int):
        self._encode = encode
        self._id_type = id_type
        self._capacity = capacity
        self._forget()

    def ids_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words, and the per-word offsets into them."""
        entries = self._entries(words)
        starts = self._bounds[entries]
        sizes = self._bounds[entries + 1] - starts
        return self._ids[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)

    def _forget(self) -> None:
        """Reset the cache. `_hashes[i]` maps to entry e = `_numbers[i]`, with ids at `_bounds[e]`."""
        self._hashes = np.array([np.iinfo(np.uint64).max])
        self._numbers = np.zeros(1, np.int32)
        self._bounds = np.zeros(2, np.int32)
        self._ids = np.empty(0, self._id_type)

    def _entries(self, words: Words) -> np.ndarray:
        """Return each word's cache entry index, encoding and inserting any cache misses."""
        if len(self._hashes) + len(self._ids) > self._capacity:
            self._forget()
        hashes = words.hashes()
        unique_indices, inverse = distinct(hashes)
        unique_indices = unique_indices[np.argsort(hashes[unique_indices])]
        slots = np.searchsorted(self._hashes, hashes[unique_indices])
        entries = self._numbers[slots]
        is_miss = self._hashes[slots] != hashes[unique_indices]
        if is_miss.any():
            entries[is_miss] = len(self._hashes) + np.arange(is_miss.sum())
            ids, sizes = self._encode(words.spell(unique_indices[is_miss]))
            ends = self._bounds[-1] + np.cumsum(sizes)
            self._ids = np.concatenate([self._ids, ids.astype(self._id_type)])
            self._bounds = np.concatenate([self._bounds, ends], dtype=np.int32)
            self._hashes = np.insert(
                self._hashes, slots[is_miss], hashes[unique_indices[is_miss]]
            )
            self._numbers = np.insert(self._numbers, slots[is_miss], entries[is_miss])

        unique_entries = np.empty_like(entries)
        unique_entries[inverse[unique_indices]] = entries
        return unique_entries[inverse]
