"""The rows and features that a seed picks for a tree.

They are the ones that MLlib picks, so a seed gives the same model here as with `GBTClassifier`.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np

# About so many generators step side by side, which keeps their states in the processor's cache.
_NUM_GENERATORS = 2**14


def derive_sample_seed(seed: int) -> int:
    """The seed of the sample that cut points are taken from."""
    return int(_advance_states(_init_rng_states([seed])).astype(np.int32)[0])


def draw_row_sample_masks(
    seed: int, partition: int, n_rows: int, rounds: int, share: float
) -> np.ndarray:
    """Bit `r % 8` of `[r // 8, i]` says whether round `r` takes a partition's training row `i`.

    The rows are cut into runs that are drawn side by side, each from the state at its first row.
    """
    first = seed + partition + 1
    doublings = (n_rows * rounds // _NUM_GENERATORS).bit_length()
    run = 2**doublings
    bits = np.empty((math.ceil(n_rows / run), run, (rounds + 7) // 8), np.uint8)
    leap = _advance_states(_advance_states(1 << np.arange(64, dtype=np.uint64)))
    for _ in range(doublings):
        leap = _jump_ahead(leap, leap)
    starts = _init_rng_states(range(first, first + rounds))[None]
    while len(starts) < len(bits):
        starts = np.vstack([starts, _jump_ahead(starts, leap)])
        leap = _jump_ahead(leap, leap)
    for place, lots in zip(range(run), _iter_uniforms(starts[: len(bits)])):
        bits[:, place] = np.packbits(lots < share, axis=1, bitorder="little")
    return np.ascontiguousarray(bits.reshape(-1, bits.shape[2])[:n_rows].T)


class FeatureSampler:
    """Draws `size` of `n_features` for one node of a tree after the other."""

    def __init__(self, seed: int, n_features: int, size: int):
        self._n_features, self._size = n_features, size
        halves = _iter_java_random_ints(seed)
        self._node_seeds = ((high << 32) + low for high, low in zip(halves, halves))

    def take(self, n_nodes: int) -> np.ndarray:
        chosen = np.tile(np.arange(self._size + 1), (n_nodes, 1))
        later = range(self._size, self._n_features)
        for feature, lots in zip(
            later, _iter_uniforms(_init_rng_states(islice(self._node_seeds, n_nodes)))
        ):
            # The last column takes the features that replace none.
            places = np.minimum((lots * (feature + 1)).astype(int), self._size)
            chosen[np.arange(n_nodes), places] = feature
        return chosen[:, :-1]


def _iter_java_random_ints(seed: int) -> Iterator[int]:
    """The 32-bit numbers of `java.util.Random`."""
    state = seed ^ 0x5DEECE66D
    while True:
        state = (state * 0x5DEECE66D + 11) % 2**48
        yield (state >> 16 ^ 2**31) - 2**31


def _iter_uniforms(states: np.ndarray) -> Iterator[np.ndarray]:
    """The numbers of SQL's `rand`, from many states of its generator at once."""
    while True:
        high = _advance_states(states)
        states = _advance_states(high)
        yield ((high & 2**26 - 1) << 27 | states & 2**27 - 1).view(np.int64) * 2.0**-53


def _init_rng_states(seeds: Iterable[int]) -> np.ndarray:
    words = (
        np.array([seed % 2**64 for seed in seeds], ">u8").view("<u4").reshape(-1, 2).T
    )
    low = _murmur3(words, 0x3C074A61)
    return _murmur3(words, low).astype(np.uint64) << 32 | low


def _advance_states(states: np.ndarray) -> np.ndarray:
    states = states ^ states << 21
    states ^= states >> 35
    states ^= states << 4
    return states


def _jump_ahead(states: np.ndarray, leap: np.ndarray) -> np.ndarray:
    """Take many steps at once. They only shift and xor, so `leap[i]` can stand for bit `i`."""
    landed = np.zeros_like(states)
    for bit, image in enumerate(leap):
        landed ^= (states >> bit & 1) * image
    return landed


def _murmur3(words: np.ndarray, mixed: np.ndarray | int) -> np.ndarray:
    for word in words * 0xCC9E2D51:
        mixed = mixed ^ (word << 15 | word >> 17) * 0x1B873593
        mixed = (mixed << 13 | mixed >> 19) * 5 + 0xE6546B64
    mixed = mixed ^ 4 * len(words)
    mixed = (mixed ^ mixed >> 16) * 0x85EBCA6B
    mixed = (mixed ^ mixed >> 13) * 0xC2B2AE35
    return mixed ^ mixed >> 16
