"""Align a batch of texts across two tokenizers: byte-level BPE (side A) and SentencePiece (B).

Both sides encode the text with a leading space. Token boundaries shared by both sides split the
tokens into *groups*, and two tokens whose byte spans overlap form a *link*.
"""

import itertools
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadoff.llm.arrays import sizes_to_offsets
from leadoff.llm.id_memory import TokenIdCache
from leadoff.llm.words import Words

# An id's six digits and a separator fit in eight bytes.
MAX_IDS = 10**6
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The UTF-8 lead bytes of all control characters and whitespace.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
# Used to detect whether tokenization depends on context across spaces.
_PROBE_TEXT = (
    "The cat's  42 (naïve)\n of the end. \t In the   United States of America, I am"
)
# Separators after a serialized id: same side continues, side B starts, next group, end of text.
_SEPARATORS = (",", "|", ";", "")


class TokenGroups(NamedTuple):
    """Per-text counts (`figures`) and serialized `groups`, plus each link's ids in text order."""

    figures: dict[str, np.ndarray]
    groups: pa.Array
    linked_a: np.ndarray
    linked_b: np.ndarray


class _TextSegments(Words):
    """Texts split at single spaces before words if `cut`, else whole. Segments follow a space."""

    def __init__(self, texts: pa.Array, cut: bool):
        super().__init__(texts)
        is_space = self.codes == ord(" ")
        is_start = np.zeros(len(self.codes), bool)
        if cut:
            is_printable = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)
            is_start[2:] = (
                ~is_space[:-2] & is_space[1:-1] & is_printable.take(self.codes[2:])
            )
        is_start[self.origins] = True
        boundaries = np.flatnonzero(is_start)
        is_nonempty = np.diff(boundaries) > 1
        self.starts = boundaries[:-1][is_nonempty]
        self.ends = boundaries[1:][is_nonempty] - 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)


class TokenizerPair:
    """Encodes with a `tokenizers` definition and a SentencePiece model, without special tokens.

    A text's tokens are stored as one list of *combined ids*: for each group, its A ids followed by
    its B ids offset by A's vocabulary size. If neither tokenizer uses context across spaces, each
    distinct word is encoded once, and at most `cache_size` words and ids are cached.
    """

    def __init__(self, definition: str, model: bytes, cache_size: int = 12_000_000):
        self._a = Tokenizer.from_str(definition)
        self._b = SentencePieceProcessor(model_proto=model)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._spellings = _byte_level_vocab_bytes(self._a), _sentencepiece_vocab_bytes(
            self._b
        )
        if max(map(len, self._spellings)) > MAX_IDS:
            raise ValueError(f"a vocabulary may have at most {MAX_IDS} ids")
        self._first_b = len(self._spellings[0])
        self._sizes = np.array(
            [len(token) for vocab in self._spellings for token in vocab], np.int32
        )
        ids = [token_id for vocab in self._spellings for token_id in range(len(vocab))]
        self._written = np.array(
            [f"{token_id}{sep}" for token_id in ids for sep in _SEPARATORS], "S8"
        )
        self._memory = TokenIdCache(self._encode, np.dtype(np.int32), cache_size)
        full_text_ids, per_word_ids = (
            self._marks(pa.array([_PROBE_TEXT]), cut)[0] for cut in (False, True)
        )
        self.by_word = len(full_text_ids) > 0 and np.array_equal(
            full_text_ids, per_word_ids
        )

    def group(self, texts: pa.Array) -> TokenGroups:
        """Align each text's tokens. Texts that are null, empty or fail to round-trip have none."""
        combined_ids, offsets = self._marks(texts, self.by_word)
        is_b = combined_ids >= self._first_b
        a_ids = combined_ids[~is_b]
        b_ids = combined_ids[is_b]
        a_offsets = sizes_to_offsets(~is_b)[offsets]

        separator_indices = np.zeros(len(combined_ids), np.int32)
        separator_indices[:-1] = (is_b[:-1] != is_b[1:]) * (is_b[:-1] + np.int8(1))
        separator_indices[offsets[1:][np.diff(offsets) > 0] - 1] = _SEPARATORS.index("")
        n_groups = np.diff(sizes_to_offsets(is_b & (separator_indices > 0))[offsets])
        padded = self._written.take(combined_ids * len(_SEPARATORS) + separator_indices)
        spans = itertools.pairwise(offsets.tolist())
        groups = [
            padded[start:end].tobytes().translate(None, b"\0") for start, end in spans
        ]

        # Each byte span between consecutive token boundaries lies in exactly one token per side.
        a_ends = np.cumsum(self._sizes.take(a_ids))
        b_ends = np.cumsum(self._sizes.take(b_ids))
        boundary_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        boundary_flags[a_ends] = 1
        boundary_flags[b_ends] += 2
        boundary_flags = boundary_flags[boundary_flags > 0]
        linked_a, linked_b = (
            ids.take(np.cumsum(is_end, dtype=np.int32) - is_end)
            for ids, is_end in (
                (a_ids, boundary_flags & 1),
                (b_ids - self._first_b, boundary_flags >> 1),
            )
        )
        n_a = np.diff(a_offsets)
        n_b = np.diff(offsets - a_offsets)
        counts = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "n_links": n_a + n_b - n_groups,
        }
        return TokenGroups(counts, pa.array(groups, pa.string()), linked_a, linked_b)

    def _marks(self, texts: pa.Array, cut: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated combined ids of all texts and the per-text offsets."""
        segments = _TextSegments(texts, cut)
        combined_ids, offsets = self._memory.ids_of(segments)
        sizes = np.diff(offsets[segments.bounds])
        is_valid = (
            np.diff(sizes_to_offsets(np.diff(offsets) == 0)[segments.bounds]) == 0
        )
        return (
            combined_ids if is_valid.all() else combined_ids[np.repeat(is_valid, sizes)]
        ), sizes_to_offsets(sizes * is_valid)

    def _encode(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return combined ids and per-segment counts (0 if either side fails to round-trip)."""
        texts = [segment.decode(errors="replace") for segment in segments]
        ids_by_side = (
            [
                ids
                for batch in itertools.batched(texts, 1024)
                for ids in self._a_ids(batch)
            ],
            self._b.encode(texts, num_threads=1),
        )
        for id_lists, vocab in zip(ids_by_side, self._spellings):
            for index in _find_decode_mismatches(id_lists, vocab, segments):
                ids_by_side[0][index] = ids_by_side[1][index] = []
        a_ids, b_ids = (
            np.fromiter(itertools.chain.from_iterable(id_lists), np.int32)
            for id_lists in ids_by_side
        )
        b_ids += self._first_b
        token_ends = [np.cumsum(self._sizes[ids]) for ids in (a_ids, b_ids)]
        group_indices = np.searchsorted(
            np.intersect1d(*token_ends, assume_unique=True), np.concatenate(token_ends)
        )
        combined_ids = np.concatenate([a_ids, b_ids])[
            np.argsort(group_indices, kind="stable")
        ]
        return combined_ids, sum(
            np.fromiter(map(len, id_lists), np.int64) for id_lists in ids_by_side
        )

    def _a_ids(self, texts: Sequence[str]) -> list[list[int]]:
        prefixed_texts = [f" {text}" for text in texts]
        return [
            encoding.ids
            for encoding in self._a.encode_batch_fast(
                prefixed_texts, add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def worker_pair(definition: str, model: bytes) -> TokenizerPair:
    """Return the worker process's TokenizerPair, so its word cache is reused across tasks."""
    return TokenizerPair(definition, model)


def _find_decode_mismatches(
    id_lists: list[list[int]], vocab: list[bytes], segments: list[bytes]
) -> list[int]:
    """Return the indices of id lists that do not decode to their segment with a leading space."""
    return [
        index
        for index, (ids, segment) in enumerate(zip(id_lists, segments))
        if b"".join([vocab[token_id] for token_id in ids]) != b" " + segment
    ]


def _byte_level_vocab_bytes(tokenizer: Tokenizer) -> list[bytes]:
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(non_printable_bytes, 0x100))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]


def _sentencepiece_vocab_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(len(model)))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in pieces
    ]
