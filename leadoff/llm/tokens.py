"""Encode texts as token ids using a `tokenizers` definition.

If the tokenizer discards whitespace and encodes each word independently, a worker tokenizes each
distinct word only once and caches the result.
"""

import gc
import itertools
import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from leadoff.llm.arrays import sizes_to_offsets
from leadoff.llm.columns import WHITESPACE
from leadoff.llm.id_memory import TokenIdCache
from leadoff.llm.words import Words, encode_utf8

# Sample words used to detect whether a word's tokens depend on the surrounding text.
_PROBE_WORDS = ("The", "cat's", "42", "(naïve)", "of", "the", "end.", "The")
# A rare character inserted between words so that many can be encoded in one call.
_WORD_DELIMITER = "\x7f"
_WORDS_PER_CALL = 128


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes batches of texts, caching at most `cache_size` words and ids across batches."""

    def __init__(self, definition: str, cache_size: int = 20_000_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._id_type = np.min_scalar_type(self.vocabulary_size)
        self._memory = TokenIdCache(self._encode_new, self._id_type, cache_size)
        self._divider = self._ids(_WORD_DELIMITER)
        per_word_ids = [token for word in _PROBE_WORDS for token in self._ids(word)]
        joined_ids = [
            self._ids(sep.join(_PROBE_WORDS)) for sep in (*WHITESPACE, WHITESPACE)
        ]
        self.by_word = len(self._divider) == 1 and all(
            ids == per_word_ids for ids in joined_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's offsets into it."""
        if not self.by_word:
            ids, sizes = self._encode_each(encode_utf8(texts))
            return ids, sizes_to_offsets(sizes)
        words = Words(texts)
        ids, word_offsets = self._memory.ids_of(words)
        return ids, word_offsets[words.bounds]

    def _encode_new(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = zip(
            *map(self._encode_words, itertools.batched(words, _WORDS_PER_CALL))
        )
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = f" {_WORD_DELIMITER} ".encode().join(words).decode(errors="replace")
        ids = np.array(self._ids(joined), self._id_type)
        is_delimiter = ids == self._divider[0]
        if is_delimiter.sum() != len(words) - 1:
            return self._encode_each(words)
        boundaries = np.concatenate([[-1], np.flatnonzero(is_delimiter), [len(ids)]])
        return ids[~is_delimiter], np.diff(boundaries) - 1

    def _encode_each(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts)
        encoded = [np.array(self._ids(text), self._id_type) for text in decoded]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return TextEncoder(definition)


def release_encoder() -> None:
    """Release the per-process encoder and its word cache to free memory for later steps."""
    if worker_encoder.cache_info().currsize:
        worker_encoder.cache_clear()
        gc.collect()
