"""Per-document text counts and the heuristic quality rules defined on them."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadoff.llm.arrays import distinct, hash_fields, run_sums
from leadoff.llm.frames import with_struct_fields
from leadoff.llm.words import Words, text_function

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Each rule is a SQL predicate over COUNT_COLUMNS that is true when a text fails. Failing a base
# rule drops the document. Host rules are too noisy for that and only count against its host.
BASE_RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = {
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add COUNT_COLUMNS to every row; all are 0 for a null or empty `text`.

    `word_chars` counts the code points in words, and `n_symbols` the characters in SYMBOLS.
    `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by a trigram that occurs more than once in the text.
    Trigrams are compared by 64-bit hash.
    """
    counts_udf = text_function(
        _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    return with_struct_fields(docs, counts_udf("text"))


def fails_any_rule(rules: Mapping[str, str]) -> Column:
    return F.expr(" OR ".join(f"({rule})" for rule in rules.values()) or "false")


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))

    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.origins))

    word_bytes = run_sums(words.ends - words.starts, words.bounds, np.int64)
    counts = [
        words.counts,
        word_bytes - count_bytes_per_text(words.codes >> 6 == 0b10),
        count_bytes_per_text(is_symbol.take(words.codes)),
        *_count_lines(texts),
        run_sums(_repeated_window_mask(words), words.bounds, np.int64),
    ]
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    text_indices = line_lists.value_parent_indices().to_numpy()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_ids = pc.dictionary_encode(lines).indices.to_numpy()
    first_indices, _ = distinct(
        (text_indices.astype(np.int64) * len(lines) + line_ids)[has_word]
    )
    n_lines = np.bincount(text_indices[has_word], minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        text_indices[has_word][first_indices], minlength=len(texts)
    )


def _repeated_window_mask(words: Words) -> np.ndarray:
    hashes = words.hashes()
    text_indices = words.owners()
    window_ends = np.arange(REPEAT_WINDOW - 1, len(hashes))
    window_ends = window_ends[
        text_indices[window_ends] == text_indices[window_ends - REPEAT_WINDOW + 1]
    ]
    lags = range(REPEAT_WINDOW)
    _, window_ids = distinct(
        hash_fields(
            [text_indices[window_ends], *[hashes[window_ends - lag] for lag in lags]]
        )
    )
    repeated_ends = window_ends[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(hashes), bool)
    for lag in lags:
        is_covered[repeated_ends - lag] = True
    return is_covered
