"""Language identification with support for mixed-language texts.

A word's script restricts its candidates to the languages written in that script. Naive Bayes over
character unigrams and trigrams scores the word for each candidate, and Viterbi decoding with a
switch penalty segments the text into single-language spans. The model is trained on all texts,
hashes features into a fixed number of buckets, and stores only those observed in each language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.llm.arrays import (
    sizes_to_offsets,
    distinct,
    mix_bits,
    group_indices_by_value,
    concat_ranges,
    run_sums,
)
from leadoff.llm.frames import share_package, with_struct_fields
from leadoff.llm.scripts import N_SCRIPTS, NO_LETTER, get_script_ids
from leadoff.llm.viterbi import decode_spans
from leadoff.llm.words import BATCH_BYTES, Words, text_function, iter_text_slices

UNDETERMINED = "und"
_NUM_FEATURES = 2**17
# Minimum fraction of a language's words in a script for it to be a candidate for that script.
_MIN_SCRIPT_SHARE = 0.02
# Smoothing weight of the pooled, all-language distribution in each language's feature probabilities.
_POOLED_SHARE = 0.02
# Every letter appears in four features, which naive Bayes would treat as independent evidence.
_OVERLAP = 4
# Worker memory limits: word scores held at once, and languages counted at once.
_BLOCK_SCORES, _COUNTED_LANGUAGES = 2**22, 32
_RESULT_SCHEMA = (
    "struct<lang_pred: string, score: double,"
    " spans: array<struct<start: long, end: long, lang: string>>>"
)


class _WordVocabulary:
    """The distinct words in a batch of texts: word `i` maps to vocabulary entry `numbers[i]`.

    Entry `s` covers the letters `bounds[s]:bounds[s + 1]`, and its script is that of its first
    letter. `features` has one column per letter, with unigram and trigram hashes as its two rows.
    """

    def __init__(self, words: Words):
        unique_indices, self.numbers = distinct(words.hashes())
        joined_text = (
            b" ".join([b"", *words.spell(unique_indices), b""])
            .decode(errors="replace")
            .lower()
        )
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        scripts = get_script_ids(code_points)
        letter_indices = np.flatnonzero(scripts != NO_LETTER)
        self.bounds = np.searchsorted(
            letter_indices, np.flatnonzero(code_points == ord(" "))
        )
        self.lengths = np.diff(self.bounds)
        self.scripts = np.full(len(unique_indices), NO_LETTER)
        self.scripts[self.lengths > 0] = scripts[
            letter_indices[self.bounds[:-1][self.lengths > 0]]
        ]
        # Treat non-letters as word boundaries.
        codes = np.where(scripts == NO_LETTER, ord(" "), code_points).astype(np.uint64)
        trigrams = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
        ngrams = np.stack([codes[letter_indices], trigrams[letter_indices - 1]])
        self.features = (mix_bits(ngrams) & (_NUM_FEATURES - 1)).view(np.int64)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A model over any number of `languages`: sparse weights and a `candidates[language, script]` mask.

    `weights[language]` holds the indices of the features observed in that language, and each one's
    log-likelihood ratio against a language in which it was not observed.
    """

    languages: tuple[str, ...]
    weights: list[tuple[np.ndarray, np.ndarray]]
    candidates: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageIdentifier":
        """Train on every row with a `lang` and at least one letter in `text`, including duplicates."""
        share_package(docs.sparkSession)
        labelled_df = docs.select(F.col("lang").cast("string"), "text").dropna(
            subset="lang"
        )
        table = (
            labelled_df.mapInArrow(
                _count_features_by_language, "lang string, slot long, count double"
            )
            .groupBy("lang", "slot")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = sorted(table["lang"].unique().to_pylist()) or [UNDETERMINED]
        lang_ids = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
        slots = table["slot"].to_numpy()
        totals = table["count"].to_numpy()
        observed = [(np.empty(0, np.int32), np.empty(0))] * len(languages)
        pooled_probs = np.full(_NUM_FEATURES, 1 / _NUM_FEATURES)
        candidates = np.zeros((len(languages), N_SCRIPTS), bool)
        for lang_id, row_indices in group_indices_by_value(lang_ids):
            counts = np.bincount(
                slots[row_indices], totals[row_indices], _NUM_FEATURES + N_SCRIPTS
            )
            probs = _normalize_counts(counts[:_NUM_FEATURES])
            observed[lang_id] = np.flatnonzero(probs).astype(np.int32), probs[probs > 0]
            pooled_probs += probs / len(languages)
            candidates[lang_id] = (
                _normalize_counts(counts[_NUM_FEATURES:]) >= _MIN_SCRIPT_SHARE
            )
        candidates[:, ~candidates.any(axis=0)] = True
        scale = (1 - _POOLED_SHARE) / (_POOLED_SHARE * pooled_probs)
        weights = [
            (indices, np.log1p(probs * scale[indices]).astype(np.float32))
            for indices, probs in observed
        ]
        return cls(tuple(languages), weights, candidates)

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Add `spans`, `lang_pred` and `score` to every row, using only its `text`.

        A span assigns a `lang` to the words from `start` (inclusive) to `end` (exclusive). `lang_pred`
        is the language whose spans contain the most letters, with ties broken alphabetically. `score`
        is those spans' fraction of all letters, times the probability that they are in that language.

        Text that is null or has no letters gets 'und', score 0 and no spans, as does every text if
        there was no training data. Long texts are not truncated, and duplicate rows get the same
        result. Empty input gives empty output. Other columns are preserved unless an output column
        has the same name.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        label_udf = text_function(
            lambda texts: broadcast_model.value._label(texts, switch_penalty),
            _RESULT_SCHEMA,
            batch_bytes=BATCH_BYTES * 4 // max(len(self.languages), 4),
        )
        return with_struct_fields(docs, label_udf("text"))

    def _word_scores(self, vocab: _WordVocabulary, word_slice: slice) -> np.ndarray:
        """Score each word in each language, with -inf where its script rules the language out."""
        unique_indices, inverse = distinct(vocab.numbers[word_slice])
        vocab_ids = vocab.numbers[word_slice][unique_indices]
        lengths = vocab.lengths[vocab_ids]
        features = vocab.features.take(
            concat_ranges(vocab.bounds[vocab_ids], lengths), axis=1
        )
        scores = np.empty((len(self.languages), len(vocab_ids)))
        offsets = sizes_to_offsets(lengths)
        for row, (feature_indices, sparse_weights) in zip(scores, self.weights):
            dense_weights = np.zeros(_NUM_FEATURES, np.float32)
            dense_weights[feature_indices] = sparse_weights
            row[:] = run_sums(dense_weights[features].sum(axis=0), offsets) / _OVERLAP
        scores[~self.candidates[:, vocab.scripts[vocab_ids]]] = -np.inf
        return scores.take(inverse, axis=1)

    def _label(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        words = Words(texts, lower=True)
        vocab = _WordVocabulary(words)
        block_size = max(_BLOCK_SCORES // len(self.languages), 1)
        block_starts = range(0, words.bounds[-1], block_size)
        score_block = lru_cache(1)(
            lambda start: self._word_scores(vocab, slice(start, start + block_size))
        )
        starts, ends, labels = decode_spans(
            map(score_block, block_starts), words.bounds, switch_penalty
        )
        span_offsets = np.append(starts, words.bounds[-1])
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1

        letter_counts = np.zeros((len(texts), len(self.languages)))
        span_letter_counts = run_sums(vocab.lengths[vocab.numbers], span_offsets)
        np.add.at(letter_counts, (text_indices, labels), span_letter_counts)
        top_langs = letter_counts.argmax(axis=1)
        in_top_lang = np.repeat(labels == top_langs[text_indices], ends - starts)
        log_likelihoods = 0 * letter_counts
        for start in block_starts:
            masked_scores = np.where(
                in_top_lang[start : start + block_size], score_block(start), 0
            )
            offsets = np.clip(words.bounds - start, 0, masked_scores.shape[1])
            log_likelihoods += np.column_stack(
                [run_sums(row, offsets) for row in masked_scores]
            )
        log_odds = (
            log_likelihoods - log_likelihoods[np.arange(len(texts)), top_langs, None]
        )
        confidence = _normalize_counts(letter_counts).max(axis=1) * np.exp(
            -np.logaddexp.reduce(log_odds, axis=1)
        )

        has_prediction = letter_counts.any(axis=1) & (self.languages != (UNDETERMINED,))
        lang_names = pa.array(self.languages)
        relative_bounds = [
            starts - words.bounds[text_indices],
            ends - words.bounds[text_indices],
        ]
        spans = pa.StructArray.from_arrays(
            [*relative_bounds, lang_names.take(labels)], ["start", "end", "lang"]
        )
        span_mask = has_prediction[text_indices]
        fields = {
            "lang_pred": pc.if_else(
                has_prediction, lang_names.take(top_langs), UNDETERMINED
            ),
            "score": confidence * has_prediction,
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(starts[span_mask], words.bounds),
                spans.filter(span_mask),
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def _count_features_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's counts per language: feature counts, then word counts per script."""
    counts = defaultdict(lambda: np.zeros(_NUM_FEATURES + N_SCRIPTS))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_text_slices(texts):
                counts[language.as_py()] += _count_features_and_scripts(
                    _WordVocabulary(Words(texts[text_slice], lower=True))
                )
            if len(counts) > _COUNTED_LANGUAGES:
                yield _build_count_batch(*counts.popitem())
    yield from map(_build_count_batch, counts, counts.values())


def _build_count_batch(language: str, counts: np.ndarray) -> pa.RecordBatch:
    nonzero_slots = np.flatnonzero(counts)
    columns = {
        "lang": pa.repeat(language, len(nonzero_slots)),
        "slot": nonzero_slots,
        "count": counts[nonzero_slots],
    }
    return pa.record_batch(columns)


def _count_features_and_scripts(vocab: _WordVocabulary) -> np.ndarray:
    word_counts = np.bincount(vocab.numbers) * (vocab.lengths > 0)
    letter_weights = np.repeat(word_counts.astype(np.float64), vocab.lengths)
    feature_counts = sum(
        np.bincount(row, letter_weights, _NUM_FEATURES) for row in vocab.features
    )
    return np.concatenate(
        [feature_counts, np.bincount(vocab.scripts, word_counts, N_SCRIPTS)]
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
