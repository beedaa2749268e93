"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian over document-level features. Good prose clusters tightly,
while low-quality text deviates in many directions, which per-class covariances capture and a linear
classifier does not. Fitting is a single aggregation of per-class moments over all labelled rows.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.llm.arrays import mix_bits, run_sums
from leadoff.llm.frames import BROADCAST_VALUES, settle
from leadoff.llm.words import Words, text_function
from leadoff.operators.joins import lookup_join

STATISTIC_NAMES = (
    "word_count",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "words_without_initial",
    "words_ending_in_symbol",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)
# Punctuation found in ordinary prose. Any other ASCII punctuation counts as a symbol.
_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _PUNCTUATION)
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    _SYMBOLS,
    "\n",
)
# Smooth ratios with pseudo-counts of plain text so that short texts don't produce extreme values.
_PLAIN_WORDS, _PLAIN_BYTES = 10, 60
_MIN_VARIANCE = 1e-3

_batched_text_function = partial(text_function, batch_bytes=2**20)


@dataclass(frozen=True)
class Gaussian:
    """One class's distribution. `whitener` is its covariance's cached inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return self.log_prior + np.log(self.whitener.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A classifier with one Gaussian per label seen in training: 0 for low quality, 1 for good."""

    classes: dict[int, Gaussian]

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1
    ) -> "QualityModel":
        """Fit the model on documents whose doc_id has a `quality` of 0 or 1 in `labels`.

        Each covariance is shrunk by `shrinkage` towards the diagonal of overall variances, which
        keeps it invertible with few rows or constant features. Null ids, other label values and ids
        with conflicting labels are ignored. Labels are deduplicated; documents are not.
        """
        if not 0 < shrinkage <= 1:
            raise ValueError("shrinkage must be above 0 and at most 1")
        valid_labels = settle(
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
            .filter(F.col("label").isin(0, 1))
        )
        if valid_labels.count() <= BROADCAST_VALUES:
            # A broadcast semi join skips featurizing unlabelled documents without shuffling text.
            docs = docs.join(F.broadcast(valid_labels), "doc_id", "left_semi")
        features_udf = _batched_text_function(_statistics_lists, "array<double>")
        features_df = docs.select("doc_id", features_udf("text").alias("point"))
        moments = _class_moments(
            lookup_join(features_df, valid_labels, ["doc_id"], "inner")
        )
        return cls(_fit_gaussians(moments, shrinkage) if moments else {})

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if len(self.classes) < 2:
            return np.full(len(texts), float(next(iter(self.classes), 0.5)))
        features = document_statistics(texts)
        log_odds = self.classes[1].log_density(features) - self.classes[0].log_density(
            features
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that each text is good.

        Null text is scored as empty text. A model trained on a single class always returns that
        label, and one trained on no data returns 0.5. Long texts are not truncated, and duplicate
        rows get the same score. Empty input gives empty output. An existing `score` column is
        replaced; all other columns are preserved.
        """
        score_udf = _batched_text_function(
            lambda texts: pa.array(self.probabilities(texts)), "double"
        )
        return docs.withColumn("score", score_udf("text"))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least `threshold`, unchanged."""

        def meets_threshold(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts) >= threshold)

        return docs.filter(_batched_text_function(meets_threshold, "boolean")("text"))


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute the STATISTIC_NAMES features per text: log of sizes, arcsine square root of ratios."""
    words = Words(texts)
    n_words = words.counts + _PLAIN_WORDS
    n_bytes = np.diff(words.origins) + _PLAIN_BYTES
    word_bytes = (
        run_sums(words.ends - words.starts, words.bounds) + _PLAIN_BYTES - _PLAIN_WORDS
    )

    char_positions = np.flatnonzero(
        _character_mask("".join(_CHARACTER_CLASSES), words.codes)
    )
    char_offsets = np.searchsorted(char_positions, words.origins)
    char_codes = words.codes[char_positions]
    char_counts = [
        run_sums(_character_mask(chars, char_codes), char_offsets)
        for chars in _CHARACTER_CLASSES
    ]

    hashes = words.hashes()
    text_indices = words.owners()
    is_doubled = (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    trigram_hashes = mix_bits(mix_bits(hashes[:-2]) ^ hashes[1:-1]) ^ hashes[2:]
    in_same_text = text_indices[2:] == text_indices[:-2]
    word_counts = [
        run_sums(
            _character_mask(string.punctuation, words.codes[words.starts]), words.bounds
        ),
        run_sums(_character_mask(_SYMBOLS, words.codes[words.ends - 1]), words.bounds),
        np.bincount(text_indices[1:][is_doubled], minlength=len(texts)),
        _count_repeats(hashes, text_indices, len(texts)),
        _count_repeats(
            trigram_hashes[in_same_text], text_indices[2:][in_same_text], len(texts)
        ),
    ]
    ratios = [count / n_bytes for count in char_counts] + [
        count / n_words for count in word_counts
    ]
    sizes = [n_words, word_bytes / n_words]
    return np.column_stack([*np.log(sizes), *np.arcsin(np.sqrt(ratios))])


def _character_mask(characters: str, codes: np.ndarray) -> np.ndarray:
    table = bytes(chr(code) in characters for code in range(256))
    return np.frombuffer(codes.tobytes().translate(table), bool)


def _count_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate hashes within each text, excluding first occurrences."""
    index_bits = n_texts.bit_length()
    keys = np.sort(
        text_indices.astype(np.uint64) << (64 - index_bits) | hashes >> index_bits
    )
    duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount(
        (duplicate_keys >> (64 - index_bits)).astype(np.int64), minlength=n_texts
    )


def _statistics_lists(texts: pa.Array) -> pa.Array:
    features = document_statistics(texts)
    return pa.ListArray.from_arrays(
        np.arange(len(features) + 1) * len(STATISTIC_NAMES), features.ravel()
    )


def _class_moments(labelled_df: DataFrame) -> dict[int, np.ndarray]:
    """Sum the outer products x x' per label, where x is the feature vector with a 1 prepended."""
    augmented_df = labelled_df.select("label", F.array_prepend("point", 1.0).alias("x"))
    # A plain explode would make Spark compute the features a second time to filter out empty arrays.
    exploded_df = augmented_df.select(
        "label", "x", F.posexplode_outer("x").alias("row", "factor")
    )
    sums = [
        F.sum(F.col("factor") * F.col("x")[i]) for i in range(len(STATISTIC_NAMES) + 1)
    ]
    rows = sorted(
        exploded_df.groupBy("label", "row").agg(F.array(*sums).alias("sums")).collect()
    )
    labels = {row.label for row in rows}
    return {
        int(label): np.array([r.sums for r in rows if r.label == label])
        for label in labels
    }


def _fit_gaussians(
    moments: dict[int, np.ndarray], shrinkage: float
) -> dict[int, Gaussian]:
    total_count, _, overall_covariance = _summarize_moments(sum(moments.values()))
    shrinkage_target = np.diag(np.maximum(overall_covariance.diagonal(), _MIN_VARIANCE))
    classes = {}
    for label, sums in moments.items():
        count, mean, covariance = _summarize_moments(sums)
        cholesky_factor = np.linalg.cholesky(
            (1 - shrinkage) * covariance + shrinkage * shrinkage_target
        )
        classes[label] = Gaussian(
            mean, np.linalg.inv(cholesky_factor), np.log(count / total_count)
        )
    return classes


def _summarize_moments(sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Derive the count, mean and covariance from a moment matrix."""
    count = sums[0, 0]
    mean = sums[0, 1:] / count
    return count, mean, sums[1:, 1:] / count - np.outer(mean, mean)
