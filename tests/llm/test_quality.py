"""Tests for the quality classifier against a reference formula and on held-out documents."""

import math
import string

import numpy as np
import pyarrow as pa
import pytest

from leadoff.llm.quality import QualityModel, document_statistics
from leadoff.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    split_words,
)

LABEL_COLUMNS = {"doc_id": "long", "quality": "int"}


def sample(doc_id: int) -> tuple[int, str]:
    """Return a (doc_id, text) row: prose for even IDs, one of three corruptions for odd IDs."""
    words = generate_text(doc_id, 60 + doc_id % 7 * 40).split()
    corrupted = {
        1: "!! ".join(words).upper(),
        3: " | ".join(words),
        5: " ".join(words[:4] * 40),
    }
    return doc_id, corrupted.get(doc_id % 6, " ".join(words))


TRAINING_ROWS = [sample(doc_id) for doc_id in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in TRAINING_ROWS]
    ignored_labels = [
        labels[0],
        (None, 1),
        (-1, None),
        (-2, 7),
        (-3, 0),
        (-3, 1),
        (888, 1),
    ]
    docs_df = documents(spark, TRAINING_ROWS + EDGE_CASE_ROWS)
    return QualityModel.fit(
        docs_df,
        create_small_dataframe(spark, labels + ignored_labels, LABEL_COLUMNS),
        shrinkage=0.1,
    )


def test_document_statistics_match_python_reference():
    def compute_statistics(text: str) -> list[float]:
        words = split_words(text)
        punctuation = ".,;:?'\"()-"
        symbols = set(string.punctuation) - set(punctuation)
        trigrams = [*zip(words, words[1:], words[2:])]
        n_words = len(words) + 10
        n_bytes = len(text.encode()) + 61
        char_classes = string.ascii_uppercase, string.digits, punctuation, symbols, "\n"
        counts = [
            sum(word[0] in string.punctuation for word in words),
            sum(word[-1] in symbols for word in words),
            sum(word == next_word for word, next_word in zip(words, words[1:])),
            *[len(items) - len(set(items)) for items in (words, trigrams)],
        ]
        ratios = [sum(map(text.count, chars)) / n_bytes for chars in char_classes]
        ratios += [count / n_words for count in counts]
        sizes = n_words, (len("".join(words).encode()) + 50) / n_words
        return [
            *map(math.log, sizes),
            *[math.asin(math.sqrt(ratio)) for ratio in ratios],
        ]

    texts = [text for _, text in (*TRAINING_ROWS[:12], *EDGE_CASE_ROWS)] + [
        "a a (b) 42,\n#c c# a a (b)"
    ]
    expected = [compute_statistics(text or "") for text in texts]
    np.testing.assert_allclose(document_statistics(pa.array(texts)), expected)


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark, model):
    train_features = document_statistics(pa.array([text for _, text in TRAINING_ROWS]))
    shrinkage_target = np.diag(np.maximum(train_features.var(axis=0), 1e-3))
    texts, scores = zip(
        *collect_sorted_rows(
            model.score(documents(spark, EDGE_CASE_ROWS)), "text", "score"
        )
    )
    assert len(texts) == len(EDGE_CASE_ROWS)
    test_features = np.vstack(
        [document_statistics(pa.array([text], pa.string())) for text in texts]
    )

    def log_density(class_features: np.ndarray) -> np.ndarray:
        covariance = 0.9 * np.cov(class_features.T, bias=True) + 0.1 * shrinkage_target
        deviations = test_features - class_features.mean(axis=0)
        distances = np.einsum(
            "ij,ji->i", deviations, np.linalg.solve(covariance, deviations.T)
        )
        return -(distances + np.linalg.slogdet(covariance)[1]) / 2

    log_good = log_density(train_features[::2])
    log_bad = log_density(train_features[1::2])
    np.testing.assert_allclose(
        scores, np.exp(log_good - np.logaddexp(log_good, log_bad)), rtol=1e-6
    )


def test_keeps_unseen_prose_and_drops_unseen_low_quality_text(spark, model):
    holdout_rows = [sample(doc_id) for doc_id in range(700, 760)]
    corrupted_tail_row = (999, f"{holdout_rows[0][1]} {sample(1)[1] * 20}")
    filtered_df = model.keep_good(documents(spark, [*holdout_rows, corrupted_tail_row]))
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        holdout_rows[::2]
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1)], 1), ([(0, 0), (1, 0)], 0)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, TRAINING_ROWS[:2])
    constant_model = QualityModel.fit(
        docs_df, create_small_dataframe(spark, labels, LABEL_COLUMNS)
    )
    assert collect_sorted_rows(constant_model.score(docs_df), "score") == [(score,)] * 2
