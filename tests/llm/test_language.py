"""Test language identification: Viterbi decoding, scripts, spans and edge cases."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadoff.llm import language
from leadoff.llm.arrays import sizes_to_offsets
from leadoff.llm.language import LanguageIdentifier
from leadoff.llm.viterbi import decode_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_sorted_rows,
)

ALPHABETS = {"aa": "etaoinshr", "bb": "eäuzgkcht", "cc": "оеаинтсрв"}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(n, 300, ALPHABETS[lang]), lang)
        for n in range(6)
        for lang in ALPHABETS
    ]
    return LanguageIdentifier.fit(
        documents(spark, [*rows, *EDGE_CASE_ROWS, (9, "12", "xx")])
    )


@settings(database=None, deadline=None)
@given(
    st.integers(0, 999),
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 6),
)
def test_viterbi_path_score_matches_brute_force_optimum(seed, lengths, penalty):
    rng = np.random.default_rng(seed)
    offsets = sizes_to_offsets(np.array(lengths))
    scores = rng.integers(-5, 5, (3, offsets[-1])).astype(float)
    scores[rng.integers(0, 3, offsets[-1]), np.arange(offsets[-1])] = -np.inf

    def score_path(start: int, labels) -> float:
        n_switches = np.count_nonzero(np.diff(labels))
        return (
            sum(scores[label, start + n] for n, label in enumerate(labels))
            - penalty * n_switches
        )

    block_size = 1 + seed % 25
    blocks = [
        scores[:, offset : offset + block_size]
        for offset in range(0, offsets[-1], block_size)
    ]
    spans = decode_spans(blocks, offsets, penalty)
    labels = np.repeat(spans.labels, spans.ends - spans.starts)
    for start, length in zip(offsets, lengths):
        best_score = max(
            score_path(start, path)
            for path in itertools.product(range(3), repeat=length)
        )
        assert score_path(start, labels[start : start + length]) == best_score


def test_segments_mixed_text_but_ignores_isolated_same_script_word(spark, identifier):
    def build_text(*segments: tuple[str, int]) -> str:
        return " ".join(
            generate_text(50 + n, size, ALPHABETS[lang])
            for n, (lang, size) in enumerate(segments)
        )

    mixed_text = build_text(("aa", 30), ("bb", 80), ("aa", 20))
    same_script_text = f"{build_text(('aa', 30))} zug {build_text(('aa', 30))}"
    cross_script_text = build_text(("aa", 30), ("cc", 1), ("aa", 30))
    result = identifier.identify(
        documents(spark, enumerate([mixed_text, same_script_text, cross_script_text]))
    )
    _, languages, scores, spans = zip(
        *collect_sorted_rows(result, "doc_id", "lang_pred", "score", "spans")
    )
    assert languages == ("bb", "aa", "aa")
    assert 0.5 < scores[0] < 0.7 and scores[1] == pytest.approx(1)
    assert [[tuple(span.values()) for span in doc_spans] for doc_spans in spans] == [
        [(0, 30, "aa"), (30, 110, "bb"), (110, 130, "aa")],
        [(0, 61, "aa")],
        [(0, 30, "aa"), (30, 31, "cc"), (31, 61, "aa")],
    ]


def test_language_is_undetermined_iff_text_has_no_letters(spark, identifier):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 € ²"), (2, "ไทย"), (3, "1 " * 30_000 + "нет")]
    result = identifier.identify(documents(spark, rows))
    predictions = collect_sorted_rows(result, "text", "lang_pred", "score", "spans")
    assert len(predictions) == len(rows) and identifier.languages == tuple(ALPHABETS)
    for text, language, score, spans in predictions:
        if any(map(str.isalpha, text or "")):
            assert language in ALPHABETS and 0 < score <= 1 and spans
        else:
            assert (language, score, spans) == ("und", 0, [])
    predictions_by_text = {text: prediction for text, *prediction in predictions}
    assert predictions_by_text["ไทย"][:2] == ["aa", pytest.approx(1 / 3)]
    assert predictions_by_text[rows[-1][1]][0] == "cc"


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = LanguageIdentifier.fit(documents(spark, []))
    assert (
        collect_sorted_rows(empty_model.identify(documents(spark, [])), "lang_pred")
        == []
    )
    result = empty_model.identify(documents(spark, [(1, "word"), (2, None)]))
    assert collect_sorted_rows(result, "lang_pred", "score") == [("und", 0)] * 2


def test_word_score_matches_naive_bayes_probability(spark):
    def extract_features(text: str) -> list[str]:
        return [
            f
            for w in text.split()
            for n, c in enumerate(w)
            for f in (c, f" {w} "[n : n + 3])
        ]

    texts = {"aa": "the then hen net ten the", "bb": "ente hut tun nett und"}
    counts = {lang: Counter(extract_features(text)) for lang, text in texts.items()}

    def compute_likelihood(word: str, lang: str) -> float:
        frequencies = [
            {
                n: lang_counts[f] / lang_counts.total()
                for n, lang_counts in counts.items()
            }
            for f in extract_features(word)
        ]
        smoothed = (
            0.98 * freq[lang] + 0.02 * (sum(freq.values()) / 2 + 2**-17)
            for freq in frequencies
        )
        return math.prod(smoothed) ** (1 / 4)

    words = ["then", "net", "nett", "unten", "e", "tee", "hunt"]
    model = LanguageIdentifier.fit(
        documents(spark, [(0, text, n) for n, text in texts.items()])
    )
    result = model.identify(documents(spark, enumerate(words)))
    for word, lang, score in collect_sorted_rows(result, "text", "lang_pred", "score"):
        likelihoods = {name: compute_likelihood(word, name) for name in texts}
        assert lang == max(likelihoods, key=likelihoods.get)
        assert score == pytest.approx(
            likelihoods[lang] / sum(likelihoods.values()), rel=1e-5
        )


def test_distinguishes_300_languages(spark):
    # Synthetic languages with disjoint five-character alphabets.
    alphabets = {
        f"l{n}": "".join(chr(0x4E00 + 5 * n + k) for k in range(5)) for n in range(300)
    }
    train_rows, test_rows = (
        [
            (0, generate_text(seed, 20, alphabet), lang)
            for lang, alphabet in alphabets.items()
        ]
        for seed in (1, 2)
    )
    result = LanguageIdentifier.fit(documents(spark, train_rows)).identify(
        documents(spark, test_rows)
    )
    assert collect_sorted_rows(result, "lang", "lang_pred") == collect_sorted_rows(
        result, "lang", "lang"
    )


def test_long_text_labels_are_independent_of_block_size(identifier, monkeypatch):
    segments = [
        generate_text(n, 700, ALPHABETS[lang])
        for n, lang in enumerate([*ALPHABETS] * 5)
    ]
    texts = pa.array([segments[0], None, " ".join(segments), segments[1]])
    expected = identifier._label(texts, 12.0)
    monkeypatch.setattr(language, "_BLOCK_SCORES", 1_000)
    actual = identifier._label(texts, 12.0)
    assert (
        actual.field("spans") == expected.field("spans")
        and len(expected[2]["spans"]) == 15
    )
    np.testing.assert_allclose(actual.field("score"), expected.field("score"))
