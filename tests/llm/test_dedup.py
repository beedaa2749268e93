"""Test exact, line and substring deduplication against plain Python references."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadoff.llm import frames
from leadoff.llm.columns import WHITESPACE
from leadoff.llm.exact_dedup import (
    RepeatFilter,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from leadoff.llm.line_dedup import drop_repeated_lines
from leadoff.llm.substring_dedup import flag_duplicate_hashes, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    lower_ascii,
    generate_text,
    collect_sorted_rows,
    split_words,
)


def max_non_null(ids) -> int | None:
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch, configured):
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "BROADCAST_VALUES", -1)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("max_blocks", [1, 1_000])
def test_finds_exact_duplicates_regardless_of_filter_saturation(spark, max_blocks):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, f"Text {n % 150}") for n in range(200)],
        (300, "TEXT 7"),
    ]
    rows += [(301, "text 7 "), (302, "É"), (303, "é")]
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256(lower_ascii(text).encode()).hexdigest()].append(
            doc_id
        )
    docs = documents(spark, rows)

    flagged_df = find_exact_duplicates(docs, max_blocks)
    assert collect_sorted_rows(flagged_df, *flagged_df.columns) == sort_rows(
        (doc_id, max_non_null(ids), len(ids), doc_id == max_non_null(ids), digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    )
    deduped_df = drop_exact_duplicates(docs, max_blocks)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_rows(
        (max_non_null(ids),) for ids in ids_by_digest.values()
    )


def test_nearly_all_unique_rows_pass_the_filter_without_a_shuffle(spark):
    text = F.expr("string(if(id % 3 = 0, 0, id))")
    digests_df = spark.range(9_000).select("id", F.sha2(text, 256).alias("text_sha256"))
    unique_df, _ = RepeatFilter.of(digests_df, max_blocks=50).split(
        digests_df, "text_sha256"
    )
    assert (
        "Exchange hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )
    unique_ids = [row.id for row in unique_df.collect()]
    assert all(row_id % 3 for row_id in unique_ids) and len(unique_ids) > 0.97 * 6_000


def test_repeated_lines_are_kept_only_in_document_with_max_id(spark, either_join):
    rng = random.Random(3)
    line_pool = [f"line {n}" for n in range(60)] + [
        "",
        "ÄÖÜß",
        "\tLINE 1\r",
        "line 1 ",
        "Été 1",
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=5))) for n in [*range(40), None, None, 7]
    ]
    rows += [*EDGE_CASE_ROWS, *[(77, "one holder")] * 4, (78, "line 1\nline 1\n")]
    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in lower_ascii(text).split("\n"):
            ids_by_line[line.strip(WHITESPACE)].add(doc_id)

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        lines = (text or "").split("\n")
        keys = [lower_ascii(line).strip(WHITESPACE) for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 5
            or len(ids_by_line[key]) < 3
            or max_non_null(ids_by_line[key]) == doc_id
        ]
        return doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)

    result = drop_repeated_lines(documents(spark, rows), min_length=5, min_documents=3)
    expected = sort_rows(build_expected_row(*row) for row in rows)
    assert (
        collect_sorted_rows(result, "doc_id", "text", "n_lines", "n_dropped")
        == expected
    )


@pytest.mark.parametrize("window", [1, 6])
def test_every_word_in_a_repeated_window_is_removed(spark, either_join, window):
    rng = random.Random(4)
    rows = [(n, " ".join(rng.choices("abcA", k=rng.randint(0, 40)))) for n in range(60)]
    rows += [
        *EDGE_CASE_ROWS,
        *[
            (n, f"{generate_text(n, 9)} {generate_text(0, 12)}")
            for n in range(100, 130)
        ],
    ]

    def extract_ngrams(text: str | None) -> list[tuple]:
        return list(zip(*[split_words(text)[n:] for n in range(window)]))

    counts = Counter(ngram for _, text in rows for ngram in extract_ngrams(text))

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if counts[ngram] > 1
        ]
        removed_indices = {start + n for start in starts for n in range(window)}
        boundaries = sorted(removed_indices ^ {index + 1 for index in removed_indices})
        removed_spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        kept_words = [
            word
            for index, word in enumerate(split_words(text))
            if index not in removed_indices
        ]
        return (
            doc_id,
            len(split_words(text)),
            len(removed_indices),
            removed_spans,
            kept_words,
        )

    result = remove_repeated_passages(
        documents(spark, rows), window, shard_bytes=50_000
    )
    actual = collect_sorted_rows(
        result, "doc_id", "n_words", "n_removed", "removed", "text"
    )
    expected = sort_rows(build_expected_row(*row) for row in rows)
    assert sort_rows((*row[:-1], split_words(row[-1])) for row in actual) == expected


@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 2))))
def test_second_hash_resolves_first_hash_collisions(hash_pairs):
    is_repeated, is_redundant = flag_duplicate_hashes(
        *np.array(hash_pairs, np.uint64).reshape(-1, 2).T
    )
    counts = Counter(hash_pairs)
    assert is_repeated.tolist() == [counts[pair] > 1 for pair in hash_pairs]
    assert sorted(
        hash_pairs[index] for index in np.flatnonzero(~is_redundant)
    ) == sorted(counts)


def test_passage_removal_preserves_remaining_whitespace(spark):
    rows = [
        (1, " Title\n\nx y z\nrest,\tof it\n"),
        (2, "intro\nx  y z"),
        (3, "left\n alone "),
    ]
    result = remove_repeated_passages(documents(spark, rows), window=3)
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (1, " Title\n\nrest,\tof it\n"),
        (2, "intro\n"),
        rows[2],
    ]
