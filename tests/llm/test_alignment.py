"""Test cross-tokenizer alignment against an in-memory reference that encodes whole texts."""

import hashlib
import itertools
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadoff.llm import queries, spill_runs
from leadoff.llm.alignment import align_tokenizers
from leadoff.llm.token_groups import TokenizerPair
from leadoff.llm.tokens import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
# Synthetic texts that cover edge cases in both tokenizers.
EDGE_CASE_TEXTS = [
    " lead",
    "trail  ",
    "a \xa0 b \u3000 c",
    "x ▁y",
    "<s> <0x41>",
    "it 's\r\n 'll",
    " ",
]
ALPHABET = "  \n\t\r\xa0\x85\u3000'sthe.1é▁中\U0001f600<>\x00"


def paths() -> list[str]:
    return [tokenizer_file(name) for name in queries.ALIGNED_TOKENIZERS]


@cache
def plain_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(paths()[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=paths()[1])


@cache
def tokenizer_pair(memory: int) -> TokenizerPair:
    definition_path, model_path = map(Path, paths())
    return TokenizerPair(
        definition_path.read_text(encoding="utf-8"), model_path.read_bytes(), memory
    )


def align_one(text: str | None) -> tuple[list, list[tuple[int, int]]]:
    """Align a text byte by byte and return its groups (pairs of token ID lists) and links."""
    byte_tokenizer, sp_tokenizer = plain_tokenizers()
    b_ids = sp_tokenizer.encode(text or "")
    pieces = [sp_tokenizer.id_to_piece(b_id) for b_id in b_ids]
    piece_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(b_id)
            else piece.replace("▁", " ").encode()
        )
        for b_id, piece in zip(b_ids, pieces)
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], []
    a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    byte_to_token = [
        [n for n, token in enumerate(side) for _ in token]
        for side in (a_encoding.tokens, piece_bytes)
    ]
    overlaps = list(dict.fromkeys(zip(*byte_to_token, strict=True)))
    groups = []
    for (prev_i, prev_j), (i, j) in itertools.pairwise([(-1, -1), *overlaps]):
        if i != prev_i and j != prev_j:
            groups.append(([], []))
        groups[-1][0].extend([i][: i - prev_i])
        groups[-1][1].extend([j][: j - prev_j])
    a_ids = a_encoding.ids
    id_groups = [
        ([a_ids[i] for i in a_indices], [b_ids[j] for j in b_indices])
        for a_indices, b_indices in groups
    ]
    return id_groups, [(a_ids[i], b_ids[j]) for i, j in overlaps]


def format_groups(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def compute_reference_alignment(rows) -> tuple[list[tuple], list[tuple]]:
    aligned = [align_one(text) for _, text in rows]
    counts = Counter(pair for _, links in aligned for pair in set(links))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    doc_stats = [
        (
            doc_id,
            *[sum(len(group[side]) for group in groups) for side in (0, 1)],
            *(len(groups), len(links)),
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(counts[link] for link in links),
            format_groups(groups),
        )
        for (doc_id, _), (groups, links) in zip(rows, aligned)
    ]
    return doc_stats, [
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.none() | st.text(ALPHABET, max_size=25), min_size=1),
    st.sampled_from([40, 10**6]),
)
def test_per_word_encoding_preserves_groups_and_links(texts, memory):
    tokenizers = tokenizer_pair(memory)
    actual = tokenizers.group(pa.array(texts, pa.string()))
    expected = list(map(align_one, texts))
    assert tokenizers.by_word
    assert actual.groups.to_pylist() == [
        format_groups(groups) for groups, _ in expected
    ]
    assert actual.figures["n_links"].tolist() == [len(links) for _, links in expected]
    assert list(zip(actual.linked_a, actual.linked_b)) == [
        link for _, links in expected for link in links
    ]


def test_merge_sums_pair_counts_and_flags_tied_maxima():
    def build_run(*links: tuple[int, int, int]) -> bytes:
        (spill_run,) = spill_runs.build_spill_runs(
            spill_runs.encode_record_keys(*np.array(links).T)
        )
        return spill_run.pairs

    runs = [
        build_run((16, 7, 0), (16, 7, 0), (16, 8, 1), (32, 1, 1)),
        build_run((16, 8, 0), (16, 9, 0)),
    ]
    merged = spill_runs.merge([spill_runs.merge(runs), build_run((16, 7, 5))])
    pairs, counts, is_best = (
        column.tolist() for column in spill_runs.read_run_columns(merged)
    )
    assert [divmod(pair, 2**spill_runs.ID_BITS) for pair in pairs] == [
        *[(16, 7), (16, 8), (16, 9), (32, 1)]
    ]
    assert (counts, is_best) == ([2, 2, 1, 1], [True, True, False, True])


@pytest.mark.parametrize("sizes", [{}, {"spill_bytes": 2_000, "fan_in": 3}])
def test_documents_and_pairs_match_brute_force(spark, sizes):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS, 100),
        *[(n, generate_text(n % 30, 90)) for n in range(40)],
    ]
    aligned = align_tokenizers(documents(spark, rows), *paths(), **sizes)
    expected_stats, expected_pairs = compute_reference_alignment(rows)
    assert collect_sorted_rows(aligned.documents, *COLUMNS, "groups") == sort_rows(
        expected_stats
    )
    assert collect_sorted_rows(
        aligned.pairs, "a_id", "b_id", "documents", "is_best"
    ) == sort_rows(expected_pairs)


def test_handles_batch_exceeding_spill_row_index_limit(spark, configured):
    docs = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "'a' AS text"
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "100000"}):
        aligned = align_tokenizers(docs, *paths()).documents
        assert aligned.groupBy("n_best", "count_sum").count().collect() == [
            (1, 70_000, 70_000)
        ]


def test_texts_without_tokens_return_zero_counts_and_no_pairs(spark):
    aligned = align_tokenizers(
        documents(spark, [(1, None), (2, ""), (3, "▁")]), *paths()
    )
    assert sorted(aligned.documents.collect()) == [
        (n, 0, 0, 0, 0, 0, 0, "") for n in (1, 2, 3)
    ]
    assert aligned.pairs.collect() == []


def test_alignment_job_returns_sha256_of_groups(spark, tiny, tmp_path):
    table = pq.read_table(f"{tiny}/documents.parquet", columns=["doc_id", "text"])
    rows = [*zip(*table.to_pydict().values()), (-1, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (*stats, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *stats, groups in compute_reference_alignment(rows)[0]
    ]
    result = queries.tokenizer_alignment(spark, str(tmp_path))
    assert result.dtypes == [
        *[(name, "bigint") for name in COLUMNS],
        ("groups_sha256", "string"),
    ]
    assert collect_sorted_rows(result, *result.columns) == sort_rows(expected)
