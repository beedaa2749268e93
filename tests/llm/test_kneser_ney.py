"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from leadoff.llm.arrays import hash_fields
from leadoff.llm.blocks import assign_shards
from leadoff.llm.hash_arrays import ShardedHashTable, write_shard
from leadoff.llm.kneser_ney import KneserNey
from leadoff.llm.ngram_counts import tokenize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    collect_sorted_rows,
    split_words,
)

START, END = " start", " end"
METRIC_COLUMNS = ("n_tokens", "n_known", "base_score", "score", "perplexity")


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [*[START] * (order - 1), *split_words(lower_ascii(text)), END]
    return list(zip(*[tokens[n:] for n in range(order)]))


class ReferenceKneserNey:
    """Recursive reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, counts: Counter):
        self.counts = counts
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        self.discounts = [0, 0.5, 1, 1.5]
        if all(n[k] for k in (1, 2, 3, 4)):
            estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[1:] = estimates if min(estimates) > 0 else self.discounts[1:]
        self.totals = Counter()
        self.spared = defaultdict(float)
        for ngram, count in counts.items():
            self.totals[ngram[:-1]] += count
            self.spared[ngram[:-1]] += self.discounts[min(count, 3)]
        self.lower = (
            None
            if () in self.totals
            else ReferenceKneserNey(Counter(g[1:] for g in counts))
        )

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.lower.probability(ngram[1:])
            if self.lower
            else 1 / (len(self.counts) + 1)
        )
        count = self.counts[ngram]
        total = self.totals[ngram[:-1]]
        mass = (
            count
            - self.discounts[min(count, 3)]
            + self.spared[ngram[:-1]] * lower_order_prob
        )
        return mass / total if total else lower_order_prob


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_rows = [
        *EDGE_CASE_ROWS,
        *[(n, f"Of the {generate_text(n, 30)}") for n in range(80)],
    ]
    test_rows = [
        (100, generate_text(100, 200)),
        (101, "never SEEN before"),
        (102, "OF THE"),
    ]
    reference = ReferenceKneserNey(
        Counter(ngram for _, text in train_rows for ngram in ngrams(text, order))
    )
    unigram_counts = Counter(
        ngram for _, text in train_rows for ngram in ngrams(text, 1)
    )
    context = (START, "of", "the")[4 - order :]
    assert sum(
        reference.probability(context + word) for word in [*unigram_counts, ("?",)]
    ) == pytest.approx(1)

    model_dir = str(tmp_path / "a model")
    KneserNey.fit(
        documents(spark, train_rows), order, f"file://{model_dir}", shard_bytes=70_000
    )
    model = KneserNey.load(spark, model_dir)
    assert model.train_tokens == unigram_counts.total()
    scored_rows = collect_sorted_rows(
        model.score(documents(spark, EDGE_CASE_ROWS + test_rows)),
        "text",
        *METRIC_COLUMNS,
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS + test_rows)
    smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
    for text, *actual in scored_rows:
        counts = [unigram_counts[word] for word in ngrams(text, 1)]
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(
            math.log10(reference.probability(ngram)) for ngram in ngrams(text, order)
        )
        perplexity = 10 ** (-score / len(counts))
        expected = [
            len(counts),
            np.count_nonzero(counts),
            base_score,
            score,
            perplexity,
        ]
        assert actual == pytest.approx(expected, rel=1e-9)
    with pytest.raises(FileExistsError):
        KneserNey.fit(documents(spark, test_rows), order, model_dir)


def test_scores_match_with_and_without_memory_mapping(spark):
    train_rows = [*EDGE_CASE_ROWS, *[(n, generate_text(n, 30)) for n in range(80)]]
    model = KneserNey.fit(documents(spark, train_rows), shard_bytes=70_000)
    duplicate_rows = [
        (n, "One text that a THIRD of all rows hold") for n in range(100, 150)
    ]
    docs = documents(
        spark, [*train_rows, *duplicate_rows, (200, generate_text(200, 300))]
    )
    docs = docs.withColumns({"group": docs.doc_id, "score": docs.text})
    # A URI without a scheme is treated as unmounted storage, so it is not memory-mapped.
    vocabulary, *orders = [
        counts._replace(
            table=replace(counts.table, uri=counts.table.uri.removeprefix("file:"))
        )
        for counts in (model.vocabulary, *model.orders)
    ]
    mmap_df = model.score(docs)
    expected = collect_sorted_rows(mmap_df, "doc_id", "text", "group", *METRIC_COLUMNS)
    fallback_df = model.score(docs, mapped_files=1, group_bytes=2_000)
    for scored_df in (fallback_df, KneserNey(vocabulary, orders).score(docs)):
        assert sorted(scored_df.dtypes) == sorted(mmap_df.dtypes)
        assert (
            collect_sorted_rows(scored_df, "doc_id", "text", "group", *METRIC_COLUMNS)
            == expected
        )


@pytest.mark.parametrize("shards", [1, 3, 128, 255, 70_000])
@pytest.mark.parametrize("size", [1, 600_000])
def test_lookup_distinguishes_hashes_differing_only_in_low_bits(tmp_path, shards, size):
    hashes = (
        np.arange(2 * size + 1, dtype=np.uint64) + 2**63 // shards - size
    ) * shards
    counts = np.zeros((1, len(hashes)), np.int64)
    counts[0, 1::2] = np.arange(1, size + 1)
    write_shard(tmp_path.as_uri(), 0, hashes[1::2], counts[:, 1::2], shards)
    table = ShardedHashTable(tmp_path.as_uri(), shards, 1, True)
    query_slice = slice(0, None, size // 1_000 + 1)
    np.testing.assert_array_equal(
        table.look_up(hashes[query_slice]), counts[:, query_slice]
    )


def test_unseen_ngram_with_near_identical_hash_has_zero_counts(spark):
    vocabulary, unigrams = KneserNey.fit(documents(spark, [(1, "a b")]), order=1).tables
    hashes = hash_fields([vocabulary.look_up(tokenize(pa.array(["a b"]))[0])[1]])
    assert unigrams.look_up(hashes).all()
    assert not unigrams.look_up(hashes ^ 1).any()


def test_lookup_returns_counts_only_for_stored_hashes(tmp_path):
    rng = np.random.default_rng(7)
    hashes = np.append(
        rng.integers(0, 2**64, 9_000, np.uint64), np.uint64([0, 2**64 - 1])
    )
    counts = rng.integers(1, 40, (2, len(hashes))) ** 9
    shard_ids = assign_shards(hashes, 4)
    is_stored = (shard_ids != 2) & (np.arange(len(hashes)) > 2_000)
    for shard_id in (0, 1, 3, 3):
        shard_mask = is_stored & (shard_ids == shard_id)
        write_shard(
            tmp_path.as_uri(),
            shard_id,
            hashes[shard_mask],
            counts[:, shard_mask],
            shards=4,
        )
    actual = ShardedHashTable(tmp_path.as_uri(), 4, 2, has_empty_shards=True).look_up(
        hashes
    )
    np.testing.assert_array_equal(actual, counts * is_stored)
    with pytest.raises(FileNotFoundError):
        ShardedHashTable(tmp_path.as_uri(), 4, 2, has_empty_shards=False).look_up(
            hashes
        )


@pytest.mark.parametrize("mapped_files", [0, 100])
def test_model_fit_on_empty_input_returns_zero_scores(spark, mapped_files):
    model = KneserNey.fit(documents(spark, []))
    scored_df = model.score(documents(spark, [(1, "a b")]), mapped_files)
    assert collect_sorted_rows(
        scored_df, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0, 0)]
    assert model.score(documents(spark, []), mapped_files).collect() == []
