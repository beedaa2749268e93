"""Test source mixing: per-source targets, exact word budgets and the sampled output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadoff.llm.columns import document_key
from leadoff.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    compute_reference_targets,
    collect_sorted_rows,
    split_words,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

SOURCES = ["hot"] * 6 + ["", "Z", "a", "a", "é", "\U0001f600", "￿"]
ROWS = [
    *[
        (n, generate_text(n, n % 23).replace(" ", "\n ", 2), None, SOURCES[n % 13])
        for n in range(260)
    ],
    *[(500, "a repeated row", None, "hot")] * 30,
    (501, "", None, "wordless"),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize(("volume", "max_epochs"), [(0.05, 2.5), (1.5, 2), (9, 3)])
def test_each_source_contributes_its_target_word_count(spark, volume, max_epochs):
    sizes = Counter()
    for _, text, *rest in ROWS:
        sizes[rest[1] if rest else None] += len(split_words(text))
    sources = [*sorted(set(sizes) - {None}), None]
    targets = compute_reference_targets(
        sizes, dict(zip(sources, [5, 2, 1] * 3)), volume, max_epochs
    )

    plan = plan_mix(
        documents(spark, ROWS), MixConfig(cyclic_weights([5, 2, 1]), volume, max_epochs)
    )
    plan = plan.collect()
    assert len(plan) == len(ROWS)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.501)
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert sum(not n_epochs.is_integer() for n_epochs in epochs) <= 1
        assert all(abs(n_epochs - target / sizes[source]) < 1 for n_epochs in epochs)


def test_plan_matches_sequential_per_epoch_allocation(spark):
    docs = documents(spark, ROWS)
    config = MixConfig(cyclic_weights([5, 2, 1]), volume=1.5)
    plan = plan_mix(docs, config).collect()
    remaining_budget = {row.source: int(row.target + 0.5) for row in plan}
    shuffled_rows = docs.orderBy(
        F.xxhash64(F.lit(config.seed), document_key("source"))
    ).collect()
    allocations = [0] * len(shuffled_rows)
    for index, row in [*enumerate(shuffled_rows)] * 2:
        n_words = min(len(split_words(row.text)), remaining_budget[row.source])
        allocations[index] += n_words
        remaining_budget[row.source] -= n_words
    expected = Counter(
        (row.doc_id, n_words) for row, n_words in zip(shuffled_rows, allocations)
    )
    assert Counter((row.doc_id, row.taken) for row in plan) == expected


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark):
    config = MixConfig(named_weights({"hot": 3, "a": 2, "Z": 2, None: 1}), volume=0.04)
    docs = documents(spark, ROWS)
    planned_counts = Counter()
    actual_counts = Counter()
    for doc_id, n_words in collect_sorted_rows(
        plan_mix(docs.repartition(5, "text"), config), "doc_id", "taken"
    ):
        planned_counts[doc_id] += n_words
    mixed_df = mix_sources(docs, config)
    assert mixed_df.columns == docs.columns
    for doc_id, text, source in collect_sorted_rows(
        mixed_df, "doc_id", "text", "source"
    ):
        actual_counts[doc_id] += len(split_words(text))
        assert source in ("hot", "a", "Z", None)
        assert any(row[0] == doc_id and (row[1] or "").startswith(text) for row in ROWS)
    assert actual_counts == planned_counts
