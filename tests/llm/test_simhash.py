"""Tests for SimHash deduplication: fingerprints, threshold completeness, edges and components."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from leadoff.llm import hamming
from leadoff.llm.components import connected_components
from leadoff.llm.pigeonhole import allocate_thresholds, choose_partitions, group_bits
from leadoff.llm.simhash import drop_near_duplicates, find_near_duplicates
from leadoff.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    lower_ascii,
    generate_text,
    collect_sorted_rows,
    split_words,
)


def compute_reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def generate_random_fingerprints(count: int) -> np.ndarray:
    return np.random.default_rng(8).integers(-(2**63), 2**63, count)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 50), min_size=5, max_size=5), min_size=1, max_size=4
    )
)
def test_allocates_minimum_cost_thresholds_with_full_recall(costs):
    def compute_cost(thresholds) -> int:
        return sum(
            options[threshold + 1] for options, threshold in zip(costs, thresholds)
        )

    choices = itertools.product(range(-1, 4), repeat=len(costs))
    feasible = [list(choice) for choice in choices if sum(choice) == 3 - len(costs) + 1]
    cost, thresholds = allocate_thresholds(costs, 3)
    assert thresholds in feasible and cost == compute_cost(thresholds) == min(
        map(compute_cost, feasible)
    )


def test_correlated_bits_are_grouped_and_not_probed_alone():
    even_mask = 0x5555555555555555
    sample = generate_random_fingerprints(500)
    sample = sample & ~even_mask | (sample & 1) * even_mask
    assert group_bits(sample, 2) == [list(range(0, 64, 2)), list(range(1, 64, 2))]
    partitions = choose_partitions(sample, 10**7, 4)
    assert sum(partition.threshold + 1 for partition in partitions) == 5
    assert len({partition.threshold for partition in partitions}) > 1
    assert all(partition.mask & ~even_mask for partition in partitions)


@pytest.mark.parametrize(
    ("assumed_total", "cell_rows"), [(1, 1_024), (1, 7), (10**8, 7)]
)
def test_hamming_edges_give_same_components_as_brute_force(
    spark, monkeypatch, assumed_total, cell_rows
):
    rng = random.Random(9)
    centres = generate_random_fingerprints(150).tolist()
    bases = [*centres, *[centres[0]] * 150]
    flip_masks = [
        sum(1 << n for n in rng.sample(range(63), rng.randint(2, 5))) for _ in bases
    ]
    fingerprints = {
        *centres,
        *[centre ^ mask for centre, mask in zip(bases, flip_masks)],
    }
    fingerprints |= {0, -(2**63) + 7, -1}
    partitions = choose_partitions(np.array(centres), assumed_total, 4)
    assert any(partition.threshold for partition in partitions) == (assumed_total > 1)
    monkeypatch.setattr(hamming, "_fit_partitions", lambda *_: partitions)

    df = create_small_dataframe(spark, zip(fingerprints), {"fingerprint": "long"})
    edges = hamming.find_hamming_edges(df, 4, cell_rows=cell_rows).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    assert len(edges) < len(fingerprints)


def test_graph_contraction_handles_long_chains_and_large_stars(spark):
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 300)]
    edges += [(-n, -n - 1) for n in range(1, 40, 2)] + [(5, 4), (500, 500)]
    edges_df = create_small_dataframe(spark, edges, {"node": "long", "other": "long"})
    actual = dict(connected_components(edges_df, task_edges=20).collect())
    expected = set(find_connected_components(itertools.chain(*edges), edges).values())
    representatives = [
        {actual.get(node, node) for node in component} for component in expected
    ]
    assert all(
        len(roots) == 1 and roots <= component
        for roots, component in zip(representatives, expected)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        (n, f"{generate_text(n % 8, 300)} {generate_text(n, n % 5)}") for n in range(60)
    ]
    rows += [*EDGE_CASE_ROWS, (70, "TWO words"), (71, "two\n\nwords ")]
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    assert max(map(len, components.values())) > 2
    doc_fingerprints = [(doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints)]
    min_doc_ids = {
        component: min(
            (n for n, fp in doc_fingerprints if fp in component and n is not None),
            default=None,
        )
        for component in components.values()
    }

    docs_df = documents(spark, rows)
    actual = collect_sorted_rows(
        find_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert sort_rows(
        (n, fp % 2**64, component_id) for n, fp, component_id in actual
    ) == sort_rows((n, fp, min_doc_ids[components[fp]]) for n, fp in doc_fingerprints)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        zip(min_doc_ids.values())
    )
