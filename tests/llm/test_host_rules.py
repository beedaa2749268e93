"""Test quality rules: counts against plain Python, priors against known rates, and filtering."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadoff.llm import frames
from leadoff.llm.host_rules import (
    QualityRules,
    extract_domain,
    fit_priors,
    evaluate_hosts,
    filter_by_quality_rules,
)
from leadoff.llm.text_rules import COUNT_COLUMNS, with_text_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    split_words,
)


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        n_duplicate_lines,
        len(repeated_indices),
    )


def make_host_rows(
    host: str | None, n_good: int, n_bad: int, first_id: int
) -> list[tuple]:
    texts = [
        generate_text(first_id + n, 80 if n < n_good else 5)
        for n in range(n_good + n_bad)
    ]
    return [(first_id + n, text, None, host) for n, text in enumerate(texts)]


@pytest.fixture(scope="module")
def web() -> list[tuple]:
    """Build a synthetic crawl: many good hosts, a spam farm, two tiny hosts and null-host pages."""
    good_host_rows = [
        row
        for n in range(30)
        for row in make_host_rows(f"site{n}", 20 - n % 4, n % 4, 100 * n)
    ]
    other_host_specs = [
        ("farm", 4, 56),
        ("unlucky", 1, 2),
        ("lone", 0, 1),
        (None, 2, 30),
    ]
    return good_host_rows + [
        row
        for n, spec in enumerate(other_host_specs, 40)
        for row in make_host_rows(*spec, 100 * n)
    ]


def test_text_counts_match_python_reference(spark):
    texts = [
        "a a a a",
        "a b c a b",
        "a b c\na b c",
        "x\n\nx\nx \n \n \nx",
        "#é* <>|\n\x1c\n\x1c",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate([*texts, "a b", "c a b", "c", "a b c"])]
    counts_df = with_text_counts(documents(spark, rows).coalesce(1))
    expected = [(doc_id, *compute_reference_counts(text)) for doc_id, text in rows]
    assert collect_sorted_rows(counts_df, "doc_id", *COUNT_COLUMNS) == sort_rows(
        expected
    )


def test_prior_recovers_rate_distribution_despite_large_outlier_host(spark):
    rng = np.random.default_rng(3)
    sizes = np.append(rng.integers(1, 60, 20_000), 10**7)
    varied_rate_failures = rng.binomial(sizes, np.append(rng.beta(2, 8, 20_000), 0.99))
    fixed_rate_failures = rng.binomial(sizes, 0.3)
    columns = {
        "n_documents": sizes,
        "n_varied": varied_rate_failures,
        "n_alike": fixed_rate_failures,
        "n_never": 0 * sizes,
    }
    priors = fit_priors(
        spark.createDataFrame(pa.table(columns)), ["varied", "alike", "never"]
    )
    assert priors["varied"] == pytest.approx((2, 8), rel=0.05)
    assert sum(priors["alike"]) > 1_000 and priors["never"].alpha == 0


@pytest.mark.parametrize("broadcast_values", [0, 10**6])
def test_drops_valid_pages_of_failing_hosts_unless_host_is_tiny(
    spark, web, monkeypatch, broadcast_values
):
    monkeypatch.setattr(frames, "BROADCAST_VALUES", broadcast_values)
    result = evaluate_hosts(documents(spark, web), F.col("source"))
    hosts = {row.host: row for row in result.hosts.collect()}
    alpha, beta = result.priors["any"]
    for host, row in hosts.items():
        lengths = [
            len(split_words(text)) for _, text, _, source in web if source == host
        ]
        n_short = sum(length < 50 for length in lengths)
        assert (row.n_documents, row.n_short, row.n_any) == (
            len(lengths),
            n_short,
            n_short,
        )
        assert row.any_rate == pytest.approx(
            (n_short + alpha) / (len(lengths) + alpha + beta)
        )
    assert [host for host, row in hosts.items() if row.rejected] == [
        "farm"
    ] and None not in hosts

    is_short = {doc_id: len(split_words(text)) < 50 for doc_id, text, *_ in web}
    expected = [
        (n, is_short[n], not is_short[n] and host != "farm") for n, _, _, host in web
    ]
    assert collect_sorted_rows(
        result.documents, "doc_id", "base_failed", "kept"
    ) == sort_rows(expected)


def test_host_rule_rejects_hosts_not_individual_documents(spark, web):
    shop_rows = [
        (9_000 + n, f"{generate_text(n, 60)} {'$' * 20}", None, "shop")
        for n in range(40)
    ]
    rows = [*web, *shop_rows, (9_999, shop_rows[0][1], None, "site0")]
    is_kept = dict(
        collect_sorted_rows(
            evaluate_hosts(documents(spark, rows), F.col("source"))[0], "doc_id", "kept"
        )
    )
    assert is_kept[9_999] and not any(is_kept[doc_id] for doc_id, *_ in shop_rows)
    without_host_rules = evaluate_hosts(
        documents(spark, rows), F.col("source"), QualityRules(host={})
    )
    assert without_host_rules.documents.filter("host = 'shop' AND kept").count() == 40


def test_incremental_evaluation_matches_full_evaluation(spark, web):
    # The incremental batch has only one spam farm page, which passes the document-level rules.
    new_rows = [row for row in web if row[0] % 100 == 0]
    initial = evaluate_hosts(
        documents(spark, [row for row in web if row not in new_rows]), F.col("source")
    )
    incremental = evaluate_hosts(
        documents(spark, new_rows), F.col("source"), earlier=initial.hosts
    )
    full = evaluate_hosts(documents(spark, web), F.col("source"))

    host_columns = "host", "n_documents", "n_any", "rejected"
    assert collect_sorted_rows(incremental.hosts, *host_columns) == collect_sorted_rows(
        full.hosts, *host_columns
    )
    assert incremental.priors["any"] == pytest.approx(full.priors["any"])
    verdicts = collect_sorted_rows(incremental.documents, "host", "kept")
    assert verdicts == collect_sorted_rows(
        full.documents.filter("doc_id % 100 = 0"), "host", "kept"
    )
    assert ("farm", False) in verdicts


def test_quality_filter_preserves_schema_and_duplicate_rows(spark, web):
    docs = documents(spark, [*web, *EDGE_CASE_ROWS]).withColumn(
        "n_words", F.lit("extra")
    )
    filtered_df = filter_by_quality_rules(docs, F.col("source"))
    expected_df = evaluate_hosts(docs, F.col("source")).documents.filter("kept")
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        expected_df, "doc_id"
    )
    assert collect_sorted_rows(filtered_df, "doc_id").count((-6,)) == 2


@pytest.mark.parametrize("hosts", [["one"] * 6, list("abcdef"), [None] * 6])
def test_keeps_valid_documents_when_hosts_cannot_be_compared(spark, hosts):
    rows = [
        (n, generate_text(n, 80 if n else 3), None, host)
        for n, host in enumerate(hosts)
    ]
    verdicts_df = evaluate_hosts(documents(spark, rows), F.col("source")).documents
    assert collect_sorted_rows(verdicts_df, "doc_id", "kept") == [
        (n, n > 0) for n in range(6)
    ]


def test_extracts_domain_from_url(spark):
    expected_domains = {
        "https://WWW.Example.org:8080/a?b#c": "example.org",
        "http://user@shop.example.co.uk./": "example.co.uk",
        "http://192.0.2.7/x": "192.0.2.7",
        "http://localhost": "localhost",
        "not a url": None,
        None: None,
    }
    urls_df = spark.createDataFrame(pa.table({"url": list(expected_domains)}))
    assert (
        dict(urls_df.select("url", extract_domain(F.col("url"))).collect())
        == expected_domains
    )
