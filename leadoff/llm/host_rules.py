"""Document-level and host-level quality filtering.

A page from a spam site is still spam even if it passes the rules. Rule failures are therefore
aggregated per host, and all documents of a mostly failing host are dropped. Raw failure rates are
noisy for small hosts, so each rate is shrunk towards the corpus rate with a beta prior, fitted to all
hosts by the method of moments. See Kleinman, "Proportions with Extraneous Variance" (1973).

Failures are pre-aggregated before any shuffle, and the join back moves only counts, never text.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadoff.llm.frames import (
    left_join_lookup,
    prepare_lookup_table,
    settle,
    unique_column_name,
)
from leadoff.llm.text_rules import (
    BASE_RULES,
    COUNT_COLUMNS,
    HOST_RULES,
    fails_any_rule,
    with_text_counts,
)

ANY_RULE = "any"
# Second-level labels under which many countries register domains, as in example.co.uk.
_PUBLIC_SECOND_LEVEL_DOMAINS = (
    "ac",
    "co",
    "com",
    "edu",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)
# Minimum and maximum prior strength, in documents. The upper bound lets a large host deviate from
# the corpus rate even when no other host does.
_PRIOR_STRENGTH_BOUNDS = (2.0, 10_000.0)
# When fitting the prior, a host with this many documents gets half the maximum weight.
_HALF_WEIGHT_DOCUMENTS = 10


class BetaPrior(NamedTuple):
    """Prior on a host's failure rate, equivalent to `alpha` failures in `alpha + beta` documents."""

    alpha: float
    beta: float

    def shrunk_rate(self, failures: Column, documents: Column) -> Column:
        return (failures + self.alpha) / (documents + self.alpha + self.beta)


@dataclass(frozen=True)
class QualityRules:
    """Named SQL predicates over the text counts, and the maximum failure rate allowed per host."""

    base: Mapping[str, str] = field(default_factory=BASE_RULES.copy)
    host: Mapping[str, str] = field(default_factory=HOST_RULES.copy)
    max_host_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        rules = {**self.base, **self.host}
        return {name: F.expr(rule) for name, rule in rules.items()} | {
            ANY_RULE: fails_any_rule(rules)
        }


class HostQualityResult(NamedTuple):
    """The result of `evaluate_hosts`.

    `documents` has one row per input row: doc_id, host, the text counts, base_failed, host_rejected
    and kept. `hosts` has host, n_documents and rejected, plus `n_<rule>` and the shrunk `<rule>_rate`
    for each rule and for 'any'. `priors` holds the priors used to shrink the rates.
    """

    documents: DataFrame
    hosts: DataFrame
    priors: dict[str, BetaPrior]


def extract_domain(url: Column) -> Column:
    """Return a URL's lowercase registered domain or IP address, or null if it has no host."""
    host = F.rtrim(F.lower(F.try_parse_url(url, F.lit("HOST"))), F.lit("."))
    suffix_pattern = (
        rf"(?:(?:{'|'.join(_PUBLIC_SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}|[a-z][^.]*)"
    )
    registered_domain = F.regexp_extract(host, rf"[^.]+\.{suffix_pattern}$", 0)
    return F.coalesce(F.nullif(registered_domain, F.lit("")), host)


def evaluate_hosts(
    docs: DataFrame,
    host: Column,
    rules: QualityRules = QualityRules(),
    earlier: DataFrame | None = None,
) -> HostQualityResult:
    """Evaluate each row against the base rules and by its `host`, e.g. `extract_domain` of its URL.

    A row is kept unless it fails a base rule or its host is rejected. A host is rejected when its
    shrunk rate of failing any rule is strictly above `max_host_rate`. Rows with a null host are
    checked against the base rules only. Null or empty text has no words and counts as short. Long
    texts are not truncated, and duplicate rows each count. Other columns are ignored, and empty
    input gives empty results.

    For incremental processing, pass the `hosts` result of previous batches, computed with the same
    rules, as `earlier`. The batch is then evaluated against the cumulative counts, without
    rereading the previous texts.
    """
    counts_df = with_text_counts(
        docs.select("doc_id", host.cast("string").alias("host"), "text")
    )
    counts_df = settle(counts_df.drop("text"))
    hosts_df, priors = _estimate_host_rates(counts_df, rules, earlier)
    flagged_df = _with_host_rejected_flag(
        counts_df, F.col("host"), hosts_df, "host_rejected"
    )
    base_failed = fails_any_rule(rules.base)
    is_kept = (~base_failed & ~F.col("host_rejected")).alias("kept")
    columns = (
        "doc_id",
        "host",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        "host_rejected",
        is_kept,
    )
    return HostQualityResult(flagged_df.select(*columns), hosts_df, priors)


def filter_by_quality_rules(
    docs: DataFrame,
    host: Column,
    rules: QualityRules = QualityRules(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that `evaluate_hosts` keeps, with all their columns unchanged."""
    hosts_df = evaluate_hosts(docs, host, rules, earlier).hosts
    flag_col = unique_column_name(docs, "rejected")
    flagged_df = _with_host_rejected_flag(docs, host.cast("string"), hosts_df, flag_col)
    nested_df = (
        flagged_df.filter(~F.col(flag_col))
        .drop(flag_col)
        .select(F.struct("*").alias("row"), "text")
    )
    return (
        with_text_counts(nested_df).filter(~fails_any_rule(rules.base)).select("row.*")
    )


def fit_priors(hosts_df: DataFrame, rule_names: list[str]) -> dict[str, BetaPrior]:
    """Fit a beta prior on host failure rates for each rule, from `n_documents` and `n_<rule>`.

    Prior strength is derived from the overdispersion: the variance beyond sampling noise.
    A host's weight saturates with its size, so that no single host dominates the fit.
    """
    size = F.col("n_documents")
    weight = size / (size + _HALF_WEIGHT_DOCUMENTS)
    terms = [weight, weight**2, weight / size, weight**2 / size]
    terms += [
        weight * (F.col(f"n_{name}") / size) ** power
        for name in rule_names
        for power in (1, 2)
    ]
    sum_w, sum_w2, sum_w_per_size, sum_w2_per_size, *moments = hosts_df.agg(
        *map(F.sum, terms)
    ).first()
    if sum_w is None:
        return dict.fromkeys(rule_names, BetaPrior(0.0, _PRIOR_STRENGTH_BOUNDS[0]))

    sampling_coef = sum_w_per_size - sum_w2_per_size / sum_w
    dispersion_coef = sum_w - sum_w2 / sum_w - sampling_coef
    priors = {}
    for name, first_moment, second_moment in zip(
        rule_names, moments[::2], moments[1::2]
    ):
        mean = first_moment / sum_w
        variance = mean * (1 - mean)
        excess = second_moment - first_moment * mean - variance * sampling_coef
        # Between-host variance cannot be estimated from a single host or from one-document hosts.
        is_estimable = min(excess, dispersion_coef) > 1e-9 * sum_w
        strength = (
            variance * dispersion_coef / excess - 1
            if is_estimable
            else _PRIOR_STRENGTH_BOUNDS[1]
        )
        strength = min(
            max(strength, _PRIOR_STRENGTH_BOUNDS[0]), _PRIOR_STRENGTH_BOUNDS[1]
        )
        priors[name] = BetaPrior(mean * strength, (1 - mean) * strength)
    return priors


def _estimate_host_rates(
    counts_df: DataFrame, rules: QualityRules, earlier: DataFrame | None
) -> tuple[DataFrame, dict[str, BetaPrior]]:
    failures = rules.failures()
    failure_counts = [
        F.count_if(failed).alias(f"n_{name}") for name, failed in failures.items()
    ]
    hosts_df = counts_df.dropna(subset="host").groupBy("host")
    hosts_df = hosts_df.agg(F.count("*").alias("n_documents"), *failure_counts)
    if earlier is not None:
        sums = [F.sum(name).alias(name) for name in hosts_df.columns[1:]]
        hosts_df = (
            hosts_df.union(earlier.select(*hosts_df.columns)).groupBy("host").agg(*sums)
        )
    hosts_df = settle(hosts_df)
    priors = fit_priors(hosts_df, list(failures))
    rates = {
        f"{name}_rate": prior.shrunk_rate(F.col(f"n_{name}"), F.col("n_documents"))
        for name, prior in priors.items()
    }
    is_rejected = rates[f"{ANY_RULE}_rate"] > rules.max_host_rate
    return hosts_df.withColumns(rates | {"rejected": is_rejected}), priors


def _with_host_rejected_flag(
    df: DataFrame, host: Column, hosts_df: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows from rejected hosts. Joins only the rejected hosts, as they are the smaller set."""
    rejected_df = hosts_df.filter("rejected").select(
        F.col("host").alias("key"), F.lit(True).alias(flag_col)
    )
    width = F.ceil(F.octet_length("key") / 8) + 2
    return left_join_lookup(
        df, host, prepare_lookup_table(rejected_df, width)
    ).withColumn(flag_col, F.isnotnull(flag_col))
