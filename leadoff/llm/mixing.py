"""Mix data sources to target weights, with an exact word budget per source.

Each source's documents are ordered by a seeded hash using a range-partitioned sort, which spreads
even one huge source over many tasks, and a running total of their sizes is computed. A source is
repeated for as many full epochs as fit its budget; the last epoch is truncated at the exact word.

A null source is treated as a separate source and sorts last. Null or empty text has size 0 and is
never sampled. Duplicate rows and rows with a null id each count. Empty input gives an empty mix.
Texts of any length count in full and are truncated only by the budget. Sort ties are broken by a row
hash. Columns other than doc_id, text and source do not affect the result, whatever their names.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadoff.llm.columns import document_key, truncate_words, text_or_empty, word_count
from leadoff.llm.frames import (
    left_join_lookup,
    fetch_rows_by_key,
    prepare_lookup_table,
    settle,
    unique_column_name,
)
from leadoff.operators.ordering import number_rows, with_running_totals

type Weights = Callable[[Column, Column], Column]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using `default` for unlisted sources."""

    def get_weight(source: Column, index: Column) -> Column:
        matches = [
            F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        ]
        return F.coalesce(*matches, F.lit(default))

    return get_weight


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign the weights round-robin to the sources, sorted by name."""
    return lambda source, index: F.lit(list(weights))[
        (index % len(weights)).cast("int")
    ]


@dataclass(frozen=True)
class MixConfig:
    """Splits a budget of `volume` times the corpus word count among sources by their `weights`.

    `weights` maps a source's name and its zero-based index in name order to a weight. Each source
    is capped at `max_epochs` times its size, and any shortfall is redistributed among the others.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 42


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan per input row: doc_id, size, source_size, target, taken and source.

    `target` is the source's target word count; `taken` is the number of words the row contributes
    to the mix, including repeats.
    """
    return _build_plan(docs, config).drop("key")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset, with one copy of each row per epoch that samples words from it.

    In a source's last epoch, the text that exhausts the budget is truncated at that word.
    """
    allocation_col = unique_column_name(docs, "share")
    epoch_col = unique_column_name(docs, "epoch")
    sampled_df = _build_plan(docs, config).filter(F.col("taken") > 0)
    allocations_df = sampled_df.select(
        "key", F.struct("size", "taken").alias(allocation_col)
    )
    size = F.col(allocation_col)["size"]
    allocated_words = F.col(allocation_col)["taken"]
    epochs = F.sequence(F.lit(0), F.ceil(allocated_words / size).cast("int") - 1)
    exploded_df = fetch_rows_by_key(
        docs, document_key("source"), allocations_df
    ).withColumn(epoch_col, F.explode(epochs))
    remaining_words = allocated_words - F.col(epoch_col) * size
    text = F.when(remaining_words >= size, F.col("text")).otherwise(
        truncate_words(F.col("text"), remaining_words)
    )
    return exploded_df.withColumn("text", text).drop(allocation_col, epoch_col)


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = word_count(text_or_empty()).alias("size")
    sizes_df = settle(
        docs.select("doc_id", "source", document_key("source").alias("key"), size)
    )
    hashed_df = sizes_df.withColumn("draw", F.xxhash64(F.lit(config.seed), "key"))
    cumulative_df = with_running_totals(
        hashed_df, ["source"], ["draw", "key"], {"reach": F.col("size")}
    )
    joined_df = left_join_lookup(
        cumulative_df, F.struct("source"), _compute_source_targets(sizes_df, config)
    )

    max_words = F.floor(F.col("source_size") * config.max_epochs)
    budget = F.least(F.round("target").cast("long"), max_words)
    epoch_size = F.greatest("source_size", F.lit(1))
    full_epochs = F.call_function("div", budget, epoch_size)
    remaining_budget = budget % epoch_size - (F.col("reach") - F.col("size"))
    last_epoch_words = F.greatest(F.least(remaining_budget, "size"), F.lit(0))
    allocated_words = (full_epochs * F.col("size") + last_epoch_words).alias("taken")
    return joined_df.select(
        "doc_id", "size", "source_size", "target", allocated_words, "source", "key"
    )


def _compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return a lookup table of each source's size and target word count."""
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = number_rows(totals_df, [F.asc_nulls_last("source")]).rows.withColumns(
        {
            "weight": config.weights(F.col("source"), F.col("row_no") - 1).cast(
                "double"
            ),
            "most": F.col("source_size") * float(config.max_epochs),
        }
    )
    target = F.least(
        "most", F.col("weight") * _words_per_weight(sources_df, config.volume)
    )
    targets_df = sources_df.select(
        F.struct("source").alias("key"), "source_size", target.alias("target")
    )
    return prepare_lookup_table(
        targets_df, width=F.coalesce(F.octet_length("key.source"), F.lit(0)) / 8 + 6
    )


def _words_per_weight(sources_df: DataFrame, volume: float) -> float:
    """Find the words per unit of weight by water-filling: raise it until no more sources are capped."""
    rate = 0.0
    while True:
        is_capped = F.col("most") <= F.col("weight") * rate
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("most")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (volume * total_words - capped_words) / uncapped_weight)
            <= rate
        ):
            return rate
        rate = next_rate
