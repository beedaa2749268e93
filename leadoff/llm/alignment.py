"""Align the tokens of two tokenizers and count co-occurring token id pairs across a corpus.

Counting is an external merge sort distributed by Spark. Each bounded chunk of text, a *spill*, is
radix-partitioned by A id into sorted, zstd-compressed runs of pair-document records. Multi-level
heap merges with bounded fan-in count each pair; because the runs are sorted by A id first, the
same pass finds the maximum count for each A id. Finally, the runs are streamed against those
counts to compute per-document metrics.

A frequent token takes one record per paired token in each run, so its occurrences across all
documents are never collected in one place.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from leadoff.llm import spill_runs
from leadoff.llm.arrays import slice_by_size
from leadoff.llm.frames import settle, share_package
from leadoff.llm.spill_runs import DOCUMENT_BITS, ID_BITS, SpillRun
from leadoff.llm.token_groups import TokenizerPair, worker_pair
from leadoff.llm.words import iter_text_slices

_DOCUMENT_METRICS = ("n_a", "n_b", "n_groups", "n_links")
_LINK_METRICS = ("n_best", "count_sum")
_BATCH_BYTES = 2**20
# Merged counts are replicated to the bands in two stages, so no single task makes all the copies.
_COPIES_PER_TASK = 512


class Alignment(NamedTuple):
    """The result of `align_tokenizers`.

    `documents` has one row per input row: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum
    and groups. `pairs` has one row per linked id pair: a_id, b_id, documents and is_best. Its
    `is_best` rows map vocabulary A to vocabulary B.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    byte_level_path: str,
    sentencepiece_path: str,
    kept_as: Callable[[Column], Column] = lambda groups: groups,
    spill_bytes: int = 8 * 2**20,
    fan_in: int = 32,
) -> Alignment:
    """Align byte-level BPE (A) and SentencePiece (B) tokens of each text, prefixed with a space.

    `groups` lists the ids between token boundaries shared by both tokenizers, as in
    `a1,a2|b1;a3|b2,b3`. It is several times longer than the text, so `kept_as` can transform it
    before it is stored. A link is a pair of A and B tokens whose byte ranges overlap, and each id
    pair is counted once per row that links it. `count_sum` sums those counts over a row's links,
    and `n_best` is the number of links with the maximum count for their A id, including ties.

    Special-token strings are treated as plain text. A text that is null, empty, or not reproduced
    exactly by both tokenizers gets zero metrics and empty groups. Very long texts are aligned
    without splitting. Every row is a document, including duplicates and rows with a null id. Other
    columns are ignored, and empty input gives empty results. `spill_bytes` is the amount of text
    per spill, and each merge reads about `fan_in` runs; neither affects the result.
    """
    if fan_in < 2:
        raise ValueError("a merge must read at least two runs")
    spilled_df = _spill_sorted_runs(
        docs, byte_level_path, sentencepiece_path, spill_bytes
    )
    spilled_df = settle(spilled_df.withColumn("groups", kept_as(F.col("groups"))))
    texts_df = spilled_df.where("digit IS NULL")
    runs_df = spilled_df.where("digit IS NOT NULL")

    n_bands = max(1, math.ceil(texts_df.where("place = 0").count() / fan_in))
    band = F.pmod(F.xxhash64("spill"), F.lit(n_bands)).alias("band")
    runs_df = runs_df.select("spill", band, *SpillRun._fields)
    counts_df = settle(
        _merge_runs(runs_df.select("digit", "band", "pairs"), n_bands, fan_in)
    )
    link_metrics_df = _aggregate_link_metrics(runs_df, counts_df, n_bands)
    documents_df = texts_df.join(link_metrics_df, ["spill", "place"], "left").fillna(
        0, _LINK_METRICS
    )
    return Alignment(
        documents_df.select("doc_id", *_DOCUMENT_METRICS, *_LINK_METRICS, "groups"),
        counts_df.mapInArrow(
            _pair_rows, "a_id long, b_id long, documents long, is_best boolean"
        ),
    )


def _spill_sorted_runs(
    docs: DataFrame, byte_level_path: str, sentencepiece_path: str, spill_bytes: int
) -> DataFrame:
    """Return one row per text, keyed by `spill` and `place`, and one per run, with `digit` set."""
    share_package(docs.sparkSession)
    models = (
        Path(byte_level_path).read_text(encoding="utf-8"),
        Path(sentencepiece_path).read_bytes(),
    )
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    docs = docs.select("doc_id", "text")
    schema = DataType.fromDDL(
        f"spill long, place long, doc_id {docs.schema[0].dataType.simpleString()}, "
        f"{' long, '.join(_DOCUMENT_METRICS)} long, groups string, digit long, pairs binary, postings binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def spill_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = worker_pair(*broadcast_models.value)
        spill_ids = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for chunk in slice_by_size(
                sizes + 1 + (spill_bytes >> DOCUMENT_BITS), spill_bytes
            ):
                spill_id = next(spill_ids)
                for columns in _spill_rows(batch[chunk], tokenizers):
                    yield _build_spill_batch(columns, spill_id, arrow_schema)

    return docs.mapInArrow(spill_partition, schema)


def _spill_rows(docs: pa.RecordBatch, tokenizers: TokenizerPair) -> Iterator[dict]:
    keys = []
    for chunk in iter_text_slices(docs["text"], _BATCH_BYTES):
        row_indices = np.arange(chunk.start, chunk.stop)
        metrics, groups, *linked_ids = tokenizers.group(docs["text"][chunk])
        keys.append(
            spill_runs.encode_record_keys(
                *linked_ids, np.repeat(row_indices, metrics["n_links"])
            )
        )
        yield {
            "place": row_indices,
            "doc_id": docs["doc_id"][chunk],
            **metrics,
            "groups": groups,
        }
    keys = np.concatenate(keys)
    for run in spill_runs.build_spill_runs(keys):
        yield {name: [value] for name, value in run._asdict().items()}


def _build_spill_batch(
    columns: dict, spill_id: int, schema: pa.Schema
) -> pa.RecordBatch:
    """Build a batch from `columns` and `spill_id`, filling the rest of `schema` with nulls."""
    n_rows = len(next(iter(columns.values())))
    null_columns = {field.name: pa.nulls(n_rows, field.type) for field in schema}
    return pa.record_batch(
        null_columns | columns | {"spill": np.full(n_rows, spill_id)}, schema
    )


def _merge_runs(runs_df: DataFrame, n_bands: int, fan_in: int) -> DataFrame:
    """Merge into one run of pair counts per radix digit, combining `fan_in` bands at each level."""

    def merge_group(group: pa.Table) -> pa.Table:
        merged_run = spill_runs.merge(group["pairs"].to_pylist())
        band = group["band"][0].as_py() // fan_in
        return pa.table(
            {"digit": group["digit"][:1], "band": [band], "pairs": [merged_run]}
        )

    merged_df = _group_by_digit_and_band(runs_df).applyInArrow(
        merge_group, "digit long, band long, pairs binary"
    )
    return (
        merged_df.drop("band")
        if n_bands == 1
        else _merge_runs(merged_df, math.ceil(n_bands / fan_in), fan_in)
    )


def _aggregate_link_metrics(
    runs_df: DataFrame, counts_df: DataFrame, n_bands: int
) -> DataFrame:
    """Sum _LINK_METRICS for each document that has links, keyed by `spill` and `place`."""

    def compute_partial_sums(runs_table: pa.Table, counts_table: pa.Table) -> pa.Table:
        counts = spill_runs.read_run_columns(counts_table["pairs"][0].as_py())
        tables = [
            pa.table(
                dict.fromkeys(["place", *_LINK_METRICS, "spill"], np.empty(0, np.int64))
            )
        ]
        for spill_id, *run in zip(*runs_table.select(["spill", *SpillRun._fields])):
            sums = spill_runs.compute_document_contributions(
                counts, SpillRun(*[field.as_py() for field in run])
            )
            tables.append(
                pa.table(sums | {"spill": pa.repeat(spill_id, len(sums["place"]))})
            )
        return pa.concat_tables(tables)

    first_band = F.explode(
        F.expr(f"sequence(0L, {n_bands - 1}L, {_COPIES_PER_TASK})")
    ).alias("first")
    band = F.explode(
        F.expr(f"sequence(first, least(first + {_COPIES_PER_TASK}, {n_bands}) - 1)")
    )
    n_partitions = spill_runs.RADIX * math.ceil(n_bands / _COPIES_PER_TASK)
    replicated_df = counts_df.select("*", first_band).repartition(
        n_partitions, "digit", "first"
    )
    replicated_df = replicated_df.select("digit", band.alias("band"), "pairs")
    schema = "place long, n_best long, count_sum long, spill long"
    partial_sums_df = (
        _group_by_digit_and_band(runs_df)
        .cogroup(_group_by_digit_and_band(replicated_df))
        .applyInArrow(compute_partial_sums, schema)
    )
    return partial_sums_df.groupBy("spill", "place").agg(
        *[F.sum(name).alias(name) for name in _LINK_METRICS]
    )


def _group_by_digit_and_band(runs_df: DataFrame) -> GroupedData:
    return runs_df.groupBy("digit", "band")


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch["pairs"]:
            pair_keys, doc_counts, is_best = spill_runs.read_run_columns(run.as_py())
            ids = {"a_id": pair_keys >> ID_BITS, "b_id": pair_keys & 2**ID_BITS - 1}
            yield pa.record_batch(ids | {"documents": doc_counts, "is_best": is_best})
