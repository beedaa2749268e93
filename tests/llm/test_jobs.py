"""Test the corpus jobs and pipeline on full tables with production settings."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from leadoff.llm import queries
from leadoff.llm.simhash import fingerprint
from leadoff.llm.statements import load_corpus_statement
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_document_table,
    compute_reference_targets,
)
from tests.support import assert_same_rows, run_sql

TABLES = ("documents", "labels", "embeddings")


@pytest.fixture(scope="module")
def rough(small, tmp_path_factory) -> str:
    """Copy the small tables, adding edge cases and columns that collide with output or temp ones."""
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {name: pq.read_table(f"{small}/{name}.parquet") for name in TABLES}
    document_tables = [tables["documents"], make_document_table(EDGE_CASE_ROWS)]
    tables["documents"] = pa.concat_tables(document_tables, promote_options="default")
    for name, table in tables.items():
        for extra_column in (
            *COLLIDING_COLUMNS,
            "score",
            "held_out",
            "n_words",
            "size",
            "fingerprint",
            "vector",
        ):
            table = table.append_column(
                extra_column, pa.repeat("extra", table.num_rows)
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def held_out(result, data_dir: str, table: str, column: str):
    """Join a job's holdout rows to a ground-truth column on doc_id, skipping null labels."""
    ground_truth = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=["doc_id", column]
    ).drop_null()
    rows = result.toArrow()
    assert rows.num_rows == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    return (
        rows.filter(pc.field("held_out"))
        .join(ground_truth, "doc_id", join_type="inner")
        .to_pandas()
    )


@pytest.mark.parametrize(
    "name",
    ["nearest_embeddings", "repeated_passages", "repeated_lines", "exact_duplicates"],
)
def test_job_matches_reference_sql(spark, rough, name):
    assert_same_rows(
        getattr(queries, name)(spark, rough),
        run_sql(rough, load_corpus_statement(name)),
    )


def test_rule_counts_match_reference_sql_and_no_valid_source_is_rejected(spark, rough):
    verdicts_df = queries.rule_verdicts(spark, rough)
    reference_sql = load_corpus_statement("rule_verdicts")
    assert_same_rows(
        verdicts_df.select(verdicts_df.columns[:7]), run_sql(rough, reference_sql)
    )
    assert verdicts_df.where("kept = base_failed").count() == 0


def test_language_predictions_are_accurate_on_holdout(spark, rough):
    rows = held_out(
        queries.document_languages(spark, rough), rough, "documents", "lang"
    )
    assert {zlib.crc32(str(doc_id).encode()) % 3 for doc_id in rows.doc_id} == {1}
    assert (rows.lang_pred == rows.lang).mean() > 0.98 and rows.score.between(
        0, 1
    ).all()


def test_quality_predictions_have_high_per_class_recall_on_holdout(spark, rough):
    rows = held_out(queries.quality_scores(spark, rough), rough, "labels", "quality")
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() > 0.95


def test_trigram_model_beats_unigram_baseline_on_holdout(spark, rough):
    rows = held_out(queries.perplexity_scores(spark, rough), rough, "documents", "lang")
    assert rows.base_score.sum() < rows.score.sum() < 0
    assert rows.n_known.sum() < rows.n_tokens.sum()
    assert {zlib.crc32(str(doc_id).encode()) % 7 for doc_id in rows.doc_id} == {2}


def test_fingerprints_are_reported_in_hexadecimal(spark, tiny):
    docs = pq.read_table(f"{tiny}/documents.parquet").to_pylist()
    expected = {
        d["doc_id"]: f"{fingerprint(d['text'].encode(), 4) % 2**64:016x}" for d in docs
    }
    fingerprints_df = queries.near_duplicates(spark, tiny).select(
        "doc_id", "fingerprint"
    )
    assert dict(fingerprints_df.collect()) == expected


def test_source_mix_uses_cyclic_5_2_1_weights(spark, tiny):
    plan = queries.source_mix(spark, tiny).collect()
    sizes = {row.source: row.source_size for row in plan}
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx(compute_reference_targets(sizes, weights, 1.5, 2))
