"""Tests for packing: exact token ID round trips, and search and filling vs. Python references."""

import math
import re
import string
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadoff.llm import bm25, filling, frames, neighbours, posted
from leadoff.llm.bm25 import WEIGHT_STEPS, Bm25Index, CorpusStatistics, Terms
from leadoff.llm.filling import fill_sequences
from leadoff.llm.neighbours import NeighbourSearch
from leadoff.llm.packing import assemble_sequences, pack_documents
from leadoff.llm.posted import PostedTable, tasks_can_read_shared_folder
from leadoff.llm.tokens import TextEncoder, tokenizer_file
from leadoff.operators.ordering import NumberedRows
from leadoff.sources.tables import create_small_dataframe
from leadoff.workspace import share_package
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    encode_texts,
    split_words,
)

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


def compute_reference_bm25_top_k(texts, seed: int, k: int) -> list[tuple[int, float]]:
    """Return the seed's top-k BM25 matches, excluding itself, using the index's weight rounding."""
    punct_pattern = f"[{re.escape(string.punctuation)}]"
    term_freqs = [
        Counter(split_words(re.sub(punct_pattern, " ", lower_ascii(text))))
        for text in texts
    ]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = np.mean([tf.total() for tf in term_freqs])

    def compute_weight(term: str, tf: Counter) -> float:
        idf = math.log(
            1 + (len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        raw_weight = idf * tf[term] * 2.2 / (tf[term] + length_norm)
        return max(round(raw_weight * WEIGHT_STEPS), 1) / WEIGHT_STEPS

    scores = [
        sum(compute_weight(term, tf) for term in term_freqs[seed] if term in tf)
        for tf in term_freqs
    ]
    matches = [
        (doc_idx, score)
        for doc_idx, score in enumerate(scores)
        if score and doc_idx != seed
    ]
    return sorted(matches, key=lambda match: -match[1])[:k]


@pytest.mark.parametrize(
    ("name", "memory"), [(BY_WORD, 10**6), (BY_WORD, 50), (BY_BYTE, 10**6)]
)
def test_word_cache_does_not_change_token_ids(name, memory):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "e ́a ΟΔΟΣ don't 'll 1,5 \x7f a\x7f"
    ]
    encoder = TextEncoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8"), memory
    )
    assert encoder.by_word == (name == BY_WORD)
    for batch in (texts[:1], texts[:5], texts, texts[::-1]):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == encode_texts(
            name, batch
        )


@pytest.mark.parametrize("cells_per_posting", [0, 10, 10**6])
def test_index_matches_reference_bm25_for_each_summation_strategy(
    monkeypatch, cells_per_posting
):
    monkeypatch.setattr(bm25, "_CELLS_PER_POSTING", cells_per_posting)
    monkeypatch.setattr(bm25, "_STEP_CELLS", 2_000)
    texts = [
        generate_text(n % 50, 2 + n % 50) + ", THE end." * (n % 3) for n in range(60)
    ] + [None, "?"]
    terms = Terms.of_texts(pa.array(texts))
    doc_freqs = np.bincount(terms.hashes >> 32 - bm25.TERM_HASH_BITS)
    index = Bm25Index(terms, CorpusStatistics(62, terms.counts.sum() / 62, doc_freqs))
    actual = np.hstack([*index.search(terms, np.arange(62), 3)]).T.tolist()
    assert actual == [
        [seed, doc_idx, score * WEIGHT_STEPS]
        for seed in range(62)
        for doc_idx, score in compute_reference_bm25_top_k(texts, seed, 3)
    ]


def test_corpus_statistics_peak_memory_stays_close_to_frequency_table_size(spark):
    hashes = np.arange(0, 2**32, 2**11, dtype=np.uint32)
    terms = Terms(
        hashes, np.ones(len(hashes), np.uint16), np.arange(0, len(hashes) + 1, 2**16)
    )
    corpus_df = spark.createDataFrame(pa.table(terms.columns()))
    share_package(spark)
    tracemalloc.start()
    try:
        stats = neighbours._statistics(corpus_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (stats.size, stats.mean_length) == (32, 2**16)
    np.testing.assert_array_equal(
        stats.holders, np.resize([1, 0], 2**bm25.TERM_HASH_BITS)
    )
    assert peak_bytes < 1.5 * stats.holders.nbytes


def test_tokenizer_is_loaded_only_on_workers(spark, monkeypatch):
    monkeypatch.delattr(Tokenizer, "from_str")
    chunks = pack_documents(
        documents(spark, [(0, "the")]), tokenizer_file(BY_WORD), 1
    ).collect()
    assert [chunk.length for chunk in chunks] == [2]


def test_posted_table_round_trips_in_bounded_blocks(spark):
    df = spark.range(5_000, numPartitions=7)
    blocks = list(PostedTable.of(df).blocks(4_000))
    assert sorted(pa.concat_tables(blocks)["id"].to_pylist()) == list(range(5_000))
    assert max(map(len, blocks)) < 800
    assert list(PostedTable.of(df.filter("id < 0")).blocks(4_000)) == []


def test_detects_shared_folder_readable_only_by_spark(
    spark, spark_only_path, monkeypatch
):
    assert tasks_can_read_shared_folder(spark)
    monkeypatch.setattr(posted, "new_run_dir", lambda _: spark_only_path)
    assert not tasks_can_read_shared_folder(spark)


@pytest.mark.parametrize("posts_seeds", [True, False])
@pytest.mark.parametrize(("shards", "blocks"), [(1, 1), (7, 2)])
def test_all_search_strategies_match_global_bm25_ranking(
    spark, monkeypatch, shards, blocks, posts_seeds
):
    monkeypatch.setattr(
        neighbours, "tasks_can_read_shared_folder", lambda _: posts_seeds
    )
    long_seed = " ".join(f"w{n} w{n}" for n in range(300))
    texts = [
        f"{long_seed} light",
        "light",
        None,
        *[generate_text(n % 45, 40 + n % 45) for n in range(50)],
    ]
    doc_indices = np.arange(len(texts))
    columns = {"number": doc_indices, "is_seed": doc_indices % 2 == 0}
    df = spark.createDataFrame(
        pa.table(columns | Terms.of_texts(pa.array(texts)).columns())
    )
    search = NeighbourSearch(df, depth=4, shard_bytes=1)
    candidates = (
        search.offers(df, shards, blocks).sort(F.desc("score"), "neighbour").collect()
    )
    for seed in doc_indices[::2]:
        ranked = [
            (row.neighbour, row.score / WEIGHT_STEPS)
            for row in candidates
            if row.seed == seed
        ]
        assert ranked[:4] == compute_reference_bm25_top_k(texts, seed, 4)
    assert [row.neighbour for row in candidates if row.seed == 0] == [1]

    worst_first = sorted(candidates, key=lambda row: (-row.rank, row.lead, -row.seed))
    best_by_neighbour = {row.neighbour: row for row in worst_first}
    assert sorted(search.claims(df, shards, blocks).collect()) == sorted(
        best_by_neighbour.values()
    )


def test_fill_sequences_matches_greedy_reference(spark):
    rng, seq_len = np.random.default_rng(8), 50
    token_counts = dict(enumerate([*rng.integers(1, 70, 38).tolist(), 50, 149], 1))
    similarity = rng.random((41, 41))
    similarity += similarity.T

    # Sequences are lists of (document, position). Partial ones are keyed by their first document.
    docs = [
        [(doc_id, pos) for pos in range(size)] for doc_id, size in token_counts.items()
    ]
    parts = [
        doc[start : start + seq_len]
        for doc in docs
        for start in range(0, len(doc), seq_len)
    ]
    full_seqs = [part for part in parts if len(part) == seq_len]
    partial_seqs = {part[0][0]: part for part in parts if len(part) < seq_len}

    def fake_search(roles, *_):
        seeds = [row.number for row in roles.collect() if row.is_seed]
        assert {row.number for row in roles.collect()} == set(partial_seqs)
        top_k = {
            s: sorted(set(partial_seqs) - {s}, key=lambda n: -similarity[s, n])[:5]
            for s in seeds
        }
        ranked = [(rank, s, n) for s in seeds for rank, n in enumerate(top_k[s])]
        best_seed = {n: s for _, s, n in sorted(ranked, reverse=True)}
        assignments = best_seed | {
            s: s
            for s in seeds
            if not (best_seed.get(s, s) < s and best_seed.get(best_seed[s]) == s)
        }
        for seed in (s for s in seeds if assignments[s] == s):
            sequence = partial_seqs.pop(seed)
            for neighbour in top_k[seed]:
                if assignments[neighbour] == seed and len(sequence) < seq_len:
                    sequence = sequence + partial_seqs.pop(neighbour)
            if len(sequence) >= seq_len:
                full_seqs.append(sequence[:seq_len])
                sequence = sequence[seq_len:]
            if sequence:
                partial_seqs[sequence[0][0]] = sequence
        matches = [(s, n, n in seeds, similarity[s, n]) for n, s in best_seed.items()]
        schema = {
            "seed": "long",
            "neighbour": "long",
            "is_seed": "boolean",
            "score": "double",
        }
        return create_small_dataframe(spark, matches, schema)

    columns = dict.fromkeys(["slot", "number", "content", "bytes", "tokens"], "long")
    df = create_small_dataframe(
        spark, [(n, n, n, 1, size) for n, size in token_counts.items()], columns
    )
    sequences = defaultdict(list)
    for chunk in (
        fill_sequences(NumberedRows(df, 40), fake_search, seq_len, 0.2)
        .sort("offset")
        .collect()
    ):
        positions = range(chunk.start, chunk.start + chunk.length)
        sequences[chunk.sequence_id] += [(chunk.slot, pos) for pos in positions]
    assert sorted(
        seq for seq_id, seq in sequences.items() if seq_id % 2 == 0
    ) == sorted(full_seqs)
    remaining_tokens = [
        token for seq_id, seq in sequences.items() if seq_id % 2 for token in seq
    ]
    assert sorted(remaining_tokens) == sorted(sum(partial_seqs.values(), []))
    assert len(full_seqs) > 0.7 * len(sequences)


def test_each_token_is_packed_exactly_once_without_gaps(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, generate_text(n, 5 * n)) for n in range(60)],
        *[(99, "the same")] * 40,
    ]
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_file(BY_WORD), 1, 256, left_over=0.3
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    packed_tokens = Counter()
    sequences = defaultdict(bytes)
    for chunk in chunks:
        assert len(sequences[chunk.sequence_id]) == 4 * chunk.offset
        assert len(chunk.ids) == 4 * chunk.length > 0
        sequences[chunk.sequence_id] += chunk.ids
        ids = enumerate(np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start)
        packed_tokens.update((chunk.doc_id, chunk.doc_tokens, *entry) for entry in ids)
    doc_ids, texts = zip(*rows)
    assert packed_tokens == Counter(
        (doc_id, len(ids) + 1, *entry)
        for doc_id, ids in zip(doc_ids, encode_texts(BY_WORD, texts))
        for entry in enumerate([*ids, 1])
    )

    lengths = [len(ids) // 4 for ids in sequences.values()]
    assert max(lengths) == 256 and len(lengths) - lengths.count(256) <= 1
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    def pack_and_collect(docs_df) -> list:
        packed_df = pack_documents(
            docs_df, tokenizer_file(BY_WORD), 1, 1024, 10_000, left_over=0.4
        )
        return sorted(packed_df.collect())

    rows = [(n % 50, generate_text(n % 50, 80)) for n in range(70)]
    repartitioned_df = documents(spark, rows[::-1]).repartition(5)
    assert pack_and_collect(documents(spark, rows)) == pack_and_collect(
        repartitioned_df
    )


def test_related_documents_are_packed_together_across_shards(spark):
    # Synthetic pairs of equal-length texts, each sharing a word unique to that pair.
    words = [a + b for a in "abcdeimnost" for b in "adelnrst"]
    words = [
        word for word, ids in zip(words, encode_texts(BY_WORD, words)) if len(ids) == 1
    ][:40]
    texts = [f"{word} " * 30 + suffix for word in words for suffix in ("the", "and")]
    docs_df = documents(spark, enumerate(texts))
    packed_df = pack_documents(
        docs_df, tokenizer_file(BY_WORD), 1, 64, shard_bytes=8_000, left_over=0
    )
    pairs = sorted(
        sorted(row.doc_ids) for row in assemble_sequences(packed_df).collect()
    )
    assert pairs == [[n, n + 1] for n in range(0, 80, 2)]


def test_packs_documents_with_no_shared_terms(spark):
    rows = [*[(n, f"w{n}") for n in range(50)], *[(n, "") for n in range(50, 2_000)]]
    chunks = pack_documents(
        documents(spark, rows), tokenizer_file(BY_WORD), 1, 64
    ).collect()
    n_tokens = sum(len(ids) + 1 for ids in encode_texts(BY_WORD, dict(rows).values()))
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert len({chunk.sequence_id for chunk in chunks}) == math.ceil(n_tokens / 64)


def test_many_short_unmatched_documents_do_not_prevent_search_for_others(spark):
    rows = [(n, generate_text(n, 40) if n < 30 else f"w{n}") for n in range(100)]
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_file(BY_WORD), 1, 200, left_over=0.9
    )
    assert packed_df.filter("sequence_id % 2 = 0").count() > 4


def test_every_document_with_a_neighbour_is_packed_by_search(spark):
    # Synthetic texts: a few pairs that each fill a sequence, plus many with no shared terms.
    words = [a + b for a in "abcdeimnost" for b in "adelnrst"]
    words = [
        word for word, ids in zip(words, encode_texts(BY_WORD, words)) if len(ids) == 1
    ][:4]
    texts = [f"{word} " * 30 + suffix for word in words for suffix in ".!"]
    docs_df = documents(spark, enumerate([*texts, *[f"w{n}" for n in range(200)]]))
    sequences = assemble_sequences(
        pack_documents(docs_df, tokenizer_file(BY_WORD), 1, 64)
    ).collect()
    matched_pairs = sorted(
        sorted(row.doc_ids) for row in sequences if row.sequence_id % 2 == 0
    )
    assert matched_pairs == [[n, n + 1] for n in range(0, 8, 2)]


def test_large_duplicate_groups_are_packed_in_few_search_rounds(spark, caplog):
    rows = [(n, "the " * 30 + ("and", "of")[n % 2]) for n in range(1_000)]
    with caplog.at_level("INFO", "leadoff.llm.filling"):
        packed_df = pack_documents(
            documents(spark, rows), tokenizer_file(BY_WORD), 1, 64
        )
    sequences = assemble_sequences(packed_df).collect()
    assert [sorted(n % 2 for n in row.doc_ids) for row in sequences] == [[0, 1]] * 500
    assert len(caplog.records) < 10


def test_plan_size_estimates_stay_bounded_across_rounds_with_duplicates(spark, capsys):
    def fake_search(roles, *_):
        """Assign one neighbour to one seed per round, so five texts take four rounds."""
        seed, neighbour, *_ = sorted(roles.collect(), key=lambda row: not row.is_seed)
        schema = {
            "seed": "long",
            "neighbour": "long",
            "is_seed": "boolean",
            "score": "double",
        }
        return create_small_dataframe(
            spark, [(seed.number, neighbour.number, False, 1.0)], schema
        )

    columns = dict.fromkeys(["slot", "number", "content", "bytes", "tokens"], "long")
    df = create_small_dataframe(
        spark, [(n, n, n % 5, 1, 1) for n in range(1, 16)], columns
    )
    chunks_df = fill_sequences(NumberedRows(df, 15), fake_search, 5)
    sequences = (
        chunks_df.groupBy("sequence_id")
        .agg(F.collect_list(F.col("slot") % 5))
        .collect()
    )
    assert [(seq_id % 2, sorted(text_ids)) for seq_id, text_ids in sequences] == [
        (0, [*range(5)])
    ] * 3
    chunks_df.explain("cost")
    exponents = re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out)
    assert max(map(int, exponents), default=0) < 500


def test_deeper_search_distributes_documents_across_seeds_with_identical_rankings(
    spark,
):
    doc_indices = np.arange(400)
    texts = pa.array([f"shared w{n}" for n in range(400)])
    columns = {"number": doc_indices, "is_seed": doc_indices % 5 == 0}
    df = spark.createDataFrame(pa.table(columns | Terms.of_texts(texts).columns()))
    matches = NeighbourSearch(df, depth=4).claims(df, 1, 1, reach=100).collect()
    assert len(matches) == 400 and len({row.seed for row in matches}) > 70


def test_token_ids_are_not_shuffled_regardless_of_chunk_count(
    spark, monkeypatch, configured
):
    def run_packing():
        docs_df = documents(
            spark, [*EDGE_CASE_ROWS, *[(7, generate_text(1, 90))] * 2]
        ).repartition(3)
        return pack_documents(docs_df, tokenizer_file(BY_WORD), 1, 256, left_over=1)

    monkeypatch.setattr(frames, "BROADCAST_VALUES", 0)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unshuffled_df = run_packing()
        assert (
            "Exchange"
            not in unshuffled_df._jdf.queryExecution().executedPlan().toString()
        )
    monkeypatch.setattr(neighbours, "tasks_can_read_shared_folder", lambda _: False)
    joined_df = run_packing()
    assert unshuffled_df.schema == joined_df.schema
    assert Counter(unshuffled_df.collect()) == Counter(joined_df.collect())


def paired_off(roles, *_):
    """Stub the search by assigning non-seed documents to seeds in round-robin order."""
    rows = sorted(roles.collect())
    seeds, non_seeds = (
        [row.number for row in rows if row.is_seed == flag] for flag in (True, False)
    )
    matches = [
        (seeds[i % len(seeds)], neighbour, False, 1.0)
        for i, neighbour in enumerate(non_seeds)
    ]
    schema = {
        "seed": "long",
        "neighbour": "long",
        "is_seed": "boolean",
        "score": "double",
    }
    return frames.settle(create_small_dataframe(roles.sparkSession, matches, schema))


def make_document_lengths(spark, n_documents: int, n_texts: int) -> NumberedRows:
    columns = "id AS slot", "id AS number", f"id % {n_texts} AS content", "1L AS bytes"
    df = spark.range(1, n_documents + 1, numPartitions=2)
    return NumberedRows(df.selectExpr(*columns, "3 + id % 4 AS tokens"), n_documents)


def test_small_rounds_give_identical_results_without_shuffles(
    spark, monkeypatch, many_partitions
):
    sc = spark.sparkContext
    original_end_to_end = filling._end_to_end

    def clear_job_group_and_concatenate(*args):
        sc.setLocalProperty("spark.jobGroup.id", None)
        return original_end_to_end(*args)

    def fill_and_count_tasks() -> tuple[list, int]:
        sc.setLocalProperty("spark.jobGroup.id", job_group := uuid4().hex)
        try:
            chunks_df = fill_sequences(
                make_document_lengths(spark, 60, 20), paired_off, 20, 0.9
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = filter(
            None, [tracker.getStageInfo(n) for job in jobs for n in job.stageIds]
        )
        return sorted(chunks_df.collect()), max(stage.numTasks for stage in stages)

    monkeypatch.setattr(filling, "_end_to_end", clear_job_group_and_concatenate)
    chunks, max_tasks = fill_and_count_tasks()
    assert max_tasks == 1
    monkeypatch.setattr(filling, "FEW_SEQUENCES", 0)
    shuffled_chunks, max_tasks = fill_and_count_tasks()
    assert shuffled_chunks == chunks and max_tasks > 1


def test_later_searches_read_only_remaining_documents(spark, monkeypatch):
    def pack_and_collect() -> list:
        docs_df = documents(
            spark, [(n, generate_text(n, 30 + n % 9)) for n in range(40)]
        )
        packed_df = pack_documents(
            docs_df, tokenizer_file(BY_WORD), 1, 256, left_over=0.3
        )
        return sorted(packed_df.collect())

    def materialize_and_record_count(df):
        row_counts.append((materialized_df := frames.settle(df)).count())
        return materialized_df

    expected, row_counts = pack_and_collect(), []
    monkeypatch.setattr(filling, "FEW_SEQUENCES", 0)
    monkeypatch.setattr(filling, "NARROWING", 1.1)
    monkeypatch.setattr("leadoff.llm.packing.settle", materialize_and_record_count)
    assert pack_and_collect() == expected
    assert row_counts[0] == 40 > row_counts[-1]
