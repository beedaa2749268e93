"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's word shingles,
with A-Z lower-cased and repeated shingles included. A text shorter than a shingle is treated as one
shingle. Null or blank text has fingerprint 0 and is matched like any other. Matches are transitive.

Fingerprints are deduplicated before the search, so exact duplicates add no search cost. Duplicate
rows and rows with a null id are treated as ordinary documents, and empty input gives empty output.
Long texts are not truncated, and a tied bit is 0. Other columns do not affect the result,
regardless of their names.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.llm.columns import document_key
from leadoff.llm.components import connected_components
from leadoff.llm.frames import (
    left_join_lookup,
    prepare_lookup_table,
    settle,
    unique_column_name,
)
from leadoff.llm.hamming import find_hamming_edges
from leadoff.llm.words import text_function, encode_utf8

_SEED = 42
_VOTE_BATCH_SIZE = 2**15


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return doc_id, fingerprint and component_id (the group's smallest id) for each input row.

    `component_id` is null only in a group whose ids are all null.
    """
    grouped_df = _with_group_representative(
        _assign_duplicate_groups(docs, shingle_size, max_distance)
    )
    component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
    return grouped_df.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per group, choosing a row with the smallest id."""
    survivor_col = unique_column_name(docs, "keeper")
    duplicates_df = _with_group_representative(
        _assign_duplicate_groups(docs, shingle_size, max_distance)
    ).dropna(subset="first")
    survivor_keys_df = duplicates_df.select(
        "key", F.col("first.key").alias(survivor_col)
    ).distinct()
    joined_df = left_join_lookup(
        docs, document_key(), prepare_lookup_table(survivor_keys_df, width=8)
    )
    survivors_df = joined_df.filter(
        F.col(survivor_col) == document_key()
    ).dropDuplicates([survivor_col])
    return (
        joined_df.filter(F.isnull(survivor_col)).union(survivors_df).drop(survivor_col)
    )


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*[words[n:] for n in range(min(shingle_size, len(words)))])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])


def _assign_duplicate_groups(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's doc_id, key, fingerprint and `group` (a representative fingerprint)."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_size) for text in encode_utf8(texts)], pa.int64()
        )

    fingerprint_col = text_function(compute_fingerprints, "long")("text").alias(
        "fingerprint"
    )
    fingerprints_df = settle(
        docs.select("doc_id", document_key().alias("key"), fingerprint_col)
    )
    edges_df = find_hamming_edges(
        settle(fingerprints_df.select("fingerprint").distinct()), max_distance
    )
    joined_df = left_join_lookup(
        fingerprints_df,
        F.col("fingerprint"),
        prepare_lookup_table(connected_components(edges_df), width=2),
    )
    return joined_df.select(
        *fingerprints_df.columns,
        F.coalesce("representative", "fingerprint").alias("group")
    )


def _with_group_representative(grouped_df: DataFrame) -> DataFrame:
    """Add `first`, the doc_id and key of each multi-row group's first row. Null ids sort last."""
    representatives_df = grouped_df.groupBy("group").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first"),
        F.count("*").alias("size"),
    )
    return grouped_df.join(
        prepare_lookup_table(representatives_df.filter(F.col("size") > 1), width=9),
        "group",
        "left",
    )
