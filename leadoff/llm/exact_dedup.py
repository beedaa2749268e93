"""Exact deduplication, using a Bloom filter to avoid shuffling unique documents.

The first pass hashes every text and builds a filter of the bits set by at least two rows. The
second pass probes it: a row with any bit missing from the filter is guaranteed unique and skips the
shuffle. Only the remaining candidates are grouped by digest.

Each task aggregates its rows into three values per filter block. That table grows with the corpus,
so it is then folded to a fixed maximum size for broadcast. At that point it holds mostly duplicated
texts, and its false positive rate stays low up to about 20 million of them. Beyond that, more rows
take the exact path, but the result is the same.

Texts are equal if they are identical after lowercasing A-Z; a null text is treated as empty. A null
id sorts before all others. Empty input gives an empty result. Texts are compared in full regardless
of length, and other columns do not affect the result, whatever their names.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadoff.llm.columns import ascii_lower, text_or_empty
from leadoff.llm.frames import (
    left_join_lookup,
    prepare_lookup_table,
    settle,
    unique_column_name,
)

MAX_FILTER_BLOCKS = 2**22
_BITS_PER_ROW = 4
_DIGEST_COLUMN = "text_sha256"


@dataclass(frozen=True)
class RepeatFilter:
    """A blocked Bloom filter of possibly duplicated digests, stored as a table of 64-bit blocks.

    All bits of a digest fall in one block, so a probe is a single lookup in a broadcast table.
    """

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, digests: DataFrame, max_blocks: int) -> "RepeatFilter":
        n_rows = digests.count() or 1
        n_blocks = min(n_rows, max_blocks)
        block_id = _block(
            _DIGEST_COLUMN, n_blocks * math.ceil(n_rows / n_blocks)
        ).alias("block")
        row_bits = digests.select(
            block_id, reduce(Column.bitwiseOR, _bits(_DIGEST_COLUMN)).alias("bits")
        )
        aggregates = F.count("*"), F.bit_or("bits"), F.bit_xor("bits")
        blocks = (
            row_bits.groupBy("block")
            .agg(*aggregates)
            .toDF("block", "rows", "seen", "odd")
        )
        collision_masks = [_collision_bits(segment) for segment in range(_BITS_PER_ROW)]
        candidate_blocks = blocks.filter(
            ~F.array_contains(F.array(*collision_masks), 0)
        )
        candidate_blocks = candidate_blocks.withColumn(
            "bits", reduce(Column.bitwiseOR, collision_masks)
        )
        folded = candidate_blocks.groupBy((F.col("block") % n_blocks).alias("key"))
        return cls(settle(folded.agg(F.bit_or("bits").alias("bits"))), n_blocks)

    def split(self, df: DataFrame, digest_col: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose digest is guaranteed unique and candidate duplicates."""
        bits_col = unique_column_name(df, "bits")
        blocks = F.broadcast(self.blocks.withColumnRenamed("bits", bits_col))
        probed = left_join_lookup(df, _block(digest_col, self.size), blocks)
        block_bits = F.coalesce(bits_col, F.lit(0))
        is_unique = F.array_contains(
            F.array(*[block_bits.bitwiseAND(mask) for mask in _bits(digest_col)]), 0
        )
        return probed.filter(is_unique).drop(bits_col), probed.filter(~is_unique).drop(
            bits_col
        )


def find_exact_duplicates(
    docs: DataFrame, max_blocks: int = MAX_FILTER_BLOCKS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    The largest id in each group of equal texts is kept. Repeated rows each count towards
    `group_size`, and every row with its group's largest id is marked as kept.
    """
    digests = _compute_digests(docs)
    unique_rows, candidates = RepeatFilter.of(digests, max_blocks).split(
        digests, _DIGEST_COLUMN
    )
    singletons = unique_rows.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    grouped = left_join_lookup(
        candidates, F.col(_DIGEST_COLUMN), _build_duplicate_groups(candidates)
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return singletons.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", is_kept, _DIGEST_COLUMN
    )


def drop_exact_duplicates(
    docs: DataFrame, max_blocks: int = MAX_FILTER_BLOCKS
) -> DataFrame:
    """Deduplicate by text, keeping exactly one unmodified row with the largest id per text."""
    bloom_filter = RepeatFilter.of(_compute_digests(docs), max_blocks)
    digest_col = unique_column_name(docs, "digest")
    unique_rows, candidates = bloom_filter.split(
        docs.withColumn(digest_col, _text_digest()), digest_col
    )
    # Wrap the id in a struct so that nulls sort first; otherwise `max_by` would skip those rows.
    max_id_row = F.max_by(F.struct("*"), F.struct("doc_id")).alias("row")
    return unique_rows.union(
        candidates.groupBy(digest_col).agg(max_id_row).select("row.*")
    ).drop(digest_col)


def _text_digest() -> Column:
    return F.sha2(ascii_lower(text_or_empty()), 256)


def _compute_digests(docs: DataFrame) -> DataFrame:
    return settle(docs.select("doc_id", _text_digest().alias(_DIGEST_COLUMN)))


def _build_duplicate_groups(candidates: DataFrame) -> DataFrame:
    groups = candidates.groupBy(F.col(_DIGEST_COLUMN).alias("key")).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return prepare_lookup_table(groups, width=11)


def _block(digest_col: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(digest_col), F.lit(n_blocks))


def _bits(digest_col: str) -> list[Column]:
    """Return a single-bit mask for each equal-width segment of a block."""
    width = 64 // _BITS_PER_ROW
    return [
        F.expr(
            f"shiftleft(1L, {segment * width} + int(pmod(xxhash64({digest_col}, {segment}), {width})))"
        )
        for segment in range(_BITS_PER_ROW)
    ]


def _collision_bits(segment: int) -> Column:
    """Return the bits in one segment of a block that may have been set by multiple rows.

    Each row sets one bit per segment. If the row count equals the number of set bits plus the
    number set an even number of times, only the latter collided. Otherwise any set bit may have.
    """
    width = 64 // _BITS_PER_ROW
    seen_bits = f"(seen & shiftleft({2**width - 1}L, {segment * width}))"
    even_bits = f"({seen_bits} & ~odd)"
    return F.expr(
        f"if(rows = bit_count({seen_bits}) + bit_count({even_bits}), {even_bits}, {seen_bits})"
    )
