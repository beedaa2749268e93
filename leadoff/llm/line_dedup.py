"""Line-level deduplication, to remove boilerplate shared by many documents.

Only line hashes and positions are shuffled for counting. The positions to drop are then joined back
to their documents, and each text is rebuilt within its partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadoff.llm.columns import WHITESPACE, ascii_lower, document_key, text_or_empty
from leadoff.llm.frames import (
    left_join_lookup,
    prepare_lookup_table,
    settle,
    unique_column_name,
)


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Drop shared lines from `text`, and add n_lines (before dropping) and n_dropped.

    Text is split on line feeds, and lines are compared after trimming whitespace and lowercasing
    A-Z. A line of at least `min_length` characters that appears under at least `min_documents`
    distinct ids is kept only in the document with the largest id, where all its occurrences remain.

    Null or empty text counts as one empty line and is returned as an empty string. Rows with the
    same id count as one document but are all returned; null counts as one id and sorts lowest.
    Empty input gives empty output. Long lines are not truncated for comparison. Other columns are
    preserved unless an output column has the same name.
    """
    lines_df = settle(_hash_lines(docs, min_length))
    repeated_df = (
        lines_df.groupBy(F.col("line").alias("key"))
        .agg(
            F.count_distinct(F.struct("doc_id")).alias("holders"),
            F.max("doc_id").alias("owner"),
        )
        .filter(F.col("holders") >= min_documents)
    )
    dropped_df = left_join_lookup(
        lines_df, F.col("line"), prepare_lookup_table(repeated_df, width=5)
    ).filter(F.col("holders").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("owner")))
    dropped_col = unique_column_name(docs, "dropped")
    lines_col = unique_column_name(docs, "lines")
    positions_df = dropped_df.groupBy("key").agg(
        F.collect_set("place").alias(dropped_col)
    )
    joined_df = left_join_lookup(
        docs,
        document_key(),
        prepare_lookup_table(positions_df, width=F.size(dropped_col) + 6),
    )
    joined_df = joined_df.withColumns(
        {lines_col: _split_lines(), dropped_col: F.coalesce(dropped_col, F.array())}
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    kept_lines = F.transform(
        kept_positions, lambda position: F.col(lines_col)[position]
    )
    output_columns = {
        "text": F.array_join(kept_lines, "\n"),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.size(dropped_col).cast("long"),
    }
    return joined_df.withColumns(output_columns).drop(dropped_col, lines_col)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the 128-bit hash, document and position of each line of at least `min_length`."""
    keyed_df = docs.select("doc_id", "text", document_key().alias("key"))
    lines_df = keyed_df.select(
        "doc_id", "key", F.posexplode(_split_lines()).alias("place", "line")
    )
    trimmed_line = F.btrim("line", F.lit(WHITESPACE))
    long_lines_df = lines_df.filter(F.length(trimmed_line) >= min_length)
    return long_lines_df.withColumn("line", F.unhex(F.md5(ascii_lower(trimmed_line))))
