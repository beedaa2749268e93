"""Substring join for many search terms, using an inverted n-gram index.

N-gram lengths are powers of two. Each term is looked up by the least frequent of its longest
n-grams, so every candidate contains over half of the term, and is then checked for a full match.
A term is never compared with a text that lacks that n-gram. Frequent n-grams are skewed join keys,
whose partitions Spark splits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.operators.joins import lookup_join, filter_by_keys
from leadoff.workspace import materialize


def join_on_substring(
    terms: DataFrame, df: DataFrame, key_col: str, texts_col: str
) -> DataFrame:
    """Join each `term` to every row where it is a substring of an element of the `texts_col` array.

    `key_col` uniquely identifies a row. Matching is literal, and null or empty terms match nothing.
    """
    distinct_terms = terms.select("term").filter(F.col("term") != "").distinct()
    ngram_size_sql = "shiftleft(1, length(bin(length(term))) - 1)"
    term_ngrams = materialize(
        distinct_terms.selectExpr(
            "term", f"explode({_ngram_hashes_sql('term', ngram_size_sql)}) AS gram"
        )
    )
    sizes = [
        size for (size,) in term_ngrams.selectExpr(ngram_size_sql).distinct().collect()
    ]

    text_ngrams_sql = ", ".join(
        f"flatten(transform(texts, text -> {_ngram_hashes_sql('text', n)}))"
        for n in sizes or [1]
    )
    non_null_texts = df.select(key_col, F.array_compact(texts_col).alias("texts"))
    postings = non_null_texts.selectExpr(
        key_col, f"explode(array_distinct(concat({text_ngrams_sql}))) AS gram"
    )
    postings = materialize(
        filter_by_keys(postings, term_ngrams.select("gram").distinct())
    )

    # An n-gram that appears in no text has a null count, which sorts first.
    ngram_counts = lookup_join(term_ngrams, postings.groupBy("gram").count(), ["gram"])
    rarest_ngrams = ngram_counts.groupBy("term").agg(
        F.min(F.struct("count", "gram"))["gram"].alias("gram")
    )
    candidates = lookup_join(
        postings.join(rarest_ngrams, "gram").drop("gram"), df, [key_col], "inner"
    )
    return candidates.filter(
        F.exists(texts_col, lambda text: text.contains(F.col("term")))
    )


def _ngram_hashes_sql(text_expr: str, size: int | str) -> str:
    """Build SQL for a text's distinct n-gram hashes; the array is empty if the text is too short."""
    positions_sql = (
        f"array_remove(sequence(0, greatest(length({text_expr}) - {size} + 1, 0)), 0)"
    )
    return f"array_distinct(transform({positions_sql}, at -> xxhash64(substring({text_expr}, at, {size}))))"
