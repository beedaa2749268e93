"""Column expressions over documents."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a compact, non-null join key from hashes of `doc_id`, `text` and `extra_cols`."""
    content_hash = F.xxhash64(
        "text", *extra_cols, *[F.isnull(name) for name in ("text", *extra_cols)]
    )
    return F.struct(F.xxhash64("doc_id").alias("id"), content_hash.alias("content"))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{_NON_WHITESPACE_PATTERN}+")).cast("long")


def truncate_words(text: Column, max_words: Column) -> Column:
    """Truncate the text to its first `max_words` words, preserving the original whitespace."""
    words_with_spacing = F.split(
        text, f"(?<={_NON_WHITESPACE_PATTERN})(?={_WHITESPACE_PATTERN})"
    )
    return F.array_join(F.slice(words_with_spacing, 1, max_words.cast("int")), "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(
        F.regexp_replace(text, rf"{_WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
