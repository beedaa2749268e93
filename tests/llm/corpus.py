"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadoff.llm.tokens import tokenizer_file

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal temporary columns.
COLLIDING_COLUMNS = (
    "key",
    "_key",
    "_KEY_",
    "_record",
    "_bits",
    "row",
    "line",
    "place",
    "shard",
    "a.b",
)


def generate_text(seed: int, n_words: int, alphabet: str = "etaoinshr") -> str:
    """Sample words with skewed frequencies from a vocabulary that depends only on `alphabet`."""
    vocabulary_rng = random.Random(alphabet)
    sample_rng = random.Random(seed)
    vocabulary = [
        "".join(vocabulary_rng.choices(alphabet, k=vocabulary_rng.randint(2, 9)))
        for _ in range(800)
    ]
    weights = [1 / rank for rank in range(5, len(vocabulary) + 5)]
    return " ".join(sample_rng.choices(vocabulary, weights, k=n_words))


EDGE_CASE_ROWS = [
    (None, None),
    (None, generate_text(901, 50)),
    (-1, ""),
    (-2, " \t\n\v\f\r"),
    (-3, "İstanbul STRAßE  Ä  \x00\x1c\x7f \U0001f600 <|endoftext|>"),
    (-4, "x" * 5_000),
    (-5, generate_text(902, 40_000)),
    (-6, generate_text(903, 60)),
    (-6, generate_text(903, 60)),
    (-7, generate_text(904, 40)),
    (-7, generate_text(905, 40)),
    (2**63 - 1, "one"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def encode_texts(tokenizer_name: str, texts: Iterable[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def compute_reference_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: float
) -> dict:
    """Compute each source's target size, iteratively redistributing any excess over its cap."""
    rate = volume * sum(sizes.values()) / sum(weights.values())
    targets = {source: rate * weight for source, weight in weights.items()}
    while excess := sum(max(targets[s] - max_epochs * sizes[s], 0) for s in sizes):
        targets = {s: min(targets[s], max_epochs * sizes[s]) for s in sizes}
        below_cap = [s for s in sizes if targets[s] < max_epochs * sizes[s]]
        for source in below_cap:
            targets[source] += (
                excess * weights[source] / sum(weights[s] for s in below_cap)
            )
    return targets


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows of doc_id and text, and optionally lang and source."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame of documents with COLLIDING_COLUMNS added."""
    docs = spark.createDataFrame(make_document_table(rows)).repartition(3)
    return docs.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra")))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` as sorted rows. If `text` is present, COLLIDING_COLUMNS must be intact."""
    table = df.toArrow()
    if "text" in table.column_names:
        assert all(
            set(table[name].to_pylist()) <= {"extra"} for name in COLLIDING_COLUMNS
        )
    return sort_rows(zip(*[table[name].to_pylist() for name in columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
