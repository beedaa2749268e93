"""An interpolated modified Kneser-Ney language model, for scoring texts by perplexity.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
No n-grams are pruned. Each text is padded with start tokens and one end token, and the lowest
order is interpolated with a uniform distribution over the vocabulary and one unknown word.
"""

import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.llm.arrays import hash_fields, run_sums
from leadoff.llm.blocks import BLOCK_SCHEMA
from leadoff.llm.columns import text_or_empty
from leadoff.llm.excerpts import TableSubset, ShardedLookup
from leadoff.llm.frames import (
    left_join_lookup,
    prepare_lookup_table,
    settle,
    estimate_shard_count,
    share_package,
    with_struct_fields,
)
from leadoff.llm.hash_arrays import MAX_MAPPED_FILES, ShardedHashTable
from leadoff.llm.ngram_counts import (
    CountTable,
    CountStats,
    count_ngrams,
    count_vocabulary,
    padded_ids,
    tokenize,
)
from leadoff.llm.words import text_function
from leadoff.sources import files
from leadoff.workspace import new_run_dir

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or regular to estimate them.
_FALLBACK_DISCOUNTS = np.array([0, 0.5, 1, 1.5])
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)

type Tables = Sequence[ShardedHashTable | TableSubset]


@dataclass(frozen=True)
class KneserNey:
    """A persisted Kneser-Ney model. `orders[n - 1]` holds the n-gram counts."""

    vocabulary: CountTable
    orders: list[CountTable]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        shard_bytes: int = 6 * 2**20,
    ) -> "KneserNey":
        """Fit on the `text` of every row, including duplicates, and save the model to `folder`.

        `folder` must be a new directory shared by all executors, and defaults to one under the
        checkpoint directory. Each table gets one shard per `shard_bytes` of text. Null text is
        treated as empty.
        """
        spark = docs.sparkSession
        share_package(spark)
        folder = folder or new_run_dir(spark)
        texts_df = docs.select("text")
        if files.exists(spark, f"{folder}/model.json"):
            raise FileExistsError(f"{folder} already holds a model")
        # Workers cache memory-mapped files by URI, so every fit needs a unique path.
        attempt_id = uuid4().hex
        uri = files.uri(spark, f"{folder}/{attempt_id}")
        vocabulary = count_vocabulary(
            texts_df, f"{uri}/vocabulary", estimate_shard_count(docs, shard_bytes)
        )
        orders = count_ngrams(texts_df, vocabulary.table, order, uri)
        manifest = [
            [attempt_id + table.uri.removeprefix(uri), astuple(table)[1:], stats]
            for table, stats in [vocabulary, *orders]
        ]
        files.write_text_atomic(spark, f"{folder}/model.json", json.dumps(manifest))
        return cls(vocabulary, orders)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNey":
        manifest = files.read_text(spark, f"{folder}/model.json")
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no finished model")
        vocabulary, *orders = [
            CountTable(
                ShardedHashTable(files.uri(spark, f"{folder}/{name}"), *shape),
                CountStats(*stats),
            )
            for name, shape, stats in json.loads(manifest)
        ]
        return cls(vocabulary, orders)

    @property
    def train_tokens(self) -> int:
        return self.vocabulary.tally.total

    @property
    def tables(self) -> list[ShardedHashTable]:
        """The vocabulary table, followed by the n-gram table for each order."""
        return [counts.table for counts in (self.vocabulary, *self.orders)]

    def score(
        self,
        docs: DataFrame,
        mapped_files: int = MAX_MAPPED_FILES,
        group_bytes: int = 2 * 2**20,
    ) -> DataFrame:
        """Add n_tokens, n_known, base_score, score and perplexity to every row.

        `score` is the text's log10 probability, and `base_score` is the same under an add-one
        unigram model. `n_known` counts the tokens seen in training. Null or empty text is scored as
        just the end token. A model fitted on no rows contains only the unknown word and scores every
        text 0. Long texts are not truncated, and duplicate rows get the same scores. Empty input
        gives empty output. Other columns are preserved unless an output column has the same name.

        If the model is on a mounted filesystem and has at most `mapped_files` files, every worker
        memory-maps it and no shuffle is needed. Otherwise, texts are deduplicated and split into
        groups of about `group_bytes`, and each group requests only the entries it needs, so that
        each file is read by one task at a time. Both strategies give the same results.
        """
        tables = self.tables
        if tables[0].mounted and sum(table.shards for table in tables) <= mapped_files:
            score_udf = text_function(
                lambda texts: self._score_texts(texts, tables), _SCORE_SCHEMA
            )
            return with_struct_fields(docs, score_udf("text"))
        join_key = F.unhex(F.sha2(text_or_empty(), 256))
        texts_df = settle(
            docs.select(join_key.alias("key"), "text").dropDuplicates(["key"])
        )
        scores_df = self._score_groups(
            texts_df, estimate_shard_count(texts_df, group_bytes)
        )
        return left_join_lookup(
            docs, join_key, prepare_lookup_table(scores_df, width=10)
        )

    def _score_groups(self, texts_df: DataFrame, num_groups: int) -> DataFrame:
        """Return scores by `key`. Word ids are looked up first, as n-grams are built from them."""
        share_package(texts_df.sparkSession)
        lookup = ShardedLookup(self.tables, num_groups)
        order = len(self.orders)

        def request_word_ids(rows: pa.Table) -> pa.Table:
            return lookup.ask(rows["group"][0].as_py(), [tokenize(rows["text"])[0]])

        def request_all_entries(rows: pa.Table, responses: pa.Table) -> pa.Table:
            hashes, offsets = tokenize(rows["text"])
            _, ids = lookup.excerpts(responses)[0].look_up(hashes)
            ids, _ = padded_ids(ids, offsets, order)
            ngrams = [_ngram_hashes(ids, n) for n in range(1, order + 1)]
            return lookup.ask(rows["group"][0].as_py(), [hashes, *ngrams])

        def score_group(rows: pa.Table, responses: pa.Table) -> pa.Table:
            scores = self._score_texts(rows["text"], lookup.excerpts(responses))
            return pa.Table.from_struct_array(scores).append_column("key", rows["key"])

        group_id = F.pmod(F.xxhash64("key"), F.lit(num_groups))
        grouped = texts_df.withColumn("group", group_id).groupBy("group")
        word_entries = lookup.answer(
            grouped.applyInArrow(request_word_ids, BLOCK_SCHEMA)
        )
        all_entries = lookup.answer(
            grouped.cogroup(word_entries).applyInArrow(
                request_all_entries, BLOCK_SCHEMA
            )
        )
        return grouped.cogroup(all_entries).applyInArrow(
            score_group, f"{_SCORE_SCHEMA}, key binary"
        )

    def _score_texts(self, texts: pa.Array, tables: Tables) -> pa.Array:
        hashes, offsets = tokenize(texts)
        counts, ids = tables[0].look_up(hashes)
        unigram_probs = (counts + 1) / (
            self.train_tokens + self.vocabulary.tally.seen + 1
        )
        probabilities = self._probabilities(
            *padded_ids(ids, offsets, len(self.orders)), tables
        )
        score = run_sums(np.log10(probabilities), offsets)
        fields = {
            "n_tokens": np.diff(offsets),
            "n_known": run_sums(counts > 0, offsets, np.int64),
            "base_score": run_sums(np.log10(unigram_probs), offsets),
            "score": score,
            "perplexity": 10 ** (-score / np.diff(offsets)),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def _probabilities(
        self, ids: np.ndarray, positions: np.ndarray, tables: Tables
    ) -> np.ndarray:
        """Return the probability of the token at each position, given the preceding tokens."""
        probability = np.full(len(positions), 1 / (self.vocabulary.tally.seen + 1))
        unigram_stats = self.orders[0].tally
        context = (
            unigram_stats.total,
            unigram_stats.n1,
            unigram_stats.n2,
            unigram_stats.seen - unigram_stats.n1 - unigram_stats.n2,
        )
        for n, (_, stats) in enumerate(self.orders, 1):
            entries = tables[n].look_up(_ngram_hashes(ids, n))
            count = entries[0, positions]
            discount = discounts(stats)
            total, n1, n2, n3_plus = context
            backoff_mass = discount[1] * n1 + discount[2] * n2 + discount[3] * n3_plus
            mass = count - discount[np.minimum(count, 3)] + backoff_mass * probability
            probability = np.where(total > 0, mass / np.maximum(total, 1), probability)
            # The n-gram that ends just before a token is its context in the next order.
            context = entries[1:, positions - 1]
        return probability


def _ngram_hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each position."""
    return hash_fields(np.roll(ids, lag) for lag in reversed(range(n)))


def discounts(stats: CountStats) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2, and 3 or more."""
    count_of_counts = np.array([stats.n1, stats.n2, stats.n3, stats.n4])
    if not count_of_counts.all():
        return _FALLBACK_DISCOUNTS
    counts = np.arange(1, 4)
    absolute_discount = stats.n1 / (stats.n1 + 2 * stats.n2)
    estimates = (
        counts
        - (counts + 1) * absolute_discount * count_of_counts[1:] / count_of_counts[:-1]
    )
    return np.append(0, estimates) if (estimates > 0).all() else _FALLBACK_DISCOUNTS
