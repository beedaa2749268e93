"""Jobs that run each corpus operator on a data directory with its production settings.

The directory contains `documents.parquet` (doc_id, text, lang, source), `labels.parquet` (doc_id,
quality) and `embeddings.parquet` (vec_id, embedding). The jobs report on every row, with digests
in place of rewritten texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.llm.alignment import align_tokenizers
from leadoff.llm.columns import normalize_whitespace
from leadoff.llm.exact_dedup import find_exact_duplicates
from leadoff.llm.host_rules import evaluate_hosts
from leadoff.llm.kneser_ney import KneserNey
from leadoff.llm.language import LanguageIdentifier
from leadoff.llm.line_dedup import drop_repeated_lines
from leadoff.llm.mixing import MixConfig, cyclic_weights, plan_mix
from leadoff.llm.packing import pack_documents
from leadoff.llm.quality import QualityModel
from leadoff.llm.simhash import find_near_duplicates
from leadoff.llm.substring_dedup import remove_repeated_passages
from leadoff.llm.tokens import tokenizer_file
from leadoff.llm.vector_search import quantize, top_inner_products
from leadoff.llm.whitening import Whitener

TRAINING_MIX = MixConfig(cyclic_weights([5, 2, 1]), volume=1.5, max_epochs=2)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner products for every embedding whose id is a multiple of 50."""
    vector = quantize(F.col("embedding"), 256).alias("vector")
    vectors = _read(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, holding a third of them out of training."""
    docs = _read(spark, data_dir, "documents")
    predictions_df = LanguageIdentifier.fit(docs.filter(~_held_out(3, 1))).identify(
        docs
    )
    n_spans = F.size("spans").alias("n_spans")
    return predictions_df.select(
        "doc_id", _held_out(3, 1), "lang_pred", "score", n_spans
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding a third of the labels out."""
    docs = _read(spark, data_dir, "documents")
    scored_df = quality_model(docs, data_dir).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", _held_out(3, 1), "score", predicted)


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels in `data_dir`, excluding the holdout fold."""
    labels = _read(docs.sparkSession, data_dir, "labels")
    return QualityModel.fit(docs.filter(~_held_out(3, 1)), labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing duplicated 35-word passages."""
    cleaned_df = remove_repeated_passages(
        _read(spark, data_dir, "documents"), window=35
    )
    digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return packed_pieces(_read(spark, data_dir, "documents")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return the chunks of the packed training sequences, with token ids and their checksum."""
    chunks_df = pack_documents(docs, tokenizer_file(TOKENIZER), END_ID, SEQUENCE_LENGTH)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, holding a seventh of them out of training."""
    docs = _read(spark, data_dir, "documents")
    model = KneserNey.fit(docs.filter(~_held_out(7, 2)), order=3)
    scored_df = model.score(docs).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("long")
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scored_df.select("doc_id", _held_out(7, 2), *metric_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix takes from each document."""
    return plan_mix(_read(spark, data_dir, "documents"), TRAINING_MIX)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after dropping long lines found in 5+ documents."""
    docs = _read(spark, data_dir, "documents")
    cleaned_df = drop_repeated_lines(docs, min_length=40, min_documents=5)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    docs = _read(spark, data_dir, "documents")
    groups_df = find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which of its exact duplicates is retained."""
    return find_exact_duplicates(_read(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token alignment between two tokenizers, and how typical it is."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    docs = _read(spark, data_dir, "documents")
    alignment = align_tokenizers(
        docs, *map(tokenizer_file, ALIGNED_TOKENIZERS), kept_as=hash_groups
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document-level and host-level quality rules, using `source` as the host."""
    evaluated_df = evaluate_hosts(
        _read(spark, data_dir, "documents"), host=F.col("source")
    ).documents
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "host", "host_rejected"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the integer-quantized embeddings and report the first eight components of each.

    `deviation` is the exact squared distance from the mean times n^2, or null on 64-bit overflow.
    """
    vector = F.transform(quantize(F.col("embedding"), 1024), lambda x: x + 100_000)
    vectors = _read(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    model = Whitener.fit(vectors, n_components=8)
    sums_sql = ", ".join(f"'{total}'" for total in model.sums)
    diff_sql = f"try_cast({model.size} * nvl(x, 0)::decimal(19) - total AS long)"
    diffs_sql = f"zip_with(vector, array({sums_sql})::array<decimal(38)>, (x, total) -> {diff_sql})"
    deviation = F.expr(
        f"aggregate({diffs_sql}, 0L, (sum, gap) -> try_add(sum, try_multiply(gap, gap)))"
    )
    whitened_df = model.apply(vectors).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened_df.select(
        "*", F.posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.size).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(F.lit(model.explained), F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _held_out(n_folds: int, fold: int) -> Column:
    """Flag documents whose id hashes to the holdout fold. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
