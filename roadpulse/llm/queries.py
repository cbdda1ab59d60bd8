"""Entry points that take ``(spark, data_dir)`` and run a corpus operator on a full input table."""

import hashlib
import logging
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from roadpulse.llm import (
    bpe,
    language,
    mixing,
    near_duplicates,
    neighbours,
    pii,
    quality,
    repeats,
)
from roadpulse.llm.arrays import list_offsets
from roadpulse.llm.plumbing import apply_in_slices
from roadpulse.sources.datasets import dataset_path

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.roadpulse.surrogate.secret"
QUERY_STRIDE = 50


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate key. If unset, warn and use an empty key for trial runs."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not key:
        message = "%s is not set: anyone can test guesses against these surrogates"
        logging.getLogger(__name__).warning(message, SURROGATE_KEY_SETTING)
    return key.encode()


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(dataset_path(data_dir, name))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = bpe.load_ranks()
    encoded = bpe.encode(read_table(spark, data_dir), ranks).select(
        "doc_id", "token_ids"
    )
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        apply_in_slices(_digest_ids, col("token_ids"), "string").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to balance the mix of sources, languages and topics."""
    sampled = mixing.sample_to_targets(
        mixing.with_tokens_and_topic(read_table(spark, data_dir))
    )
    return sampled.select("doc_id", *mixing.DIMENSIONS, "n_tokens", "probability")


def personal_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the surrogates' spans."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    rewritten = pii.replace_personal_data(docs, get_surrogate_key(spark))
    return rewritten.select(
        "doc_id", "text", size("replaced").alias("n_replaced"), "replaced"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing 50-byte passages found in earlier documents."""
    return repeats.remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% word-bigram similarity."""
    spec = near_duplicates.SimilaritySpec(shingle_words=2)
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir), spec)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter results, using ``source`` as the host."""
    docs = read_table(spark, data_dir).select("doc_id", "text", "source")
    checked_docs = quality.check_documents(docs)
    scored_docs = quality.with_host_quality(
        checked_docs.drop("text"), quality.extract_domain(col("source"))
    )
    result_cols = ("base_failed", "kept", "host_failure_rate", "host_rejected")
    return scored_docs.select("doc_id", *quality.SIGNALS, *result_cols)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth id among all other embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = language.train(docs.filter(~col("held_out")))
    predictions = language.identify_language(
        docs.select("doc_id", "held_out", "text"), model
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def _digest_ids(lists: pa.Array) -> pa.Array:
    token_ids = lists.flatten().to_numpy().astype("<u4")
    return pa.array(
        hashlib.sha256(token_ids[start:end]).hexdigest()
        for start, end in pairwise(list_offsets(lists))
    )
