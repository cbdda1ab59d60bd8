"""Corpus preprocessing pipeline: filter, deduplicate, pseudonymize, sample and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the input columns.
Run the full pipeline with ``spark-submit corpus_pipeline.py <data folder> <output folder>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from roadpulse.llm import bpe, mixing, near_duplicates, pii, quality
from roadpulse.llm.plumbing import nest_row, unnest_row
from roadpulse.llm.queries import read_table, get_surrogate_key
from roadpulse.session import build_session, new_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and entire sources where most documents fail."""
    return quality.filter_documents(docs, quality.extract_domain(col("source")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle overlap, keeping one row per cluster (lowest ID)."""
    return near_duplicates.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and recompute ``n_chars`` for modified rows."""
    pseudonymized_df = pii.replace_personal_data(
        nest_row(docs, text=col("text")), get_surrogate_key(spark)
    )
    n_chars = when(size("replaced") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return unnest_row(pseudonymized_df.select(updated_row.alias("row")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample towards a uniform mix of source, language and topic. Null is a separate category."""
    nested_df = nest_row(
        docs,
        **{
            col_name: col(col_name) for col_name in ("doc_id", "text", "source", "lang")
        },
    )
    return unnest_row(mixing.sample_to_targets(mixing.with_tokens_and_topic(nested_df)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE ``token_ids`` and ``n_tokens`` with its ID, language and source."""
    encoded_df = bpe.encode(
        docs.select("doc_id", "lang", "source", "text"), bpe.load_ranks()
    )
    return encoded_df.drop("text").withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared storage and read back for the next
    stage, so losing an executor only reruns its own tasks. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir)
    staging_dir = new_folder(spark, "corpus")
    for stage_name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{staging_dir}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(
            f"{staging_dir}/{stage_name}"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
