"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

_MESSAGE_SCHEMA = (
    "message_id long, sent_at timestamp, received_at timestamp, payload string"
)
SCHEMAS = {
    "speed_readings": "monitor_id string, ts timestamp, speed int",
    "speed_messages": _MESSAGE_SCHEMA,
    "unsynced_messages": _MESSAGE_SCHEMA,
    "window_totals": (
        "write_seq long, monitor_id string, window_end timestamp, speed_sum long, "
        "vehicle_count long"
    ),
    "packed_cells": "hash_key string, hash_field string, hash_value string",
    "monitor_relations": "target_id string, related_ids array<string>",
    "model_targets": "target_id string",
    "saved_models": (
        "model_path string, target_id string, as_of timestamp, input_ids array<string>, "
        "weights array<array<double>>, intercepts array<double>"
    ),
    "model_registry": (
        "entry_id long, target_id string, as_of timestamp, model_path string, accuracy double"
    ),
    "model_evaluations": (
        "eval_id long, target_id string, as_of timestamp, n_train long, n_test long, "
        "accuracy double"
    ),
    "training_logs": "log_id long, line_no int, line_text string",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_files(spark, dataset_path(data_dir, name), name)


def read_files(spark: SparkSession, path: str, name: str, **options: str) -> DataFrame:
    """Read Parquet files using the schema of the input table ``name``."""
    return spark.read.schema(SCHEMAS[name]).options(**options).parquet(path)


def stream_files(
    spark: SparkSession, path: str, name: str, **options: str
) -> DataFrame:
    """Read Parquet files as a stream using the schema of the input table ``name``."""
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    parent, slash, basename = path.rstrip("/").rpartition("/")
    pattern = (
        f"{parent}{slash}{{{basename}}}" if basename.endswith(".parquet") else path
    )
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)
