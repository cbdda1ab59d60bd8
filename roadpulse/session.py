"""Spark session utilities and the shared directory for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources import folders

MAX_CONCURRENT_ACTIONS = 16
# Parquet can compress a narrow row to two bytes, so this is up to a million rows.
FILE_BYTES_PER_TASK = 2_000_000

# Settings that cannot be changed after the session starts.
STATIC_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Defaults that apply unless the cluster or the caller overrides them.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The legacy INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The inputs compress so well that a few megabytes of Parquet take seconds to parse.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let micro-batches and iterations reuse compiled code when their plans repeat.
    "spark.sql.codegen.useIdInClassName": "false",
    # AQE regenerates the plan description after every stage, which slows down short batches.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. The tuning does not affect results."""
    builder = SparkSession.builder.appName("roadpulse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STATIC_SETTINGS, **(settings or {})}).getOrCreate()
    for name, default in SESSION_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, default))
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="roadpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def task_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound or stateful stages, which AQE cannot size."""
    cores = spark.sparkContext.defaultParallelism
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        return cores
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        cores, int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    )


def repartition_for_compute(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` for work that is compute-intensive relative to its input size."""
    return rows.repartition(task_count(rows.sparkSession), *key)


def repartition_by_input_size(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition narrow rows by ``key`` for a stage that holds a whole partition in memory.

    The partition count scales with the total input file size. If the input is small or not
    file-based, AQE chooses the count.
    """
    spark = rows.sparkSession
    n_bytes = (
        0
        if rows.isStreaming
        else folders.estimate_total_bytes(spark, sorted(rows.inputFiles()))
    )
    n_tasks = math.ceil(n_bytes / FILE_BYTES_PER_TASK)
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*key)
    return rows.repartition(n_tasks, *key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
