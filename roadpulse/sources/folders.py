"""Directory listings, marker files and renames on any file system Spark is configured for."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid a Py4J call per entry.
    statuses = fs.listStatus(hadoop_path)
    paths = _java_class(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    joined_paths = (
        _java_class(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(
        child.rpartition("/")[2] for child in joined_paths.split("\0") if child
    )


def estimate_total_bytes(
    spark: SparkSession, uris: Sequence[str], most_looks: int = 64
) -> int:
    """Estimate total file size from an evenly spaced sample of at most ``most_looks`` files."""
    sampled_uris = uris[:: len(uris) // most_looks + 1]
    resolved_paths = (
        _resolve_hadoop_path(spark, _java_class(spark._jvm, "java.net.URI")(uri))
        for uri in sampled_uris
    )
    n_bytes = sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )
    return n_bytes * len(uris) // max(len(sampled_uris), 1)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file and return whether it was newly created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising ``OSError`` if ``target`` exists or the rename fails."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging directory hidden from ``parent``'s readers; delete it recursively on exit."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)
