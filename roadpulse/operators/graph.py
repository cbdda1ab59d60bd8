"""Connected components and shortest paths on an undirected graph of ``edges`` (``a``, ``b``).

Roads form long chains, so propagating labels one hop per Spark job would take thousands of jobs.
Both algorithms converge locally within each partition and shuffle only cross-partition updates.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from roadpulse.operators.skew import salted_join
from roadpulse.session import materialize, task_count

EDGES_PER_TASK = 1_000_000

_LOCAL_ROOTS_SCHEMA = "node string, root string, home boolean, depth long"
_UNREACHED = np.iinfo("int64").max


def contract_graph(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, routes: bool = False
) -> DataFrame:
    """Contract the graph and return the ``ancestors`` each ``node`` was merged into, root first.

    Two nodes share ``ancestors[0]`` if and only if they are in the same component. In each pass,
    every partition merges each local component into its node with the lowest random priority.
    Range partitioning by id keeps most roads in one partition. Regardless of ids, the priorities
    shrink the graph by a constant factor on average (Bögeholz, Brand and Todor, ICDE 2020).

    With ``routes``, also return each node's ``route``: the distance from it and each ancestor to
    the node they were merged into. Sorting by it orders a component's nodes along its roads.
    """
    edges = materialize(_to_undirected(edges))
    n_tasks = max(
        task_count(edges.sparkSession), math.ceil(edges.count() / edges_per_task)
    )
    levels = []
    while n_tasks:
        merged = materialize(
            _merge_within_partitions(edges, n_tasks, len(levels), routes)
        )
        levels.append(
            merged.select("node", "parent", struct("depth", "node").alias("leg"))
        )
        joined = merged.select(col("parent").alias("a"), explode("roots").alias("b"))
        edges = _to_undirected(joined.filter(col("a") != col("b")))
        n_tasks = math.ceil(edges.count() / edges_per_task)
    path_cols = (
        {"ancestors": "parent", "route": "leg"} if routes else {"ancestors": "parent"}
    )
    lineage = levels.pop().select(
        "node", *(array(c).alias(name) for name, c in path_cols.items())
    )
    for level in reversed(levels):
        parent_lineage = lineage.withColumnRenamed("node", "parent")
        extended = {
            n: array_append(coalesce(n, array()), col(c)) for n, c in path_cols.items()
        }
        joined = salted_join(
            level, parent_lineage, ["parent"], "left", spread_by=["node"]
        )
        lineage = materialize(joined.withColumns(extended).select("node", *path_cols))
    return lineage


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Run ``contract_graph`` and add ``component_id`` (the minimum node) and ``component_size``."""
    nodes = contract_graph(edges, edges_per_task).withColumn("top", col("ancestors")[0])
    components = nodes.groupBy("top").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return salted_join(nodes, components, ["top"], spread_by=["node"]).drop("top")


def nearest_sources(
    edges: DataFrame, sources: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the nearest ``source`` to each ``node`` and its distance in ``hops``.

    Ties go to the lowest source id, and both columns are null if no source is reachable. Edges are
    partitioned into regions, each searched to convergence by one task. A region is searched again
    only when the result for one of its boundary nodes improves.
    """
    regions = _assign_regions(edges, edges_per_task)
    endpoints = regions.select("region", explode(array("a", "b")).alias("node"))
    nodes = materialize(
        endpoints.groupBy("node").agg(collect_set("region").alias("regions"))
    )
    boundary_nodes = nodes.filter(size("regions") > 1)

    def propagate(updates: DataFrame, previous: DataFrame | None = None) -> DataFrame:
        seeds = (
            updates.join(nodes, "node")
            .withColumn("region", explode("regions"))
            .drop("regions")
        )
        active = (
            regions if previous is None else regions.join(seeds, "region", "left_semi")
        )
        reached = (
            active.toDF(*active.columns)
            .groupBy("region")
            .cogroup(seeds.groupBy("region"))
            .applyInArrow(_search_region, "node string, hops long, source string")
            .withColumn("is_new", lit(True))
        )
        if previous is not None:
            reached = reached.unionByName(previous.withColumn("is_new", lit(False)))
        closest = F.min(struct("hops", "source", "is_new")).alias("closest")
        return materialize(
            reached.groupBy("node").agg(closest).select("node", "closest.*")
        )

    best = propagate(
        sources.distinct().withColumns({"hops": lit(0), "source": col("node")})
    )
    while not (
        updates := best.filter("is_new").join(boundary_nodes, "node", "left_semi")
    ).isEmpty():
        best = propagate(updates, best)
    return nodes.join(best, "node", "left").select(
        "node", col("hops").cast("int"), "source"
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_within_partitions(
    edges: DataFrame, n_tasks: int, seed: int, depths: bool
) -> DataFrame:
    """Return each node's ``roots`` across partitions, with its home partition's as ``parent``."""
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return (
        edges.select(inline(both_directions))
        .repartitionByRange(n_tasks, "a", "b")
        .withColumns({f"{end}_priority": xxhash64(end, lit(seed)) for end in "ab"})
        .mapInArrow(partial(_local_roots, depths), _LOCAL_ROOTS_SCHEMA)
        .groupBy("node")
        .agg(
            max_by("root", struct("home", "root")).alias("parent"),
            max_by("depth", struct("home", "root")).alias("depth"),
            collect_set("root").alias("roots"),
        )
    )


def _local_roots(
    depths: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition. ``home`` flags nodes with outgoing edges in it."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[end] for end in "ab" for batch in batches]
    ).dictionary_encode()
    priority = np.empty(len(endpoints.dictionary), "int64")
    priority[endpoints.indices] = np.concatenate(
        [b[f"{end}_priority"] for end in "ab" for b in batches]
    )
    by_priority = np.argsort(priority)
    nodes = endpoints.dictionary.take(by_priority)
    a, b = np.split(np.argsort(by_priority)[endpoints.indices], 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    is_home = np.bincount(a, minlength=len(nodes)) > 0
    depth = np.where(root == np.arange(len(nodes)), 0, _UNREACHED)
    if depths:
        _relax_labels(depth, a, b, hop=1)
    yield pa.record_batch(
        {"node": nodes, "root": nodes.take(root), "home": is_home, "depth": depth}
    )


def _assign_regions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Assign each edge a ``region``, range partitioning evenly regardless of component sizes."""
    edges = materialize(_to_undirected(edges))
    lineage = contract_graph(edges, edges_per_task, routes=True).withColumnRenamed(
        "node", "a"
    )
    with_lineage = materialize(salted_join(edges, lineage, ["a"], spread_by=["b"]))
    n_regions = max(
        task_count(edges.sparkSession), math.ceil(edges.count() / edges_per_task)
    )
    partitioned = with_lineage.repartitionByRange(
        n_regions, col("ancestors")[0], "route", "b"
    )
    return materialize(
        partitioned.select(spark_partition_id().alias("region"), "a", "b")
    )


def _search_region(edges: pa.Table, offers: pa.Table) -> pa.Table:
    """Find shortest paths in one region, seeded with the known distances in ``offers``.

    Each label is encoded as ``hops * n_sources + source_rank``, so the minimum label identifies
    the nearest source and breaks ties by rank.
    """
    nodes = pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks]).unique()
    sources = offers["source"].unique().sort()
    a, b, seeds = (
        pc.index_in(ids, nodes).to_numpy()
        for ids in (edges["a"], edges["b"], offers["node"])
    )
    labels = np.full(len(nodes), _UNREACHED)
    hop = max(len(sources), 1)
    ranks = pc.index_in(offers["source"], sources).to_numpy()
    np.minimum.at(
        labels, seeds, offers["hops"].to_numpy().astype("int64") * hop + ranks
    )
    _relax_labels(labels, a, b, hop)
    reached = labels < _UNREACHED
    hops, ranks = np.divmod(labels[reached], hop)
    return pa.table(
        {"node": nodes.filter(reached), "hops": hops, "source": sources.take(ranks)}
    )


def _relax_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray, hop: int) -> None:
    """Relax ``labels`` in place along edges of weight ``hop``, one frontier at a time."""
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])[np.argsort(src)]
    degrees = np.bincount(src, minlength=len(labels))
    end_offsets = np.cumsum(degrees)
    frontier = np.flatnonzero(labels < _UNREACHED)
    while len(frontier):
        sizes = degrees[frontier]
        indices = np.repeat(
            end_offsets[frontier] - np.cumsum(sizes), sizes
        ) + np.arange(sizes.sum())
        neighbours = dst[indices]
        candidates = np.repeat(labels[frontier] + hop, sizes)
        improved = candidates < labels[neighbours]
        np.minimum.at(labels, neighbours[improved], candidates[improved])
        frontier = np.unique(neighbours[improved])
