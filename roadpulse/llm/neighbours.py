"""Cosine nearest-neighbour search using one vantage-point tree per shard.

Euclidean distance between unit vectors is a metric that gives the same ranking as cosine
similarity. Each node splits its rows at their median distance from a vantage point. By the triangle
inequality, a query's distance to that boundary is a lower bound on its distance to any row on the
other side. Every query block is searched against every shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    desc,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from roadpulse.llm.arrays import run_start_mask, mix64
from roadpulse.operators.columns import explode_range
from roadpulse.session import repartition_for_compute

_PACKED_SCHEMA = "dim int, part int, ids binary, vectors binary"
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Tolerances that keep floating-point error from affecting pruning or tie-breaking.
_DISTANCE_SLACK, _COSINE_SLACK = 1e-6, 1e-9


@dataclass(frozen=True)
class Index:
    """A sharded vector index. ``trees`` has one row per tree and can be saved like any table."""

    trees: DataFrame
    n_shards: int
    leaf_rows: int


def build_index(
    embeddings: DataFrame, shard_values: int = 1 << 20, leaf_rows: int = 128
) -> Index:
    """Index ``embedding`` by ``vec_id``, in shards of about ``shard_values`` vector components.

    Rows are skipped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Rows are deduplicated by id. Other columns are ignored.
    """
    if leaf_rows < 2:
        raise ValueError("leaf_rows must be at least 2")
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    shards, n_shards = _partition_embeddings(
        embeddings, shard_values, at_least=parallelism
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        vectors = _Vectors.of_rows(rows)
        order, radii = _build_vp_tree(vectors, leaf_rows)
        return vectors.packed(rows, order).append_column("radii", [[radii.tobytes()]])

    return Index(
        shards.applyInArrow(build_shard, f"{_PACKED_SCHEMA}, radii binary"),
        n_shards,
        leaf_rows,
    )


def search(
    index: Index,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 2.0,
    block_values: int = 1 << 17,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    A branch is pruned unless it could contain a row ``relaxation`` times closer than the current
    k-th best. A factor of 1 gives exact search. A larger factor visits fewer nodes, and each result
    is at most that many times as far away as the true neighbour of the same rank.

    ``score`` is the cosine similarity in double precision, and ties go to the smaller id. A query
    never matches its own id or a vector of another dimension. Queries are filtered as in
    ``build_index``.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    blocks, n_blocks = _partition_embeddings(queries, block_values)
    blocks = blocks.applyInArrow(
        lambda rows: _Vectors.of_rows(rows).packed(rows), _PACKED_SCHEMA
    )
    leaf_rows = index.leaf_rows
    cogroup_keys = ("dim", "shard", "block")

    def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(tree) and len(block)):
            return _MATCH_SCHEMA.empty_table()
        return _BatchTreeSearch(
            tree, _Vectors.unpacked(block), k, relaxation, leaf_rows
        ).run()

    def replicate_and_group(
        df: DataFrame, part_col: str, replica_col: str, n_replicas: int
    ) -> GroupedData:
        replicated = df.withColumnRenamed("part", part_col).withColumn(
            replica_col, explode_range(0, n_replicas - 1)
        )
        return repartition_for_compute(replicated, *cogroup_keys).groupBy(*cogroup_keys)

    trees = replicate_and_group(index.trees, "shard", "block", n_blocks)
    cogrouped = trees.cogroup(
        replicate_and_group(blocks, "block", "shard", index.n_shards)
    )
    matches = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _partition_embeddings(
    embeddings: DataFrame, values: int, at_least: int = 1
) -> tuple[GroupedData, int]:
    """Group valid rows by dimension and into hash partitions of about ``values`` components."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    df = embeddings.select(col("vec_id").cast("long"), vector)
    total_values = df.agg(F.sum(array_size(vector))).first()[0] or 0
    n_partitions = max(at_least, math.ceil(total_values / values))
    keyed = df.filter(is_valid).withColumns(
        {
            "dim": size(vector),
            "part": pmod(xxhash64("vec_id"), n_partitions).cast("int"),
            "version": xxhash64(vector),
        }
    )
    return (
        repartition_for_compute(keyed, "dim", "part").groupBy("dim", "part"),
        n_partitions,
    )


class _Vectors:
    """A batch of vectors of the same dimension, with their ids."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.norms = np.sqrt((values * values).sum(axis=1))
        self.units = values / self.norms[:, None]

    @classmethod
    def of_rows(cls, rows: pa.Table) -> "_Vectors":
        rows = rows.sort_by([("vec_id", "ascending"), ("version", "ascending")])
        rows = rows.filter(run_start_mask(rows["vec_id"].to_numpy()))
        values = (
            rows["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
        )
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        return cls(
            rows["vec_id"].to_numpy(), np.ldexp(values.astype(np.float64), -exponents)
        )

    @classmethod
    def unpacked(cls, row: pa.Table) -> "_Vectors":
        ids = np.frombuffer(row["ids"][0].as_py(), np.int64)
        return cls(ids, np.frombuffer(row["vectors"][0].as_py()).reshape(len(ids), -1))

    def packed(
        self, rows: pa.Table, order: np.ndarray | slice = slice(None)
    ) -> pa.Table:
        row = rows.select(["dim", "part"])[:1].append_column(
            "ids", [[self.ids[order].tobytes()]]
        )
        return row.append_column("vectors", [[self.values[order].tobytes()]])


def _distances(unit_vectors: np.ndarray, vantage_point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (unit_vectors @ vantage_point), 0))


def _split_point(start: int, end: int) -> int:
    """Return the outer half's start in a node laid out as vantage point, inner half, outer half."""
    return (start + 1 + end) // 2


def _build_vp_tree(vectors: _Vectors, leaf_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in tree order and the split radius at each vantage point."""
    order = np.argsort(mix64(vectors.ids.view(np.uint64)))
    radii = np.zeros(len(order))
    stack = [(0, len(order))]
    while stack:
        start, end = stack.pop()
        if end - start > leaf_rows:
            # Pick the row farthest from the parent's vantage point: peripheral points split best.
            order[[start, end - 1]] = order[[end - 1, start]]
            descendants = order[start + 1 : end]
            split = _split_point(start, end)
            distances = _distances(
                vectors.units[descendants], vectors.units[order[start]]
            )
            distance_order = np.argsort(distances, kind="stable")
            order[start + 1 : end] = descendants[distance_order]
            radii[start] = distances[distance_order[split - start - 1]]
            stack += [(start + 1, split), (split, end)]
    return order, radii


class _BatchTreeSearch:
    """Vectorized search of one tree for a block of queries, with per-query pruning."""

    def __init__(
        self, tree: pa.Table, queries: _Vectors, k: int, factor: float, leaf_rows: int
    ):
        self.rows = _Vectors.unpacked(tree)
        self.radii = np.frombuffer(tree["radii"][0].as_py())
        self.queries = queries
        self.factor = factor
        self.leaf_rows = leaf_rows
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.homes = np.full(len(queries.ids), -1)

    def run(self) -> pa.Table:
        """Scan each query's own leaf for a tight initial pruning bound, then traverse the tree."""
        all_queries = np.arange(len(self.homes))
        self._walk(0, len(self.radii), all_queries, homing=True)
        self._walk(0, len(self.radii), all_queries, homing=False)
        is_match = np.isfinite(self.scores)
        columns = [
            self.queries.ids[np.nonzero(is_match)[0]],
            self.ids[is_match],
            self.scores[is_match],
        ]
        return pa.table(columns, schema=_MATCH_SCHEMA)

    def _walk(self, start: int, end: int, active: np.ndarray, homing: bool) -> None:
        if not len(active):
            return
        if end - start <= self.leaf_rows:
            self._scan(start, end, active[self.homes[active] != start])
            if homing:
                self.homes[active] = start
            return
        if not homing:
            self._scan(start, start + 1, active)
        signed_distance = (
            _distances(self.queries.units[active], self.rows.units[start])
            - self.radii[start]
        )
        split = _split_point(start, end)
        for child_start, child_end, lower_bound in (
            (start + 1, split, signed_distance),
            (split, end, -signed_distance),
        ):
            if homing:
                should_visit = (signed_distance < 0) == (child_end == split)
            else:
                search_radius = np.sqrt(np.maximum(2 - 2 * self.scores[active, -1], 0))
                should_visit = (
                    lower_bound - _DISTANCE_SLACK
                ) * self.factor <= search_radius
            self._walk(child_start, child_end, active[should_visit], homing)

    def _scan(self, start: int, end: int, active: np.ndarray) -> None:
        """Merge a row range into the top k, rescoring candidates pairwise so equal vectors tie."""
        queries = self.queries
        rows = self.rows
        k = self.scores.shape[1]
        approx_scores = queries.units[active] @ rows.units[start:end].T
        threshold = self.scores[active, -1:]
        if end - start > k and np.isinf(threshold).any():
            threshold = np.maximum(
                threshold, np.partition(approx_scores, -k - 1)[:, -k - 1, None]
            )
        query_idx, candidate_idx = np.nonzero(
            approx_scores >= threshold - _COSINE_SLACK
        )
        query_idx = active[query_idx]
        candidate_idx = start + candidate_idx
        dot_products = (queries.values[query_idx] * rows.values[candidate_idx]).sum(
            axis=1
        )
        cosines = dot_products / (queries.norms[query_idx] * rows.norms[candidate_idx])
        cosines[queries.ids[query_idx] == rows.ids[candidate_idx]] = -np.inf

        update_idx = query_idx[run_start_mask(query_idx)]
        merged_query_idx = np.concatenate([np.repeat(update_idx, k), query_idx])
        scores = np.concatenate([self.scores[update_idx].ravel(), cosines])
        ids = np.concatenate([self.ids[update_idx].ravel(), rows.ids[candidate_idx]])
        order = np.lexsort((ids, -scores, merged_query_idx))
        top_k = order[
            np.flatnonzero(run_start_mask(merged_query_idx[order]))[:, None]
            + np.arange(k)
        ]
        self.scores[update_idx], self.ids[update_idx] = scores[top_k], ids[top_k]
