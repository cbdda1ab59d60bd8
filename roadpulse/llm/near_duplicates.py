"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets are deduplicated first. Those that share a band then form a
*bucket*, which is resolved without enumerating all of its pairs:

1. Each member is compared with the bucket's first member. This connects a near-duplicate group of
   any size in linear time.
2. If a bucket still spans several groups, the members outside its largest group are compared with
   all other members, in *tiles* of bounded size. A tile emits at most one edge per member.

Every pair that shares a band is therefore either compared exactly or already known to be connected.
Aggregates are materialized before being joined back, so adaptive execution can split hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roadpulse.llm import superminhash
from roadpulse.llm.arrays import (
    list_array,
    list_offsets,
    lengths_to_offsets,
    run_start_mask,
)
from roadpulse.llm.plumbing import nest_row, apply_in_slices, unnest_row
from roadpulse.operators import graph
from roadpulse.operators.columns import explode_range
from roadpulse.session import materialize, overridden, repartition_for_compute

# Minimum weight of a document in a tile, which bounds the size of the tile's pairwise matrix.
_MIN_WEIGHT = 1000
_SHINGLES_PER_PRODUCT = 4096
# doc_id alone does not identify a text, since different texts may share an id.
_TEXT_KEY = ["doc_id", "text_hash"]
# Once a step is materialized, its shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SimilaritySpec:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``min_percent``.

    A pair with similarity ``s`` shares no band (a false negative) with a probability of about
    ``(1 - s ** band_slots) ** n_bands``: three in a million at 0.8, and far lower above that.
    ``tile_shingles`` and ``links_per_task`` control task size and do not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 32
    band_slots: int = 5
    tile_shingles: int = 400_000
    links_per_task: int = 500_000

    def __post_init__(self):
        if (
            min(self.shingle_words, self.n_bands, self.band_slots, self.tile_shingles)
            < 1
        ):
            raise ValueError("the sizes of shingles, bands and tiles must be positive")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")


def near_duplicate_groups(
    docs: DataFrame, spec: SimilaritySpec = SimilaritySpec()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts that are null or have no words match nothing. Rows with a null id also match nothing and
    are kept with a null component. Duplicate rows get the same result. Different texts sharing an
    id are evaluated separately: if unconnected, each may represent a group with that
    ``component_id``; if connected, their shingle set digests break the tie. Other columns are
    ignored, and empty input gives an empty result.
    """
    return _assign_duplicate_groups(docs, spec).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, spec: SimilaritySpec = SimilaritySpec()
) -> DataFrame:
    """Return the full rows kept by ``near_duplicate_groups``, one per id and shingle set."""
    assignments = _assign_duplicate_groups(docs, spec)
    canonical = materialize(
        assignments.filter("kept AND doc_id IS NOT NULL").select(*_TEXT_KEY, "digest")
    )
    canonical_keys = canonical.groupBy("doc_id", "digest").agg(
        F.min("text_hash").alias("text_hash")
    )
    rows = nest_row(docs, doc_id=col("doc_id").cast("long"), text_hash=_text_hash())
    row_number = F.row_number().over(
        Window.partitionBy(*_TEXT_KEY).orderBy("text_hash")
    )
    canonical_rows = rows.filter("doc_id IS NOT NULL").join(
        canonical_keys, _TEXT_KEY, "left_semi"
    )
    deduplicated = canonical_rows.withColumn("place", row_number).filter("place = 1")
    # Rows with a null id are all kept. They bypass the shuffle, which would skew them to one task.
    return unnest_row(
        deduplicated.select("row").union(rows.filter("doc_id IS NULL").select("row"))
    )


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string")).alias("text_hash")


def _assign_duplicate_groups(docs: DataFrame, spec: SimilaritySpec) -> DataFrame:
    """Compute the ``near_duplicate_groups`` rows, plus ``text_hash`` and shingle set ``digest``."""
    texts = docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), _text_hash()
    )
    schema = "n_shingles long, digest binary, bands array<long>"
    sketch = apply_in_slices(
        partial(_compute_sketches, spec), col("text"), schema
    ).alias("sketch")
    # Edges connect shingle sets, not doc ids. Each set uses the row id of its smallest doc_id.
    row_id = monotonically_increasing_id().alias("set_id")
    sketches = materialize(
        texts.select(*_TEXT_KEY, sketch).select(*_TEXT_KEY, "sketch.*", row_id)
    )
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    first_row = F.min(struct(*_TEXT_KEY, "set_id")).alias("first")
    sketch_aggs = (first(name).alias(name) for name in ("n_shingles", "bands"))
    with overridden(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        distinct_sets = valid_sketches.groupBy("digest").agg(first_row, *sketch_aggs)
        sets = materialize(
            distinct_sets.select("digest", "first.*", "n_shingles", "bands")
        )
        groups = _group_similar_sets(sets, texts, spec)
    doc_key = struct("doc_id", "digest")
    grouped_sets = sets.join(groups, "set_id")
    canonical_keys = materialize(
        grouped_sets.groupBy("group").agg(F.min(doc_key).alias("leader"))
    )
    canonical_key = coalesce("leader", doc_key).alias("leader")
    lookup = sets.join(groups.join(canonical_keys, "group"), "set_id", "left").select(
        "digest", canonical_key
    )
    return sketches.join(lookup, "digest", "left").select(
        *_TEXT_KEY,
        "digest",
        "n_shingles",
        when(col("doc_id").isNotNull(), canonical_key["doc_id"]).alias("component_id"),
        (col("doc_id").isNull() | (canonical_key == doc_key)).alias("kept"),
    )


def _group_similar_sets(
    sets: DataFrame, texts: DataFrame, spec: SimilaritySpec
) -> DataFrame:
    """Return ``set_id`` and ``group`` for each distinct shingle set that matches another."""
    banded = sets.select(explode("bands").alias("bucket"), "set_id", "n_shingles")
    members = _find_shared_key_rows(banded, "bucket")
    candidate_keys = sets.join(members, "set_id", "left_semi").select(
        "set_id", *_TEXT_KEY
    )
    candidates = materialize(
        texts.join(candidate_keys, _TEXT_KEY).select("set_id", "text")
    )

    star_pairs = members.filter(col("set_id") != col("first")).select(
        array("first", "set_id")
    )
    edges = _verify_candidate_pairs(star_pairs, candidates, spec)
    tiles = _build_candidate_tiles(
        members.filter(col("size") > 2), _connected_components(edges, spec), spec
    )
    return _connected_components(
        edges.union(_verify_candidate_pairs(tiles, candidates, spec)), spec
    )


def _find_shared_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return rows with a non-unique ``key``, adding its ``size`` and minimum set id (``first``)."""
    key_stats = df.groupBy(key).agg(
        count("*").alias("size"), F.min("set_id").alias("first")
    )
    return materialize(df.join(materialize(key_stats.filter(col("size") > 1)), key))


def _connected_components(edges: DataFrame, spec: SimilaritySpec) -> DataFrame:
    """Label each ``set_id`` in ``edges`` with ``group``, the smallest id in its component.

    Each tile has already reduced its edges to spanning trees. The remaining graph is contracted
    per partition, level by level, until it fits in a single task.
    """
    if edges.count() <= spec.links_per_task:
        return materialize(
            edges.repartition(1).mapInArrow(
                _merge_partition_components, "set_id long, group long"
            )
        )
    string_edges = edges.select(col("a").cast("string"), col("b").cast("string"))
    nodes = graph.contract_graph(string_edges, spec.links_per_task).select(
        col("node").cast("long").alias("set_id"), col("ancestors")[0].alias("top")
    )
    return _find_shared_key_rows(nodes, "top").select(
        "set_id", col("first").alias("group")
    )


def _build_candidate_tiles(
    members: DataFrame, groups: DataFrame, spec: SimilaritySpec
) -> DataFrame:
    """Build tiles (lists of set ids) that together cover every unconnected pair in each bucket."""
    labelled = members.drop("size", "first").join(groups, "set_id", "left")
    grouped = materialize(labelled.withColumn("group", coalesce("group", "set_id")))
    weight = F.sum(greatest("n_shingles", lit(_MIN_WEIGHT))).alias("weight")
    buckets = (
        grouped.groupBy("bucket", "group")
        .agg(weight)
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "group"))["group"].alias("largest"),
            ceil(F.max("weight") / spec.tile_shingles).alias("n_inner"),
            ceil((F.sum("weight") - F.max("weight")) / spec.tile_shingles).alias(
                "n_outer"
            ),
        )
        .filter(col("n_outer") > 0)
    )
    # Outer blocks (those outside the largest group) are numbered first. A tile pairs two blocks,
    # at least one of which is outer.
    is_inner = col("group") == col("largest")
    id_hash = xxhash64("set_id")
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    block = when(is_inner, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    paired_block = explode_range(
        0, when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    # Give each tile its own shuffle key so that a bucket's tiles can run in different tasks.
    tile_key = xxhash64(
        "bucket", least("block", "partner"), greatest("block", "partner")
    )
    return (
        grouped.join(materialize(buckets), "bucket")
        .select("bucket", "set_id", block.alias("block"), paired_block.alias("partner"))
        .filter(col("block") != col("partner"))
        .groupBy(tile_key)
        .agg(sort_array(collect_set("set_id")).alias("set_ids"))
        .select("set_ids")
    )


def _verify_candidate_pairs(
    tiles: DataFrame, texts: DataFrame, spec: SimilaritySpec
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the similar documents within each tile."""
    tile_members = (
        tiles.toDF("set_ids")
        .distinct()
        .select(xxhash64("set_ids").alias("tile"), explode("set_ids").alias("set_id"))
    )
    tile_texts = repartition_for_compute(tile_members.join(texts, "set_id"), "tile")
    tile_docs = tile_texts.groupBy("tile").agg(
        collect_list(struct("set_id", "text")).alias("docs")
    )
    edges = apply_in_slices(
        partial(_find_tile_edges, spec), col("docs"), "array<struct<a: long, b: long>>"
    )
    return materialize(tile_docs.select(edges.alias("links")).select(inline("links")))


def _compute_sketches(spec: SimilaritySpec, texts: pa.Array) -> pa.Array:
    sets = superminhash.build_shingle_sets(texts, spec.shingle_words)
    signatures = superminhash.compute_signatures(sets, spec.n_bands * spec.band_slots)
    band_keys = superminhash.compute_band_keys(signatures, spec.n_bands)
    fields = {
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "bands": list_array(band_keys.ravel(), np.arange(len(sets) + 1) * spec.n_bands),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _find_tile_edges(spec: SimilaritySpec, tiles: pa.Array) -> pa.Array:
    set_ids, texts = tiles.flatten().flatten()
    texts = texts.dictionary_encode()
    distinct_sets = superminhash.build_shingle_sets(
        texts.dictionary, spec.shingle_words
    )
    sets = [distinct_sets[code] for code in texts.indices.to_pylist()]
    offsets = list_offsets(tiles)
    roots = np.empty(len(sets), np.int64)
    for start, end in pairwise(offsets):
        intersection = _intersection_sizes(sets[start:end])
        union = (
            intersection.diagonal() + intersection.diagonal()[:, None] - intersection
        )
        similar_pairs = np.nonzero(100 * intersection >= spec.min_percent * union)
        roots[start:end] = start + _find_component_roots(end - start, *similar_pairs)
    is_child = roots != np.arange(len(roots))
    endpoints = [set_ids.take(roots[is_child]), set_ids.filter(is_child)]
    return list_array(
        pa.StructArray.from_arrays(endpoints, ["a", "b"]),
        lengths_to_offsets(is_child)[offsets],
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise intersection sizes from the incidence matrix of shared shingles."""
    sizes = [len(shingle_set) for shingle_set in sets]
    shingles = np.concatenate(sets)
    sort_idx = np.argsort(shingles, kind="stable")
    is_run_start = run_start_mask(shingles[sort_idx])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(len(sets)), sizes)[sort_idx[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersection = np.zeros((len(sets), len(sets)), np.int64)
    chunk_starts = np.flatnonzero(run_start_mask(columns // _SHINGLES_PER_PRODUCT))
    for start, end in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)
    return intersection


def _merge_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = np.concatenate(
            [batch[column] for column in "ab" for batch in batches]
        )
        set_ids, node_idx = np.unique(endpoints, return_inverse=True)
        groups = set_ids[_find_component_roots(len(set_ids), *np.split(node_idx, 2))]
        yield pa.record_batch({"set_id": set_ids, "group": groups})


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, using vectorized union-find."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
