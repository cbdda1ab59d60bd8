"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one document. Its *signature* is its
minimizer, the minimum hash of its shorter substrings, so equal windows have equal signatures, as do
most adjacent ones. A run of windows with one signature is a *segment* (or *piece*). Documents are
hash-partitioned into *blocks* and signatures into as many *buckets*, which exchange packed records:

1. Blocks report their signatures, and buckets reply with those that occur in several documents.
   The other segments cannot contain duplicates and are never shuffled.
2. Blocks send the remaining segments to their buckets, which co-locates equal windows.
3. A bucket splits its segments into shards, builds each shard's suffix array, merges the shards by
   binary search, and returns the windows that also occur in an earlier document.

Hashes only route the data. Duplicates are identified by comparing the bytes themselves.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from roadpulse.llm import arrays
from roadpulse.llm.suffix_arrays import MAX_SHARD_BYTES, WindowIndex, uint64_windows
from roadpulse.session import task_count

_MESSAGE_SCHEMA = "address int, sender int, records binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
_TAG_COUNT_DTYPE = np.dtype([("tag", "u4"), ("count", "u1")])
_SKEW_FLAG_DTYPE = np.dtype([("tag", "u4"), ("crowded", "?")])
_SEGMENT_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("start", "u4"),
        ("n_windows", "u2"),
        ("settled", "?"),
        ("lot", "u1"),
    ]
)
_RUN_DTYPE = np.dtype([("start", "u4"), ("n_windows", "u2")])

# Windows are hashed in chunks that fit the CPU cache. A segment never spans more than one chunk.
_CHUNK_SIZE = 1 << 15
_SHARDS_PER_BATCH = 3
_MAX_DOC_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class RepeatSpec:
    """Settings for substring deduplication.

    ``min_bytes`` is the shortest substring removed; the other fields only affect performance.
    A signature with more than ``crowd`` segments is treated as skewed, and its windows are
    distributed individually across all buckets.
    """

    min_bytes: int = 50
    block_bytes: int = 4 << 20
    shard_bytes: int = 1 << 17
    crowd: int = 20_000

    def __post_init__(self):
        if not 16 <= self.min_bytes <= _CHUNK_SIZE:
            raise ValueError(f"min_bytes must be from 16 to {_CHUNK_SIZE}")
        if not 0 < self.shard_bytes <= MAX_SHARD_BYTES - 2 * _CHUNK_SIZE:
            raise ValueError(
                f"shard_bytes must be from 1 to {MAX_SHARD_BYTES - 2 * _CHUNK_SIZE}"
            )


def remove_repeats(docs: DataFrame, spec: RepeatSpec = RepeatSpec()) -> DataFrame:
    """Remove every UTF-8 byte in a window that also occurs in a document with a smaller id.

    Returns a row for each input row: ``doc_id``, ``n_bytes`` before removal, the ``kept`` bytes,
    and the maximal ``removed`` byte ranges ``[start, end)``. Other columns are ignored.

    A null text is treated as empty. Rows with the same id are not deduplicated against each other,
    so duplicate rows and repeats within one text are preserved. Null ids sort last.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / spec.block_bytes)
    )
    n_tasks = max(task_count(spark), n_blocks // 16)
    stages = _ShuffleStages(spec, n_blocks)

    def apply_by_address(stage: Callable, schema: str, *inputs: DataFrame) -> DataFrame:
        partitioned = (
            df.repartition(n_tasks, "address").toDF(*df.columns) for df in inputs
        )
        first, *rest = (df.groupBy("address") for df in partitioned)
        if rest:
            return first.cogroup(*rest).applyInArrow(
                lambda rows, messages: stage(rows, messages), schema
            )
        return first.applyInArrow(lambda rows: stage(rows), schema)

    # All three uses of the blocks read the same shuffle.
    blocks = texts.withColumn(
        "address", pmod(xxhash64("doc_id", "text"), n_blocks).cast("int")
    )
    tag_counts = apply_by_address(stages.report_signatures, _MESSAGE_SCHEMA, blocks)
    shared_tags = apply_by_address(stages.find_shared, _MESSAGE_SCHEMA, tag_counts)
    segments = apply_by_address(
        stages.send_pieces, f"{_MESSAGE_SCHEMA}, texts binary", blocks, shared_tags
    )
    runs = apply_by_address(stages.match_pieces, _MESSAGE_SCHEMA, segments)
    return apply_by_address(stages.cut_runs, _RESULT_SCHEMA, blocks, runs)


class _DocumentBlock:
    """Documents concatenated into one buffer, in an order independent of the input row order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = rows["doc_id"]
        self.data, self.offsets = arrays.flatten_bytes(rows["text"])

    def pieces(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all segments in document order, and their signatures."""
        sizes = np.diff(self.offsets)
        tail_sizes = np.minimum(sizes, width - 1)
        crosses_boundary = np.zeros(len(self.data), bool)
        crosses_boundary[
            arrays.concat_ranges(self.offsets[1:] - tail_sizes, tail_sizes)
        ] = True
        end = max(len(self.data) - width + 1, 0)
        starts = [np.empty(0, np.int64)]
        signatures = [np.empty(0, np.uint64)]
        for offset in range(0, end, _CHUNK_SIZE):
            minimizers = (
                _compute_minimizers(
                    self.data[offset : offset + _CHUNK_SIZE + width - 1], width
                )
                | 1
            )
            minimizers[crosses_boundary[offset : offset + len(minimizers)]] = 0
            run_starts = np.flatnonzero(arrays.run_start_mask(minimizers))
            starts.append(offset + run_starts)
            signatures.append(minimizers[run_starts])
        starts = np.concatenate(starts)
        signatures = np.concatenate(signatures)
        n_segments = np.diff(np.searchsorted(starts, self.offsets))
        doc_ids = np.repeat(self.doc_ids.fill_null(_MAX_DOC_ID).to_numpy(), n_segments)
        valid = signatures != 0
        n_windows = np.diff(starts, append=end)
        segments = _build_records(
            _SEGMENT_DTYPE, doc_ids[valid], starts[valid], n_windows[valid], False, 0
        )
        return segments, signatures[valid]

    def texts(self, segments: np.ndarray, width: int) -> pa.Array:
        """Return the bytes of each segment."""
        sizes = _text_sizes(segments, width)
        parts = [
            self.data[arrays.concat_ranges(segments["start"][chunk], sizes[chunk])]
            for chunk in arrays.slice_by_size(sizes, _CHUNK_SIZE)
        ]
        data = np.concatenate([self.data[:0], *parts])
        return arrays.binary_array(data, arrays.lengths_to_offsets(sizes))


@dataclass(frozen=True)
class _ShuffleStages:
    """The per-block and per-bucket stages. A *key* packs a bucket number and a 32-bit tag."""

    spec: RepeatSpec
    n_buckets: int

    def report_signatures(self, rows: pa.Table) -> pa.Table:
        """Send each signature's count to its bucket. Repeats within a document count once."""
        segments, signatures = _DocumentBlock(rows).pieces(self.spec.min_bytes)
        keys = self._keys(signatures)
        key_order = np.argsort(keys)
        keys = keys[key_order]
        doc_ids = segments["doc_id"][key_order]
        is_new_key = arrays.run_start_mask(keys)
        counts = np.bincount(
            np.cumsum(is_new_key)[is_new_key | arrays.run_start_mask(doc_ids)]
        )[1:]
        tag_counts = _build_records(
            _TAG_COUNT_DTYPE, keys[is_new_key], np.minimum(counts, 255)
        )
        return _pack_messages(rows, keys[is_new_key] >> 32, tag_counts)

    def find_shared(self, messages: pa.Table) -> pa.Table:
        """Send each block its signatures that occur in several documents, flagging skewed ones."""
        tag_counts, senders = _unpack_messages(messages, _TAG_COUNT_DTYPE)
        _, groups = np.unique(tag_counts["tag"], return_inverse=True)
        totals = np.bincount(groups, tag_counts["count"])[groups]
        shared = totals > 1
        shared_tags = _build_records(
            _SKEW_FLAG_DTYPE,
            tag_counts["tag"][shared],
            totals[shared] > self.spec.crowd,
        )
        return _pack_messages(messages, senders[shared], shared_tags)

    def send_pieces(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Send the segments with shared signatures to their buckets.

        A segment that also occurs in an earlier document of this block is marked ``settled``. It is
        sent without its bytes to the block's own address, so duplicates cannot overload a bucket.
        """
        width = self.spec.min_bytes
        block = _DocumentBlock(rows)
        segments, keys, is_skewed = self._shared_pieces(block, messages)
        segments["settled"] = _has_earlier_copy(
            block.texts(segments, width), segments["doc_id"]
        )

        to_split = is_skewed & ~segments["settled"]
        windows = np.repeat(segments[to_split], segments["n_windows"][to_split])
        windows["start"] = arrays.concat_ranges(
            segments["start"][to_split], segments["n_windows"][to_split]
        )
        windows["n_windows"] = 1
        text, offsets = arrays.flatten_bytes(block.texts(segments[to_split], width))
        hashes = _hash_windows(text, width)[
            arrays.concat_ranges(offsets[:-1], segments["n_windows"][to_split])
        ]
        segments = np.concatenate([segments[~to_split], windows])
        keys = np.concatenate([keys[~to_split], self._keys(hashes)])

        segments["lot"] = keys & 0xFF
        buckets = np.where(segments["settled"], rows["address"][0].as_py(), keys >> 32)
        bucket_order = np.argsort(buckets, kind="stable")
        segments, buckets = segments[bucket_order], buckets[bucket_order]
        text, offsets = arrays.flatten_bytes(block.texts(segments, width))
        compress = zstandard.ZstdCompressor(level=1).compress
        texts = [
            compress(text[start:end])
            for start, end in pairwise(offsets[_run_boundaries(buckets)])
        ]
        return _pack_messages(rows, buckets, segments).append_column(
            "texts", pa.array(texts, pa.binary())
        )

    def match_pieces(self, messages: pa.Table) -> pa.Table:
        """Send each block the runs of its windows that also occur in an earlier document.

        Duplicate segments are indexed once. Equal windows have the same batch key, ``lot``, taken
        from their key, so each batch's shards are merged independently and every index stays small.
        """
        segments, senders = _unpack_messages(messages, _SEGMENT_DTYPE)
        text = b"".join(
            map(zstandard.ZstdDecompressor().decompress, messages["texts"].to_pylist())
        )
        sizes = _text_sizes(segments, self.spec.min_bytes)
        texts = arrays.binary_array(
            np.frombuffer(text, np.uint8), arrays.lengths_to_offsets(sizes)
        )
        doc_order = np.argsort(segments["doc_id"])
        segments = segments[doc_order]
        senders = senders[doc_order]
        sizes = sizes[doc_order]
        texts = texts.take(doc_order)
        is_duplicate = segments["settled"] | _has_earlier_copy(
            texts, segments["doc_id"]
        )
        block_ids = [senders[is_duplicate]]
        runs = [
            _build_records(
                _RUN_DTYPE,
                segments["start"][is_duplicate],
                segments["n_windows"][is_duplicate],
            )
        ]

        n_batches = min(
            sizes[~is_duplicate].sum() // (_SHARDS_PER_BATCH * self.spec.shard_bytes)
            + 1,
            255,
        )
        batch_ids = segments["lot"] % n_batches
        for batch_id in range(n_batches):
            batch_indices = np.flatnonzero(~is_duplicate & (batch_ids == batch_id))
            index = WindowIndex(self.spec.min_bytes)
            for shard_slice in arrays.slice_by_size(
                sizes[batch_indices], self.spec.shard_bytes
            ):
                shard = batch_indices[shard_slice]
                segment_indices, shard_runs = _find_repeated_runs(
                    index, segments[shard], texts.take(shard)
                )
                block_ids.append(senders[shard[segment_indices]])
                runs.append(shard_runs)
        block_ids = np.concatenate(block_ids)
        block_order = np.argsort(block_ids)
        return _pack_messages(
            messages, block_ids[block_order], np.concatenate(runs)[block_order]
        )

    def cut_runs(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Merge the block's duplicate runs into spans and remove them from its documents."""
        block, (runs, _) = _DocumentBlock(rows), _unpack_messages(messages, _RUN_DTYPE)
        runs = runs[np.argsort(runs["start"])]
        starts = runs["start"].astype(np.int64)
        ends = starts + runs["n_windows"] + (self.spec.min_bytes - 1)
        doc_indices = np.searchsorted(block.offsets, starts, "right") - 1
        is_new_span = arrays.run_start_mask(doc_indices)
        is_new_span[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        doc_indices = doc_indices[is_new_span]

        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
        )
        kept_bytes = block.data[
            np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        ]
        span_offsets = np.searchsorted(starts, block.offsets)
        kept_offsets = (
            block.offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        )
        doc_starts = block.offsets[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.offsets),
                "kept": arrays.binary_array(kept_bytes, kept_offsets),
                "removed": arrays.list_array(spans, span_offsets),
            }
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (arrays.mix64(hashes) % (self.n_buckets << 32)).astype(np.int64)

    def _shared_pieces(
        self, block: _DocumentBlock, messages: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the segments with shared signatures, their keys, and their skew flags."""
        segments, signatures = block.pieces(self.spec.min_bytes)
        shared_tags, buckets = _unpack_messages(messages, _SKEW_FLAG_DTYPE)
        keys = self._keys(signatures)
        tag_indices = pc.index_in(keys, pa.array(buckets << 32 | shared_tags["tag"]))
        shared = np.asarray(tag_indices.is_valid())
        return (
            segments[shared],
            keys[shared],
            shared_tags["crowded"][tag_indices.drop_null().to_numpy()],
        )


def _has_earlier_copy(texts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return whether each text duplicates one with a smaller id. ``doc_ids`` must be sorted."""
    codes = texts.dictionary_encode().indices.to_numpy()
    first_occurrences = np.flatnonzero(
        arrays.run_start_mask(np.maximum.accumulate(codes))
    )
    return doc_ids > doc_ids[first_occurrences[codes]]


def _find_repeated_runs(
    index: WindowIndex, segments: np.ndarray, texts: pa.Array
) -> tuple:
    """Index one shard; return the segment index of each run of duplicate windows, and the runs."""
    data, offsets = arrays.flatten_bytes(texts)
    starts = arrays.concat_ranges(offsets[:-1], segments["n_windows"])
    doc_ids = np.repeat(segments["doc_id"], segments["n_windows"])
    duplicate_starts = starts[index.add_shard(data, starts, doc_ids) < doc_ids]
    bounds = _run_boundaries(duplicate_starts - np.arange(len(duplicate_starts)))
    run_starts = duplicate_starts[bounds[:-1]]
    segment_indices = np.searchsorted(offsets, run_starts, "right") - 1
    starts_in_block = (
        segments["start"][segment_indices] + run_starts - offsets[segment_indices]
    )
    return segment_indices, _build_records(_RUN_DTYPE, starts_in_block, np.diff(bounds))


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash each substring of ``length`` bytes in ``data``."""
    words = uint64_windows(data)
    hashes = np.zeros(max(len(data) - length + 1, 0), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes ^= hashes >> 32
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= arrays.GOLDEN_GAMMA
    return hashes


def _compute_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window width."""
    covered_bytes = width // 16 * 8
    min_hashes = _hash_windows(data, covered_bytes)
    n_substrings = 1
    while covered_bytes < width:
        step = min(n_substrings, width - covered_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_substrings = n_substrings + step
        covered_bytes = covered_bytes + step
    return min_hashes


def _text_sizes(segments: np.ndarray, width: int) -> np.ndarray:
    return np.where(
        segments["settled"], 0, segments["n_windows"].astype(np.int64) + width - 1
    )


def _build_records(dtype: np.dtype, *fields) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.append(np.flatnonzero(arrays.run_start_mask(values)), len(values))


def _pack_messages(
    source: pa.Table, addresses: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack records into one row per address, with the address of ``source`` as the sender.

    ``addresses`` must be sorted.
    """
    bounds = _run_boundaries(addresses)
    return pa.table(
        {
            "address": addresses[bounds[:-1]].astype(np.int32),
            "sender": np.full(len(bounds) - 1, source["address"][0].as_py(), np.int32),
            "records": arrays.binary_array(
                records.view(np.uint8), bounds * records.itemsize
            ),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records packed in ``messages``, and the sender of each."""
    data, offsets = arrays.flatten_bytes(messages["records"])
    senders = messages["sender"].to_numpy().astype(np.int64)
    return data.view(dtype), np.repeat(senders, np.diff(offsets) // dtype.itemsize)
