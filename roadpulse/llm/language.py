"""Language identification using prediction by partial matching (PPM).

Each language has a context tree that stores next-byte counts for each byte context. A text is
assigned the language under which it compresses best. Counts are fixed after training, so a byte's
bit cost (code length) depends only on the preceding few bytes, and repeated n-grams are scored
once.

Counts are never pruned. The most frequent contexts are broadcast, up to a size limit, so most
bytes are scored map-side. The rest are scored, also exactly, by joining with the full counts table.

A byte n-gram is encoded as an integer *code* whose base-256 digits are a sentinel 1 followed by
the bytes. Dropping the last digit gives the context of the last byte.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from roadpulse.llm.arrays import (
    slice_by_size,
    flatten_bytes,
    list_array,
    run_start_mask,
)
from roadpulse.llm.plumbing import SLICE_BYTES, nest_row, apply_in_slices, unnest_row
from roadpulse.operators.skew import salted_join
from roadpulse.session import materialize

UNDETERMINED = "und"
# The longest context that fits in a 64-bit code together with its next byte.
MAX_ORDER = 6
# A task flushes its partial counts to Spark once it has buffered more than this many.
_MAX_COUNTS_PER_TASK = 1_000_000
# A context has at most 256 distinct next bytes, so this also bounds the tree built per bucket.
_CONTEXTS_PER_BUCKET = 2048
_COUNTS_SCHEMA = "array<struct<code: long, n: long>>"


class ContextTree(NamedTuple):
    """PPM statistics for one language: sorted n-gram codes, their counts and per-context totals.

    ``excluded`` is the total count of a context's next bytes in the next shorter context.
    """

    strings: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_followers: np.ndarray
    excluded: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from n-gram counts. ``ngrams`` must include every suffix of each n-gram."""
        order = np.argsort(ngrams)
        ngrams, counts = ngrams[order], counts[order]
        suffixes = _suffix_codes(ngrams, np.maximum(_ngram_lengths(ngrams) - 1, 1))
        context_starts = np.flatnonzero(run_start_mask(ngrams >> 8))
        return cls(
            ngrams,
            counts,
            contexts=ngrams[context_starts] >> 8,
            totals=np.add.reduceat(counts, context_starts),
            n_followers=np.diff(context_starts, append=len(ngrams)),
            excluded=np.add.reduceat(
                counts[np.searchsorted(ngrams, suffixes)], context_starts
            ),
        )

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Return the bit cost of each n-gram's last byte, given the preceding bytes.

        Uses PPM method C with exclusion (Moffat, 1990): a context that has not seen the byte
        escapes with a weight equal to its number of distinct next bytes, which are then excluded
        from the shorter context. After the empty context, all remaining bytes are equally likely.
        """
        bits = np.zeros(len(codes))
        excluded = np.zeros(len(codes), np.int64)
        lengths = _ngram_lengths(codes)
        unmatched = np.ones(len(codes), bool)
        for length in range(lengths.max(initial=0), 0, -1):
            rows = np.flatnonzero(unmatched & (lengths >= length))
            ngrams = _suffix_codes(codes[rows], length)
            nodes, context_found = _search_sorted(self.contexts, ngrams >> 8)
            rows = rows[context_found]
            nodes = nodes[context_found]
            ngram_idx, ngram_found = _search_sorted(self.strings, ngrams[context_found])
            escape = self.n_followers[nodes]
            weight = np.where(ngram_found, self.counts[ngram_idx], escape)
            bits[rows] += np.log2(
                (self.totals[nodes] - excluded[rows] + escape) / weight
            )
            excluded[rows] = self.excluded[nodes]
            unmatched[rows[ngram_found]] = False
        bits[unmatched] += np.log2(max(256 - self.n_followers[:1].sum(), 1))
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Context trees for all languages, sorted by language name.

    If the counts are too large to broadcast, the trees contain only the contexts in ``held``, each
    with all of its next bytes and suffixes. The ``counts`` table is always complete.
    """

    order: int
    trees: dict[str, ContextTree]
    held: np.ndarray | None = None
    counts: DataFrame | None = None

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return bits per text (rows) and language (columns), excluding ``deferred`` bytes."""
        data, offsets = flatten_bytes(texts)
        bits = np.zeros((len(texts), len(self.trees)))
        for start, codes in _iter_ngram_codes(data, offsets, self.order):
            encoded = pa.array(codes).dictionary_encode()
            unique_codes = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            bounds = np.clip(offsets - start, 0, len(codes))
            rows = np.flatnonzero(np.diff(bounds))
            sort_idx = np.argsort(unique_codes)
            bit_costs = np.zeros(len(unique_codes))
            sort_idx = sort_idx[self._can_price(unique_codes[sort_idx])]
            for lang_idx, tree in enumerate(self.trees.values()):
                bit_costs[sort_idx] = tree.bits(unique_codes[sort_idx])
                bits[rows, lang_idx] += np.add.reduceat(
                    bit_costs.take(indices), bounds[rows]
                )
        return bits

    def deferred(self, texts: pa.Array) -> pa.Array:
        """For each text, return every ``code`` the trees cannot score, with its count ``n``."""
        data, offsets = flatten_bytes(texts)
        partial_counts = [np.empty((3, 0), np.int64)]
        for start, codes in _iter_ngram_codes(data, offsets, self.order):
            positions = np.flatnonzero(~self._can_price(codes))
            rows = np.searchsorted(offsets, start + positions, "right") - 1
            codes = codes[positions][np.lexsort((codes[positions], rows))]
            starts = np.flatnonzero(run_start_mask(rows) | run_start_mask(codes))
            partial_counts.append(
                [rows[starts], codes[starts], np.diff(starts, append=len(codes))]
            )
        rows, *fields = np.concatenate(partial_counts, axis=1)
        entries = pa.StructArray.from_arrays(fields, ["code", "n"])
        return list_array(entries, np.searchsorted(rows, np.arange(len(texts) + 1)))

    def _can_price(self, codes: np.ndarray) -> np.ndarray:
        return (
            np.ones(len(codes), bool)
            if self.held is None
            else np.isin(codes >> 8, self.held)
        )


def train(
    docs: DataFrame, order: int = 3, broadcast_nodes: int = 2_000_000
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on every ``text`` with a ``lang``.

    All rows are counted, including duplicates; null and empty texts contribute nothing. Counts are
    materialized in the shared folder. Only the language names and at most ``broadcast_nodes``
    counts are collected to the driver. That limit affects performance, never the code lengths.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("binary")
    ).dropna()
    ngrams = labelled.mapInArrow(
        partial(_count_ngrams, order), "lang string, code long, n long"
    )
    counts = materialize(ngrams.groupBy("lang", "code").agg(F.sum("n").alias("n")))
    tree_sizes = dict(counts.groupBy("lang").count().collect())
    can_broadcast = sum(tree_sizes.values()) <= broadcast_nodes
    nodes = (
        counts if can_broadcast else _select_top_contexts(counts, broadcast_nodes)
    ).toArrow()
    trees = {}
    for lang in sorted(tree_sizes):
        lang_nodes = nodes.filter(pc.equal(nodes["lang"], lang))
        trees[lang] = ContextTree.of(
            lang_nodes["code"].to_numpy(), lang_nodes["n"].to_numpy()
        )
    broadcast_contexts = (
        None if can_broadcast else np.unique(nodes["code"].to_numpy() >> 8)
    )
    return LanguageModel(order, trees, broadcast_contexts, counts)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score``, and the text's ``bits_per_byte``.

    Reads only ``text``, without truncation. The prior is uniform, and ties are broken by language
    name. Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts
    if the model has no languages. All rows are preserved; existing output columns are overwritten.
    """
    text = col("row.text").cast("string")
    min_bits = array_min("bits")
    is_classifiable = text.rlike(r"\p{L}") & min_bits.isNotNull()
    langs = lit(list(model.trees)).cast("array<string>")
    best_lang = get(langs, array_position("bits", min_bits) - 1)
    normalizer = aggregate(
        "bits", lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
    )
    output_cols = {
        "lang_pred": when(is_classifiable, best_lang).otherwise(UNDETERMINED),
        "score": when(is_classifiable, 1 / normalizer).otherwise(0.0),
        "bits_per_byte": when(is_classifiable, min_bits / octet_length(text)),
    }
    return unnest_row(
        _with_code_lengths(docs, model).withColumns(output_cols), *output_cols
    )


def _with_code_lengths(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each nested ``row`` with ``bits``, its text's total code length per language."""
    order = model.order
    text = col("text").cast("binary")
    tree_arrays = {lang: tuple(tree) for lang, tree in model.trees.items()}
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tree_arrays, model.held)
    )

    def load_model() -> LanguageModel:
        trees, contexts = model_broadcast.value
        return LanguageModel(
            order, {lang: ContextTree(*t) for lang, t in trees.items()}, contexts
        )

    def compute_code_lengths(texts: pa.Array) -> pa.Array:
        return pa.array(
            load_model().code_lengths(texts).tolist(), pa.list_(pa.float64())
        )

    bits = apply_in_slices(compute_code_lengths, text, "array<double>")
    if model.held is None:
        return nest_row(docs, bits=bits)
    deferred = apply_in_slices(
        lambda texts: load_model().deferred(texts), text, _COUNTS_SCHEMA
    )
    # The generated ids are nondeterministic, so materialize them before anything depends on them.
    row_id = monotonically_increasing_id()
    rows = materialize(nest_row(docs, bits=bits, deferred=deferred, serial=row_id))
    deferred_counts = rows.select("serial", inline("deferred"))
    bit_costs = _compute_bit_costs(deferred_counts.select("code").distinct(), model)
    bit_sums = (F.sum(col("n") * col("prices")[i]) for i in range(len(model.trees)))
    scored = salted_join(deferred_counts, bit_costs, ["code"], spread_by=["serial"])
    deferred_bits = scored.groupBy("serial").agg(array(*bit_sums).alias("rest"))
    total_bits = coalesce(zip_with("bits", "rest", lambda x, y: x + y), "bits")
    return rows.join(deferred_bits, "serial", "left").select(
        "row", total_bits.alias("bits")
    )


def _select_top_contexts(counts: DataFrame, max_nodes: int) -> DataFrame:
    """Return the counts for the most frequent contexts, limited to ``max_nodes`` rows.

    Contexts are selected in whole tiers, by the bit length of their total count across languages.
    A suffix is at least as frequent as its context, so a selected context always has its suffixes.
    """
    nodes = counts.withColumn("context", _context_code())
    tier = F.length(F.bin(F.sum("n"))).alias("tier")
    contexts = materialize(nodes.groupBy("context").agg(tier, count("*").alias("size")))
    sizes = dict(contexts.groupBy("tier").agg(F.sum("size")).collect())
    top_tiers = [
        low
        for low in sizes
        if sum(n for t, n in sizes.items() if t >= low) <= max_nodes
    ]
    top_contexts = contexts.filter(col("tier").isin(top_tiers))
    return nodes.join(top_contexts, "context", "left_semi").drop("context")


def _compute_bit_costs(codes: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the per-language bit costs (``prices``) of each ``code`` from the full counts table.

    Codes are hash-bucketed by context. Each bucket is joined with the counts for its contexts and
    their suffixes, which form a small tree that gives the same costs as the full tree.
    """
    codes = materialize(codes.withColumn("context", _context_code()))
    n_buckets = max(
        1, math.ceil(codes.select("context").distinct().count() / _CONTEXTS_PER_BUCKET)
    )
    codes = codes.withColumn("lot", pmod(xxhash64("context"), n_buckets))
    context = col("context")
    sentinels = [256**length for length in range(model.order + 1)]
    suffixes = array_compact(
        array(*(when(context >= s, context % s + s) for s in sentinels))
    )
    required_contexts = codes.select(
        "lot", explode(suffixes).alias("context")
    ).distinct()
    nodes = model.counts.withColumn("context", _context_code())
    bucket_nodes = salted_join(required_contexts, nodes, ["context"], spread_by=["lot"])
    query_codes = codes.select("lot", explode(lit(list(model.trees))), "code")
    return (
        query_codes.toDF("lot", "lang", "code")
        .groupBy("lot", "lang")
        .cogroup(bucket_nodes.select("lot", "lang", "code", "n").groupBy("lot", "lang"))
        .applyInArrow(_compute_bucket_bit_costs, "lang string, code long, bits double")
        .groupBy("code")
        .agg(sort_array(collect_list(struct("lang", "bits")))["bits"].alias("prices"))
    )


def _compute_bucket_bit_costs(asked: pa.Table, nodes: pa.Table) -> pa.Table:
    tree = ContextTree.of(nodes["code"].to_numpy(), nodes["n"].to_numpy())
    bits = tree.bits(asked["code"].to_numpy())
    return asked.select(["lang", "code"]).append_column("bits", [bits])


def _context_code() -> Column:
    return shiftright("code", 8)


def _iter_ngram_codes(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield chunks of codes: each byte with up to ``order`` preceding bytes of the same text."""
    for start in range(0, len(data), 2 * SLICE_BYTES):
        chunk = data[max(start - order, 0) : start + 2 * SLICE_BYTES]
        padded = np.concatenate([np.zeros(max(order - start, 0), np.uint8), chunk])
        codes = np.ones(len(padded) - order, np.int64)
        for i in range(order + 1):
            codes <<= 8
            codes |= padded[i : i + len(codes)]
        for depth in reversed(range(order)):
            prefix_idx = offsets[:-1] + depth - start
            prefix_idx = prefix_idx[(prefix_idx >= 0) & (prefix_idx < len(codes))]
            codes[prefix_idx] = _suffix_codes(codes[prefix_idx], depth + 1)
        yield start, codes


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_counts, n_buffered = defaultdict(list), 0
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), 8 * SLICE_BYTES
        ):
            langs = batch["lang"][row_slice]
            texts = batch["text"][row_slice]
            for lang in langs.unique().to_pylist():
                for _, codes in _iter_ngram_codes(
                    *flatten_bytes(texts.filter(pc.equal(langs, lang))), order
                ):
                    partial_counts[lang].append(np.unique(codes, return_counts=True))
                    n_buffered += len(partial_counts[lang][-1][0])
            if n_buffered > _MAX_COUNTS_PER_TASK:
                yield from _aggregate_suffix_counts(partial_counts)
                partial_counts, n_buffered = defaultdict(list), 0
    yield from _aggregate_suffix_counts(partial_counts)


def _aggregate_suffix_counts(
    partial_counts: dict[str, list],
) -> Iterator[pa.RecordBatch]:
    """Roll up partial counts of the longest n-grams into counts for every n-gram length."""
    for lang, parts in partial_counts.items():
        codes, counts = map(np.concatenate, zip(*parts))
        for length in range(_ngram_lengths(codes).max(), 0, -1):
            suffixes = _suffix_codes(codes, np.minimum(_ngram_lengths(codes), length))
            codes, inverse = np.unique(suffixes, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
            mask = _ngram_lengths(codes) == length
            langs = pa.repeat(lang, np.count_nonzero(mask))
            yield pa.record_batch(
                {"lang": langs, "code": codes[mask], "n": counts[mask]}
            )


def _ngram_lengths(codes: np.ndarray) -> np.ndarray:
    return np.searchsorted(256 ** np.arange(1, MAX_ORDER + 2), codes, "right")


def _suffix_codes(codes: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    sentinel = 1 << 8 * length
    return codes & (sentinel - 1) | sentinel


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's index in ``sorted_values`` and a mask of the queries that were found."""
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries
