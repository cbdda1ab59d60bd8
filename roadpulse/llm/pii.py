"""Pseudonymize PII with synthetic values of the same type, consistently across a corpus.

Unlike placeholders, surrogates keep the text natural and preserve coreference: entities map
one-to-one to surrogates across the corpus. Only documents with a mention are shuffled.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from roadpulse.llm import entities
from roadpulse.llm.plumbing import nest_row, apply_in_slices, unnest_row, sanitize_utf8
from roadpulse.operators.skew import salted_join
from roadpulse.session import materialize

MAX_ATTEMPTS = 64

_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"
_MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string>>"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII throughout ``text`` and add ``replaced``, the kind and span of each surrogate.

    Spans are ``[start, end)`` code point offsets into the new text. The result is deterministic for
    a given corpus and secret ``key``. Text that is null, empty or has no mentions is unchanged.
    All rows, including duplicates, and all columns are kept; an existing ``replaced`` column is
    overwritten.
    """
    nested = nest_row(
        docs,
        mentions=apply_in_slices(_find_mentions, sanitize_utf8(), _MENTIONS_SCHEMA),
    )
    unchanged = nested.filter(size("mentions") == 0).select(
        "row", col("row.text").cast("string").alias("text"), array().cast(_SPANS_SCHEMA)
    )
    # The generated row ids are nondeterministic, so materialize them before any downstream use.
    row_id = monotonically_increasing_id()
    pii_docs = materialize(
        nested.filter(size("mentions") > 0).withColumn("serial", row_id)
    )
    mentions = pii_docs.select("serial", inline("mentions"))
    surrogates = assign_surrogates(mentions, key)
    edits = (
        salted_join(mentions, surrogates, ["value", "kind"], spread_by=["serial"])
        .groupBy("serial")
        .agg(collect_list(struct("start", "end", "kind", "surrogate")).alias("edits"))
    )
    udf_input = struct(
        sanitize_utf8("row.text").alias("text"), sort_array("edits").alias("edits")
    )
    result = apply_in_slices(
        _replace_mentions, udf_input, f"text string, replaced {_SPANS_SCHEMA}"
    ).alias("result")
    rewritten = (
        pii_docs.join(edits, "serial").select("row", result).select("row", "result.*")
    )
    return unnest_row(rewritten.union(unchanged), "text", "replaced")


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Map each distinct ``kind`` and ``value`` to a ``surrogate``. Treat the mapping as a secret.

    Each entity gets a candidate derived from ``key``. If it collides with a real value in the
    corpus, an assigned surrogate, or the candidate of a smaller value, the entity is retried. Given
    names come from a fixed list, so they are only permuted within that list.
    """
    pending = materialize(mentions.select("kind", "value").distinct())
    real_values = pending.filter(col("kind") != entities.GIVEN_NAME)
    reserved = real_values.withColumnRenamed("value", "surrogate")
    assignments = []
    for attempt in range(MAX_ATTEMPTS):
        candidate = apply_in_slices(
            partial(_generate_surrogates, key, attempt),
            struct("kind", "value"),
            "string",
        )
        assigned = materialize(
            pending.withColumn("surrogate", candidate)
            .join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        assignments.append(assigned)
        pending = materialize(pending.join(assigned, ["kind", "value"], "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assigned.select("kind", "surrogate"))
    raise RuntimeError(
        f"some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _find_mentions(texts: pa.Array) -> pa.Array:
    """Find PII mentions, using a linear-time prefilter so exact patterns run only on candidates."""
    hints = [
        *(entity_type.hint for entity_type in entities.ENTITY_TYPES.values()),
        entities.NAME_HINT,
    ]
    candidate_idx = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(hints)).fill_null(False)
    )
    candidates = texts.take(candidate_idx)
    mentions = [[]] * len(texts)
    hint_matches = zip(
        *(pc.match_substring_regex(candidates, hint).to_pylist() for hint in hints)
    )
    for row_idx, text, (*kind_flags, has_name_hint) in zip(
        candidate_idx, candidates.to_pylist(), hint_matches
    ):
        kinds = [
            kind
            for kind, has_hint in zip(entities.ENTITY_TYPES, kind_flags)
            if has_hint
        ]
        mentions[row_idx] = entities.find_mentions(text, kinds, has_name_hint)
    return pa.array(
        mentions, pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())]))
    )


def _generate_surrogates(key: bytes, attempt: int, waiting: pa.Array) -> pa.Array:
    candidates = (
        entities.generate_surrogate(key, attempt=attempt, **entity)
        for entity in waiting.to_pylist()
    )
    return pa.array(candidates, pa.string())


def _replace_mentions(jobs: pa.Array) -> pa.Array:
    results = []
    for text, edits in zip(*(field.to_pylist() for field in jobs.flatten())):
        parts, spans, cursor, shift = [], [], 0, 0
        for start, end, kind, surrogate in map(dict.values, edits):
            replacement = entities.match_mention_format(
                text[start:end], kind, surrogate
            )
            parts += [text[cursor:start], replacement]
            spans.append((start + shift, start + shift + len(replacement), kind))
            cursor = end
            shift = shift + len(replacement) - (end - start)
        results.append(("".join([*parts, text[cursor:]]), spans))
    fields = [("text", pa.string()), ("replaced", pa.list_(pa.struct(_SPAN_FIELDS)))]
    return pa.array(results, pa.struct(fields))
