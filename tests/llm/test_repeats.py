import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm import queries, suffix_arrays
from roadpulse.llm.repeats import RepeatSpec, remove_repeats
from tests.llm.corpus import (
    frame,
    generate_text,
    sorted_tuples,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows, min_bytes=50):
    docs = [
        (i, math.inf if i is None else i, (text or "").encode()) for i, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(docs, key=lambda doc: doc[1]):
        for offset in range(len(data) - min_bytes + 1):
            first_seen.setdefault(data[offset : offset + min_bytes], sort_key)
    for doc_id, sort_key, data in docs:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if first_seen[data[offset : offset + min_bytes]] < sort_key:
                removal_mask[offset : offset + min_bytes] = b"x" * min_bytes
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), retained, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ]


def make_edge_case_rows():
    rng = random.Random(3)
    shared = generate_text("shared", 40)
    min_repeat = "0123456789" * 5
    rows = [
        (
            i,
            f"{generate_text(i, 9)} {shared[rng.randrange(99) :][:120]} {generate_text(-i, 9)}",
        )
        for i in range(40)
    ]
    rows += [
        (50, min_repeat),
        (51, f"<{min_repeat}>"),
        (52, min_repeat[:49]),
        (53, min_repeat[:25]),
        (54, min_repeat[25:]),
    ]
    rows += [
        (55, min_repeat + shared[:50]),
        (-(2**63), shared),
        (2**63 - 2, shared),
        (None, shared),
    ]
    rows += [
        (60, None),
        (61, ""),
        (62, "é" * 40),
        (63, "è" + "é" * 25),
        (64, "\0" * 70),
        (65, "\0" * 51),
    ]
    rows += [
        (70, generate_text(70) * 2),
        (71, generate_text(71)),
        (71, generate_text(71)),
        (71, generate_text(72)),
        (None, generate_text(73)),
    ]
    rows += [
        (80, "ab" * 40_000),
        (81, "ba" * 20_000),
        (82, generate_text(82, 12_000)),
        (83, generate_text(82, 11_000)),
    ]
    return rows + [(100 + i, generate_text("copied")) for i in range(30)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=40).map(
        b"".join
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = suffix_arrays.build_suffix_array(data)
    suffixes = [text[offset:] for offset in suffix_array]
    assert suffixes == sorted(text[offset:] for offset in range(len(text)))
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), 20)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        suffix_arrays.build_lcp_array(data, suffix_array, 20).tolist() == expected_lcp
    )


@pytest.mark.parametrize(
    "spec",
    [
        RepeatSpec(),
        RepeatSpec(block_bytes=30_000, shard_bytes=3000, crowd=3),
        RepeatSpec(min_bytes=17, shard_bytes=20_000),
    ],
)
def test_edge_cases_match_brute_force_regardless_of_sharding(spark, spec):
    rows = make_edge_case_rows()
    result = remove_repeats(
        with_conflicting_columns(frame(spark, rows), "kept"), spec
    ).collect()
    actual = [(*row[:3], list(map(tuple, row.removed))) for row in result]
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force_remove_repeats(rows, spec.min_bytes)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_below_min_bytes(spark, rows):
    assert sorted_tuples(remove_repeats(frame(spark, rows)).collect()) == sorted_tuples(
        brute_force_remove_repeats(rows)
    )


def test_sample_matches_brute_force_and_shuffles_text_once(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, retained, spans in brute_force_remove_repeats(docs)
    ]
    result = queries.repeated_passages(spark, sample_dir)
    assert sorted_tuples(result.collect()) == sorted_tuples(expected)
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )
