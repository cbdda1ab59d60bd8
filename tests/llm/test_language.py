import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm import language, queries
from tests.llm.corpus import (
    frame,
    kept_clashes,
    generate_text,
    with_conflicting_columns,
    words,
)

LABELLED_SCHEMA = "lang string, text string"


def generate_other_language_text(seed, n=80):
    return " ".join(words(seed, n, "ßü öt är ex yz ыж".split()))


TRAINING_ROWS = [("aa", generate_text(n)) for n in range(5)] + [
    ("bb", generate_other_language_text(n)) for n in range(5)
]
TRAINING_ROWS += [
    ("aa", "b"),
    ("aa", "\0\0ba"),
    ("aa", ""),
    ("aa", None),
    (None, "qqq"),
    ("cc", ""),
]


def reference_bits(training_texts, text, order):
    context_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for depth in range(min(order, pos) + 1):
                context_counts[data[pos - depth : pos]][byte] += 1
    bits, data = 0.0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for depth in range(min(order, pos), -1, -1):
            if counts := context_counts.get(data[pos - depth : pos]):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                bits += math.log2(total / counts.get(byte, len(counts)))
                if byte in counts:
                    break
                excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, language.MAX_ORDER])
def test_code_lengths_match_reference(spark, order):
    model = language.train(frame(spark, TRAINING_ROWS, LABELLED_SCHEMA), order)
    texts = [
        "",
        "b",
        "ba",
        generate_text(9),
        "",
        generate_other_language_text(9),
        "\0\0b 東京 " + generate_text(0),
    ]
    expected = [
        [
            reference_bits(
                [t or "" for label, t in TRAINING_ROWS if label == lang], text, order
            )
            for lang in ("aa", "bb")
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_edge_case_texts_are_scored_without_truncation(spark):
    model = language.train(frame(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    long_text = generate_text(1, 2000) + generate_other_language_text(2, 1000) * 300
    cases = [
        ("und", None),
        ("und", ""),
        ("und", "12 + 3!"),
        ("bb", long_text),
        *[("aa", generate_text(7))] * 2,
    ]
    rows = language.identify_language(
        with_conflicting_columns(frame(spark, cases, LABELLED_SCHEMA), "score"), model
    ).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [
        (lang, lang != "und") for lang, _ in cases
    ]
    assert all(map(kept_clashes, rows))
    bits_1x, bits_2x, bits_700x = model.code_lengths(
        pa.array([generate_text(3, 999) * n for n in (1, 2, 700)])
    )
    assert bits_700x == pytest.approx(bits_1x + 699 * (bits_2x - bits_1x))
    assert (
        language.identify_language(frame(spark, [], LABELLED_SCHEMA), model).collect()
        == []
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = frame(spark, [("y", "same"), ("x", "same")], LABELLED_SCHEMA)
    assert language.identify_language(docs, language.train(docs)).first()[2:4] == (
        "x",
        0.5,
    )
    assert language.identify_language(docs, language.train(docs.limit(0))).first()[
        2:4
    ] == ("und", 0.0)


def test_broadcast_trees_respect_node_limit_and_stay_normalized(spark):
    model = language.train(
        frame(spark, TRAINING_ROWS, LABELLED_SCHEMA), broadcast_nodes=300
    )
    assert 100 < sum(len(tree.strings) for tree in model.trees.values()) <= 300
    continuations = int.from_bytes(b"\1bad\0") + np.arange(256)
    assert all(
        np.exp2(-tree.bits(continuations)).sum() == pytest.approx(1)
        for tree in model.trees.values()
    )


@pytest.mark.parametrize("order, broadcast_nodes", [(3, 700), (language.MAX_ORDER, 0)])
def test_model_too_large_to_broadcast_gives_exact_code_lengths(
    spark, order, broadcast_nodes
):
    model = language.train(
        frame(spark, TRAINING_ROWS, LABELLED_SCHEMA), order, broadcast_nodes
    )
    assert model.held is not None
    texts = [
        "b",
        "b",
        generate_text(9, 2000),
        generate_other_language_text(9),
        "\0\0b 東京 " + generate_text(0),
        None,
        "",
        "12",
    ]
    docs = with_conflicting_columns(
        frame(spark, list(enumerate(texts))), "serial", "deferred", "rest"
    )
    rows = sorted(
        language.identify_language(docs, model).collect(), key=lambda row: row.doc_id
    )
    assert [row.text for row in rows] == texts and all(map(kept_clashes, rows))
    assert [(row.lang_pred, row.score) for row in rows[5:]] == [("und", 0.0)] * 3
    for row in rows[:5]:
        bits, lang = min(
            (
                reference_bits(
                    [t or "" for label, t in TRAINING_ROWS if label == lang],
                    row.text,
                    order,
                ),
                lang,
            )
            for lang in ("aa", "bb")
        )
        assert row.lang_pred == lang
        assert row.bits_per_byte * len(row.text.encode()) == pytest.approx(bits)
    assert language.identify_language(docs.limit(0), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(
        queries.read_table(spark, sample_dir).select("doc_id", "lang").collect()
    )
    rows = queries.document_languages(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        i for i in labels if zlib.crc32(b"%d" % i) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.95
