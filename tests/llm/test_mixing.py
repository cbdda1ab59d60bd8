from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from roadpulse.llm import mixing, queries
from tests.llm.corpus import (
    frame,
    kept_clashes,
    sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = (
    "doc_id long, text string, source string, lang string, topic string, n_tokens long"
)
TWO_BY_TWO = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])


def token_shares(rows, column):
    tokens = Counter()
    for row in rows:
        tokens[row[column]] += row.n_tokens
    return {value: n / tokens.total() for value, n in tokens.items()}


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    a, b, c, d = tokens * mixing.rake(
        tokens, TWO_BY_TWO, [np.array([1, 3]), np.ones(2)], 200
    )
    assert [a + b, c + d, a + c, a * d / (b * c)] == pytest.approx([50, 150, 100, 6])


def test_stratum_with_too_few_tokens_is_fully_sampled():
    tokens = np.array([500.0, 480, 5, 15])
    probability = mixing.rake(tokens, TWO_BY_TWO, [np.ones(2), np.ones(2)], 400)
    assert tokens * probability == pytest.approx([195, 185, 5, 15], rel=1e-4)


def test_sample_matches_all_three_targets_regardless_of_partitioning(spark):
    rng = np.random.default_rng(4)
    sources = rng.choice(
        ["web", "books", "code", "ads"], 20_000, p=[0.6, 0.15, 0.15, 0.1]
    ).tolist()
    rows = [
        (
            i,
            None,
            source,
            "en" if rng.random() < 0.5 + 0.4 * (source == "web") else "de",
            "abb"[i % 3],
            i % 50,
        )
        for i, source in enumerate(sources)
    ]
    targets = {
        "source": {"web": 0.4, "books": 0.35, "code": 0.25},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {"a": 0.5, "b": 0.5},
    }
    docs = frame(spark, rows, SCHEMA)
    sampled = mixing.sample_to_targets(docs, targets, token_share=0.3).collect()
    for column, weights in targets.items():
        assert token_shares(sampled, column) == pytest.approx(weights, abs=0.02)
    assert sum(row.n_tokens for row in sampled) == pytest.approx(
        0.3 * 24.5 * len(rows), rel=0.03
    )
    assert sorted_tuples(
        mixing.sample_to_targets(docs.repartition(5), targets, 0.3).collect()
    ) == sorted_tuples(sampled)


def test_full_token_budget_keeps_all_edge_case_rows(spark):
    rows = [(None,) * 6, (1, "", "a", None, "t", 0), (2, "x", None, "en", None, -4)]
    rows += [(3, "y", "a", "en", "t", 9)] * 2
    sampled = mixing.sample_to_targets(
        with_conflicting_columns(frame(spark, rows, SCHEMA), "probability"),
        token_share=1,
    ).collect()
    assert sorted_tuples(row[:6] for row in sampled) == sorted_tuples(rows)
    assert all(
        kept_clashes(row) and row.probability == pytest.approx(1) for row in sampled
    )
    assert mixing.sample_to_targets(frame(spark, [], SCHEMA)).collect() == []


def test_rare_values_get_individual_weights(spark):
    source = (
        when(col("id") < 3000, "big")
        .otherwise(col("id").cast("string"))
        .alias("source")
    )
    docs = spark.range(4000).select(source, lit(1).alias("n_tokens"))
    weights = dict(mixing.tempered_targets(docs, ["source"], 1)["source"].collect())
    assert weights == {"big": 0.75} | {str(n): 1 / 4000 for n in range(3000, 4000)}


def test_dominant_source_is_downsampled_among_many_small_sources(spark):
    rows = [(n, None, str(n) if n % 3 else "hot", "en", "t", 10) for n in range(3000)]
    sampled = mixing.sample_to_targets(frame(spark, rows, SCHEMA)).collect()
    share = 1000**0.7 / (1000**0.7 + 2000)
    assert token_shares(sampled, "source")["hot"] == pytest.approx(share, abs=0.015)
    hot_probability = 0.6 * share * 3
    small_probability = 0.6 * (1 - share) * 3 / 2
    expected = [
        hot_probability if row.source == "hot" else small_probability for row in sampled
    ]
    assert [row.probability for row in sampled] == pytest.approx(expected)


@pytest.mark.parametrize(
    "targets", [None, {"source": {"hot": 1, "1": 5, "2": 0, None: 2}}]
)
def test_join_based_sampling_matches_single_task_with_broadcast(
    spark, monkeypatch, targets
):
    sources = ["hot"] * 40 + [None] * 5 + [str(n) for n in range(20)]
    rows = [(n, None, source, "en", "t", 90) for n, source in enumerate(sources)]
    rows += [
        (100 + n, None, source, None, "t", 50 + n % 2)
        for n, source in enumerate(sources)
    ]
    docs = frame(spark, rows + [(200, None, "empty", "en", "t", 0)], SCHEMA)
    expected = dict(
        mixing.sample_to_targets(docs, targets)
        .select("doc_id", "probability")
        .collect()
    )
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 0)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_CELLS", 0)
    sampled = dict(
        mixing.sample_to_targets(docs, targets)
        .select("doc_id", "probability")
        .collect()
    )
    assert sampled == pytest.approx(expected) and max(
        sampled.values()
    ) == pytest.approx(1)


def test_join_based_sampling_matches_single_task_on_conflicting_targets(
    spark, monkeypatch
):
    rows = [(n, None, str(n), "en" if n % 5 else "de", "t", 100 + n) for n in range(20)]
    docs = frame(spark, rows, SCHEMA)
    expected = dict(
        mixing.sample_to_targets(docs).select("doc_id", "probability").collect()
    )
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 0)
    sampled = dict(
        mixing.sample_to_targets(docs).select("doc_id", "probability").collect()
    )
    assert sampled == pytest.approx(expected)


def test_counts_tokens_and_assigns_topics(spark):
    texts = [
        None,
        "",
        "The Bank's loan, to a coach.",
        "coach, bank",
        "word " * 50_000 + "vaccine",
    ]
    docs = with_conflicting_columns(frame(spark, enumerate(texts)), "topic")
    actual = [
        (row.n_tokens, row.topic)
        for row in mixing.with_tokens_and_topic(docs).collect()
    ]
    assert actual == [
        (0, "general"),
        (0, "general"),
        (7, "finance"),
        (2, "finance"),
        (50_001, "health"),
    ]


def test_default_mix_downsamples_largest_language(spark, sample_dir):
    before = token_shares(
        mixing.with_tokens_and_topic(queries.read_table(spark, sample_dir)).collect(),
        "lang",
    )
    after = token_shares(queries.mixed_sample(spark, sample_dir).collect(), "lang")
    assert (
        after.keys() == before.keys()
        and max(after.values()) < max(before.values()) - 0.04
    )
