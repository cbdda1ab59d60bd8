import math

import numpy as np
import pytest

from roadpulse.llm import neighbours, queries
from tests.llm.corpus import frame, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k=5):
    ids = np.array(list(vectors))
    embeddings = np.array(list(vectors.values()))
    norms = np.sqrt((embeddings * embeddings).sum(axis=1))
    for query_id in sorted(query_ids):
        scores = (embeddings * vectors[query_id]).sum(axis=1) / (
            norms * norms[ids == query_id]
        )
        nearest = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        yield from (
            (query_id, rank, ids[row], pytest.approx(scores[row], abs=1e-14))
            for rank, row in enumerate(nearest, 1)
        )


def search_neighbours(spark, rows, stride=1, **options):
    df = with_conflicting_columns(
        frame(spark, rows, VECTORS_SCHEMA), "part", "dim", "score"
    )
    index = neighbours.build_index(df, shard_values=2000, leaf_rows=8)
    return sorted(
        neighbours.search(
            index, df.filter(f"vec_id % {stride} = 0"), **options
        ).collect()
    )


def test_relaxation_of_one_is_exact_and_larger_values_respect_error_bound(spark):
    rng = np.random.default_rng(7)
    vectors = dict(enumerate(rng.normal(size=(2000, 4)).tolist()))
    vectors |= {n: vectors[0] for n in range(0, 2000, 30)}
    expected = list(brute_force_neighbours(vectors, range(0, 2000, 10)))
    exact = search_neighbours(
        spark, vectors.items(), 10, relaxation=1, block_values=300
    )
    assert exact == expected
    approximate = search_neighbours(spark, vectors.items(), 10, relaxation=8)
    assert (
        0.5
        < len({row[::2] for row in approximate} & {row[::2] for row in exact})
        / len(exact)
        < 1
    )
    assert all(
        1 - a.score <= 64 * (1 - b.score) + 1e-12
        for a, b in zip(approximate, exact, strict=True)
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0]),
        (4, [1, 0, 0]),
        (None, [1, 0]),
    ]
    actual = search_neighbours(spark, rows + list(enumerate(invalid_vectors, 10)))
    assert [row[:3] for row in actual] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [row.score for row in actual[:2]] == pytest.approx([math.sqrt(0.5), -1])
    assert search_neighbours(spark, []) == []


def test_recall_on_sample_data(spark, sample_dir):
    vectors = dict(
        queries.read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = {
        row[::2]
        for row in brute_force_neighbours(vectors, [n for n in vectors if n % 50 == 0])
    }
    actual = queries.nearest_embeddings(spark, sample_dir).collect()
    assert len(actual) == len(expected)
    assert len({row[::2] for row in actual} & expected) >= 0.9 * len(expected)
