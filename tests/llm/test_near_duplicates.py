import random
import re
from itertools import combinations

import numpy as np
import pytest

from roadpulse.llm import queries, superminhash
from roadpulse.llm.arrays import GOLDEN_GAMMA, mix64
from roadpulse.llm.near_duplicates import (
    SimilaritySpec,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    frame,
    kept_clashes,
    generate_text,
    sorted_tuples,
    with_conflicting_columns,
    words,
)


def brute_force_near_duplicates(rows, shingle_words):
    shingles = {}
    for doc_id, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
        shingles[doc_id] = {
            b" ".join(tokens[start : start + shingle_words]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, small), (b, large) in combinations(
        sorted(shingles.items(), key=lambda s: len(s[1])), 2
    ):
        if (
            small
            and 5 * len(small) >= 4 * len(large)
            and 5 * len(small & large) >= 4 * len(small | large)
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in shingles
    ]


def apply_random_edits(seed, base_words, n_edits):
    edited = list(base_words)
    for pos in random.Random(seed).sample(range(len(base_words)), n_edits):
        edited[pos] = f"edit{seed}x{pos}"
    return " ".join(edited)


def make_edge_case_rows():
    chain_words = words("chain", 400)
    base_words = words("base", 200)
    passage = generate_text("passage", 150)
    rows = [(99 - i, " ".join(chain_words[9 * i : 9 * i + 100])) for i in range(30)]
    rows += [(100 + i, apply_random_edits(i, base_words, i % 9)) for i in range(60)]
    rows += [(200 + i, f"{generate_text(i, 45 - i)} {passage}") for i in range(40)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "One"),
        (5, " one\n"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (10, "a b c d e f"),
        (11, "a b c d e"),
        (12, "a b c d"),
        (13, "x\xa0y"),
        (14, "x y"),
    ]
    return rows + [
        (-(2**63), generate_text("long", 70_000)),
        (2**63 - 1, generate_text("long", 69_000)),
    ]


def signature_without_early_stop(elements, n_slots):
    signature = [2**64 - 1] * n_slots
    for element in elements:
        permutation = list(range(n_slots))
        hashes = mix64(
            element + GOLDEN_GAMMA * np.arange(1, n_slots + 1, dtype=np.uint64)
        ).tolist()
        for step, hash_value in enumerate(hashes):
            swap_index = step + ((hash_value >> 32) * (n_slots - step) >> 32)
            permutation[step], permutation[swap_index] = (
                permutation[swap_index],
                permutation[step],
            )
            signature[permutation[step]] = min(
                signature[permutation[step]], step << 32 | hash_value % 2**32
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    rng = np.random.default_rng(1)
    sets = [rng.integers(0, 2**64, size, np.uint64) for size in (0, 1, 2, 7, 40, 300)]
    expected = [signature_without_early_stop(elements, 20) for elements in sets]
    assert superminhash.compute_signatures(sets, 20).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(0, 2**64, (1500, 40), np.uint64)
    a, b = (
        superminhash.compute_signatures(list(subsets), 160)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (a == b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 160


@pytest.mark.parametrize(
    "spec", [SimilaritySpec(), SimilaritySpec(2, tile_shingles=4000, links_per_task=60)]
)
def test_edge_case_rows_match_brute_force(spark, spec):
    groups = near_duplicate_groups(
        with_conflicting_columns(frame(spark, make_edge_case_rows()), "kept"), spec
    )
    assert sorted_tuples(groups.collect()) == sorted_tuples(
        brute_force_near_duplicates(make_edge_case_rows(), spec.shingle_words)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(1)),
        (None, None),
        (3, None),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(frame(spark, rows))
    ).collect()
    assert sorted_tuples(row[:2] for row in deduplicated) == sorted_tuples(rows[2:])
    assert all(map(kept_clashes, deduplicated))


def test_drops_only_exact_and_near_duplicates_when_ids_are_shared(spark):
    unique_rows = [
        (1, generate_text(1)),
        (1, generate_text(2)),
        (1, None),
        (2, generate_text(3)),
        (3, generate_text(4)),
    ]
    duplicate_rows = [
        (1, generate_text(2)),
        (1, generate_text(2)),
        (2, generate_text(1)),
        (3, generate_text(2) + " more"),
    ]
    similar_rows = [
        (4, generate_text(5)),
        (4, generate_text(5).upper()),
        (4, generate_text(5) + " more"),
    ]
    deduplicated = drop_near_duplicates(
        frame(spark, duplicate_rows + unique_rows + similar_rows)
    ).collect()
    assert sorted_tuples(
        row for row in deduplicated if row.doc_id != 4
    ) == sorted_tuples(unique_rows)
    assert sum(row.doc_id == 4 for row in deduplicated) == 1


def test_shared_id_does_not_link_unrelated_texts(spark):
    rows = [
        (1, generate_text(1)),
        (2, generate_text(1) + " more"),
        (2, generate_text(2)),
        (3, generate_text(2) + " more"),
    ]
    expected = [
        (1, 76, 1, True),
        (2, 77, 1, False),
        (2, 76, 2, True),
        (3, 77, 2, False),
    ]
    docs = frame(spark, rows[::-1])
    assert sorted_tuples(near_duplicate_groups(docs).collect()) == sorted_tuples(
        expected
    )
    assert sorted_tuples(drop_near_duplicates(docs).collect()) == sorted_tuples(
        rows[::2]
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    groups = queries.near_duplicate_documents(spark, sample_dir).collect()
    assert sorted_tuples(groups) == sorted_tuples(brute_force_near_duplicates(docs, 2))
