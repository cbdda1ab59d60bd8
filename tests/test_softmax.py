"""Tests for the task-local softmax regression solver, including degenerate inputs."""

import numpy as np
import pytest

from roadpulse.learning import softmax
from roadpulse.plans.experiments import TUNING_GRID, regularized_spec
from roadpulse.settings import FitSpec
from tests.by_hand import log_loss

VALUES = [
    [-1],
    [0],
    [-1, 50],
    [49.9, 50, 50.1],
    [-1, 40, 1e-15],
    [-1, 40, 45, 2**31 - 1, 1e15],
]


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("n_examples", [1, 2, 20])
@pytest.mark.parametrize("spec", [FitSpec(), regularized_spec(0.01)])
def test_fit_is_finite_and_no_worse_than_uniform_baseline(spec, n_examples):
    rng = np.random.default_rng(n_examples)
    for values in VALUES:
        features = rng.choice(np.array(values, float), (n_examples, 6))
        labels = rng.integers(3, 6, n_examples)
        weights, intercepts = softmax.fit(features, labels, 11, spec)
        assert np.isfinite(weights).all() and (weights[0] == weights[10]).all()
        assert log_loss(features @ weights.T + intercepts, labels) <= np.log(11) + 1e-9


def test_fit_converges_with_seventy_input_monitors_and_fault_codes():
    rng, penalty = np.random.default_rng(70), 0.01
    features = rng.normal(50, 15, (120, 1)) + rng.normal(0, 4, (120, 3 * 70))
    labels = np.clip(features[:, -35] + rng.normal(0, 8, 120), 30, 69).astype(int) // 10
    features[rng.integers(120, size=9), rng.integers(210, size=9)] = 2147483747 / 3
    # Half of the examples form pairs with identical features and conflicting labels. The mean
    # log loss of each pair is at least log(2), which gives a lower bound on the optimum.
    features = np.vstack([features, features[:40]])
    labels = np.append(labels, 9 - labels[:40])
    weights, intercepts = softmax.fit(features, labels, 11, regularized_spec(penalty))
    loss = log_loss(features @ weights.T + intercepts, labels)
    assert loss + penalty / 2 * np.square(weights).sum() < np.log(2) / 2 + 0.02


def test_top_probability_is_numerically_stable_for_extreme_logits():
    logits = np.array([[[1e300, -1e300], [1e300, -1e301]]])
    assert softmax.top_probability(logits).tolist() == [[0.5, 1.0]]


@pytest.mark.parametrize("n_rows", [1, 2, 11])
def test_pairwise_hessian_matches_standard_hessian(n_rows):
    rng = np.random.default_rng(n_rows)
    examples = rng.uniform(1, 110, (40, 6)), np.zeros(40, int)
    probs = rng.dirichlet(np.ones(n_rows), 40)
    standard = softmax.DesignMatrix(*examples)
    pairwise = softmax.PairwiseDesignMatrix(*examples)
    np.testing.assert_allclose(
        pairwise.hessian(probs), standard.hessian(probs), rtol=1e-12
    )


def test_param_grid_reuses_design_matrix_and_matches_individual_fits(monkeypatch):
    rng = np.random.default_rng(3)
    features = rng.choice([12.0, 80.0], (300, 1), p=[0.1, 0.9]) + rng.normal(
        0, 3, (300, 15)
    )
    labels = np.clip(features[:, -3] + rng.normal(0, 4, 300), 0, 109).astype(int) // 10
    expected, n_steps, n_passes = [], 0, 0
    for spec in TUNING_GRID:
        search = softmax.Search.start(labels, 11, 15)
        while not search.finished:
            previous_point = search.point
            search = search.advanced(
                search.measure(softmax.DesignMatrix(features, labels), spec), spec
            )
            n_steps = n_steps + (search.point is not previous_point)
            n_passes = n_passes + 1
        expected.append(np.column_stack(search.model()))

    hessian_calls = []
    original_hessian = softmax.PairwiseDesignMatrix.hessian

    def hessian_spy(design, probs):
        hessian_calls.append(design)
        return original_hessian(design, probs)

    monkeypatch.setattr(softmax.PairwiseDesignMatrix, "hessian", hessian_spy)
    actual = list(
        map(np.column_stack, softmax.fit_param_grid(features, labels, 11, TUNING_GRID))
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-9)
    assert len(set(hessian_calls)) == 1 and len(hessian_calls) == n_steps < n_passes
