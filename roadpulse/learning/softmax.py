"""Numerical routines for multinomial logistic regression that run inside Spark tasks.

The only solver is damped Newton's method, which is robust to feature scale: a fault code in the
billions only adds iterations. It needs only sums over the examples, so the data can be in one task
or distributed across many.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from roadpulse.settings import FitSpec

# A few dozen examples are usually separable, so without regularization the optimization path
# determines the model. Slowly decaying damping keeps the optimizer from fitting noise.
_INITIAL_DAMPING = 10.0
_DAMPING_DECAY = 3.0
# The intercept is damped like the weight of a constant feature with this value in km/h.
_TYPICAL_SPEED = 50.0
_SATURATION_MARGIN = 30.0
_ROUNDING_TOLERANCE = 1e-12
_WEIGHT_BITS = 32
# Cache up to 40 MB of pairwise feature products, enough for a full chunk of a standard input list.
_MAX_PRODUCTS = 5_000_000


def class_scores(
    weights: np.ndarray, intercepts: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Compute logits ``(model, class, example)`` from features ``(model, feature, example)``.

    Unlike BLAS, ``einsum`` produces exactly equal scores for identical rows.
    """
    return np.einsum("mcs,mse->mce", weights, features) + intercepts[:, :, None]


def top_probability(scores: np.ndarray) -> np.ndarray:
    """Return the highest class probability, which stays finite for arbitrarily large scores."""
    scores = np.nan_to_num(scores)
    return 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)


def log_losses(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the log loss of each example, using the natural logarithm."""
    label_scores = np.take_along_axis(scores, labels[:, None, :], axis=1)[:, 0]
    return scores.max(axis=1) - label_scores - np.log(top_probability(scores))


class Sums(NamedTuple):
    """The loss and its derivatives at a trial point, summed over a set of examples.

    ``largest`` is the maximum absolute feature value, and ``clear`` is the safe step fraction from
    ``_max_step_fraction``. Derivatives are omitted if the step is already known to be rejected.
    """

    largest: float
    clear: float
    n: int
    loss: float
    gradient: np.ndarray | None = None
    hessian: np.ndarray | None = None

    def plus(self, other: "Sums") -> "Sums":
        """Merge the sums of two sets of examples."""
        extremes = max(self.largest, other.largest), min(self.clear, other.clear)
        return Sums(*extremes, *map(np.add, self[2:], other[2:]))


class DesignMatrix:
    """Labelled examples ``(example, feature)``, with a final column of ones for the intercept."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.values = np.column_stack([features, np.ones(len(labels))])
        self.labels = labels
        self.largest = np.abs(self.values).max(initial=1)

    def scores(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute scores ``(example, row)`` from coefficients ``(row, feature)``."""
        return self.values @ coefficients.T

    def hessian(self, probs: np.ndarray) -> np.ndarray:
        """Compute the Hessian ``(row, feature, row, feature)`` from ``probs[example, row]``."""
        (n, width), n_rows = self.values.shape, probs.shape[1]
        weighted = (probs[:, :, None] * self.values[:, None, :]).reshape(
            n, n_rows * width
        )
        hessian = -(weighted.T @ weighted).reshape(n_rows, width, n_rows, width)
        rows = range(n_rows)
        hessian[rows, :, rows] = 0
        hessian[rows, :, rows] = -hessian.sum(axis=2)
        return hessian


class PairwiseDesignMatrix(DesignMatrix):
    """A design matrix that caches pairwise feature products for reuse across iterations.

    The Hessian is symmetric in both rows and features, so each unordered pair is summed once.
    """

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        super().__init__(features, labels)
        first, second, self._slot_pair = _slot_pairs(self.values.shape[1])
        self._products = self.values.take(first, axis=1)
        self._products *= self.values.take(second, axis=1)
        self._by_slot = np.ascontiguousarray(self.values.T)

    def scores(self, coefficients: np.ndarray) -> np.ndarray:
        # Keeping each row's scores contiguous makes sums and maxima across rows much faster.
        return (coefficients @ self._by_slot).T

    def hessian(self, probs: np.ndarray) -> np.ndarray:
        n_rows = probs.shape[1]
        first, second, signs = _row_pairs(n_rows)
        prob_products = probs.T.take(first, axis=0)
        prob_products *= probs.T.take(second, axis=0)
        blocks = (signs @ (prob_products @ self._products)).reshape(n_rows, -1)
        offsets = np.arange(n_rows) * self._products.shape[1]
        return blocks.take(self._slot_pair[:, None] + offsets[:, None], axis=1)


@dataclass(frozen=True)
class Search:
    """Optimizer state for one model: the current coefficients ``point`` and proposed step ``move``.

    Classes with no training examples get identical coefficients, so they share one row of
    ``point``; ``row_of`` maps each class to its row. The last column holds the intercepts.
    """

    row_of: np.ndarray
    point: np.ndarray
    move: np.ndarray
    value: float = np.inf
    damping: float = _INITIAL_DAMPING
    n_passes: int = 0
    n_quiet: int = 0
    finished: bool = False

    @classmethod
    def start(cls, labels: Sequence[int], n_classes: int, n_features: int) -> "Search":
        """Create the initial optimizer state for the given training labels."""
        seen_classes = np.unique(labels)
        class_to_row = np.full(n_classes, len(seen_classes))
        class_to_row[seen_classes] = np.arange(len(seen_classes))
        zeros = np.zeros((class_to_row.max() + 1, n_features + 1))
        return cls(class_to_row, zeros, zeros)

    def measure(self, design: DesignMatrix, spec: FitSpec, whole: bool = False) -> Sums:
        """Sum the loss, gradient and Hessian over ``design`` at the trial point.

        Set ``whole`` if ``design`` holds the entire group. The loss alone then determines whether
        the step is rejected, in which case the derivatives are skipped.
        """
        scores = design.scores(self.point)
        score_deltas = design.scores(self.move)
        n = len(design.labels)
        step_fraction = _max_step_fraction(scores, score_deltas)
        scores += score_deltas + np.log(np.bincount(self.row_of))
        scores -= scores.max(axis=1, keepdims=True)
        probs = np.exp(scores)
        label_index = (np.arange(n), self.row_of[design.labels])
        normalizers = probs.sum(axis=1, keepdims=True)
        sums = Sums(
            design.largest,
            step_fraction,
            n,
            np.log(normalizers).sum() - scores[label_index].sum(),
        )
        if whole and self._fails(self._objective(sums, self._ridge(spec))):
            return sums

        probs /= normalizers
        # Always compute 1 - p as the sum of the other probabilities to avoid cancellation near 1.
        hessian = design.hessian(probs)
        probs[label_index] = 0
        probs[label_index] = -probs.sum(axis=1)
        gradient = probs.T @ design.values
        if not spec.fit_intercept:
            gradient[:, -1] = hessian[:, -1] = hessian[..., -1] = 0
        return sums._replace(
            gradient=gradient, hessian=hessian.reshape(gradient.size, -1)
        )

    def advanced(self, sums: Sums, spec: FitSpec) -> "Search":
        """Return the next state from the sums over all examples, backtracking a rejected step."""
        classes_per_row = np.bincount(self.row_of)[:, None]
        is_weight = _weight_mask(self.point.shape[1])
        trial = self.point + self.move
        ridge = self._ridge(spec)
        objective = self._objective(sums, ridge)
        n_passes = self.n_passes + 1
        reached_max_iter = n_passes >= spec.max_iterations
        if self._fails(objective):
            reduced_step = self.move * (sums.clear if sums.clear < 1 else 0.5)
            return replace(
                self, move=reduced_step, n_passes=n_passes, finished=reached_max_iter
            )

        gradient = (sums.gradient / sums.n + ridge * trial).ravel()
        damping = (
            self.damping * classes_per_row * np.maximum(is_weight, _TYPICAL_SPEED**-2)
        )
        scale = (sums.hessian.diagonal() / sums.n + (ridge + damping).ravel()) ** -0.5
        system = sums.hessian * (scale / sums.n)
        system *= scale[:, None]
        np.fill_diagonal(system, 1 + _ROUNDING_TOLERANCE)
        step = -scale * np.linalg.solve(system, scale * gradient)
        # An unfitted outlier masks the achievable improvement in proportion to its magnitude, and
        # for a number of iterations that grows with the logarithm of its magnitude.
        expected_decrease = -gradient @ step
        n_stalled = self.n_quiet + 1 if expected_decrease < spec.tolerance else 0
        converged = (
            expected_decrease < spec.tolerance / sums.largest
            or n_stalled > 2 * np.log(sums.largest)
            or objective < spec.tolerance
        )
        next_damping = max(self.damping / _DAMPING_DECAY, _ROUNDING_TOLERANCE)
        step = step.reshape(trial.shape)
        finished = bool(reached_max_iter or converged)
        return Search(
            self.row_of,
            trial,
            step,
            objective,
            next_damping,
            n_passes,
            n_stalled,
            finished,
        )

    def model(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and intercepts of all classes.

        They are rounded so that near-tied class scores on a frame are either exactly equal or
        differ by more than summation-order error. Predictions then match wherever they are made.
        """
        mantissas, exponents = np.frexp(self.point[self.row_of])
        rounded = np.ldexp(
            np.round(np.ldexp(mantissas, _WEIGHT_BITS)), exponents - _WEIGHT_BITS
        )
        return rounded[:, :-1], rounded[:, -1]

    def _ridge(self, spec: FitSpec) -> np.ndarray:
        return (
            spec.penalty
            * np.bincount(self.row_of)[:, None]
            * _weight_mask(self.point.shape[1])
        )

    def _objective(self, sums: Sums, ridge: np.ndarray) -> float:
        return sums.loss / sums.n + (ridge * (self.point + self.move) ** 2).sum() / 2

    def _fails(self, objective: float) -> bool:
        return not objective <= self.value + _ROUNDING_TOLERANCE


@cache
def _weight_mask(width: int) -> np.ndarray:
    """Return a mask over a coefficient row: 1 for each weight and 0 for the intercept."""
    return np.append(np.ones(width - 1), 0)


@lru_cache(maxsize=8)
def _slot_pairs(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both indices of each unordered feature pair, and a lookup matrix of pair indices."""
    (first, second), pair_index = np.triu_indices(width), np.empty((width, width), int)
    pair_index[first, second] = pair_index[second, first] = np.arange(len(first))
    return first, second, pair_index


@lru_cache(maxsize=16)
def _row_pairs(n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both indices of each pair of distinct rows, and its sign in every Hessian block."""
    first, second = np.triu_indices(n_rows, 1)
    incidence = np.eye(n_rows)[:, first] - np.eye(n_rows)[:, second]
    return (
        first,
        second,
        (incidence[:, None] * incidence).reshape(n_rows**2, len(first)),
    )


def _max_step_fraction(scores: np.ndarray, score_deltas: np.ndarray) -> float:
    """Return the fraction of a step that can be taken before a saturated class nears the top score.

    A class with near-zero probability adds no curvature, so the Newton step ignores it, and with
    an outlier the loss then rises sharply. Stopping just short lets the next step account for it.
    """
    if score_deltas.max(initial=0) - score_deltas.min(initial=0) <= _SATURATION_MARGIN:
        return 1.0
    top_index = np.arange(len(scores)), scores.argmax(axis=1)
    gaps = scores[top_index][:, None] - scores
    gains = score_deltas - score_deltas[top_index][:, None]
    overtakes_top = gains > np.maximum(gaps, _SATURATION_MARGIN)
    max_gains = gaps[overtakes_top] - np.log(gains[overtakes_top])
    return (max_gains / gains[overtakes_top])[max_gains > 1].min(initial=1)


def fit(
    features: np.ndarray, labels: np.ndarray, n_classes: int, spec: FitSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one model on in-memory examples and return its weights and intercepts."""
    (model,) = fit_param_grid(features, labels, n_classes, [spec])
    return model


def fit_param_grid(
    features: np.ndarray, labels: np.ndarray, n_classes: int, specs: Sequence[FitSpec]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fit one model per spec, reusing the precomputation that depends only on the examples."""
    initial_state = Search.start(labels, n_classes, features.shape[1])
    n_rows, width = initial_state.point.shape
    can_cache_products = (
        max(len(labels), n_rows**2) * max(width, n_rows) ** 2 / 2 <= _MAX_PRODUCTS
    )
    get_design = cache(lambda design_cls: design_cls(features, labels))
    for spec in specs:
        # Without regularization the optimum is not unique, so the result depends on summation order.
        design = get_design(
            PairwiseDesignMatrix
            if can_cache_products and spec.penalty > 0
            else DesignMatrix
        )
        state = initial_state
        while not state.finished:
            state = state.advanced(state.measure(design, spec, whole=True), spec)
        yield state.model()
