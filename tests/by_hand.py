"""Simple, unoptimized NumPy reference implementations for the classifier tests."""

from collections import defaultdict

import numpy as np


def split_train_test_by_key(examples, get_assignments):
    """Return train and test rows per key; ``get_assignments`` gives a row's (key, split) pairs."""
    groups = defaultdict(lambda: ([], []))
    for row in examples:
        for key, split in get_assignments(row):
            groups[key][split == "test"].append(row)
    return {key: splits for key, splits in groups.items() if all(splits)}


def to_arrays(rows, label_col="label"):
    return np.array([row["features"] for row in rows]), np.array(
        [row[label_col] for row in rows]
    )


def scores(model, x):
    products = x[:, None, :] * np.array(model["weights"])
    return products.sum(axis=2) + np.array(model.get("intercepts") or 0)


def predict(model, x):
    return scores(model, x).argmax(axis=1)


def accuracy(model, rows):
    x, y = to_arrays(rows)
    return np.mean(predict(model, x) == y)


def log_loss(class_scores, y):
    return np.mean(
        np.logaddexp.reduce(class_scores, axis=1) - class_scores[np.arange(len(y)), y]
    )


def objective(model, rows, penalty):
    x, y = to_arrays(rows)
    return (
        log_loss(scores(model, x), y) + penalty / 2 * np.square(model["weights"]).sum()
    )


def minimize_objective(rows, fit_intercept, penalty):
    """Return the minimum L2-regularized log loss, found with Newton's method."""
    x, y = to_arrays(rows)
    x = np.column_stack([x, np.full(len(x), float(fit_intercept))])
    ridge = np.tile(np.append(np.full(x.shape[1] - 1, penalty), 0), 11)
    same_class_mask = np.kron(np.eye(11), np.ones((x.shape[1],) * 2))

    def compute_loss(weights):
        return log_loss(x @ weights.reshape(11, -1).T, y) + ridge @ weights**2 / 2

    weights = np.zeros(len(ridge))
    while True:
        logits = x @ weights.reshape(11, -1).T
        probabilities = np.exp(
            logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        )
        gradient = ((probabilities - np.eye(11)[y]).T @ x).ravel() / len(
            y
        ) + ridge * weights
        outer = (probabilities[:, :, None] * x[:, None, :]).reshape(len(y), -1)
        hessian = (np.tile(outer.T @ x, 11) * same_class_mask - outer.T @ outer) / len(
            y
        )
        step = np.linalg.solve(hessian + np.diag(ridge + 1e-8), gradient)
        if step @ gradient < 1e-3 / x.max():
            return compute_loss(weights)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
