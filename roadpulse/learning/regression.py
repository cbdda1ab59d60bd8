"""Ridge regression of each target's next speed, in one pass over histories of any length.

Least squares needs only the triangular QR factor of the rows ``[1, features, speed]``, and factors
can be merged by stacking and refactorizing them. Time buckets are therefore factorized in parallel,
and each target's model and errors are computed from a few small matrices.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col

from roadpulse.functions import clock
from roadpulse.operators.splits import TEST, TRAIN
from roadpulse.settings import DAY

STRETCH = 30 * DAY

_FACTOR_SCHEMA = (
    "target_id string, side string, n long, width long, factor array<double>"
)
_MODEL_SCHEMA = (
    "target_id string, n_train long, n_test long, weights array<double>, intercept double, "
    "train_rmse double, test_rmse double, baseline_rmse double"
)


def fit_speeds(examples: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a model for each target with both train and test examples, reporting RMSE in km/h.

    The model minimizes the mean squared training error plus ``penalty`` times the squared weights.
    ``baseline_rmse`` is the test error of always predicting the mean training speed.
    """
    time_bucket = clock.period_index("label_ts", STRETCH).alias("stretch")
    factors = (
        examples.select("target_id", "side", "features", "mean_speed", time_bucket)
        .groupBy("target_id", "side", "stretch")
        .applyInArrow(_factorize_examples, _FACTOR_SCHEMA)
    )
    split = col("side")
    target_window = Window.partitionBy("target_id")
    has_both_splits = bool_or(split == TRAIN).over(target_window) & bool_or(
        split == TEST
    ).over(target_window)
    return (
        factors.withColumn("trainable", has_both_splits)
        .filter("trainable")
        .groupBy("target_id")
        .applyInArrow(lambda group: _solve_ridge(group, penalty), _MODEL_SCHEMA)
    )


def _factorize_examples(examples: pa.Table) -> pa.Table:
    n = examples.num_rows
    features = pc.list_flatten(examples["features"]).to_numpy().reshape(n, -1)
    augmented = np.column_stack(
        [np.ones(n), features, examples["mean_speed"].to_numpy()]
    )
    summary = {
        "n": [n],
        "width": [augmented.shape[1]],
        "factor": [np.linalg.qr(augmented, "r").ravel()],
    }
    return pa.table(
        {name: examples[name][:1] for name in ("target_id", "side")} | summary
    )


def _solve_ridge(factors: pa.Table, penalty: float) -> pa.Table:
    (n_train, train), (n_test, test) = _merge_factors(factors, TRAIN), _merge_factors(
        factors, TEST
    )
    n_features = train.shape[1] - 2
    ridge = np.sqrt(penalty) * np.eye(n_features, n_features + 2, 1)
    system = np.linalg.qr(np.vstack([train, ridge]), "r")[: n_features + 1]
    model = np.linalg.solve(system[:, :-1], system[:, -1])
    baseline_model = np.append(train[:, 0] @ train[:, -1], np.zeros(n_features))

    def rmse(split_factors: np.ndarray, coefficients: np.ndarray) -> list[float]:
        return [
            np.linalg.norm(split_factors[:, :-1] @ coefficients - split_factors[:, -1])
        ]

    return pa.table(
        {
            "target_id": factors["target_id"][:1],
            "n_train": [n_train],
            "n_test": [n_test],
            "weights": [model[1:]],
            "intercept": [model[0]],
            "train_rmse": rmse(train, model),
            "test_rmse": rmse(test, model),
            "baseline_rmse": rmse(test, baseline_model),
        }
    )


def _merge_factors(factors: pa.Table, split: str) -> tuple[int, np.ndarray]:
    """Return a split's size and stacked factors, scaled so that sums of squares become means."""
    split_factors = factors.filter(pc.equal(factors["side"], split))
    n = pc.sum(split_factors["n"]).as_py()
    stacked = (
        pc.list_flatten(split_factors["factor"])
        .to_numpy()
        .reshape(-1, split_factors["width"][0].as_py())
    )
    return n, stacked / np.sqrt(n)
