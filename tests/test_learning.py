"""Test fitted models against NumPy reference implementations, using examples built by DuckDB."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from roadpulse.learning import classifiers, clustering, jam_warning, regression
from roadpulse.operators import frames, splits
from roadpulse.plans import experiments
from roadpulse.queries import fitting, models
from roadpulse.queries.inputs import Inputs
from roadpulse.session import materialize, overridden
from roadpulse.settings import HOUR, FitSpec
from roadpulse.sources import layouts
from tests.by_hand import (
    accuracy,
    to_arrays,
    minimize_objective,
    objective,
    predict,
    split_train_test_by_key,
)
from tests.compare import assert_rows, index_by_key, collect_spark_rows, fetch_sql_rows
from tests.made_up import at

MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


@pytest.fixture
def examples(data_dir):
    return fetch_sql_rows(data_dir, "SELECT * FROM examples")


@pytest.fixture
def now(data_dir):
    return fetch_sql_rows(data_dir, "SELECT max(minute_ts) AS now FROM cells")[0]["now"]


@pytest.fixture
def last_day_sides(examples, now):
    def assign_splits(row):
        return [(row["target_id"], "train" if row["label_ts"] <= now - DAY else "test")]

    return split_train_test_by_key(examples, assign_splits)


def assert_split_sizes(fits, splits_by_key):
    sizes = {
        key: (len(train), len(test)) for key, (train, test) in splits_by_key.items()
    }
    assert (
        sizes
        and {key: (fit["n_train"], fit["n_test"]) for key, fit in fits.items()} == sizes
    )


def assert_unpenalized_fits(fits, splits_by_key):
    assert_split_sizes(fits, splits_by_key)
    for key, (train, test) in splits_by_key.items():
        assert fits[key]["accuracy"] == pytest.approx(accuracy(fits[key], test))
    n_correct = sum(
        accuracy(fits[key], train) * len(train)
        for key, (train, _) in splits_by_key.items()
    )
    assert n_correct > sum(
        np.bincount(to_arrays(train)[1]).max() for train, _ in splits_by_key.values()
    )


def test_train_target_models(spark, data_dir, examples, now):
    recent_rows = [row for row in examples if row["label_ts"] >= now - 57 * MINUTE]
    fits = index_by_key(
        collect_spark_rows(fitting.train_target_models(spark, data_dir)), "target_id"
    )
    assert_unpenalized_fits(
        fits,
        split_train_test_by_key(
            recent_rows, lambda row: [(row["target_id"], row["side"])]
        ),
    )
    for target_id, fit in fits.items():
        assert fit["as_of"] == now and fit["accepted"] == (fit["accuracy"] > 0.4)
        expected_name = f"model{target_id}_{now:%Y%m%d%H%M%S}"
        assert fit["model_name"] == (expected_name if fit["accepted"] else None)


def test_walk_forward_retraining(spark, data_dir, examples):
    def assign_splits(row):
        hour_start = row["label_ts"].replace(minute=0)
        train_assignment = [((row["target_id"], hour_start + 60 * MINUTE), "train")]
        return [((row["target_id"], hour_start), "test")] + train_assignment * (
            row["label_ts"].minute >= 2
        )

    splits_by_key = split_train_test_by_key(examples, assign_splits)
    rows = collect_spark_rows(fitting.walk_forward_retraining(spark, data_dir))
    fits = index_by_key(rows, "target_id", "hour_start")
    assert_unpenalized_fits(fits, splits_by_key)
    for key, (train, test) in splits_by_key.items():
        majority_class = np.bincount(to_arrays(train)[1]).argmax()
        baseline_accuracy = np.mean(to_arrays(test)[1] == majority_class)
        assert fits[key]["majority_accuracy"] == pytest.approx(baseline_accuracy)


def test_fit_target_classifiers(spark, data_dir, last_day_sides):
    fits = index_by_key(
        collect_spark_rows(fitting.fit_target_classifiers(spark, data_dir)), "target_id"
    )
    assert_split_sizes(fits, last_day_sides)
    for target_id, (train, test) in last_day_sides.items():
        fit = fits[target_id]
        assert fit["train_objective"] == pytest.approx(objective(fit, train, 0.01))
        assert fit["train_objective"] < minimize_objective(train, True, 0.01) + 0.02
        assert fit["accuracy"] == pytest.approx(accuracy(fit, test))


def test_tune_target_classifiers(spark, data_dir, last_day_sides):
    fits_by_target = defaultdict(list)
    for fit in collect_spark_rows(fitting.tune_target_classifiers(spark, data_dir)):
        fits_by_target[fit["target_id"]].append(fit)
        train, _ = last_day_sides[fit["target_id"]]
        min_objective = minimize_objective(train, fit["fit_intercept"], fit["penalty"])
        assert min_objective - 1e-3 < fit["train_objective"] < min_objective + 0.02
    assert fits_by_target.keys() == last_day_sides.keys()
    for fits in fits_by_target.values():
        fits.sort(
            key=lambda fit: (-fit["accuracy"], -fit["penalty"], fit["fit_intercept"])
        )
        assert [fit["chosen"] for fit in fits] == [True] + [False] * 5


def test_fit_pooled_classifier(spark, data_dir, examples):
    standard_examples = [row for row in examples if len(row["features"]) == 15]
    train, test = split_train_test_by_key(
        standard_examples, lambda row: [("all", row["side"])]
    )["all"]
    (fit,) = collect_spark_rows(fitting.fit_pooled_classifier(spark, data_dir))
    assert (fit["n_train"], fit["n_test"]) == (len(train), len(test))
    assert np.shape(fit["weights"]) == (11, 15)
    assert fit["train_loss"] == pytest.approx(objective(fit, train, 0))
    assert fit["train_loss"] < minimize_objective(train, False, 0) + 0.01
    assert fit["accuracy"] == pytest.approx(accuracy(fit, test))


def test_fit_speed_regression(spark, data_dir, last_day_sides, monkeypatch):
    monkeypatch.setattr(regression, "STRETCH", 12 * HOUR)
    fits = index_by_key(
        collect_spark_rows(fitting.fit_speed_regression(spark, data_dir)), "target_id"
    )
    assert_split_sizes(fits, last_day_sides)
    for target_id, target_splits in last_day_sides.items():
        (x, y), (test_x, test_y) = (
            to_arrays(split, "mean_speed") for split in target_splits
        )
        centred = x - x.mean(axis=0)
        weights = np.linalg.solve(
            centred.T @ centred + len(y) * np.eye(x.shape[1]), centred.T @ y
        )
        errors = {
            "train_rmse": centred @ weights + y.mean() - y,
            "test_rmse": (test_x - x.mean(axis=0)) @ weights + y.mean() - test_y,
            "baseline_rmse": y.mean() - test_y,
        }
        for metric, error in errors.items():
            assert fits[target_id][metric] == pytest.approx(
                np.sqrt(np.mean(error**2)), abs=1e-8
            )


def test_fit_jam_warning(spark, data_dir):
    outcomes_sql = """
        SELECT target_id, label_ts AS minute_ts, t.mean_speed <= 15 AS jammed_now,
               EXISTS (SELECT 1 FROM cells WHERE monitor_id = target_id AND jammed
                       AND epoch(minute_ts) - epoch(label_ts) BETWEEN 60 AND 300) AS jam_follows
        FROM target_labels t
        WHERE (SELECT epoch(max(minute_ts)) FROM cells) - epoch(label_ts) BETWEEN 300 AND 86399"""
    expected = index_by_key(
        fetch_sql_rows(data_dir, outcomes_sql), "target_id", "minute_ts"
    )
    actual = index_by_key(
        collect_spark_rows(fitting.fit_jam_warning(spark, data_dir)),
        "target_id",
        "minute_ts",
    )
    assert actual.keys() == expected.keys()
    labels = np.array([row["jam_follows"] for row in expected.values()])
    assert [actual[key]["jam_follows"] for key in expected] == labels.tolist()
    probabilities = np.array([actual[key]["jam_probability"] for key in expected])
    persistence_error = np.mean(
        [row["jammed_now"] != row["jam_follows"] for row in expected.values()]
    )
    assert np.mean((probabilities - labels) ** 2) < min(labels.var(), persistence_error)


def test_jam_features_do_not_leak_future_data(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    cutoff_filter = col("minute_ts") <= lit(at(-1))
    with_future_df = (
        jam_warning.build_jam_features(inputs.lists(), inputs.cells())
        .filter(cutoff_filter)
        .drop("jam_follows")
    )
    without_future_df = jam_warning.build_jam_features(
        inputs.lists(), inputs.cells().filter(cutoff_filter)
    ).drop("jam_follows")
    assert_rows(
        without_future_df, [row.values() for row in collect_spark_rows(with_future_df)]
    )


def test_cluster_monitor_profiles(spark, data_dir):
    classes_sql = (
        "SELECT monitor_id, list(speed_class) AS classes FROM cells GROUP BY ALL"
    )
    expected = index_by_key(fetch_sql_rows(data_dir, classes_sql), "monitor_id")
    rows = collect_spark_rows(fitting.cluster_monitor_profiles(spark, data_dir))
    assert index_by_key(rows, "monitor_id").keys() == expected.keys()
    for row in rows:
        counts = np.bincount(expected[row["monitor_id"]]["classes"], minlength=11)
        assert row["n_cells"] == counts.sum() and np.allclose(
            row["profile"], counts / counts.sum()
        )
    profiles = np.array([row["profile"] for row in rows])
    cluster_ids = np.array([row["cluster_no"] for row in rows])
    assert set(cluster_ids) == set(range(8))
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    min_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    assert np.allclose([row["distance"] for row in rows], min_distances)
    partitioning_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, partitioning_conf):
        assert_rows(
            fitting.cluster_monitor_profiles(spark, data_dir),
            [r.values() for r in rows],
        )


@pytest.mark.parametrize("n_distinct", [1, 8, 9, 12])
def test_no_empty_clusters_with_few_distinct_profiles(spark, n_distinct):
    rows = [([0.2**k, 1 - 0.2**k] + [0.0] * 9,) for k in range(n_distinct)] * 2
    clustered_df = clustering.cluster_profiles(
        spark.createDataFrame(rows, "profile array<double>")
    )
    assert {row.cluster_no for row in clustered_df.collect()} == set(
        range(min(n_distinct, 8))
    )
    assert clustered_df.select("profile", "cluster_no").distinct().count() == n_distinct


def test_fits_match_across_chunk_sizes_within_tolerance(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(classifiers, "_FAN_IN", 4)
    inputs = Inputs(spark, odd_dir)
    input_lists_df = inputs.lists().filter(col("target_id").isin("0003", "0007"))
    examples = materialize(
        splits.split_by_hash(frames.build_examples(input_lists_df, inputs.cells()))
    )
    specs = [FitSpec(True, 0.1, max_iterations=8), FitSpec(False, 1.0, tolerance=0.01)]
    baseline_fits, *chunked_fits = (
        index_by_key(
            collect_spark_rows(
                classifiers.fit_groups(examples, "target_id", specs, 11, chunk_size)
            ),
            "target_id",
            "penalty",
        )
        for chunk_size in (10_000, 1000, 150)
    )
    for fits in chunked_fits:
        assert fits.keys() == baseline_fits.keys()
        for key, fit in fits.items():
            for column in fit.keys() - {"target_id"}:
                assert np.allclose(
                    fit[column], baseline_fits[key][column], rtol=1e-7, atol=1e-9
                )


def test_pooled_fit_converges_with_fault_codes_at_multiple_monitors(spark, warehouse):
    rng = np.random.default_rng(10)
    monitor_ids = [f"{i:04d}" for i in range(9)]
    mean_speeds = 55 + 40 * np.sin(np.arange(150) / 9)
    cells = [
        [id_, at(m), int(3 * abs(rng.normal(mean_speeds[m], 9))), 3]
        for id_ in monitor_ids
        for m in range(150)
    ]
    for fault_index in rng.choice(len(cells), 10, replace=False):
        cells[fault_index][2] = 2147483747
    cells = spark.createDataFrame(
        cells,
        "monitor_id string, minute_ts timestamp, speed_sum long, vehicle_count long",
    )
    input_lists_df = spark.createDataFrame(
        [(monitor_ids[n + 2], monitor_ids[n : n + 5]) for n in range(5)],
        ["target_id", "input_ids"],
    )
    (fit,) = collect_spark_rows(
        experiments.fit_pooled(input_lists_df, cells, warehouse, at(149))
    )
    train = collect_spark_rows(
        splits.split_by_hash(frames.build_examples(input_lists_df, cells)).filter(
            "side = 'train'"
        )
    )
    assert fit["train_loss"] == pytest.approx(objective(fit, train, 0))
    assert fit["train_loss"] < minimize_objective(train, False, 0) + 0.001


def test_single_class_target_has_finite_coefficients(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    single_class_df = frames.build_examples(
        inputs.lists().filter("target_id = '0008'"), inputs.cells()
    )
    examples = materialize(splits.split_by_hash(single_class_df))
    specs = [experiments.regularized_spec(0.01)]
    (fit,) = collect_spark_rows(classifiers.fit_groups(examples, "target_id", specs))
    assert np.isfinite(fit["weights"]).all() and np.isfinite(fit["intercepts"]).all()
    assert fit["accuracy"] == 1 and 0 <= fit["train_objective"] < 0.001


def test_fit_converges_with_fault_code_in_features(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    faulty_speed_sum = when(col("minute_ts") == lit(at(-1440)), 10**6).otherwise(
        col("speed_sum")
    )
    cells_df = inputs.cells().withColumn("speed_sum", faulty_speed_sum)
    examples = frames.build_examples(
        inputs.lists().filter("target_id = '0007'"), cells_df
    )
    examples = materialize(splits.split_by_time(examples))
    (fit,) = collect_spark_rows(
        classifiers.fit_groups(
            examples, "target_id", [experiments.regularized_spec(0.01)]
        )
    )
    train = collect_spark_rows(examples.filter("side = 'train'"))
    assert fit["train_objective"] == pytest.approx(objective(fit, train, 0.01))
    assert fit["train_objective"] == pytest.approx(
        minimize_objective(train, True, 0.01), abs=0.005
    )


def test_jam_probability_is_zero_when_data_has_no_jams(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    jam_free_df = inputs.cells().filter("speed_sum > 15 * vehicle_count")
    warnings_df = experiments.fit_jam_warning(
        inputs.lists(), jam_free_df, f"{tmp_path}/model", inputs.now()
    )
    assert_rows(
        warnings_df.select("jam_follows", "jam_probability").distinct(), [(False, 0.0)]
    )


def test_selected_models_are_saved_with_hyperparameters_and_inputs(
    spark, odd_dir, warehouse
):
    inputs = Inputs(spark, odd_dir)
    fits_df = experiments.tune_on_last_day(
        inputs.lists(), inputs.cells(), warehouse, inputs.now()
    )
    columns = [
        "target_id",
        "input_ids",
        "weights",
        "intercepts",
        "fit_intercept",
        "penalty",
    ]
    selected_df = (
        fits_df.filter("chosen").join(inputs.lists(), "target_id").select(*columns)
    )
    assert_rows(
        warehouse.table(layouts.CANDIDATE_MODELS).read().select(*columns),
        selected_df.collect(),
    )


def test_recursive_forecast(spark, data_dir, now):
    current_models = index_by_key(
        fetch_sql_rows(data_dir, "SELECT * FROM current_models"), "target_id"
    )
    cells = index_by_key(
        fetch_sql_rows(data_dir, "SELECT * FROM cells"), "monitor_id", "minute_ts"
    )
    forecasts = {}

    def get_speed(monitor_id, offset):
        if offset > 0 and monitor_id in current_models:
            return 10 * forecasts[monitor_id, offset] + 5
        return cells.get((monitor_id, now + min(offset, 0) * MINUTE), {}).get(
            "mean_speed", -1
        )

    for horizon in range(1, 6):
        for target_id, model in current_models.items():
            features = [
                get_speed(id_, horizon - lag)
                for lag in (3, 2, 1)
                for id_ in model["input_ids"]
            ]
            forecasts[target_id, horizon] = int(predict(model, np.array([features]))[0])
    expected = [
        (id_, k, now + k * MINUTE, speed_class)
        for (id_, k), speed_class in forecasts.items()
    ]
    assert_rows(models.recursive_forecast(spark, data_dir), expected)
