"""Tests that per-task input during model fitting stays bounded as the dataset grows."""

from datetime import timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import array, col, floor, timestamp_seconds, when

from roadpulse.learning import classifiers
from roadpulse.plans import serving
from roadpulse.queries import fitting
from roadpulse.queries.inputs import Inputs
from roadpulse.session import materialize, overridden
from roadpulse.settings import FitSpec
from roadpulse.sources.tables import empty_dataframe
from tests.made_up import MIDNIGHT, write_tables
from tests.tasks import recorded_tasks

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("n_groups", [1, 200])
def test_chunks_per_task_are_bounded(spark, n_groups):
    row_id = col("id")
    examples_df = spark.range(4000).select(
        floor(row_id * n_groups / 4000).alias("pool"),
        timestamp_seconds(row_id * 60).alias("label_ts"),
        (row_id % 3).cast("int").alias("label"),
        array(row_id % 7 * 10.0, row_id % 3 * 10.0).alias("features"),
        when(row_id % 5 < 3, "train").otherwise("test").alias("side"),
    )
    examples_df = materialize(examples_df)
    specs = [FitSpec(max_iterations=1)]
    with overridden(spark, NO_AUTOMATIC_BROADCAST), recorded_tasks(spark) as tasks:
        fits = classifiers.fit_groups(
            examples_df, "pool", specs, chunk_values=40
        ).collect()
    assert (
        len(fits) == n_groups and sum(fit.n_train + fit.n_test for fit in fits) == 4000
    )
    assert 0 < max(task.received for task in tasks) < 800


def test_fallback_forecast_does_not_shuffle_pooled_examples_to_one_task(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(2)
    monitor_ids = [f"{i:04d}" for i in range(9)]
    targets, minutes = monitor_ids[2:-2], range(600)
    input_dir = write_tables(
        tmp_path,
        packed_cells=[
            (f"20240304_{id_}", f"{m // 60:02d}{m % 60:02d}", f"{rng.integers(110)}_1")
            for id_ in monitor_ids
            for m in minutes
        ],
        monitor_relations=[
            (id_, monitor_ids[n : n + 5]) for n, id_ in enumerate(targets)
        ],
        model_targets=[(id_,) for id_ in targets],
    )
    fit_in_small_chunks = partial(classifiers.fit_groups, chunk_values=1000)
    monkeypatch.setattr(classifiers, "fit_groups", fit_in_small_chunks)
    with overridden(spark, NO_AUTOMATIC_BROADCAST), recorded_tasks(spark) as tasks:
        forecasts = fitting.forecast_with_fallback(spark, input_dir).collect()
    assert {row.target_id: row.source for row in forecasts} == dict.fromkeys(
        targets, "pooled"
    )
    assert 0 < max(task.received for task in tasks) < 0.6 * len(targets) * len(minutes)


def test_persistence_forecast_does_not_shuffle_full_history_to_one_task(
    spark, tmp_path, warehouse
):
    input_dir = write_tables(
        tmp_path,
        packed_cells=[
            (f"{MIDNIGHT:%Y%m%d}_{id_}", f"{m // 60:02d}{m % 60:02d}", f"{m // 10}_1")
            for id_, n_minutes in {"early": 300, "late": 900, "no target": 900}.items()
            for m in range(n_minutes)
        ],
        monitor_relations=[(id_, [id_]) for id_ in ("early", "late", "silent")],
        model_targets=[("early",), ("late",), ("silent",)],
    )
    inputs = Inputs(spark, input_dir)
    now = MIDNIGHT + timedelta(minutes=599)
    empty_pooled_df = empty_dataframe(spark, "weights array<array<double>>")
    args = inputs.cells(), inputs.lists(), inputs.models(), empty_pooled_df
    with overridden(spark, NO_AUTOMATIC_BROADCAST), recorded_tasks(spark) as tasks:
        forecasts = serving.forecast_with_fallback(*args, warehouse, now).collect()
    assert sorted(
        (row.target_id, row.source, row.predicted_class) for row in forecasts
    ) == [
        ("early", "persistence", 2),
        ("late", "persistence", 5),
        ("silent", "none", None),
    ]
    assert 0 < max(task.received for task in tasks) < 30
