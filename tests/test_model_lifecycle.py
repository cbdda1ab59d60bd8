"""Warehouse integration tests for training, registration and forecasting, with failures and reruns."""

import json
import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from roadpulse.operators import evaluation, registry, scoring, splits
from roadpulse.operators.cells import CELL_COLUMNS
from roadpulse.plans import chain, serving, training
from roadpulse.queries import fitting, models
from roadpulse.queries.inputs import Inputs
from roadpulse.settings import TrainingSpec
from roadpulse.sources import layouts, model_files
from roadpulse.sources.datasets import SCHEMAS
from tests import by_hand
from tests.compare import (
    assert_rows,
    list_parquet_files,
    index_by_key,
    collect_spark_rows,
    fetch_sql_rows,
)
from tests.made_up import at


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def train(inputs, warehouse, spec=TrainingSpec()):
    targets_df = inputs["model_targets"]
    relations_df = inputs["monitor_relations"]
    return training.train_and_register(
        inputs.cells(), targets_df, relations_df, warehouse, at(60), spec
    )


@pytest.mark.parametrize("chronological", [False, True])
def test_trains_and_forecasts_on_periodic_traffic(
    spark, periodic_dir, warehouse, chronological
):
    inputs = Inputs(spark, periodic_dir)
    fits_df = train(inputs, warehouse, TrainingSpec(chronological=chronological))
    assert_rows(
        fits_df.select("accuracy", "model_name"), [(1.0, "model0005_20240304010000")]
    )
    assert warehouse.table(layouts.RUN_EXAMPLES).read().count() == 58
    skipped_df = (
        warehouse.table(layouts.SKIPPED_TARGETS).read().select("target_id", "reason")
    )
    assert_rows(skipped_df, [("0015", "too_few_examples"), ("0099", "no_list")])
    forecasts_df = serving.forecast_next_minute(
        inputs.cells(), *serving.load_registry_and_models(warehouse), warehouse, at(60)
    )
    path = "/roads/models/model0005_20240304010000"
    assert_rows(forecasts_df, [("0005", at(61), path, 4, False, 0)])


def test_rejected_model_is_recorded_but_not_saved(spark, periodic_dir, warehouse):
    train(Inputs(spark, periodic_dir), warehouse, TrainingSpec(min_accuracy=1.0))
    evaluations_df = (
        warehouse.table(layouts.EVALUATIONS).read().select("accuracy", "accepted")
    )
    assert_rows(evaluations_df, [(1.0, False)])
    assert all(df.isEmpty() for df in serving.load_registry_and_models(warehouse))


def test_rerun_completes_failed_run_and_is_idempotent(
    spark, odd_dir, warehouse, monkeypatch
):
    inputs = Inputs(spark, odd_dir)
    registry_table = training.import_registry(inputs["model_registry"], warehouse)
    n_imported = registry_table.read().count()
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(registry, "with_entry_ids", stop)
        train(inputs, warehouse)
    assert registry_table.read().count() == n_imported

    accepted_df = train(inputs, warehouse).filter("accepted")
    assert (
        registry_table.read().count() == n_imported + accepted_df.count() > n_imported
    )
    files_before_rerun = list_parquet_files(warehouse.root)
    train(inputs, warehouse)
    assert list_parquet_files(warehouse.root) == files_before_rerun

    reloaded_df = registry.current_models(*serving.load_registry_and_models(warehouse))
    scored_df = splits.split_by_hash(scoring.score_history(reloaded_df, inputs.cells()))
    holdout_df = scored_df.filter(
        (col("side") == "test") & (col("label_ts") >= lit(at(3)))
    )
    accuracy_df = evaluation.with_accuracy(
        evaluation.count_correct_predictions(holdout_df, "target_id")
    )
    columns = ["target_id", "accuracy"]
    assert_rows(accuracy_df.select(*columns), accepted_df.select(*columns).collect())


def test_accepted_runs_are_registered_once_and_latest_is_current(spark, warehouse):
    scores = [
        ("0005", 0.25),
        ("0005", 0.4),
        ("0005", math.nan),
        ("0015", 0.75),
        ("0015", 0.5),
    ]
    runs = [
        (n, id_, at(n), 1, 1, score)
        for n, (id_, score) in enumerate([*scores, ("0015", 0.1)])
    ]
    for batch in (runs[:4], runs, runs):
        evaluations_df = spark.createDataFrame(batch, SCHEMAS["model_evaluations"])
        training.register_evaluations(evaluations_df, warehouse)
    registry_df = warehouse.table(layouts.REGISTRY).read()
    assert [row.accuracy for row in registry_df.orderBy("entry_id").collect()] == [
        0.75,
        0.5,
    ]
    assert_rows(
        registry.current_entries(registry_df).select("target_id", "accuracy"),
        [("0015", 0.5)],
    )


def test_register_model(spark, odd_dir):
    entries_sql = "SELECT target_id, as_of, model_path, accuracy FROM current_entries"
    expected = {
        row["target_id"]: tuple(row.values())
        for row in fetch_sql_rows(odd_dir, entries_sql)
    }
    accepted_fits = collect_spark_rows(
        fitting.train_target_models(spark, odd_dir).filter("accepted")
    )
    assert accepted_fits
    for fit in accepted_fits:
        path = f"/roads/models/{fit['model_name']}"
        expected[fit["target_id"]] = (
            fit["target_id"],
            fit["as_of"],
            path,
            fit["accuracy"],
        )
    assert_rows(fitting.register_model(spark, odd_dir), expected.values())


def test_forecast_rerun_overwrites_only_the_same_minute(spark, odd_dir, warehouse):
    inputs = Inputs(spark, odd_dir)
    registry_df = inputs["model_registry"]
    saved_models_df = inputs["saved_models"]

    def forecast(models_df, now):
        return serving.forecast_next_minute(
            inputs.cells(), registry_df, models_df, warehouse, now
        ).collect()

    earlier_rows = forecast(saved_models_df, at(1))
    initial_rows = forecast(saved_models_df, at(2))
    missing_path = initial_rows[0].model_path
    rerun_rows = forecast(
        saved_models_df.filter(col("model_path") != missing_path), at(2)
    )
    assert set(rerun_rows) == {
        row for row in initial_rows if row.model_path != missing_path
    }
    assert set(warehouse.table(layouts.FORECASTS).read().collect()) == {
        *earlier_rows,
        *rerun_rows,
    }
    unserved_rows = warehouse.table(layouts.UNSERVED_TARGETS).read().collect()
    assert (initial_rows[0].target_id, missing_path, "missing") in unserved_rows
    assert (
        len(unserved_rows) + len(rerun_rows)
        == registry_df.select("target_id").distinct().count()
    )


def test_pipeline_resumes_after_completed_stages(
    spark, periodic_dir, warehouse, monkeypatch
):
    inputs = Inputs(spark, periodic_dir)
    args = (
        inputs.topic(),
        inputs["model_targets"],
        inputs["monitor_relations"],
        warehouse,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(serving, "forecast_next_step", stop)
        chain.collect_train_forecast(*args)
    monkeypatch.setattr(training, "train_and_register", stop)
    summary_df = chain.collect_train_forecast(*args).drop("weights")
    assert_rows(
        summary_df, [("0005", at(126), 58, 1.0, 0), ("0015", at(126), 0, None, None)]
    )


def test_messages_to_forecast(spark, data_dir):
    cells = index_by_key(
        fetch_sql_rows(data_dir, "SELECT * FROM message_cells"),
        "monitor_id",
        "minute_ts",
    )
    targets = index_by_key(
        fetch_sql_rows(data_dir, "SELECT * FROM usable_targets"), "target_id"
    )
    now = max(minute for _, minute in cells)
    rows = index_by_key(
        collect_spark_rows(fitting.messages_to_forecast(spark, data_dir)), "target_id"
    )
    assert rows.keys() == targets.keys()
    for target_id, row in rows.items():
        window_minutes = [now - lag * scoring.ONE_MINUTE for lag in range(58)]
        assert row["forecast_ts"] == now + scoring.ONE_MINUTE
        assert row["n_examples"] == sum(
            (target_id, minute) in cells for minute in window_minutes
        )
        features = [
            cells.get((monitor_id, minute), {}).get("mean_speed", -1)
            for minute in reversed(window_minutes[:3])
            for monitor_id in targets[target_id]["related_ids"]
        ]
        is_accepted = (row["accuracy"] or 0) > 0.4
        expected = (
            by_hand.predict(row, np.array([features]))[0] if is_accepted else None
        )
        assert row["predicted_class"] == expected


def test_each_target_falls_back_to_best_available_source(spark, warehouse):
    def make_one_hot_weights(speed_class, feature_index, n_features):
        return [
            [float((c, i) == (speed_class, feature_index)) for i in range(n_features)]
            for c in range(11)
        ]

    input_lists = [
        ("own", ["own"]),
        ("five", ["five", *"abcd"]),
        ("old", ["old"]),
        ("mute", ["mute"]),
    ]
    input_lists = spark.createDataFrame(input_lists, ["target_id", "input_ids"])
    cells = [
        ("own", at(), 50, 1),
        ("five", at(), 50, 1),
        ("old", at(-900), 30, 2),
        ("old", at(-999), 90, 1),
    ]
    current_models_df = spark.createDataFrame(
        [
            (id_, [id_], make_one_hot_weights(7, 2, 3), None)
            for id_ in ("own", "retired")
        ],
        "target_id string, input_ids array<string>, weights array<array<double>>, "
        "intercepts array<double>",
    )
    pooled_df = spark.createDataFrame([(make_one_hot_weights(3, 10, 15),)], ["weights"])
    expected_common = [
        ("own", "model", 7, False),
        ("old", "persistence", 1, True),
        ("mute", "none", None, None),
    ]
    for fallback_df, expected_fallback in [
        (pooled_df, ("pooled", 3)),
        (pooled_df.limit(0), ("persistence", 5)),
    ]:
        args = (
            spark.createDataFrame(cells, CELL_COLUMNS),
            input_lists,
            current_models_df,
            fallback_df,
            warehouse,
        )
        forecasts_df = serving.forecast_with_fallback(*args, at()).drop("forecast_ts")
        assert_rows(
            forecasts_df, [*expected_common, ("five", *expected_fallback, False)]
        )


def test_forecast_with_fallback(spark, sample_dir):
    rows = index_by_key(
        collect_spark_rows(fitting.forecast_with_fallback(spark, sample_dir)),
        "target_id",
    )
    model_forecasts = index_by_key(
        collect_spark_rows(models.forecast_next_minute(spark, sample_dir)), "target_id"
    )
    assert (
        rows.keys()
        == index_by_key(
            fetch_sql_rows(sample_dir, "SELECT * FROM usable_targets"), "target_id"
        ).keys()
    )
    assert {"model", "pooled"} <= {row["source"] for row in rows.values()}
    for target_id, row in rows.items():
        assert (row["source"] == "model") == (target_id in model_forecasts)
        assert (
            row["predicted_class"]
            == model_forecasts.get(target_id, row)["predicted_class"]
        )
        assert np.shape(row["pooled_weights"]) == (
            (11, 15) if row["source"] == "pooled" else ()
        )


def test_custom_frame_forecast(spark, data_dir):
    buckets_sql = """SELECT monitor_id, time_bucket(INTERVAL 5 MINUTE, minute_ts) AS start,
                       sum(speed_sum) / sum(vehicle_count) AS mean,
                       md5(concat_ws('|', 11, monitor_id, epoch(start)::BIGINT)) AS digest,
                       ('0x' || digest[:8])::BIGINT % 100 < 60 AS trains
                FROM cells GROUP BY monitor_id, start"""
    buckets = index_by_key(fetch_sql_rows(data_dir, buckets_sql), "monitor_id", "start")
    step = timedelta(minutes=5)
    targets = index_by_key(
        fetch_sql_rows(data_dir, "SELECT * FROM usable_targets"), "target_id"
    )

    def build_features(target_id, start):
        bucket_keys = [
            (id_, start - lag * step)
            for lag in range(6, 0, -1)
            for id_ in targets[target_id]["related_ids"]
        ]
        return [buckets.get(key, {}).get("mean", -5) for key in bucket_keys]

    examples = [
        row
        | {
            "features": build_features(id_, start),
            "label": int(min(row["mean"] // 20, 5)),
        }
        for (id_, start), row in buckets.items()
        if id_ in targets
    ]
    splits_by_key = by_hand.split_train_test_by_key(
        examples,
        lambda row: [(row["monitor_id"], "train" if row["trains"] else "test")],
    )
    fits = index_by_key(
        collect_spark_rows(fitting.custom_frame_forecast(spark, data_dir)), "target_id"
    )
    forecast_ts = max(start for _, start in buckets) + step
    assert fits.keys() == splits_by_key.keys() and any(
        fit["accuracy"] > 0.4 for fit in fits.values()
    )
    for target_id, (train_rows, test_rows) in splits_by_key.items():
        fit = fits[target_id]
        assert (fit["n_train"], fit["n_test"], fit["forecast_ts"]) == (
            len(train_rows),
            len(test_rows),
            forecast_ts,
        )
        assert fit["accuracy"] == pytest.approx(by_hand.accuracy(fit, test_rows))
        expected = by_hand.predict(
            fit, np.array([build_features(target_id, forecast_ts)])
        )[0]
        assert fit["predicted_class"] == (expected if fit["accuracy"] > 0.4 else None)


def test_train_from_collected_store(spark, periodic_dir):
    (fit,) = collect_spark_rows(fitting.train_from_collected_store(spark, periodic_dir))
    assert (fit["as_of"], fit["n_train"] + fit["n_test"]) == (at(125), 118)
    assert (fit["accuracy"], fit["predicted_class"]) == (1, 0)


def test_relocate_model_store(spark, data_dir):
    saved_models, valid_models = (
        index_by_key(
            fetch_sql_rows(data_dir, f"SELECT * FROM {prefix}_models"), "model_path"
        )
        for prefix in ("saved", "sound")
    )
    expected = []
    for entry in fetch_sql_rows(
        data_dir, "SELECT entry_id, target_id, as_of, model_path FROM model_registry"
    ):
        path = entry["model_path"]
        if path in valid_models:
            relocation_fields = (
                "moved",
                path.rpartition("/")[2],
                *(valid_models[path][c] for c in registry.MODEL_COLUMNS),
            )
        else:
            relocation_fields = "unsound" if path in saved_models else "missing", *[
                None
            ] * 4
        expected.append((*entry.values(), *relocation_fields))
    rows = {
        row["entry_id"]: tuple(row.values())
        for row in collect_spark_rows(models.relocate_model_store(spark, data_dir))
    }
    assert len(rows) == len(expected)
    for expected_row in expected:
        actual_row = rows[expected_row[0]]
        assert actual_row[:5] + actual_row[6:] == expected_row[:5] + expected_row[6:]
        assert actual_row[5] == expected_row[5] or not (
            expected_row[5].isascii() and expected_row[5].isidentifier()
        )


def test_model_files_get_distinct_names_and_are_never_overwritten(spark, tmp_path):
    paths = ["/x/modelA_1", "/y/modela_1", "/x/model é_1", "/x/..", "/x/modelB_1"]
    models_df = spark.createDataFrame(
        [(path, [path]) for path in paths], ["model_path", "input_ids"]
    )
    output_dir = tmp_path / "new 100% folder"
    for _ in range(2):
        files_df = model_files.save_models(models_df, str(output_dir))
    assert sorted(
        json.loads(file.read_text())["input_ids"][0] for file in output_dir.iterdir()
    ) == sorted(paths)
    assert (output_dir / "modelB_1").exists()
    loaded_df = model_files.load_models(
        files_df.select(col("file_path").alias("model_path"))
    )
    assert sorted(row.input_ids[0] for row in loaded_df.collect()) == sorted(paths)
    with pytest.raises(Exception, match="already holds another model"):
        model_files.save_models(
            models_df.withColumn("input_ids", lit(["other"])), str(output_dir)
        )
