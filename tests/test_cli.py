"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import json

import pytest

from roadpulse import cli
from roadpulse.queries.definitions import load_query_sql
from roadpulse.sources import layouts
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import at


@pytest.fixture
def run(warehouse):
    return lambda command: cli.main([*command.split(), "--warehouse", warehouse.root])


def test_produces_forecasts_and_metrics_from_dump(
    run, warehouse, periodic_dir, tmp_path, capsys
):
    run(f"migrate --source {periodic_dir}/packed_cells.parquet")
    run(f"train --data {periodic_dir} --as-of 2024-03-04T00:50 --lookback-minutes 40")
    assert warehouse.table(layouts.RUN_EXAMPLES).read().count() == 38
    run("forecast")
    forecasts = warehouse.table(layouts.FORECASTS)
    assert_rows(
        forecasts.read().select("forecast_ts", "predicted_class"), [(at(61), 4)]
    )

    topic = f"{periodic_dir}/speed_messages.parquet"
    run(f"collect --topic {topic} --drain --forecast --examples --data {periodic_dir}")
    live_accuracy = warehouse.table(layouts.LIVE_ACCURACY).read()
    assert_rows(live_accuracy.select("accuracy").distinct(), [(1.0,)])
    run("evaluate")
    metrics = warehouse.table(layouts.MODEL_METRICS).read()
    assert_rows(metrics.select("n_scored", "n_correct"), [(75, 75)])
    run(f"examples --data {periodic_dir}")
    assert warehouse.table(layouts.EXAMPLES).read().count() == 126

    capsys.readouterr()
    run("compact series")
    assert capsys.readouterr().out.count("period=2024030401/") == 2
    run(f"show series --day 2024-03-04 --output {tmp_path}/day")
    assert warehouse.spark.read.parquet(f"{tmp_path}/day").count() == 5 * 126


def test_streamed_readings_match_backfill(run, warehouse, periodic_dir):
    source = f"{periodic_dir}/speed_readings.parquet"
    topic = warehouse.path("topic")
    run(f"publish --source {source} --topic {topic} --stream --drain")
    run(f"run-all --topic {topic} --data {periodic_dir}")
    backfill_sql = f"SELECT * EXCLUDE (cell_date) FROM ({load_query_sql('backfill_minute_series')})"
    assert_matches_sql(
        warehouse.table(layouts.SERIES).read(), backfill_sql, periodic_dir
    )
    assert warehouse.table(layouts.FORECASTS).read().count() == 1


def test_trains_saves_and_serves_six_lag_model_from_packed_store(
    run, warehouse, periodic_dir, tmp_path
):
    run(f"stream packed-store --topic {periodic_dir}/speed_messages.parquet --drain")
    run(
        f"train --packed --data {periodic_dir} --lags 6 --model-folder {tmp_path}/models"
    )
    model_path = tmp_path / "models" / "model0005_20240304020500"
    model = json.loads(model_path.read_text())
    assert model["frame"]["lags"] == 6 and len(model["weights"][0]) == 30
    run("forecast --packed")
    forecasts = warehouse.table(layouts.FORECASTS).read()
    assert_rows(forecasts, [("0005", at(126), f"file:{model_path}", 0, True, 0)])


def test_imported_models_forecast_directly_from_dump(run, warehouse, odd_dir):
    run(f"adopt --data {odd_dir}")
    run(f"forecast --dump {odd_dir}/packed_cells.parquet")
    forecasts = warehouse.table(layouts.FORECASTS).read()
    assert_matches_sql(forecasts, load_query_sql("forecast_next_minute"), odd_dir)


def test_query_writes_result_to_new_directory(spark, odd_dir, tmp_path):
    cli.main(
        [
            "query",
            "audit_model_store",
            "--data",
            odd_dir,
            "--output",
            f"{tmp_path}/audit",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/audit")
    assert_matches_sql(output_df, load_query_sql("audit_model_store"), odd_dir)


def test_forecast_exits_with_message_on_empty_series(run):
    with pytest.raises(SystemExit, match="the series is empty"):
        run("forecast")
