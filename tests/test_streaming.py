"""Tests that streaming output is independent of batching, arrival order, restarts and crashes."""

import random
import time
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roadpulse.operators import messages
from roadpulse.operators.frames import EXAMPLE_COLUMNS
from roadpulse.plans import intake
from roadpulse.queries import live
from roadpulse.queries.inputs import Inputs
from roadpulse.sources import layouts
from roadpulse.sources.datasets import stream_files
from roadpulse.sources.tables import Table
from roadpulse.sources.topics import FolderTopic
from roadpulse.streaming import collector, followers, speeds, watch
from roadpulse.streaming.runner import DRAIN, Pace, await_streams
from tests import by_hand, made_up
from tests.compare import assert_rows, index_by_key, collect_spark_rows, fetch_sql_rows
from tests.made_up import at, payload

FAST_TRIGGER = Pace(interval=0.1)


class TopicFeeder:
    """Test producer that writes messages to a file-backed topic, one file at a time."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.topic = FolderTopic(str(folder), {"maxFilesPerTrigger": "1"})

    def deliver(self, rows):
        filename = f"part-{len(list(self.folder.iterdir()))}.parquet"
        made_up.write_file(self.folder / f".{filename}", "speed_messages", rows)
        (self.folder / f".{filename}").rename(self.folder / filename)

    def send(self, *readings):
        self.deliver([(0, ts, ts, payload(id_, speed)) for id_, ts, speed in readings])


@pytest.fixture
def feed(tmp_path):
    return TopicFeeder(tmp_path / "topic")


@pytest.fixture(scope="module")
def deliveries():
    """Return two time-ordered batches split mid-window, then a batch of random late messages."""
    rows = sorted(
        made_up.make_edge_case_tables()["speed_messages"], key=lambda row: row[2]
    )
    late_rows = random.Random(5).sample(rows, len(rows) // 3)
    on_time_rows = [row for row in rows if row not in late_rows]
    first_batch = [row for row in on_time_rows if row[2] < at(-1, 45)]
    return [first_batch, on_time_rows[len(first_batch) :], late_rows]


def table(layout, *columns):
    return lambda warehouse: warehouse.table(layout).read().select(*(columns or ["*"]))


def collect_with_followers(topic, warehouse, pace, data):
    handlers = [
        followers.examples(data.lists(), warehouse),
        followers.make_forecast_handler(data.models(), warehouse, scored=True),
    ]
    return collector.collect_series(topic, warehouse, pace, handlers)


def collect_into_dump(topic, warehouse, pace, data):
    collector.adopt_packed_store(data["packed_cells"], warehouse)
    return collector.collect_packed(topic, warehouse, pace)


def as_standalone_job(job):
    return lambda topic, warehouse, pace, _: job(topic, warehouse, pace)


FORECAST_COLUMNS = [
    "target_id",
    "forecast_ts",
    "model_path",
    "predicted_class",
    "congested",
]
JOBS = {
    "collector": (
        collect_with_followers,
        layouts.FORECASTS,
        {
            "resume_speed_ingest": table(layouts.SERIES),
            "quarantine_messages": table(layouts.INVALID_MESSAGES),
            "stream_training_examples": table(layouts.EXAMPLES, *EXAMPLE_COLUMNS),
            "stream_forecasts": table(layouts.FORECASTS, *FORECAST_COLUMNS),
            "stream_forecast_accuracy": table(layouts.LIVE_ACCURACY),
        },
    ),
    "packed": (
        collect_into_dump,
        layouts.PACKED_STORE,
        {
            "ingest_speed_stream": lambda w: w.table(layouts.PACKED_STORE)
            .read()
            .drop("minute_ts")
        },
    ),
    "sliding": (
        as_standalone_job(speeds.keep_sliding_windows),
        layouts.SLIDING_WINDOWS,
        {"stream_sliding_speed": table(layouts.SLIDING_WINDOWS)},
    ),
    "sent minutes": (
        as_standalone_job(speeds.keep_sent_minutes),
        layouts.SENT_MINUTES,
        {"stream_event_time_series": table(layouts.SENT_MINUTES)},
    ),
    "latest": (
        as_standalone_job(speeds.keep_latest_speeds),
        layouts.LATEST_SPEEDS,
        {"stream_latest_speed": table(layouts.LATEST_SPEEDS)},
    ),
    "readings": (
        as_standalone_job(speeds.land_readings),
        layouts.READINGS,
        {"stream_drop_resends": table(layouts.READINGS, "monitor_id", "ts", "speed")},
    ),
    "jams": (
        as_standalone_job(watch.watch_jams),
        layouts.JAM_ALERTS,
        {"stream_jam_alerts": table(layouts.JAM_ALERTS)},
    ),
    "jam states": (
        as_standalone_job(watch.watch_jams),
        layouts.JAM_STATES,
        {"stream_jam_alerts": table(layouts.JAM_ALERTS)},
    ),
    "silences": (
        as_standalone_job(watch.watch_silences),
        layouts.QUIET_SPANS,
        {"stream_silent_monitors": table(layouts.SILENCES)},
    ),
}


def test_open_window_resumes_after_restart(warehouse, feed):
    for reading in [("a", at(0, 31), 10), ("a", at(0, 32), 20)]:
        feed.send(reading)
        (stream,) = collector.collect_series(feed.topic, warehouse, DRAIN)
        await_streams([stream])
        assert [batch.numInputRows for batch in stream.recentProgress] == [1]
    assert_rows(
        warehouse.table(layouts.SERIES).read(), [("a", at(0), at(0, 50), 30, 2)]
    )


def test_stream_with_new_checkpoint_overwrites_existing_totals(warehouse, feed):
    feed.send(("a", at(0, 31), 10))
    feed.send(("a", at(0, 32), 20))
    for run in range(2):
        await_streams(collector.collect_series(feed.topic, warehouse, DRAIN))
        Path(warehouse.path("streams")).rename(warehouse.path(f"streams-{run}"))
    assert_rows(
        warehouse.table(layouts.SERIES).read(), [("a", at(0), at(0, 50), 30, 2)]
    )


def test_batch_is_not_double_counted_after_cache_eviction(
    spark, warehouse, feed, monkeypatch
):
    original_add_totals = collector.add_totals

    def clear_cache_then_add_totals(*args):
        spark.catalog.clearCache()
        original_add_totals(*args)

    monkeypatch.setattr(collector, "add_totals", clear_cache_then_add_totals)
    feed.send(("a", at(0, 31), 10))
    feed.send(("a", at(0, 32), 20))
    await_streams(collector.collect_series(feed.topic, warehouse, DRAIN))
    assert_rows(
        warehouse.table(layouts.SERIES).read(), [("a", at(0), at(0, 50), 30, 2)]
    )


def test_sliding_windows_count_late_data_without_state_operators(warehouse, feed):
    for monitor_id, minute in [("a", 0), ("b", 50_000), ("a", 0)]:
        feed.send((monitor_id, at(minute, 1), 10))
    (stream,) = speeds.keep_sliding_windows(feed.topic, warehouse, DRAIN)
    await_streams([stream])
    assert not any(batch.stateOperators for batch in stream.recentProgress)
    windows_df = (
        warehouse.table(layouts.SLIDING_WINDOWS).read().filter("monitor_id = 'a'")
    )
    assert_rows(windows_df.select("speed_sum", "vehicle_count"), [(20, 2), (20, 2)])


def test_message_rewrites_only_targets_that_depend_on_its_monitor(
    spark, odd_dir, warehouse, feed
):
    data = Inputs(spark, odd_dir)
    feed.deliver(made_up.make_edge_case_tables()["speed_messages"])
    feed.send(("0002", at(3, 49), 5000), ("0002", at(90), 50))
    await_streams(collect_with_followers(feed.topic, warehouse, DRAIN, data))
    for layout, targets_df in [
        (layouts.EXAMPLES, data.lists()),
        (layouts.FORECASTS, data.models()),
    ]:
        second_write_df = spark.read.parquet(warehouse.table(layout).path).filter(
            "write_no = 2"
        )
        rewritten = {row.target_id for row in second_write_df.collect()}
        dependents = {
            row.target_id for row in targets_df.collect() if "0002" in row.input_ids
        }
        assert (
            rewritten
            and rewritten <= dependents
            and len(dependents) < targets_df.count()
        )
        assert second_write_df.count() <= 5 * len(dependents)


def test_duplicate_message_writes_no_extra_row(spark, warehouse, feed):
    for message_id, arrival_ts in enumerate([at(0), at(500)]):
        feed.deliver([(message_id, at(0), arrival_ts, payload("a", 50))])
        await_streams(speeds.land_readings(feed.topic, warehouse, DRAIN))
    assert spark.read.parquet(warehouse.table(layouts.READINGS).path).count() == 1


def test_stream_and_batch_publishers_share_topic_and_tolerate_replay(
    spark, warehouse, tmp_path, monkeypatch
):
    source = tmp_path / "readings.parquet"
    topic = FolderTopic(warehouse.path("topic"))
    original_send = FolderTopic.send
    made_up.write_file(
        source, "speed_readings", [("a", at(minute), 50) for minute in range(5)]
    )

    def run_stream():
        await_streams(
            speeds.publish(
                stream_files(spark, str(source), "speed_readings"),
                topic,
                warehouse,
                DRAIN,
            )
        )

    def send_then_crash(*args, **kwargs):
        original_send(*args, **kwargs)
        raise OSError("made-up crash after sending")

    intake.publish_archive(spark.read.parquet(str(source)), topic, warehouse)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FolderTopic, "send", send_then_crash)
        run_stream()
    run_stream()
    intake.publish_archive(spark.read.parquet(str(source)), topic, warehouse)
    await_streams(collector.record_messages(topic, warehouse, DRAIN))
    assert (
        topic.read(spark).count()
        == warehouse.table(layouts.MESSAGES).read().count()
        == 15
    )


def test_drain_writes_final_alert_once_and_late_data_updates_only_affected_monitor(
    spark, warehouse, feed
):
    alerts = warehouse.table(layouts.JAM_ALERTS)
    states = warehouse.table(layouts.JAM_STATES)
    initial_alerts = [("a", at(0), "jam", 5.0), ("b", at(0), "jam", 5.0)]
    steps = [
        ([("a", at(0, 1), 5), ("b", at(0, 1), 5)], initial_alerts),
        ([("a", at(0, 2), 5), ("a", at(1), 9), ("c", at(9), 50)], initial_alerts),
        ([("a", at(0, 3), 200)], [("a", at(1), "jam", 9.0), initial_alerts[1]]),
    ]
    for readings, expected in steps:
        feed.send(*readings)
        await_streams(watch.watch_jams(feed.topic, warehouse, DRAIN))
        assert_rows(alerts.read(), expected)
    assert spark.read.parquet(alerts.path).count() == 2 + 2
    assert_rows(states.read().filter("batch_id = 2").select("monitor_id"), [("a",)])


def test_every_valid_message_is_counted_or_quarantined(spark, odd_dir, warehouse):
    data = Inputs(spark, odd_dir)
    await_streams(speeds.keep_sent_minutes(data.topic(), warehouse, DRAIN))
    n_counted = (
        warehouse.table(layouts.SENT_MINUTES)
        .read()
        .agg(F.sum("vehicle_count"))
        .first()[0]
    )
    n_quarantined = warehouse.table(layouts.UNTIMELY_MESSAGES).read().count()
    assert (
        n_quarantined
        and n_counted + n_quarantined
        == messages.valid_messages(data["speed_messages"]).count()
    )


def test_live_alerts_are_written_once_after_minute_closes(spark, warehouse, feed):
    alerts = warehouse.table(layouts.JAM_ALERTS)
    jam_alert = ("b", at(0), "jam", 5.0)
    clear_alert = ("b", at(5000), "clear", 30.0)
    steps = [
        ([("a", at(0, 1), 5), ("b", at(0, 1), 5)], []),
        ([("a", at(0, 40), 95), ("a", at(1), 50)], [jam_alert]),
        ([("b", at(4000), 10), ("b", at(4001), 29), ("b", at(5000), 30)], [jam_alert]),
        ([("a", at(5001), 50)], [jam_alert, clear_alert]),
    ]
    (stream,) = watch.watch_jams(feed.topic, warehouse, FAST_TRIGGER)
    try:
        for readings, expected in steps:
            feed.send(*readings)
            stream.processAllAvailable()
            assert_rows(alerts.read(), expected)
    finally:
        stream.stop()
    assert spark.read.parquet(alerts.path).count() == 2


def test_reporting_gap_is_opened_closed_and_retracted_by_late_data(warehouse, feed):
    steps = [
        ([("a", at(0), 1), ("b", at(3), 1)], []),
        ([("b", at(3, 0.5), 1)], [("a", at(0), None, 180.5)]),
        ([("a", at(4), 1)], [("a", at(0), at(4), 240.0)]),
        ([("a", at(2), 1)], []),
    ]
    for readings, expected in steps:
        feed.send(*readings)
        await_streams(watch.watch_silences(feed.topic, warehouse, DRAIN))
        assert_rows(warehouse.table(layouts.SILENCES).read(), expected)


def test_replay_switches_models_between_batches_early_in_each_hour(spark, periodic_dir):
    forecasts_df = live.stream_model_refresh(spark, periodic_dir)
    path_template = "/roads/models/model0005_20240304%s5900"
    expected = [
        (
            at(minute),
            path_template % ("00" if minute < 123 else "01"),
            4 * (minute % 4 < 2),
            True,
        )
        for minute in range(64, 127)
    ]
    assert_rows(forecasts_df.drop("target_id", "congested", "n_missing"), expected)


def test_imported_models_are_served_until_retraining(spark, odd_dir):
    cells = {}
    for source in ("cells", "message_cells"):
        cells |= index_by_key(
            fetch_sql_rows(odd_dir, f"SELECT * FROM {source}"),
            "monitor_id",
            "minute_ts",
        )
    valid_models = index_by_key(
        fetch_sql_rows(odd_dir, "SELECT * FROM sound_models"), "model_path"
    )
    entries = fetch_sql_rows(
        odd_dir, "SELECT * FROM model_registry ORDER BY as_of, entry_id"
    )
    forecasts = collect_spark_rows(live.stream_model_refresh(spark, odd_dir))
    assert {row["refreshed"] for row in forecasts} == {True, False}
    for (target_id, minute), row in index_by_key(
        forecasts, "target_id", "forecast_ts"
    ).items():
        prior_entries = [
            e for e in entries if e["target_id"] == target_id and e["as_of"] < minute
        ]
        if row["refreshed"]:
            trained_at = row["model_path"][-14:]
            assert trained_at < f"{minute:%Y%m%d%H%M%S}"
            assert all(
                f"{entry['as_of']:%Y%m%d%H%M%S}" <= trained_at
                for entry in prior_entries
            )
            continue
        model = valid_models[prior_entries[-1]["model_path"]]
        features = [
            cells.get((monitor_id, minute - timedelta(minutes=lag)), {}).get(
                "mean_speed", -1
            )
            for lag in (3, 2, 1)
            for monitor_id in model["input_ids"]
        ]
        assert row["model_path"] == model["model_path"]
        assert row["predicted_class"] == by_hand.predict(model, np.array([features]))[0]


def test_running_stream_loads_concurrently_trained_model(
    spark, periodic_dir, warehouse, feed
):
    data = Inputs(spark, periodic_dir)
    handlers = [
        followers.HourlyTrainingHandler(
            data["model_targets"], data["monitor_relations"], warehouse
        ),
        followers.make_registry_forecast_handler(warehouse),
    ]
    message_rows = made_up.make_periodic_tables()["speed_messages"]
    streams = collector.collect_series(feed.topic, warehouse, FAST_TRIGGER, handlers)
    try:
        feed.deliver([row for row in message_rows if row[2] < at(125)])
        streams[0].processAllAvailable()
        deadline = time.monotonic() + 120
        while (
            not warehouse.is_done("training", at(119)) and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        feed.deliver([row for row in message_rows if row[2] >= at(125)])
        streams[0].processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    latest_forecasts_df = warehouse.table(layouts.FORECASTS).read_at(at(126))
    expected = [("/roads/models/model0005_20240304015900", 0)]
    assert_rows(latest_forecasts_df.select("model_path", "predicted_class"), expected)
