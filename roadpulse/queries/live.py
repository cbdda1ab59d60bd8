"""Streaming jobs, each of which processes all recorded messages and writes to a new warehouse."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_seconds

from roadpulse.functions import clock
from roadpulse.operators.frames import EXAMPLE_COLUMNS
from roadpulse.plans import intake, training
from roadpulse.queries.inputs import Inputs
from roadpulse.session import run_concurrently
from roadpulse.settings import DAY, HOUR, MINUTE
from roadpulse.sources import folders, layouts
from roadpulse.sources.datasets import dataset_path, stream_files
from roadpulse.sources.topics import FolderTopic
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming import collector, followers, speeds, watch
from roadpulse.streaming.runner import DRAIN, Pace, await_streams


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topic and record every raw message for later replay."""
    warehouse = Warehouse.scratch(spark, "messages")
    await_streams(
        collector.record_messages(Inputs(spark, data_dir).topic(), warehouse, DRAIN)
    )
    return warehouse.table(layouts.MESSAGES).read()


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings to a topic as they arrive, and read the messages back."""
    warehouse = Warehouse.scratch(spark, "live-publish")
    topic = FolderTopic(warehouse.path("topic"))
    readings_stream = stream_files(
        spark, dataset_path(data_dir, "speed_readings"), "speed_readings"
    )
    await_streams(speeds.publish(readings_stream, topic, warehouse, DRAIN))
    return topic.read(spark).select("sent_at", "payload")


def ingest_speed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages into the key-value store, one packed cell per monitor and minute."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "ingest")
    collector.adopt_packed_store(inputs["packed_cells"], warehouse)
    await_streams(collector.collect_packed(inputs.topic(), warehouse, DRAIN))
    return warehouse.table(layouts.PACKED_STORE).read().drop("minute_ts")


def resume_speed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise checkpoint recovery: stop the collector halfway, restart it, return the series."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "resume")
    topic = _ensure_multiple_files(inputs.topic(), warehouse)
    if half_file_count := len(topic.read(spark).inputFiles()) // 2:
        throttled_topic = FolderTopic(
            topic.path, {"maxFilesPerTrigger": str(half_file_count)}
        )
        first_run = collector.collect_series(
            throttled_topic, warehouse, Pace(interval=DAY)
        )
        await_streams(first_run, until=lambda query: query.lastProgress is not None)
    await_streams(collector.collect_series(topic, warehouse, DRAIN))
    return warehouse.table(layouts.SERIES).read()


def stream_sliding_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each monitor's 20-second sliding window totals to a table."""
    warehouse = Warehouse.scratch(spark, "sliding")
    await_streams(
        speeds.keep_sliding_windows(Inputs(spark, data_dir).topic(), warehouse, DRAIN)
    )
    return warehouse.table(layouts.SLIDING_WINDOWS).read()


def stream_event_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into whole event-time minutes, dropping late or future messages."""
    warehouse = Warehouse.scratch(spark, "sent-minutes")
    await_streams(
        speeds.keep_sent_minutes(Inputs(spark, data_dir).topic(), warehouse, DRAIN)
    )
    return warehouse.table(layouts.SENT_MINUTES).read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages as typed readings, deduplicating sender retries."""
    warehouse = Warehouse.scratch(spark, "readings")
    await_streams(
        speeds.land_readings(Inputs(spark, data_dir).topic(), warehouse, DRAIN)
    )
    return warehouse.table(layouts.READINGS).read().drop("identity")


def stream_latest_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each monitor's latest reading and running totals."""
    warehouse = Warehouse.scratch(spark, "latest")
    await_streams(
        speeds.keep_latest_speeds(Inputs(spark, data_dir).topic(), warehouse, DRAIN)
    )
    return warehouse.table(layouts.LATEST_SPEEDS).read()


def stream_jam_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a traffic jam starts at a monitor and another when it clears."""
    warehouse = Warehouse.scratch(spark, "jam-alerts")
    await_streams(watch.watch_jams(Inputs(spark, data_dir).topic(), warehouse, DRAIN))
    return warehouse.table(layouts.JAM_ALERTS).read()


def stream_silent_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect past and ongoing monitor reporting gaps longer than a full feature window."""
    warehouse = Warehouse.scratch(spark, "silences")
    await_streams(
        watch.watch_silences(Inputs(spark, data_dir).topic(), warehouse, DRAIN)
    )
    return warehouse.table(layouts.SILENCES).read()


def stream_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the feature table incrementally from the message stream."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "live-examples")
    handlers = [followers.examples(inputs.lists(), warehouse)]
    await_streams(collector.collect_series(inputs.topic(), warehouse, DRAIN, handlers))
    return warehouse.table(layouts.EXAMPLES).read().select(*EXAMPLE_COLUMNS)


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a next-minute forecast per target and minute using the registered models."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "live-forecasts")
    handlers = [followers.make_forecast_handler(inputs.models(), warehouse)]
    await_streams(collector.collect_series(inputs.topic(), warehouse, DRAIN, handlers))
    return warehouse.table(layouts.FORECASTS).read().drop("n_missing")


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live forecasts with actuals and flag models at or below the accuracy threshold."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "live-accuracy")
    handlers = [
        followers.make_forecast_handler(inputs.models(), warehouse, scored=True)
    ]
    await_streams(collector.collect_series(inputs.topic(), warehouse, DRAIN, handlers))
    return warehouse.table(layouts.LIVE_ACCURACY).read()


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, retrain hourly and forecast in one job that loads new models as it runs.

    Recorded messages are replayed into a running stream in arrival order. Training starts in the
    background two minutes into each hour, and the replay waits for it to simulate real time.
    ``refreshed`` marks forecasts from models trained by this job.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "refresh")
    run_concurrently(
        spark,
        lambda: intake.upsert_cells(inputs.cells(), warehouse),
        lambda: training.import_models(inputs["saved_models"], warehouse),
        lambda: training.import_registry(inputs["model_registry"], warehouse),
    )
    targets = inputs["model_targets"]
    monitor_relations = inputs["monitor_relations"]
    training_handler = followers.HourlyTrainingHandler(
        targets, monitor_relations, warehouse
    )
    handlers = [
        followers.chain_handlers(
            followers.make_registry_forecast_handler(warehouse), training_handler
        )
    ]
    messages = inputs["speed_messages"]
    topic = FolderTopic(warehouse.path("topic"))
    folders.make_folder(spark, topic.path)
    (query,) = collector.collect_series(topic, warehouse, Pace(interval=0.1), handlers)
    try:
        for start, end in pairwise(_replay_boundaries(messages)):
            topic.deliver(
                messages.filter(clock.Span.of([(start, end - 1)]).bounds("received_at"))
            )
            query.processAllAvailable()
            training_handler.wait()
    finally:
        query.stop()
    is_refreshed = col("penalty").isNotNull().alias("refreshed")
    refresh_flags = (
        warehouse.table(layouts.MODELS).read().select("model_path", is_refreshed)
    )
    forecasts = warehouse.table(layouts.FORECASTS).read()
    return forecasts.join(refresh_flags, "model_path").select(
        *forecasts.columns, "refreshed"
    )


def _replay_boundaries(messages: DataFrame) -> list[int]:
    """Return replay boundaries in epoch seconds: start, two minutes into each hour's data, end."""
    epoch_seconds = unix_seconds("received_at")
    hourly_bounds = messages.groupBy(floor(epoch_seconds / HOUR)).agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    )
    spans = sorted(hourly_bounds.collect())
    split_points = {start + 2 * MINUTE for _, start, _ in spans}
    return sorted({spans[0][1], *split_points, spans[-1][2] + 1}) if spans else []


def _ensure_multiple_files(topic: FolderTopic, warehouse: Warehouse) -> FolderTopic:
    """Copy a single-file topic into multiple files, since each micro-batch reads whole files."""
    messages = topic.read(warehouse.spark)
    if len(messages.inputFiles()) > 1:
        return topic
    split_topic = FolderTopic(warehouse.path("topic"))
    messages.write.option("maxRecordsPerFile", messages.count() // 8 + 1).parquet(
        split_topic.path
    )
    return split_topic
