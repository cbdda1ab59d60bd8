"""Streaming jobs that publish readings and maintain speed tables other than the snapshot series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sha2, struct, unhex, when
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.speeds import mean_speed
from roadpulse.operators import messages, readings, windows
from roadpulse.session import cached
from roadpulse.settings import MINUTE, WindowSpec
from roadpulse.sources import layouts
from roadpulse.sources.topics import Topic
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.collector import read_valid_readings
from roadpulse.streaming.runner import (
    LIVE,
    BatchId,
    Pace,
    start_foreach_batch,
    start_upsert_stream,
    start,
)
from roadpulse.streaming.totals import (
    ReadingsBatch,
    add_totals,
    process_reading_batches,
)


def publish(
    readings_df: DataFrame, topic: Topic, warehouse: Warehouse, pace: Pace = LIVE
) -> list[StreamingQuery]:
    """Publish a stream's valid readings to a topic, and quarantine the invalid ones.

    Delivery is exactly-once for a folder topic; Kafka receives a replayed batch again.
    """
    encoded_df = messages.encode_readings(readings.valid_readings(readings_df))
    invalid_df = readings.with_rejection_reason(readings_df).dropna(subset="reason")
    quarantine_writer = invalid_df.writeStream.format("parquet").option(
        "path", warehouse.path("unpublished")
    )

    def send_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        topic.send(batch_df, delivery=f"{batch_id.stream}-{batch_id.number}")

    return [
        start_foreach_batch(encoded_df, send_batch, warehouse, "published", pace),
        start(quarantine_writer, warehouse, "unpublished", pace),
    ]


def keep_sliding_windows(
    topic: Topic,
    warehouse: Warehouse,
    pace: Pace = LIVE,
    spec: WindowSpec = WindowSpec(),
) -> list[StreamingQuery]:
    """Maintain sliding-window totals for each monitor, by arrival time."""
    table = warehouse.table(layouts.SLIDING_WINDOWS)

    def write_batch(batch: ReadingsBatch) -> None:
        totals = windows.sliding_windows(batch.readings, spec)
        window_start_span = batch.span.widened(before=spec.length)
        add_totals(table, totals, batch.id, window_start_span, mean_speed=mean_speed())

    return [
        process_reading_batches(
            read_valid_readings(topic, warehouse),
            write_batch,
            warehouse,
            table.layout.name,
            pace,
        )
    ]


def keep_sent_minutes(
    topic: Topic, warehouse: Warehouse, pace: Pace = LIVE
) -> list[StreamingQuery]:
    """Maintain per-minute totals by event time, quarantining messages that are not on time."""
    table = warehouse.table(layouts.SENT_MINUTES)

    def write_batch(batch: ReadingsBatch) -> None:
        totals = windows.tumbling_series(batch.readings)
        minute_span = batch.span.aligned(MINUTE)
        add_totals(table, totals, batch.id, minute_span, mean_speed=mean_speed())

    timestamped_df = read_valid_readings(topic, warehouse).withColumn(
        "ts", messages.event_time()
    )
    quarantine = ~messages.is_on_time(), warehouse.table(layouts.UNTIMELY_MESSAGES)
    return [
        process_reading_batches(
            timestamped_df, write_batch, warehouse, table.layout.name, pace, quarantine
        )
    ]


def keep_latest_speeds(
    topic: Topic, warehouse: Warehouse, pace: Pace = LIVE
) -> list[StreamingQuery]:
    """Maintain each monitor's latest reading and running totals. State is one row per monitor."""
    latest_reading = F.max(struct("received_at", "message_id", "speed"))
    latest_df = (
        read_valid_readings(topic, warehouse)
        .groupBy("monitor_id")
        .agg(
            latest_reading["message_id"].alias("last_message_id"),
            latest_reading["received_at"].alias("last_received_at"),
            latest_reading["speed"].alias("last_speed"),
            count("*").alias("n_messages"),
            avg("speed").alias("mean_speed"),
        )
    )
    return [start_upsert_stream(latest_df, layouts.LATEST_SPEEDS, warehouse, pace)]


def land_readings(
    topic: Topic, warehouse: Warehouse, pace: Pace = LIVE
) -> list[StreamingQuery]:
    """Store valid messages as readings, deduplicating resent messages.

    Duplicates have the same ``sent_at`` and payload; messages without ``sent_at`` are all kept.
    Each batch is anti-joined against the stored readings for the same hours, so a duplicate is
    never written, however late it arrives.
    """
    table = warehouse.table(layouts.READINGS)
    payload_hash = unhex(sha2("payload", 256)).substr(1, 16)
    dedup_key = when(col("sent_at").isNotNull(), payload_hash).otherwise(
        unhex(F.hex("message_id"))
    )
    readings_df = messages.valid_messages(topic.subscribe(warehouse.spark)).select(
        "monitor_id",
        messages.event_time().alias("ts"),
        "speed",
        dedup_key.alias("identity"),
    )

    def write_batch(batch_df: DataFrame, _: BatchId) -> None:
        with cached(batch_df.distinct()) as distinct_df:
            table.upsert(
                distinct_df.join(
                    table.read_around(distinct_df), list(table.layout.key), "left_anti"
                )
            )

    return [
        start_foreach_batch(
            readings_df, write_batch, warehouse, table.layout.name, pace
        )
    ]
