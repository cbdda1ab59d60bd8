"""Message feed queries: publishing, decoding, quarantine and health metrics."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import feed, messages
from roadpulse.plans import intake
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.topics import FolderTopic
from roadpulse.sources.warehouse import Warehouse


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived readings in the wire format, and read the messages back."""
    warehouse = Warehouse.scratch(spark, "publish")
    topic = FolderTopic(warehouse.path("topic"))
    intake.publish_archive(
        read_dataset(spark, data_dir, "speed_readings"), topic, warehouse
    )
    return topic.read(spark).select("sent_at", "payload")


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the parseable fields of every message, valid or not, to trace errors to monitors."""
    parsed_messages = messages.parse_and_validate_messages(
        read_dataset(spark, data_dir, "speed_messages")
    )
    return parsed_messages.select("message_id", "monitor_id", "speed", "reason")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into typed readings, using the sender's timestamp where possible."""
    valid_messages = messages.valid_messages(
        read_dataset(spark, data_dir, "speed_messages")
    )
    return valid_messages.select(
        "message_id", "monitor_id", messages.event_time().alias("ts"), "speed"
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid messages with their rejection reasons."""
    raw_messages = read_dataset(spark, data_dir, "speed_messages")
    warehouse = Warehouse.scratch(spark, "quarantine")
    return intake.quarantine_messages(raw_messages, warehouse, strict).read()


def message_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON fields that senders use, to detect unexpected or misspelt fields."""
    return feed.field_counts(read_dataset(spark, data_dir, "speed_messages"))


def feed_health_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, rejections, late arrivals and reporting monitors per minute."""
    return feed.health_by_minute(read_dataset(spark, data_dir, "speed_messages"))


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay percentiles per 15-minute window, to help tune allowed lateness."""
    return feed.delay_percentiles(read_dataset(spark, data_dir, "speed_messages"))


def busiest_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitors that each send at least 0.5% of the feed."""
    return feed.find_heavy_hitters(read_dataset(spark, data_dir, "speed_messages"))


def monitor_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each monitor's clock skew and count its on-time messages after correction."""
    raw_messages = read_dataset(spark, data_dir, "unsynced_messages")
    return intake.correct_clocks(
        raw_messages, Warehouse.scratch(spark, "clocks")
    ).read()
