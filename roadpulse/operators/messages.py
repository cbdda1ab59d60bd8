"""Decoding and encoding of speed messages, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, raise_error, when

from roadpulse.functions import clock, wire
from roadpulse.operators.columns import with_columns_no_pushdown

# Maximum difference between the sender and collector timestamps for a message to be on time.
ON_TIME_SECONDS = 30


def parse_and_validate_messages(messages: DataFrame) -> DataFrame:
    """Parse ``monitor_id`` and ``speed`` from each message and add a ``reason`` if invalid."""
    payload = col("payload")
    is_canonical = col("plain")
    raw_speed = col("fields.speed")
    parsed = with_columns_no_pushdown(
        messages.withColumn("plain", wire.is_canonical_payload(payload)),
        fields=wire.parse_payload(payload, is_canonical),
    )
    speed = when(is_canonical, raw_speed.try_cast("int")).otherwise(
        wire.parse_speed(raw_speed)
    )
    typed = with_columns_no_pushdown(
        parsed, monitor_id=col("fields.monitor_id"), speed=speed
    )
    reason = (
        when(col("fields").isNull(), "not_json")
        .when(coalesce("monitor_id", lit("")) == "", "no_monitor")
        .when(col("fields.speed").isNull(), "no_speed")
        .when(col("speed").isNull(), "bad_speed")
        .when(col("speed") < 0, "negative_speed")
    )
    return typed.withColumn("reason", reason).drop("plain", "fields")


def valid_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return the parsed valid messages. With ``strict``, any invalid message fails the job."""
    validated = parse_and_validate_messages(messages)
    return validated.filter(_rejection_reason(strict).isNull()).drop("reason")


def invalid_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return invalid messages with their reason. With ``strict``, the first one fails the job."""
    non_canonical = messages.filter(
        ~wire.is_canonical_payload(col("payload")).eqNullSafe(True)
    )
    rejected = parse_and_validate_messages(non_canonical).filter(
        _rejection_reason(strict).isNotNull()
    )
    return rejected.select("message_id", "received_at", "payload", "reason")


def encode_readings(readings: DataFrame) -> DataFrame:
    """Encode valid readings as messages with ``sent_at`` and ``payload`` columns."""
    payload = wire.encode_payload(col("monitor_id"), col("speed"))
    return readings.select(col("ts").alias("sent_at"), payload.alias("payload"))


def event_time() -> Column:
    """Return the event time: the sender's timestamp, falling back to the collector's."""
    return coalesce("sent_at", "received_at")


def arrival_delay() -> Column:
    """Return the seconds from ``sent_at`` to ``received_at``, or null if ``sent_at`` is missing."""
    return clock.seconds_between("sent_at", "received_at")


def is_on_time() -> Column:
    """Check that a message is neither late nor future-dated, using only its own timestamps."""
    return F.abs(clock.seconds_between(event_time(), "received_at")) <= ON_TIME_SECONDS


def _rejection_reason(strict: bool) -> Column:
    reason = col("reason")
    if not strict:
        return reason
    error = raise_error(format_string("invalid message %d: %s", "message_id", reason))
    return when(reason.isNotNull(), coalesce(error, reason))
