"""Message feed metrics: volume, arrival delays, field counts and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    map_keys,
    percentile_approx,
    posexplode,
    reverse,
    size,
    str_to_map,
    try_divide,
    when,
)

from roadpulse.functions import clock, wire
from roadpulse.operators.columns import with_columns_no_pushdown
from roadpulse.operators.messages import (
    ON_TIME_SECONDS,
    arrival_delay,
    parse_and_validate_messages,
    valid_messages,
)
from roadpulse.settings import MINUTE, QUARTER_HOUR


def health_by_minute(messages: DataFrame) -> DataFrame:
    """Count messages (total, invalid, unstamped, late) and distinct monitors per arrival minute."""
    is_valid = col("reason").isNull()
    return (
        parse_and_validate_messages(messages)
        .groupBy(clock.period_start("received_at", MINUTE).alias("minute_ts"))
        .agg(
            count("*").alias("n_messages"),
            count_if(~is_valid).alias("n_invalid"),
            count_if(is_valid & col("sent_at").isNull()).alias("n_unstamped"),
            count_if(is_valid & (arrival_delay() > ON_TIME_SECONDS)).alias("n_late"),
            count_distinct(when(is_valid, col("monitor_id"))).alias("n_monitors"),
        )
    )


def field_counts(messages: DataFrame) -> DataFrame:
    """Return the message count, null count and first and last arrival per top-level JSON key."""
    payload = col("payload")
    keys = map_keys("fields")
    canonical_fields = str_to_map(lit("monitor_id:,speed:"))
    fields = when(wire.is_canonical_payload(payload), canonical_fields).otherwise(
        wire.parse_json_object(payload, "map<string, string>")
    )
    # A parsed map retains duplicate keys, so count only the last occurrence.
    is_last = array_position(reverse(keys), col("key")) == size(keys) - col("pos")
    return (
        with_columns_no_pushdown(messages, fields=fields)
        .withColumn("no_repeats", size(array_distinct(keys)) == size(keys))
        .select("*", posexplode("fields"))
        .filter(col("no_repeats") | is_last)
        .groupBy(col("key").alias("field_name"))
        .agg(
            count("*").alias("n_messages"),
            count_if(col("value").isNull()).alias("n_null"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def delay_percentiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate delay percentiles per quarter hour, with a rank error of about 1/``accuracy``."""
    timestamped = valid_messages(messages.filter(col("sent_at").isNotNull()))
    delay_stats = timestamped.groupBy(
        clock.period_start("received_at", QUARTER_HOUR).alias("period_start")
    ).agg(
        count("*").alias("n_messages"),
        percentile_approx(arrival_delay(), [0.5, 0.95, 0.99], accuracy).alias("delays"),
        F.max(arrival_delay()).alias("max_delay"),
    )
    percentiles = [
        col("delays")[i].alias(name) for i, name in enumerate(["p50", "p95", "p99"])
    ]
    return delay_stats.select("period_start", "n_messages", *percentiles, "max_delay")


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the monitors that send at least ``min_share`` of the valid messages.

    Map-side aggregation leaves one row per monitor and task, so exact counts are cheap enough.
    """
    counts = (
        valid_messages(messages)
        .groupBy("monitor_id")
        .agg(count("*").alias("est_messages"))
    )
    return (
        counts.withColumn("total_messages", counts.agg(F.sum("est_messages")).scalar())
        .withColumn("est_share", try_divide("est_messages", "total_messages"))
        .filter(col("est_share") >= min_share)
        .select("monitor_id", "est_messages", "est_share", "total_messages")
    )
