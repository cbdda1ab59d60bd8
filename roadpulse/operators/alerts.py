"""Alerts on monitor state changes: a jam starts or clears, or reporting stops or resumes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lit,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from roadpulse.functions import clock
from roadpulse.functions.speeds import is_jammed
from roadpulse.operators.ordered import with_running_aggregates
from roadpulse.settings import DAY, FLOW_SPEED, FrameSpec

# A reporting gap longer than this leaves a monitor out of a whole frame.
SILENCE_SECONDS = FrameSpec().reach.total_seconds()

_MICROS_PER_SECOND = 1_000_000
# Sentinel for the open end of a span, in microseconds; larger than any real timestamp.
_UNBOUNDED_TIME = 2**61


def detect_jam_transitions(
    minute_speeds: DataFrame, jammed_at_start: DataFrame
) -> DataFrame:
    """Return the minutes whose ``mean_speed`` changes a monitor's state, each with its ``alert``.

    Speeds between the jam and free-flow thresholds keep the current state, so alerts do not flap.
    """
    speed = col("mean_speed")
    state = when(is_jammed(speed), "jam").when(speed >= FLOW_SPEED, "clear")
    with_previous = with_running_aggregates(
        minute_speeds.withColumn("alert", state).dropna(subset="alert"),
        ["monitor_id"],
        clock.period_index("minute_ts", DAY),
        ["minute_ts"],
        before={"previous": (F.max, struct("minute_ts", "alert"))},
    )
    return (
        with_previous.join(
            jammed_at_start.withColumn("at_start", lit("jam")), "monitor_id", "left"
        )
        .filter(col("alert") != coalesce("previous.alert", "at_start", lit("clear")))
        .select("monitor_id", "minute_ts", "alert", "mean_speed")
    )


def toggle_jam_states(jammed_monitors: DataFrame, alerts: DataFrame) -> DataFrame:
    """Apply a sequence of alerts to ``jammed_monitors`` and return the monitors then jammed.

    Every alert toggles its monitor's state, so this works forwards and backwards in time.
    """
    toggles = jammed_monitors.select("monitor_id").union(alerts.select("monitor_id"))
    return (
        toggles.groupBy("monitor_id")
        .count()
        .filter(col("count") % 2 == 1)
        .drop("count")
    )


def split_quiet_spans(spans: DataFrame, activity: DataFrame) -> DataFrame:
    """Subtract new ``activity`` intervals from the active monitors' quiet ``spans``.

    A span runs from ``silent_from`` to ``resumed_at``; a monitor's first has no start and its last
    no end. An activity interval runs from a ``first`` to a ``last`` message time and is too short
    to contain a silence. Messages only shorten spans, so spans of at most ``SILENCE_SECONDS`` are
    dropped permanently, and the result is independent of message arrival order.
    """
    new_monitors = (
        activity.select("monitor_id").distinct().join(spans, "monitor_id", "left_anti")
    )
    start = coalesce(unix_micros("silent_from"), lit(-_UNBOUNDED_TIME))
    end = coalesce(unix_micros("resumed_at"), lit(_UNBOUNDED_TIME))
    boundary_markers = spans.unionByName(new_monitors, allowMissingColumns=True).select(
        "monitor_id", inline(array(_mark(start, start, end), _mark(end, end)))
    )
    activity_marker = _mark(unix_micros("first"), unix_micros("last"))
    markers = (
        boundary_markers.union(
            activity.select("monitor_id", inline(array(activity_marker)))
        )
        .groupBy("monitor_id", "at")
        .agg(
            F.max("heard_until").alias("heard_until"),
            F.max("span_end").alias("span_end"),
        )
    )
    gap_end, gap_start = col("at"), col("since")
    gaps = with_running_aggregates(
        markers,
        ["monitor_id"],
        floor(gap_end / (DAY * _MICROS_PER_SECOND)),
        ["at"],
        before={
            "since": (F.max, col("heard_until")),
            "limit": (F.max, col("span_end")),
        },
    )
    return gaps.filter(
        (gap_end <= col("limit"))
        & (gap_end - gap_start > SILENCE_SECONDS * _MICROS_PER_SECOND)
    ).select(
        "monitor_id",
        timestamp_micros(nullif(gap_start, lit(-_UNBOUNDED_TIME))).alias("silent_from"),
        timestamp_micros(nullif(gap_end, lit(_UNBOUNDED_TIME))).alias("resumed_at"),
    )


def find_silences(spans: DataFrame) -> DataFrame:
    """Return past and ongoing silences, measuring ongoing ones to the network's latest message."""
    latest_message_ts = spans.agg(F.max("silent_from")).scalar()
    duration = clock.seconds_between(
        "silent_from", coalesce("resumed_at", latest_message_ts)
    )
    with_duration = spans.withColumn("silent_seconds", duration)
    return with_duration.filter(col("silent_seconds") > SILENCE_SECONDS)


def _mark(
    event_time: Column, active_until: Column, span_end: Column | None = None
) -> Column:
    """Build a marker on a monitor's timeline; ``span_end`` is set where a quiet span starts."""
    end = lit(span_end).cast("long")
    return struct(
        event_time.alias("at"), active_until.alias("heard_until"), end.alias("span_end")
    )
