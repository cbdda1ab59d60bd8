"""Streaming alerts for traffic jams and silent monitors.

Each monitor is recomputed from its own earliest change, so late data affects only that monitor.
Both jobs write only the rows that differ from their tables, and replaying a batch is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import clock
from roadpulse.functions.speeds import mean_speed
from roadpulse.operators import alerts, windows
from roadpulse.session import cached
from roadpulse.settings import MINUTE
from roadpulse.sources import layouts
from roadpulse.sources.tables import Table
from roadpulse.sources.topics import Topic
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.collector import read_valid_readings
from roadpulse.streaming.runner import LIVE, BatchId, Pace, await_streams
from roadpulse.streaming.totals import (
    ReadingsBatch,
    add_totals,
    process_reading_batches,
)


def watch_jams(
    topic: Topic, warehouse: Warehouse, pace: Pace = LIVE
) -> list[StreamingQuery]:
    """Write an alert when a monitor's per-minute mean speed shows a jam starting or clearing.

    A minute is evaluated only after a later one has begun, to avoid alerting on a partial window.
    In drain mode, this blocks until the stream finishes and then evaluates the last minute too. If
    late data changes an evaluated minute, that monitor's alerts are corrected from that minute on.
    """
    detector = _JamDetector(warehouse)
    job_name = layouts.JAM_ALERTS.name
    streams = [
        process_reading_batches(
            read_valid_readings(topic, warehouse),
            detector.take_in,
            warehouse,
            job_name,
            pace,
        )
    ]
    if pace.drain:
        await_streams(streams)
        detector.decide_newest_minute()
    return streams


def watch_silences(
    topic: Topic, warehouse: Warehouse, pace: Pace = LIVE
) -> list[StreamingQuery]:
    """Record each silence once it reaches the minimum duration; close it when readings resume."""
    spans_table = warehouse.table(layouts.QUIET_SPANS)
    silences_table = warehouse.table(layouts.SILENCES)

    def process_batch(batch: ReadingsBatch) -> None:
        by_minute = batch.readings.groupBy(
            "monitor_id", clock.period_index("ts", MINUTE)
        )
        with cached(
            by_minute.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        ) as activity:
            starts = activity.groupBy("monitor_id").agg(F.min("first").alias("start"))

            def read_revisable_rows(table: Table, join_type: str) -> DataFrame:
                rows = table.read(since=batch.span.first).join(
                    starts, "monitor_id", join_type
                )
                return rows.filter("resumed_at IS NULL OR resumed_at >= start").drop(
                    "start"
                )

            existing_spans = read_revisable_rows(spans_table, "inner")
            spans_table.revise(
                existing_spans, alerts.split_quiet_spans(existing_spans, activity)
            )
            silences_table.revise(
                read_revisable_rows(silences_table, "left"),
                alerts.find_silences(read_revisable_rows(spans_table, "left")),
            )

    job_name = layouts.SILENCES.name
    return [
        process_reading_batches(
            read_valid_readings(topic, warehouse),
            process_batch,
            warehouse,
            job_name,
            pace,
        )
    ]


class _JamDetector:
    """Maintains per-minute mean speeds, emitted alerts and one state row per monitor.

    The state records whether the monitor was ``jammed`` before its ``open_minute``, which is not
    yet finalized. It also stores the start time of its last batch, in case that batch is replayed.
    """

    def __init__(self, warehouse: Warehouse):
        table_layouts = layouts.RECEIVED_MINUTES, layouts.JAM_ALERTS, layouts.JAM_STATES
        self.minutes, self.sent, self.states = map(warehouse.table, table_layouts)

    def take_in(self, batch: ReadingsBatch) -> None:
        """Process a micro-batch, writing state before alerts so a replay can recover its start."""
        totals = windows.tumbling_series(batch.readings)
        span = batch.span.aligned(MINUTE)
        add_totals(self.minutes, totals, batch.id, span, mean_speed=mean_speed())
        latest_minute = clock.timestamp_literal(self.minutes.latest_time())
        is_closed = col("minute_ts") < latest_minute
        with cached(self._due(batch, latest_minute)) as due_monitors:
            since = clock.from_epoch_seconds(
                due_monitors.agg(F.min(unix_seconds("start"))).first()[0]
            )
            bounds = due_monitors.select("monitor_id", "start", "open_minute")
            minutes, sent_alerts = (
                table.read(since)
                .join(bounds, "monitor_id")
                .filter("minute_ts >= start")
                for table in (self.minutes, self.sent)
            )
            start_states = _with_state_at_start(due_monitors, sent_alerts, batch.id)
            jammed_monitors = start_states.filter("jammed_at_start").select(
                "monitor_id"
            )
            with cached(
                alerts.detect_jam_transitions(
                    minutes.filter(is_closed), jammed_monitors
                )
            ) as transitions:
                end_states = _with_state_at_end(
                    start_states, transitions, latest_minute
                )
                self.states.upsert(end_states.withColumns(batch.id.stamp()))
                self.sent.revise(sent_alerts.filter(is_closed), transitions)

    def decide_newest_minute(self) -> None:
        """Evaluate the latest minute, leaving it open in the state so later messages still count."""
        if latest_minute := self.minutes.latest_time():
            jammed_monitors = self.states.read().filter("jammed").select("monitor_id")
            transitions = alerts.detect_jam_transitions(
                self.minutes.read_at(latest_minute), jammed_monitors
            )
            self.sent.revise(self.sent.read_at(latest_minute), transitions)

    def _due(self, batch: ReadingsBatch, latest_minute: Column) -> DataFrame:
        """Return monitors changed by the batch or whose open minute has ended, with a ``start``."""
        changed_monitors = batch.readings.groupBy("monitor_id").agg(
            clock.period_start(F.min("ts"), MINUTE).alias("first_changed"),
            clock.period_start(F.max("ts"), MINUTE).alias("last_changed"),
        )
        is_replay = batch.id.is_stamped()
        start = when(is_replay, col("start")).otherwise(
            least("first_changed", "open_minute")
        )
        is_due = (
            col("first_changed").isNotNull()
            | (col("open_minute") < latest_minute)
            | is_replay
        )
        all_monitors = changed_monitors.join(self.states.read(), "monitor_id", "full")
        return all_monitors.filter(is_due).withColumn("start", start)


def _with_state_at_start(
    due_monitors: DataFrame, sent_alerts: DataFrame, batch_id: BatchId
) -> DataFrame:
    """Add ``jammed_at_start``, each monitor's jam state before its ``start``.

    Alerts alternate, so the first finalized alert from ``start`` on implies the preceding state.
    """
    finalized_alerts = sent_alerts.filter(
        "(minute_ts >= open_minute) IS NOT TRUE"
    ).groupBy("monitor_id")
    prior_states = finalized_alerts.agg(
        (min_by("alert", "minute_ts") == "clear").alias("was_jammed")
    )
    replay_state = when(batch_id.is_stamped(), col("jammed_at_start"))
    state = coalesce(replay_state, "was_jammed", "jammed", lit(False))
    return due_monitors.join(prior_states, "monitor_id", "left").withColumn(
        "jammed_at_start", state
    )


def _with_state_at_end(
    start_states: DataFrame, transitions: DataFrame, latest_minute: Column
) -> DataFrame:
    last_alerts = transitions.groupBy("monitor_id").agg(
        max_by("alert", "minute_ts").alias("last")
    )
    return start_states.join(last_alerts, "monitor_id", "left").withColumns(
        {
            "jammed": coalesce(col("last") == "jam", "jammed_at_start"),
            "open_minute": when(
                greatest("last_changed", "open_minute") == latest_minute, latest_minute
            ),
        }
    )
