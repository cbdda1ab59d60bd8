"""The collector job: aggregates topic messages into one snapshot per monitor and minute."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.clock import Span
from roadpulse.operators import cells, messages, windows
from roadpulse.session import cached, run_concurrently
from roadpulse.settings import MINUTE, WindowSpec
from roadpulse.sources import layouts
from roadpulse.sources.topics import Topic
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.runner import LIVE, Pace, start_upsert_stream
from roadpulse.streaming.totals import (
    ReadingsBatch,
    add_totals,
    process_reading_batches,
)


@dataclass(frozen=True)
class ChangedCells:
    """The keys (``monitor_id``, ``minute_ts``) and time span of the cells that a batch updated."""

    keys: DataFrame
    span: Span


# Keeps a downstream table in sync with the series. Must be idempotent, as changes can be replayed.
ChangeHandler = Callable[[ChangedCells], None]


def read_valid_readings(topic: Topic, warehouse: Warehouse) -> DataFrame:
    """Stream valid messages as readings, using the arrival time as ``ts``."""
    valid_df = messages.valid_messages(topic.subscribe(warehouse.spark))
    return valid_df.withColumn("ts", col("received_at"))


def record_messages(
    topic: Topic, warehouse: Warehouse, pace: Pace = LIVE
) -> list[StreamingQuery]:
    """Archive every raw message, so that it can be replayed after the topic's retention period."""
    return [
        start_upsert_stream(
            topic.subscribe(warehouse.spark), layouts.MESSAGES, warehouse, pace
        )
    ]


def collect_series(
    topic: Topic,
    warehouse: Warehouse,
    pace: Pace = LIVE,
    handlers: Sequence[ChangeHandler] = (),
    spec: WindowSpec = WindowSpec(),
) -> list[StreamingQuery]:
    """Keep the series table up to date, running ``handlers`` concurrently after each batch."""
    series = warehouse.table(layouts.SERIES)

    def write_batch(batch: ReadingsBatch) -> None:
        with cached(windows.snapshot_series(batch.readings, spec)) as snapshots:
            changes = ChangedCells(
                snapshots.select(*windows.MINUTE_KEY), _window_end_span(batch, spec)
            )
            add_totals(series, snapshots, batch.id, changes.span)
            run_concurrently(
                warehouse.spark, *(partial(handler, changes) for handler in handlers)
            )

    return _start_collector(topic, write_batch, warehouse, layouts.SERIES.name, pace)


def adopt_packed_store(packed: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the key-value table from a deduplicated dump, unless it has been written to."""
    table = warehouse.table(layouts.PACKED_STORE)
    if table.is_new():
        with_minute = cells.with_packed_minute(packed.distinct())
        table.replace(with_minute.withColumn("origin", lit("store")))


def collect_packed(
    topic: Topic,
    warehouse: Warehouse,
    pace: Pace = LIVE,
    spec: WindowSpec = WindowSpec(),
) -> list[StreamingQuery]:
    """Keep the cells up to date in key-value format, for consumers that require it."""
    table = warehouse.table(layouts.PACKED_STORE)
    packed_columns = cells.packed_columns()

    def write_batch(batch: ReadingsBatch) -> None:
        snapshots = windows.snapshot_series(batch.readings, spec).withColumns(
            packed_columns
        )
        derived = {"hash_value": packed_columns["hash_value"], "origin": lit("stream")}
        add_totals(table, snapshots, batch.id, _window_end_span(batch, spec), **derived)

    return _start_collector(
        topic, write_batch, warehouse, layouts.PACKED_STORE.name, pace
    )


def _start_collector(
    topic: Topic,
    write_batch: Callable[[ReadingsBatch], None],
    warehouse: Warehouse,
    job: str,
    pace: Pace,
) -> list[StreamingQuery]:
    parsed_df = messages.parse_and_validate_messages(topic.subscribe(warehouse.spark))
    timestamped_df = parsed_df.withColumn("ts", col("received_at"))
    quarantine = col("reason").isNotNull(), warehouse.table(layouts.INVALID_MESSAGES)
    return [
        process_reading_batches(
            timestamped_df, write_batch, warehouse, job, pace, quarantine
        )
    ]


def _window_end_span(batch: ReadingsBatch, spec: WindowSpec) -> Span:
    """Return the span of minutes in which the windows of a batch's readings end."""
    return batch.span.widened(after=spec.length).aligned(MINUTE)
