"""Streaming totals that accept arbitrarily late data.

A watermark could bound streaming state only by dropping late messages. Instead, the stored row is
the running total: each batch adds to it and records its batch id, so a batch replayed from the
checkpoint skips the row. There is no duplicate state, and no time-based expiry.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.clock import Span
from roadpulse.session import cached, run_concurrently
from roadpulse.settings import HOUR
from roadpulse.sources.tables import Table
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.runner import BatchId, Pace, start_foreach_batch


@dataclass(frozen=True)
class ReadingsBatch:
    """A non-empty micro-batch of ``readings`` and their time span."""

    id: BatchId
    readings: DataFrame
    span: Span


def process_reading_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[ReadingsBatch], None],
    warehouse: Warehouse,
    job: str,
    trigger: Pace,
    quarantine: tuple[Column, Table] | None = None,
) -> StreamingQuery:
    """Pass each batch of ``monitor_id``, ``ts`` and ``speed`` to ``batch_handler``, decoded once.

    With ``quarantine``, rows that match its condition are written to its table instead.
    """
    is_quarantined, quarantine_table = quarantine or (lit(False), None)
    quarantined_row = when(is_quarantined, struct(*stream_df.columns)).alias("aside")
    projected_df = stream_df.select("monitor_id", "ts", "speed", quarantined_row)
    hour = expr(f"IF(aside IS NULL, floor(unix_seconds(ts) / {HOUR}), NULL)")
    bounds = F.min(unix_seconds("ts")), F.max(unix_seconds("ts"))

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            hourly_bounds = batch_df.groupBy(hour).agg(*bounds).collect()
            tasks = []
            if intervals := [
                (first, last)
                for hour_index, first, last in hourly_bounds
                if hour_index is not None
            ]:
                readings = batch_df.filter("aside IS NULL").drop("aside")
                tasks.append(
                    lambda: batch_handler(
                        ReadingsBatch(batch_id, readings, Span.of(intervals))
                    )
                )
            if quarantine_table and len(intervals) < len(hourly_bounds):
                tasks.append(
                    lambda: quarantine_table.merge(
                        batch_df.dropna(subset="aside").select("aside.*")
                    )
                )
            run_concurrently(warehouse.spark, *tasks)

    return start_foreach_batch(projected_df, process_batch, warehouse, job, trigger)


def add_totals(
    table: Table, totals: DataFrame, batch_id: BatchId, span: Span, **derived: Column
) -> None:
    """Add a batch's ``totals``, all within ``span``, to those stored by the same stream.

    Rows from other writers are overwritten. If rows have a ``window_end``, only totals of the same
    window are summed; otherwise the later window is kept. ``derived`` columns are computed last.
    """
    join_keys = list(table.layout.key)
    existing_df = table.read_span(span, notes=True).filter(
        col("stream_id") == batch_id.stream
    )
    joined_df = totals.join(
        existing_df.selectExpr(*join_keys, "struct(*) AS old"), join_keys, "left"
    )
    skip_condition, add_condition = (
        f"old.batch_id >= {batch_id.number}",
        "old IS NOT NULL",
    )
    if "window_end" in totals.columns:
        skip_condition, add_condition = (
            f"{skip_condition} OR old.window_end > window_end",
            "old.window_end = window_end",
        )
    sums = {
        name: expr(f"{name} + IF({add_condition}, old.{name}, 0)")
        for name in ("speed_sum", "vehicle_count")
    }
    updates_df = joined_df.filter(f"({skip_condition}) IS NOT TRUE").withColumns(sums)
    table.upsert(updates_df.withColumns({**derived, **batch_id.stamp()}))
