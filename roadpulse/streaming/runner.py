"""Helpers for starting and awaiting streaming queries."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadpulse.session import overridden, task_count
from roadpulse.sources.tables import TableLayout
from roadpulse.sources.warehouse import Warehouse

# Used unless the session sets them. State is kept on disk and only its changelog is uploaded. No
# job waits for a watermark to emit output, so no-data micro-batches are unnecessary.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_POLL_SECONDS = 0.1
# A query copies the session config on startup, so queries must start one at a time.
_STARTING = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Run a batch every ``interval`` seconds, or ``drain`` the available data and stop."""

    drain: bool = False
    interval: float = 5


@dataclass(frozen=True)
class BatchId:
    """Identifies a batch by checkpointed query id (``stream``). Replays keep the same ``number``."""

    stream: str
    number: int

    def stamp(self) -> dict[str, Column]:
        """Return the metadata columns that mark a row as written by this batch."""
        return {"stream_id": lit(self.stream), "batch_id": lit(self.number)}

    def is_stamped(self) -> Column:
        """Return a predicate that matches rows written by this batch."""
        return (col("stream_id") == self.stream) & (col("batch_id") == self.number)


LIVE, DRAIN = Pace(), Pace(drain=True)


def start(
    writer: DataStreamWriter, warehouse: Warehouse, job: str, trigger: Pace
) -> StreamingQuery:
    """Start a streaming query, resuming from the warehouse's checkpoint for ``job``."""
    if trigger.drain:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(trigger.interval * 1000)} milliseconds"
        )
    writer = writer.option(
        "checkpointLocation", warehouse.path("streams", job, "checkpoint")
    )
    with _STARTING, overridden(warehouse.spark, _stream_settings(warehouse.spark)):
        return writer.start()


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, BatchId], None],
    warehouse: Warehouse,
    job: str,
    trigger: Pace,
) -> StreamingQuery:
    """Pass each batch's new or changed rows to ``batch_handler``, which must be idempotent."""
    sc = warehouse.spark.sparkContext

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_handler(
            batch_df,
            BatchId(sc.getLocalProperty("sql.streaming.queryId"), batch_number),
        )

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        warehouse,
        job,
        trigger,
    )


def start_upsert_stream(
    stream_df: DataFrame,
    layout: TableLayout,
    warehouse: Warehouse,
    trigger: Pace,
    job: str | None = None,
) -> StreamingQuery:
    """Upsert each batch's new or changed rows into a table. ``job`` defaults to the table name."""
    table = warehouse.table(layout)
    job = job or layout.name
    return start_foreach_batch(
        stream_df, lambda batch_df, _: table.upsert(batch_df), warehouse, job, trigger
    )


def await_streams(
    queries: Sequence[StreamingQuery],
    until: Callable[[StreamingQuery], bool] = lambda _: False,
) -> None:
    """Wait until each query has terminated or satisfies ``until``, then stop them all.

    If one fails, the others are stopped and its error is raised.
    """
    try:
        running = list(queries)
        while running:
            running = [
                q
                for q in running
                if not (q.awaitTermination(_POLL_SECONDS) or until(q))
            ]
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        name: spark.conf.get(name, value) for name, value in _STREAM_DEFAULTS.items()
    }
    return {**settings, "spark.sql.shuffle.partitions": str(task_count(spark))}
