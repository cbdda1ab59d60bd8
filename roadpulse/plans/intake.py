"""Jobs that ingest readings, dumps and uploads into the warehouse, or publish readings."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct

from roadpulse.functions import clock
from roadpulse.operators import cells, clock_skew, messages, readings, windows
from roadpulse.session import materialize, overridden, run_concurrently
from roadpulse.settings import DAY, MINUTE
from roadpulse.sources import layouts
from roadpulse.sources.tables import TableLayout, Table
from roadpulse.sources.topics import Topic
from roadpulse.sources.warehouse import Warehouse

# Each task writes part of one large hourly partition or a few small ones. Keeping a writer open
# per partition avoids sorting the cells by hour in memory.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def publish_archive(archive: DataFrame, topic: Topic, warehouse: Warehouse) -> None:
    """Publish valid readings to a topic and quarantine invalid ones."""
    send = partial(
        topic.send, messages.encode_readings(readings.valid_readings(archive))
    )
    run_concurrently(
        warehouse.spark, send, lambda: quarantine_readings(archive, warehouse)
    )


def quarantine_readings(archive: DataFrame, warehouse: Warehouse) -> Table:
    """Quarantine invalid readings with their rejection reason."""
    quarantine = warehouse.table(layouts.INVALID_READINGS)
    quarantine.merge(readings.invalid_readings(archive))
    return quarantine


def quarantine_messages(
    raw_messages: DataFrame, warehouse: Warehouse, strict: bool = False
) -> Table:
    """Quarantine invalid messages with their rejection reason. If ``strict``, fail on any."""
    quarantine = warehouse.table(layouts.INVALID_MESSAGES)
    quarantine.merge(messages.invalid_messages(raw_messages, strict))
    return quarantine


def quarantine_cells(packed: DataFrame, warehouse: Warehouse) -> Table:
    """Quarantine malformed rows from a key-value dump with their rejection reason."""
    quarantine = warehouse.table(layouts.MALFORMED_CELLS)
    quarantine.merge(cells.malformed_cells(packed))
    return quarantine


def backfill(archive: DataFrame, warehouse: Warehouse) -> Table:
    """Upsert snapshots computed from archived readings, leaving all other cells unchanged."""
    series = warehouse.table(layouts.SERIES)
    run_concurrently(
        warehouse.spark,
        lambda: series.merge(windows.snapshot_series(readings.valid_readings(archive))),
        lambda: quarantine_readings(archive, warehouse),
    )
    return series


def migrate(packed: DataFrame, warehouse: Warehouse) -> Table:
    """Load the cells from a key-value dump and quarantine malformed rows."""
    series, _ = run_concurrently(
        warehouse.spark,
        lambda: upsert_cells(cells.find_malformed_cells(packed), warehouse),
        lambda: quarantine_cells(packed, warehouse),
    )
    return series


def upsert_cells(unpacked: DataFrame, warehouse: Warehouse) -> Table:
    """Deduplicate cells and upsert them into the series with a null (unknown) ``window_end``."""
    series = warehouse.table(layouts.SERIES)
    with overridden(warehouse.spark, _UNSORTED_WRITE_CONF):
        series.merge(
            cells.deduplicate_cells(unpacked).withColumn("window_end", lit(None))
        )
    return series


def apply_uploads(uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each minute's last uploaded window into the series, reading only the affected hours.

    All uploads are retained, along with each minute's original cell from before its first upload.
    The resulting series is therefore independent of how uploads are batched, even when a correction
    empties a window.
    Returns the key of each uploaded cell and its ``outcome``: ``inserted`` or ``replaced``.
    """
    key = windows.MINUTE_KEY
    valid_uploads = windows.valid_uploads(uploads)
    series, backup = map(warehouse.table, (layouts.SERIES, layouts.DISPLACED_CELLS))
    upload_history, quarantine = map(
        warehouse.table, (layouts.UPLOADED_WINDOWS, layouts.UNUSABLE_UPLOADS)
    )
    minute = clock.period_start("window_end", MINUTE).alias("minute_ts")
    affected_keys, *_ = run_concurrently(
        warehouse.spark,
        lambda: materialize(valid_uploads.select("monitor_id", minute).distinct()),
        lambda: upload_history.merge(valid_uploads),
        lambda: quarantine.merge(windows.unusable_uploads(uploads)),
    )
    hours = affected_keys.agg(collect_set(series.layout.period_column())).first()[0]

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.join(affected_keys, key, "left_semi")

    existing = filter_affected(series.read_periods(hours))
    snapshots = materialize(
        filter_affected(windows.uploaded_snapshots(upload_history.read_periods(hours)))
    )
    new_keys = snapshots.select(*key).join(backup.read_periods(hours), key, "left_anti")
    backup.upsert(new_keys.join(existing, key, "left"))
    originals = filter_affected(backup.read_periods(hours))
    restored = originals.join(snapshots, key, "left_anti").dropna(
        subset="vehicle_count"
    )
    series.revise(
        existing.join(originals, key, "left_semi"), snapshots.unionByName(restored)
    )
    replaced = existing.select(*key, lit("replaced").alias("outcome"))
    return (
        snapshots.select(*key)
        .join(replaced, key, "left")
        .fillna({"outcome": "inserted"})
    )


def correct_clocks(raw_messages: DataFrame, warehouse: Warehouse) -> Table:
    """Store each monitor's clock skew, and its messages as readings with corrected timestamps.

    Messages still skewed after correction go to a separate table. Returns the clock error table.
    """
    corrected = materialize(clock_skew.correct_clock_skew(raw_messages))
    clock_errors = warehouse.table(layouts.CLOCK_ERRORS)

    def route_to_table(layout: TableLayout, condition: Column) -> None:
        table = warehouse.table(layout)
        existing = table.read_around(corrected).join(
            corrected, list(layout.key), "left_semi"
        )
        table.revise(existing, corrected.filter(condition))

    run_concurrently(
        warehouse.spark,
        lambda: clock_errors.merge(clock_skew.summarize_clock_skew(corrected)),
        lambda: route_to_table(layouts.CORRECTED_READINGS, ~col("off_after")),
        lambda: route_to_table(layouts.UNCORRECTED_MESSAGES, col("off_after")),
    )
    return clock_errors


def expire_cells(warehouse: Warehouse, days_to_keep: int = 2) -> list[str]:
    """Move cells older than the retention period from the series into the hourly archive.

    Each archived hour stores a fingerprint of the cells last added to it, so retrying a run that
    failed before deleting them does not double-count. Returns the superseded directories that
    readers no longer need.
    """
    if days_to_keep < 1:
        raise ValueError("at least the newest day must be kept")
    series = warehouse.table(layouts.SERIES)
    archive = warehouse.table(layouts.HOURLY_ARCHIVE)
    latest_day = clock.floor_time(series.latest_time() or clock.EPOCH, DAY)
    cutoff_period = series.layout.period_of(
        latest_day - timedelta(days=days_to_keep - 1)
    )
    if expired := [
        p for p in series.periods() if p < cutoff_period and series.has_files(p)
    ]:
        hourly_totals = materialize(cells.hourly_totals(series.read_periods(expired)))
        days = {period // 100 for period in expired}
        key = list(archive.layout.key)
        sum_columns = "speed_sum", "vehicle_count", "n_cells", "n_jammed"
        existing = archive.read_periods(days, notes=True).select(
            *key, struct("*").alias("old")
        )
        updates = hourly_totals.join(existing, key, "left").filter(
            "NOT old.last_added <=> fingerprint"
        )
        sums = {
            name: col(name) + coalesce(f"old.{name}", lit(0)) for name in sum_columns
        }
        archive.upsert(updates.withColumns({**sums, "last_added": col("fingerprint")}))
        series.replace(series.read_periods([]), expired)
    return series.superseded_folders()
