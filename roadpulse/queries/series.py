"""Queries that build speed series from readings, dumps and uploads, and detect gaps in them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadpulse.functions import clock
from roadpulse.functions.speeds import is_jammed, mean_speed
from roadpulse.operators import cells, gaps, readings, relations, windows
from roadpulse.plans import intake
from roadpulse.queries.inputs import Inputs
from roadpulse.settings import DAY
from roadpulse.sources import layouts
from roadpulse.sources.warehouse import Warehouse


def sliding_speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each monitor's archived speeds into 20-second windows with a 10-second slide."""
    return windows.sliding_windows(Inputs(spark, data_dir).readings())


def full_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived readings into one-minute tumbling windows, counting each reading once."""
    return cells.with_mean_and_class(
        windows.tumbling_series(Inputs(spark, data_dir).readings())
    )


def backfill_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the series table from the archive, reproducing the collector's output."""
    archive_df = Inputs(spark, data_dir)["speed_readings"]
    series_table = intake.backfill(archive_df, Warehouse.scratch(spark, "backfill"))
    return series_table.read().withColumn("cell_date", clock.utc_date("minute_ts"))


def migrate_packed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a dump of the key-value store into the typed series table."""
    packed_df = Inputs(spark, data_dir)["packed_cells"]
    series_df = intake.migrate(packed_df, Warehouse.scratch(spark, "migrate")).read()
    cell_date = clock.utc_date("minute_ts").alias("cell_date")
    dated_df = series_df.select(
        *windows.MINUTE_KEY, cell_date, "speed_sum", "vehicle_count"
    )
    return cells.with_mean_and_class(dated_df)


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest day of the series table, filtered to the targets' input monitors."""
    data = Inputs(spark, data_dir)
    midnight = clock.floor_time(data.now(), DAY)
    series_table = intake.upsert_cells(
        data.cells(since=midnight), Warehouse.scratch(spark, "series")
    )
    today_df = series_table.read_day(midnight.date())
    input_monitors_df = relations.members(data.lists()).select("monitor_id").distinct()
    return today_df.join(input_monitors_df, "monitor_id", "left_semi").select(
        *cells.CELL_COLUMNS
    )


def pack_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the archive's snapshots for loading into a key-value store."""
    return cells.pack_cells(windows.snapshot_series(Inputs(spark, data_dir).readings()))


def quarantine_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the dump's malformed rows and return them with their rejection reasons."""
    packed_df = Inputs(spark, data_dir)["packed_cells"]
    return intake.quarantine_cells(
        packed_df, Warehouse.scratch(spark, "quarantine")
    ).read()


def nonempty_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploaded windows with at least one vehicle after all corrections are applied."""
    return windows.latest_nonempty_windows(Inputs(spark, data_dir)["window_totals"])


def upsert_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploaded window totals into the series table and report each cell's outcome."""
    data = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "uploads")
    intake.upsert_cells(data.cells(), warehouse)
    outcomes_df = intake.apply_uploads(data["window_totals"], warehouse)
    merged_df = (
        warehouse.table(layouts.SERIES)
        .read()
        .join(outcomes_df, windows.MINUTE_KEY, "left")
    )
    return merged_df.fillna({"outcome": "kept"}).select(
        *cells.CELL_COLUMNS, "window_end", "outcome"
    )


def expire_old_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain two days of minute cells, archive the rest as hourly rollups, and return both."""
    warehouse = Warehouse.scratch(spark, "expiry")
    series_table = intake.upsert_cells(Inputs(spark, data_dir).cells(), warehouse)
    intake.expire_cells(warehouse)

    def select_with_grain(df: DataFrame, start_col: str, grain: str) -> DataFrame:
        period_cols = col(start_col).alias("period_start"), lit(grain).alias("grain")
        metric_cols = "speed_sum", "vehicle_count", "n_cells", "n_jammed"
        return df.select("monitor_id", *period_cols, *metric_cols)

    per_cell_counts = {
        "n_cells": lit(1),
        "n_jammed": is_jammed(mean_speed()).cast("long"),
    }
    hourly_df = select_with_grain(
        warehouse.table(layouts.HOURLY_ARCHIVE).read(), "hour_start", "hour"
    )
    return hourly_df.union(
        select_with_grain(
            series_table.read().withColumns(per_cell_counts), "minute_ts", "minute"
        )
    )


def speed_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each monitor's volume and speed at five-minute, hourly and daily grains."""
    return readings.compute_rollups(Inputs(spark, data_dir).readings())


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15th, 50th and 85th percentiles of vehicle speed per monitor and hour."""
    return readings.hourly_percentiles(Inputs(spark, data_dir).readings())


def snapshot_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each monitor's bias from storing only the last window of every minute."""
    return windows.compare_snapshots(Inputs(spark, data_dir).readings())


def sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monitors that report fault codes as speeds and measure the impact on their series."""
    return readings.fault_impact(Inputs(spark, data_dir).readings())


def misspelt_monitor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings of numeric monitor IDs, which cause misattributed readings."""
    return readings.find_id_variants(Inputs(spark, data_dir).readings())


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps in a monitor's series while the rest of the network kept reporting."""
    return gaps.find_outages(Inputs(spark, data_dir).cells())


def interpolate_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean speeds with gaps of up to three minutes filled by linear interpolation."""
    return gaps.interpolate(Inputs(spark, data_dir).cells())
