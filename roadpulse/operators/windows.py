"""Aggregate valid readings into windows and per-minute series.

Each minute in a series is either *full*, aggregating all its readings, or a *snapshot*: the
monitor's last non-empty sliding window ending in that minute. The stored series uses snapshots
because forecasts need the most recent speed. A window ending exactly on a minute boundary belongs
to the new minute.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from roadpulse.functions import clock
from roadpulse.functions.speeds import mean_speed, speed_class
from roadpulse.settings import MINUTE, WindowSpec

MINUTE_KEY = ["monitor_id", "minute_ts"]


@dataclass(frozen=True)
class SumAggregation:
    """Expressions to sum by ``monitor_id`` and ``minute_ts`` in a batch or streaming query."""

    rows: DataFrame
    terms: dict[str, Column]

    def sums(self) -> list[Column]:
        """Return one sum expression per term."""
        return [F.sum(term).alias(name) for name, term in self.terms.items()]

    def total(self) -> DataFrame:
        """Compute the batch totals.

        Sums combine map-side, so even a high-volume monitor shuffles one row per minute per task.
        """
        return self.rows.groupBy(*MINUTE_KEY).agg(*self.sums())


def step_aggregation(readings: DataFrame, step: int = MINUTE) -> SumAggregation:
    """Define the speed sum and vehicle count per monitor and ``step``, starting at ``minute_ts``."""
    return SumAggregation(
        readings.withColumn("minute_ts", clock.period_start("ts", step)), _speed_terms()
    )


def window_aggregation(
    readings: DataFrame, spec: WindowSpec = WindowSpec()
) -> SumAggregation:
    """Define sliding window totals, pivoted to one row per monitor and window end minute.

    With all of a minute's windows in one row, selecting the last needs no second aggregation. This
    takes one shuffle in batch, or one stateful operator in streaming.
    """
    window = F.window("ts", f"{spec.length} seconds", f"{spec.slide} seconds")
    windowed = readings.select("monitor_id", "speed", window["end"].alias("window_end"))
    minute = clock.period_start("window_end", MINUTE)
    return SumAggregation(windowed.withColumn("minute_ts", minute), _window_terms(spec))


def select_last_windows(
    totals: DataFrame, spec: WindowSpec = WindowSpec()
) -> DataFrame:
    """Select the last non-empty window from each row of ``window_aggregation`` totals."""
    last_windows = totals.select(
        *MINUTE_KEY, coalesce(*reversed(_window_structs(spec))).alias("window")
    )
    return last_windows.select(*MINUTE_KEY, "window.*")


def explode_windows(totals: DataFrame, spec: WindowSpec = WindowSpec()) -> DataFrame:
    """Explode ``window_aggregation`` totals into non-empty windows with bounds and mean speed."""
    return (
        totals.select("monitor_id", inline(array(*_window_structs(spec))))
        .filter(col("vehicle_count") > 0)
        .select(
            "monitor_id",
            clock.add_seconds("window_end", -spec.length).alias("window_start"),
            "window_end",
            "speed_sum",
            "vehicle_count",
            mean_speed().alias("mean_speed"),
        )
    )


def sliding_windows(readings: DataFrame, spec: WindowSpec = WindowSpec()) -> DataFrame:
    """Return all non-empty sliding windows for each monitor."""
    return explode_windows(window_aggregation(readings, spec).total(), spec)


def snapshot_series(readings: DataFrame, spec: WindowSpec = WindowSpec()) -> DataFrame:
    """Build the series of per-minute snapshots."""
    return select_last_windows(window_aggregation(readings, spec).total(), spec)


def tumbling_series(readings: DataFrame, step: int = MINUTE) -> DataFrame:
    """Aggregate readings into tumbling windows of ``step`` seconds, counting each reading once."""
    return step_aggregation(readings, step).total()


def compare_snapshots(
    readings: DataFrame, spec: WindowSpec = WindowSpec()
) -> DataFrame:
    """Measure how far each monitor's snapshots deviate from its full-minute means.

    Both come from a single aggregation: each reading is exploded into one row per sliding window,
    plus a row with a null ``window_end`` for its own minute.
    """
    first_end = clock.add_seconds(clock.period_start("ts", spec.slide), spec.slide)
    window_ends = [
        clock.add_seconds(first_end, offset)
        for offset in range(0, spec.length, spec.slide)
    ]
    exploded = readings.withColumn(
        "window_end", explode(array(lit(None), *window_ends))
    )
    minute = clock.period_start(coalesce("window_end", "ts"), MINUTE)
    minute_terms = {
        name: when(col("window_end").isNull(), term)
        for name, term in _speed_terms().items()
    }
    totals = SumAggregation(
        exploded.withColumn("minute_ts", minute), minute_terms | _window_terms(spec)
    ).total()
    last_window = coalesce(*reversed(_window_structs(spec)))
    snapshot_mean = col("snapshot")
    full_mean = col("full")
    means = {
        "snapshot": last_window["speed_sum"] / last_window["vehicle_count"],
        "full": mean_speed(),
    }
    return (
        totals.withColumns(means)
        .groupBy("monitor_id")
        .agg(
            count(snapshot_mean - full_mean).alias("n_compared"),
            count_if(full_mean.isNull()).alias("n_snapshot_only"),
            count_if(snapshot_mean.isNull()).alias("n_full_only"),
            count_if(speed_class(snapshot_mean) != speed_class(full_mean)).alias(
                "n_class_changes"
            ),
            avg(F.abs(snapshot_mean - full_mean)).alias("mean_abs_error"),
        )
    )


def valid_uploads(uploads: DataFrame) -> DataFrame:
    """Return the valid uploaded window totals, deduplicated."""
    return uploads.filter(_upload_rejection_reason().isNull()).distinct()


def unusable_uploads(uploads: DataFrame) -> DataFrame:
    """Return the invalid uploaded window totals, deduplicated, with a rejection ``reason``."""
    return (
        uploads.withColumn("reason", _upload_rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def latest_nonempty_windows(uploads: DataFrame) -> DataFrame:
    """Return the latest version of each uploaded window, omitting it if that version is empty."""
    return (
        uploads.filter(_upload_rejection_reason().isNull())
        .groupBy("monitor_id", "window_end")
        .agg(*_latest_totals("write_seq"))
        .filter(col("vehicle_count") > 0)
    )


def uploaded_snapshots(uploads: DataFrame) -> DataFrame:
    """Build the series of per-minute snapshots from uploaded window totals."""
    return (
        latest_nonempty_windows(uploads)
        .groupBy(
            "monitor_id", clock.period_start("window_end", MINUTE).alias("minute_ts")
        )
        .agg(F.max("window_end").alias("window_end"), *_latest_totals("window_end"))
    )


def _speed_terms() -> dict[str, Column]:
    return {"speed_sum": col("speed"), "vehicle_count": lit(1)}


def _window_terms(spec: WindowSpec) -> dict[str, Column]:
    end_second = clock.seconds_into_period("window_end", MINUTE)
    terms = _speed_terms()
    return {
        f"{name}_{end_offset}": when(end_second == end_offset, term)
        for end_offset in range(0, MINUTE, spec.slide)
        for name, term in terms.items()
    }


def _window_structs(spec: WindowSpec) -> list[Column]:
    """Return a minute's windows as structs in chronological order, with null for empty windows."""
    return [
        when(
            col(f"vehicle_count_{end_offset}") > 0,
            struct(
                clock.add_seconds("minute_ts", end_offset).alias("window_end"),
                col(f"speed_sum_{end_offset}").alias("speed_sum"),
                col(f"vehicle_count_{end_offset}").alias("vehicle_count"),
            ),
        )
        for end_offset in range(0, MINUTE, spec.slide)
    ]


def _upload_rejection_reason() -> Column:
    speed_sum = col("speed_sum")
    vehicle_count = col("vehicle_count")
    return (
        when(coalesce("monitor_id", lit("")) == "", "no_monitor")
        .when(col("window_end").isNull() | col("write_seq").isNull(), "no_time")
        .when(speed_sum.isNull() | vehicle_count.isNull(), "no_total")
        .when((speed_sum < 0) | (vehicle_count < 0), "negative_total")
    )


def _latest_totals(order_by: str) -> list[Column]:
    return [
        max_by(name, order_by).alias(name) for name in ("speed_sum", "vehicle_count")
    ]
