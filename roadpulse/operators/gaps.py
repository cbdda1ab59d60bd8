"""Detect outages and interpolate short gaps in monitor time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    timestamp_seconds,
    when,
)

from roadpulse.functions import clock
from roadpulse.operators.columns import explode_range
from roadpulse.operators.frames import Strips
from roadpulse.operators.ordered import row_count, with_running_aggregates
from roadpulse.operators.skew import find_hot_keys, salted_join
from roadpulse.session import materialize
from roadpulse.settings import DAY, MINUTE


def find_outages(cells: DataFrame, min_live_minutes: int = 3) -> DataFrame:
    """Find each monitor's gaps during which others reported for at least ``min_live_minutes``.

    Live minutes, those in which any monitor reported, are numbered sequentially, so counting them
    within a gap takes one subtraction regardless of the gap's length.
    """
    minute = clock.period_index("minute_ts", MINUTE)
    monitor_days = materialize(
        cells.groupBy(
            "monitor_id", clock.period_index("minute_ts", DAY).alias("day")
        ).agg(sort_array(collect_set(minute)).alias("minutes"))
    )
    live_minutes = monitor_days.select(
        lit(0).alias("all"), "day", explode("minutes").alias("minute")
    )
    numbered = with_running_aggregates(
        live_minutes.distinct(), ["all"], col("day"), ["minute"], {"n": row_count()}
    )
    minute_ranks = materialize(numbered.select("minute", "n"))
    last_seen = col("last_seen")
    next_seen = col("back")
    gaps = materialize(
        _with_previous_minute(monitor_days).filter(
            next_seen - last_seen > max(min_live_minutes, 1)
        )
    )
    # A network-wide outage gives every monitor's gap the same boundaries, skewing the join keys.
    for boundary, hot_keys in [
        (boundary, find_hot_keys(gaps, boundary)) for boundary in ("last_seen", "back")
    ]:
        boundary_ranks = minute_ranks.toDF(boundary, f"n_at_{boundary}")
        gaps = salted_join(
            gaps, boundary_ranks, [boundary], spread_by=["monitor_id"], hot=hot_keys
        )
    return gaps.select(
        "monitor_id",
        timestamp_seconds((last_seen + 1) * MINUTE).alias("gap_start"),
        timestamp_seconds((next_seen - 1) * MINUTE).alias("gap_end"),
        (next_seen - last_seen - 1).alias("missing_minutes"),
        (col("n_at_back") - col("n_at_last_seen") - 1).alias("live_minutes"),
    ).filter(col("live_minutes") >= min_live_minutes)


def interpolate(cells: DataFrame, max_gap: int = 3) -> DataFrame:
    """Return all mean speeds, linearly interpolating gaps of up to ``max_gap`` minutes."""
    strips = Strips.of(cells, lead=max_gap + 1)
    minutes_since_previous = coalesce(
        *(
            when(strips.earlier("strip", k).isNotNull(), k)
            for k in range(1, max_gap + 2)
        ),
        lit(1),
    )
    speed = col("mean_speed")
    span = col("span")
    lag = col("back")
    interpolated_speed = speed + (strips.earlier("strip", span) - speed) * lag / span
    return (
        strips.each_cell(strips.rows, "strip")
        .withColumn("span", minutes_since_previous)
        .withColumn("back", explode_range(0, span - 1))
        .select(
            "monitor_id",
            clock.add_seconds("minute_ts", -lag * MINUTE).alias("minute_ts"),
            when(lag > 0, interpolated_speed).otherwise(speed).alias("mean_speed"),
            (lag > 0).alias("is_filled"),
        )
    )


def _with_previous_minute(monitor_days: DataFrame) -> DataFrame:
    """Pair each minute a monitor reported (``back``) with its previous one (``last_seen``)."""
    minutes = col("minutes")
    intraday = monitor_days.select(
        "*", posexplode(minutes).alias("pos", "back")
    ).select("monitor_id", get(minutes, col("pos") - 1).alias("last_seen"), "back")
    day_bounds = monitor_days.select(
        "monitor_id", minutes[0].alias("back"), element_at(minutes, -1).alias("last")
    )
    prev_day_end = F.lag("last").over(Window.partitionBy("monitor_id").orderBy("back"))
    return intraday.union(
        day_bounds.select("monitor_id", prev_day_end.alias("last_seen"), "back")
    )
