"""Congestion metrics per monitor, per target corridor and across the network."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from roadpulse.functions import clock
from roadpulse.functions.speeds import is_jammed, mean_speed, weighted_mean_speed
from roadpulse.operators.cells import deduplicate_cells, hourly_counts
from roadpulse.operators.columns import with_columns_no_pushdown, explode_range
from roadpulse.operators.frames import Strips
from roadpulse.operators.relations import members
from roadpulse.operators.skew import salted_join
from roadpulse.session import repartition_for_compute
from roadpulse.settings import DAY, MINUTE

# HyperLogLog sketches of 2^14 buckets take 8 KB each and have a standard error of 0.8%.
_SKETCH_BITS = 14


def find_jam_runs(cells: DataFrame) -> DataFrame:
    """Find runs of consecutive jammed minutes per monitor and day, with their ``episode_start``.

    Runs that meet at midnight belong to one episode. Only runs at a day boundary, at most two per
    monitor and day, are compared across days.
    """
    day = clock.period_index("minute_ts", DAY)
    row_number = F.row_number().over(
        Window.partitionBy("monitor_id", "day").orderBy("minute_ts")
    )
    runs = (
        deduplicate_cells(cells.filter(is_jammed(mean_speed())))
        .withColumn("day", day)
        .withColumn("run", clock.period_index("minute_ts", MINUTE) - row_number)
        .groupBy("monitor_id", "day", "run")
        .agg(
            F.min("minute_ts").alias("first_minute"),
            F.max("minute_ts").alias("last_minute"),
            count("*").alias("n_minutes"),
            F.min(mean_speed()).alias("lowest_speed"),
            F.sum("speed_sum").alias("speed_sum"),
            F.sum("vehicle_count").alias("vehicle_count"),
        )
    )
    start = col("first_minute")
    end = clock.add_seconds("last_minute", MINUTE)
    at_midnight = (clock.seconds_into_period(start, DAY) == 0) | (
        clock.seconds_into_period(end, DAY) == 0
    )
    run_window = Window.partitionBy("monitor_id", "alone").orderBy("first_minute")
    return (
        runs.withColumn("alone", when(~at_midnight, start))
        .withColumn("opens", when(~lag(end).over(run_window).eqNullSafe(start), start))
        .withColumn("episode_start", F.max("opens").over(run_window))
        .drop("day", "run", "alone", "opens")
    )


def find_jam_episodes(cells: DataFrame) -> DataFrame:
    """Return each monitor's jam episodes with their start, end, duration and speed statistics."""
    return (
        find_jam_runs(cells)
        .groupBy("monitor_id", col("episode_start").alias("first_minute"))
        .agg(
            F.max("last_minute").alias("last_minute"),
            F.sum("n_minutes").alias("n_minutes"),
            F.min("lowest_speed").alias("lowest_speed"),
            weighted_mean_speed().alias("mean_speed"),
        )
    )


def top_bottlenecks(cells: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` monitors by jammed minutes. Spark limits before the shuffle."""
    jammed_minutes = F.sum(when(col("jammed"), col("n_cells")))
    rank_window = Window.partitionBy("cell_date").orderBy(
        desc("jammed_minutes"), "monitor_id"
    )
    return (
        hourly_counts(cells, is_jammed(mean_speed()).alias("jammed"))
        .groupBy(clock.utc_date("hour_start").alias("cell_date"), "monitor_id")
        .agg(jammed_minutes.alias("jammed_minutes"), F.sum("n_cells").alias("n_cells"))
        .filter(col("jammed_minutes") > 0)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("cell_date", "rank_no", "monitor_id", "jammed_minutes", "n_cells")
        .withColumn("jammed_share", col("jammed_minutes") / col("n_cells"))
    )


def network_by_minute(cells: DataFrame) -> DataFrame:
    """Compute network speed, jammed share and 15-minute rolling jammed share for each minute."""
    per_minute = (
        deduplicate_cells(cells)
        .groupBy("minute_ts")
        .agg(
            count("*").alias("n_monitors"),
            count_if(is_jammed(mean_speed())).alias("n_jammed"),
            weighted_mean_speed().alias("mean_speed"),
        )
    )
    # Explode each row into the 15 minutes it contributes to, avoiding an unpartitioned window.
    current = {
        name: F.max(when(col("ahead") == 0, col(name)))
        for name in ("n_monitors", "n_jammed", "mean_speed")
    }
    return (
        per_minute.withColumn("ahead", explode_range(0, 14))
        .groupBy(
            clock.add_seconds("minute_ts", col("ahead") * MINUTE).alias("minute_ts")
        )
        .agg(
            current["n_monitors"].alias("n_monitors"),
            current["n_jammed"].alias("n_jammed"),
            (current["n_jammed"] / current["n_monitors"]).alias("jammed_share"),
            current["mean_speed"].alias("mean_speed"),
            (F.sum("n_jammed") / F.sum("n_monitors")).alias("jammed_share_15min"),
        )
        .filter(col("n_monitors").isNotNull())
    )


def active_monitors(cells: DataFrame) -> DataFrame:
    """Count cells and estimate distinct active and jammed monitors per hour, day and week."""
    monitor_id = col("monitor_id")
    hourly_sketches = (
        hourly_counts(cells, is_jammed(mean_speed()).alias("jammed"))
        .groupBy("hour_start")
        .agg(
            F.sum("n_cells").alias("n_cells"),
            hll_sketch_agg(monitor_id, _SKETCH_BITS).alias("active"),
            hll_sketch_agg(when(col("jammed"), monitor_id), _SKETCH_BITS).alias(
                "jammed"
            ),
        )
    )
    period_starts = {
        "hour": col("hour_start"),
        "day": clock.period_start("hour_start", DAY),
        "week": clock.week_start("hour_start"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        hourly_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_cells").alias("n_cells"),
            hll_sketch_estimate(hll_union_agg("active")).alias("active_monitors"),
            hll_sketch_estimate(hll_union_agg("jammed")).alias("jammed_monitors"),
        )
    )


def aggregate_corridors(lists: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the mean speed, jam count and slowest monitor in each target's list per minute."""
    strips = Strips.of(
        cells, lead=0, block_steps=15, values=["speed_sum", "vehicle_count"]
    )
    member_strips = salted_join(
        members(lists), strips.rows, ["monitor_id"], spread_by=["target_id"]
    )
    monitor_strip = struct(
        "monitor_id", col("strip").cast("array<double>").alias("strip")
    )
    offset, speeds = col("offset"), col("speeds")
    per_minute = (
        repartition_for_compute(member_strips, "target_id", "block")
        .groupBy("target_id", "block")
        .agg(sort_array(collect_list(monitor_strip)).alias("corridor"))
        .select("target_id", "block", "corridor.monitor_id", "corridor.strip")
        .withColumn("offset", explode_range(0, strips.block_steps - 1))
        .withColumn("sums", transform("strip", lambda strip: strip[offset]))
        .withColumn(
            "counts", transform("strip", lambda strip: strip[offset + strips.length])
        )
    )
    min_speed = array_min(speeds)
    return (
        with_columns_no_pushdown(
            per_minute, speeds=zip_with("sums", "counts", lambda s, n: s / n)
        )
        .filter(min_speed.isNotNull())
        .select(
            "target_id",
            strips.step_start().alias("minute_ts"),
            size(array_compact(speeds)).alias("n_reporting"),
            size(F.filter(speeds, is_jammed)).alias("n_jammed"),
            (_array_sum("sums") / _array_sum("counts")).alias("mean_speed"),
            min_speed.alias("slowest_speed"),
            col("monitor_id")[array_position(speeds, min_speed) - 1].alias(
                "slowest_monitor_id"
            ),
        )
    )


def find_jam_onsets(cells: DataFrame) -> DataFrame:
    """Return ``monitor_id`` and ``minute_ts`` of jammed cells directly after a free-flowing one."""
    strips = Strips.of(cells, lead=1)
    is_onset = is_jammed(col("mean_speed")) & ~is_jammed(strips.earlier("strip", 1))
    return (
        strips.each_cell(strips.rows, "strip")
        .filter(is_onset)
        .select("monitor_id", "minute_ts")
    )


def measure_jam_propagation(
    lists: DataFrame, cells: DataFrame, max_lead: int = 3
) -> DataFrame:
    """Measure how often and how soon a target jams after a jam onset at each related monitor."""
    pair_keys = ["target_id", "monitor_id"]
    pairs = members(lists).filter(col("monitor_id") != col("target_id"))
    onsets = find_jam_onsets(cells)
    next_target_onsets = (
        onsets.withColumn("lead", explode_range(1, max_lead))
        .groupBy(
            col("monitor_id").alias("target_id"),
            clock.add_seconds("minute_ts", -col("lead") * MINUTE).alias("minute_ts"),
        )
        .agg(F.min("lead").alias("lead"))
    )
    counts = (
        salted_join(pairs, onsets, ["monitor_id"], spread_by=["target_id"])
        .join(next_target_onsets, ["target_id", "minute_ts"], "left")
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("n_onsets"),
            count("lead").alias("n_followed"),
            avg("lead").alias("mean_lead_minutes"),
        )
    )
    return pairs.join(counts, pair_keys, "left").fillna(0, ["n_onsets", "n_followed"])


def _array_sum(array_col: str) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + coalesce(x, lit(0.0)))
