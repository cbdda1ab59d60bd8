"""Per-monitor baselines: daily profiles, speed class transitions and slowdown detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    floor,
    median,
    size,
    timestamp_seconds,
    try_divide,
    when,
)

from roadpulse.functions import clock
from roadpulse.functions.speeds import (
    is_jammed,
    mean_speed,
    weighted_mean_speed,
    speed_class,
    to_double,
)
from roadpulse.operators.cells import deduplicate_cells_by_period, hourly_counts
from roadpulse.operators.frames import Strips
from roadpulse.settings import DAY, N_CLASSES, QUARTER_HOUR


def daily_profiles(cells: DataFrame) -> DataFrame:
    """Compute mean speed, exact median and jammed share per monitor and quarter hour of the day."""
    quarter_start = clock.format_hour_minute(
        timestamp_seconds(col("quarter") * QUARTER_HOUR)
    )
    profiles = (
        _with_quarter_hour(cells)
        .groupBy("monitor_id", "quarter")
        .agg(
            count("*").alias("n_cells"),
            size(collect_set("day")).cast("long").alias("n_days"),
            weighted_mean_speed().alias("mean_speed"),
            median(mean_speed()).alias("median_speed"),
            avg(is_jammed(mean_speed()).cast("double")).alias("jammed_share"),
        )
    )
    formatted = profiles.withColumn("quarter", quarter_start)
    return formatted.withColumnRenamed("quarter", "quarter_start")


def detect_slowdowns(cells: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Return cells below ``ratio`` times the mean speed for that quarter hour on earlier days."""
    history_window = (
        Window.partitionBy("monitor_id", "quarter")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    speed_sum, vehicle_count = (
        F.sum(to_double(c)).over(history_window) for c in ("speed_sum", "vehicle_count")
    )
    with_baseline = _with_quarter_hour(cells).select(
        "monitor_id",
        "minute_ts",
        mean_speed().alias("mean_speed"),
        try_divide(speed_sum, vehicle_count).alias("usual_speed"),
        count("*").over(history_window).alias("n_history"),
    )
    return with_baseline.filter(col("mean_speed") < ratio * col("usual_speed"))


def transitions(cells: DataFrame) -> DataFrame:
    """Compute each monitor's one-minute transition probabilities between speed classes."""
    strips = Strips.of(cells, lead=1)
    from_class_total = F.sum("n_transitions").over(
        Window.partitionBy("monitor_id", "from_class")
    )
    return (
        strips.each_cell(strips.rows, "strip")
        .select(
            "monitor_id",
            speed_class(strips.earlier("strip", 1)).alias("from_class"),
            speed_class(col("mean_speed")).alias("to_class"),
        )
        .filter(col("from_class").isNotNull())
        .groupBy("monitor_id", "from_class", "to_class")
        .agg(count("*").alias("n_transitions"))
        .withColumn("probability", col("n_transitions") / from_class_total)
    )


def class_profiles(cells: DataFrame) -> DataFrame:
    """Return each monitor's ``n_cells`` and a ``profile`` with the share of each speed class."""
    n_cells = F.sum("n_cells")
    shares = (
        F.sum(when(col("band") == band, col("n_cells")).otherwise(0)) / n_cells
        for band in range(N_CLASSES)
    )
    return (
        hourly_counts(cells, speed_class(mean_speed()).alias("band"))
        .groupBy("monitor_id")
        .agg(n_cells.alias("n_cells"), array(*shares).alias("profile"))
    )


def _with_quarter_hour(cells: DataFrame) -> DataFrame:
    """Deduplicate cells and add ``day`` and ``quarter`` (at most 15 cells per monitor and day)."""
    quarter = floor(clock.seconds_into_period("minute_ts", DAY) / QUARTER_HOUR)
    deduplicated = deduplicate_cells_by_period(cells, "quarter", quarter)
    return deduplicated.withColumn("day", clock.period_index("minute_ts", DAY))
