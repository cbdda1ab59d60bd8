"""Vehicle readings (``monitor_id``, ``ts``, ``speed``): validation, roll-ups and percentiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    percentile_approx,
    regexp_extract,
    struct,
    translate,
    when,
)

from roadpulse.functions import clock, wire
from roadpulse.functions.speeds import mean_speed, speed_class
from roadpulse.session import materialize
from roadpulse.settings import DAY, HOUR, MINUTE

ROLLUP_GRAINS = {"5min": 5 * MINUTE, "hour": HOUR, "day": DAY}
# In km/h. Monitors report faults as 255, 999 or the largest integer.
MAX_PLAUSIBLE_SPEED = 250


def valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings with an id, a timestamp and a non-negative speed.

    Identical rows represent different vehicles, so they are not deduplicated.
    """
    return readings.filter(
        (col("monitor_id") != "") & col("ts").isNotNull() & (col("speed") >= 0)
    )


def with_rejection_reason(readings: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid readings."""
    reason = (
        when(coalesce("monitor_id", lit("")) == "", "no_monitor")
        .when(col("ts").isNull(), "no_time")
        .when(col("speed").isNull(), "no_speed")
        .when(col("speed") < 0, "negative_speed")
    )
    return readings.withColumn("reason", reason)


def invalid_readings(readings: DataFrame) -> DataFrame:
    """Return each distinct invalid reading with its ``reason`` and ``n_copies``."""
    invalid = with_rejection_reason(readings).filter(col("reason").isNotNull())
    return invalid.groupBy(*invalid.columns).agg(count("*").alias("n_copies"))


def compute_rollups(readings: DataFrame) -> DataFrame:
    """Aggregate volume and speed per monitor at every grain, in one pass over valid readings."""
    finest_grain = min(ROLLUP_GRAINS.values())
    minute_offset = floor(clock.seconds_into_period("ts", finest_grain) / MINUTE).cast(
        "int"
    )
    base_rollup = readings.groupBy(
        "monitor_id", clock.period_start("ts", finest_grain).alias("start")
    ).agg(
        F.sum("speed").alias("speed_sum"),
        count("*").alias("vehicle_count"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        bit_or(call_function("shiftleft", lit(1), minute_offset)).alias("minute_bits"),
    )
    periods = [
        struct(
            lit(name).alias("grain"),
            clock.period_start("start", length).alias("period"),
        )
        for name, length in ROLLUP_GRAINS.items()
    ]
    totals = (
        base_rollup.select("*", inline(array(*periods)))
        .groupBy("grain", "monitor_id", col("period").alias("period_start"))
        .agg(
            F.sum("speed_sum").alias("speed_sum"),
            F.sum("vehicle_count").alias("vehicle_count"),
            F.min("min_speed").alias("min_speed"),
            F.max("max_speed").alias("max_speed"),
            F.sum(bit_count("minute_bits")).alias("n_minutes"),
        )
    )
    return totals.select(
        *totals.columns[:-1], mean_speed().alias("mean_speed"), "n_minutes"
    )


def hourly_percentiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate speed percentiles per monitor and hour, with rank error about 1/``accuracy``."""
    hour_start = clock.period_start("ts", HOUR).alias("hour_start")
    hourly = readings.groupBy("monitor_id", hour_start).agg(
        count("*").alias("vehicle_count"),
        percentile_approx("speed", [0.15, 0.5, 0.85], accuracy).alias("speeds"),
    )
    percentiles = [
        col("speeds")[i].alias(name) for i, name in enumerate(["p15", "p50", "p85"])
    ]
    return hourly.select("monitor_id", "hour_start", "vehicle_count", *percentiles)


def fault_impact(
    readings: DataFrame, max_speed: int = MAX_PLAUSIBLE_SPEED
) -> DataFrame:
    """Count readings above ``max_speed`` and misclassified minutes for each affected monitor.

    A minute is misclassified if dropping those readings would change or remove its speed class.
    """
    is_faulty = col("speed") > max_speed
    minute_stats = readings.groupBy("monitor_id", clock.period_index("ts", MINUTE)).agg(
        count("*").alias("n_readings"),
        count_if(is_faulty).alias("n_faults"),
        speed_class(avg("speed")).alias("reported"),
        speed_class(avg(when(~is_faulty, col("speed")))).alias("plausible"),
    )
    monitor_stats = minute_stats.groupBy("monitor_id").agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_faults").alias("n_faults"),
        count("*").alias("n_minutes"),
        count_if(~col("reported").eqNullSafe(col("plausible"))).alias("n_misclassed"),
    )
    return monitor_stats.filter(col("n_faults") > 0)


def find_id_variants(readings: DataFrame) -> DataFrame:
    """Find ids whose only numeric part normalizes to the id of another monitor with readings."""
    counts = readings.groupBy("monitor_id").agg(count("*").alias("n_readings"))
    ascii_id = translate("monitor_id", "０１２３４５６７８９", "0123456789")
    numeric_id = regexp_extract(ascii_id, r"\A[^0-9]*+([0-9]++)[^0-9]*+\z", 1).try_cast(
        "long"
    )
    normalized = materialize(
        counts.withColumn("likely_id", wire.zero_pad(numeric_id, wire.ID_DIGITS))
    )
    is_standard = col("monitor_id") == col("likely_id")
    standard_ids = normalized.filter(is_standard).select(
        "likely_id", col("n_readings").alias("n_likely")
    )
    return (
        normalized.filter(~is_standard)
        .join(standard_ids, "likely_id")
        .select(*normalized.columns, "n_likely")
    )
