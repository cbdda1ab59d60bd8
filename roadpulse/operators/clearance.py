"""Forecast when ongoing jams will clear, using a Kaplan-Meier survival curve of all jams so far."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from roadpulse.functions import clock
from roadpulse.functions.speeds import is_jammed, mean_speed
from roadpulse.operators.congestion import find_jam_episodes
from roadpulse.operators.ordered import with_running_aggregates
from roadpulse.session import materialize
from roadpulse.settings import DAY, MINUTE


def forecast_clearance(cells: DataFrame, now: datetime) -> DataFrame:
    """Return the jam age and clearance probabilities for each monitor jammed at ``now``.

    ``minutes_to_clear`` is the time until the clearance probability reaches 0.5, or null if it
    never does. A jam that ends in a data gap is right-censored rather than counted as cleared.
    """
    jams = materialize(
        find_jam_episodes(cells).select("monitor_id", "last_minute", "n_minutes")
    )
    ongoing = jams.filter(col("last_minute") == clock.timestamp_literal(now))
    ages = (
        ongoing.select("n_minutes")
        .distinct()
        .withColumn("steps", _survival_curve(jams, cells))
    )
    age = col("n_minutes")
    remaining_steps = F.filter("steps", lambda step: step["age"] >= age)

    def clearance_probability(minutes: int) -> Column:
        horizon_steps = F.filter(
            remaining_steps, lambda step: step["age"] < age + minutes
        )
        survival = aggregate(
            horizon_steps, lit(1.0), lambda acc, step: acc * step["stay"]
        )
        return (1 - survival).alias(f"clear_in_{minutes}")

    def update_survival(acc: Column, step: Column) -> Column:
        survival = acc["staying"] * step["stay"]
        wait = when(F.round(1 - survival, 9) >= 0.5, step["age"] - age + 1)
        return struct(
            survival.alias("staying"), coalesce(acc["wait"], wait).alias("wait")
        )

    initial = struct(lit(1.0).alias("staying"), lit(None).cast("long").alias("wait"))
    median_wait = aggregate(remaining_steps, initial, update_survival)["wait"].alias(
        "minutes_to_clear"
    )
    forecast = ages.select(
        age.alias("age_minutes"),
        clearance_probability(5),
        clearance_probability(15),
        median_wait,
    )
    monitor_ages = ongoing.select("monitor_id", age.alias("age_minutes"))
    return monitor_ages.join(forecast, "age_minutes").select(
        "monitor_id", *forecast.columns
    )


def _survival_curve(jams: DataFrame, cells: DataFrame) -> Column:
    """Return the sorted clearance ages, each with its conditional survival probability ``stay``.

    The array has at most one entry per distinct jam duration, regardless of the number of monitors.
    """
    free_flowing = cells.filter(~is_jammed(mean_speed())).select(
        "monitor_id", clock.add_seconds("minute_ts", -MINUTE).alias("last_minute")
    )
    cleared = jams.join(free_flowing, ["monitor_id", "last_minute"], "left_semi")
    durations = jams.groupBy(lit(0).alias("all"), "n_minutes").count()
    days = floor(col("n_minutes") * MINUTE / DAY)
    longer_agg = {"n_longer": (F.sum, col("count"))}
    counts = with_running_aggregates(
        durations, ["all"], days, ["n_minutes"], after=longer_agg
    ).join(cleared.groupBy("n_minutes").agg(count("*").alias("n_cleared")), "n_minutes")
    survival = col("n_longer") / (col("n_longer") + col("n_cleared"))
    step = struct(col("n_minutes").alias("age"), survival.alias("stay"))
    return counts.agg(sort_array(collect_list(step))).scalar()
