"""Targets and their ordered lists of related monitors.

A DataFrame of *lists* has one row per ``target_id`` with its ``input_ids`` in feature order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from roadpulse.functions import wire
from roadpulse.functions.speeds import mean_speed
from roadpulse.operators.cells import deduplicate_cells
from roadpulse.operators.skew import salted_join

# Four digits, or more without a leading zero. Capped at 18 digits so the id always fits in a long.
_STANDARD_ID_PATTERN = r"\A(?:[0-9]{4}|[1-9][0-9]{4,17})\z"


def target_lists(targets: DataFrame, relations: DataFrame) -> DataFrame:
    """Return each distinct target with its ``input_ids`` and a ``status`` (``ok`` if usable)."""
    status = (
        when(col("related_ids").isNull() | (size("related_ids") == 0), "no_list")
        .when(_self_reference_count() == 0, "not_in_own_list")
        .when(_self_reference_count() > 1, "repeated_in_own_list")
        .otherwise("ok")
    )
    return (
        targets.select("target_id")
        .filter(col("target_id").isNotNull())
        .distinct()
        .join(relations, "target_id", "left")
        .select(
            "target_id", col("related_ids").alias("input_ids"), status.alias("status")
        )
    )


def usable_lists(targets: DataFrame, relations: DataFrame) -> DataFrame:
    """Return the lists of targets that appear in their own list exactly once."""
    return (
        relations.filter(_self_reference_count() == 1)
        .join(targets.select("target_id").distinct(), "target_id", "left_semi")
        .select("target_id", col("related_ids").alias("input_ids"))
    )


def explode_lists(lists: DataFrame) -> DataFrame:
    """Explode lists into one row per position: ``target_id``, ``pos``, nullable ``monitor_id``."""
    return lists.select("target_id", posexplode("input_ids").alias("pos", "monitor_id"))


def members(lists: DataFrame) -> DataFrame:
    """Return one row per ``target_id`` and distinct non-null ``monitor_id`` in its list."""
    monitor_id = explode(array_distinct("input_ids")).alias("monitor_id")
    return lists.select("target_id", monitor_id).filter(col("monitor_id").isNotNull())


def of_targets(df: DataFrame, lists: DataFrame) -> DataFrame:
    """Filter to monitors that are targets, renaming ``monitor_id`` to ``target_id``."""
    return df.withColumnRenamed("monitor_id", "target_id").join(
        lists, "target_id", "left_semi"
    )


def check_targets(
    targets: DataFrame, relations: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return each target's ``status``, list length and number of list positions with no cells."""
    lists = target_lists(targets, relations)
    reporting = salted_join(
        explode_lists(lists),
        cells.select("monitor_id").distinct(),
        ["monitor_id"],
        spread_by=["target_id"],
    )
    reporting_counts = reporting.groupBy("target_id").count()
    n_related = greatest(size("input_ids"), lit(0))
    return lists.join(reporting_counts, "target_id", "left").select(
        "target_id",
        "status",
        n_related.alias("n_related"),
        (n_related - coalesce("count", lit(0))).cast("int").alias("n_silent"),
    )


def build_default_lists(cells: DataFrame, radius: int = 2) -> DataFrame:
    """Build an exploded list per standard monitor id: itself and ``radius`` ids on either side."""
    monitors = cells.select("monitor_id").distinct()
    numeric_id = col("monitor_id").try_cast("long")
    id_range = sequence(greatest(numeric_id - radius, lit(0)), numeric_id + radius)
    is_standard = col("monitor_id").rlike(_STANDARD_ID_PATTERN)
    exploded = monitors.select(
        col("monitor_id").alias("target_id"),
        posexplode(when(is_standard, id_range)).alias("pos", "number"),
    ).withColumn("monitor_id", wire.zero_pad(col("number"), wire.ID_DIGITS))
    return exploded.join(
        monitors.withColumn("seen", lit(True)), "monitor_id", "left"
    ).select(
        "target_id", "pos", "monitor_id", col("seen").isNotNull().alias("has_cells")
    )


def related_cells(lists: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each list position to the deduplicated cells of its monitor."""
    joined = salted_join(
        explode_lists(lists),
        deduplicate_cells(cells),
        ["monitor_id"],
        spread_by=["target_id"],
    )
    return joined.select(
        "target_id",
        "pos",
        "minute_ts",
        "monitor_id",
        "speed_sum",
        "vehicle_count",
        mean_speed().alias("mean_speed"),
    )


def _self_reference_count() -> Column:
    return size("related_ids") - size(array_remove("related_ids", col("target_id")))
