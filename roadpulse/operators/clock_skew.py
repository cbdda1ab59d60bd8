"""Estimate and correct monitor clock skew from message sent and received timestamps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
)

from roadpulse.operators.messages import ON_TIME_SECONDS, valid_messages
from roadpulse.operators.skew import salted_join
from roadpulse.session import materialize

_MICROS_PER_SECOND = 1_000_000
# Count offsets in bins of 2^16 microseconds first, so no task sorts all of a monitor's rows.
_BIN_BITS = 16


def correct_clock_skew(messages: DataFrame) -> DataFrame:
    """Deduplicate valid, timestamped messages and add the skew-corrected timestamp ``ts``.

    ``skew`` is the monitor's median of sent minus received time, in microseconds. ``off_before``
    and ``off_after`` flag sent and corrected times, respectively, that are too far from arrival.
    """
    first_arrival = F.min(struct("received_at", "message_id")).alias("first")
    deduped = materialize(
        valid_messages(messages.filter(col("sent_at").isNotNull()))
        .groupBy("sent_at", "payload", "monitor_id", "speed")
        .agg(first_arrival)
        .select("sent_at", "payload", "monitor_id", "speed", "first.*")
        .withColumn("offset", unix_micros("sent_at") - unix_micros("received_at"))
    )
    offset = col("offset")
    skew = col("skew")
    tolerance = ON_TIME_SECONDS * _MICROS_PER_SECOND
    with_skew = salted_join(
        deduped, _median_offsets(deduped), ["monitor_id"], spread_by=["message_id"]
    )
    return with_skew.withColumns(
        {
            "ts": timestamp_micros(unix_micros("sent_at") - skew),
            "off_before": F.abs(offset) > tolerance,
            "off_after": F.abs(offset - skew) > tolerance,
        }
    )


def summarize_clock_skew(corrected: DataFrame) -> DataFrame:
    """Return each monitor's clock skew in seconds and how many messages the correction recovers."""
    return corrected.groupBy("monitor_id").agg(
        F.count("*").alias("n_messages"),
        (F.max("skew") / _MICROS_PER_SECOND).alias("skew_seconds"),
        count_if("off_before").alias("n_off_before"),
        count_if("off_after").alias("n_off_after"),
        count_if(col("off_before") & ~col("off_after")).alias("n_recovered"),
    )


def _median_offsets(messages: DataFrame) -> DataFrame:
    """Compute each monitor's exact upper median ``offset``: find its bin, then search that bin."""
    binned = messages.select(
        "monitor_id", "offset", shiftright("offset", _BIN_BITS).alias("bin")
    )
    monitor_window = Window.partitionBy("monitor_id")
    count = col("count")

    def filter_to_rank(counts: DataFrame, order_col: str) -> DataFrame:
        local_rank = (
            col("place") - F.sum(count).over(monitor_window.orderBy(order_col)) + count
        )
        return counts.withColumn("place", local_rank).filter(
            col("place").between(0, count - 1)
        )

    bin_counts = binned.groupBy("monitor_id", "bin").count()
    median_rank = floor(F.sum(count).over(monitor_window) / 2)
    median_bins = filter_to_rank(bin_counts.withColumn("place", median_rank), "bin")
    offset_counts = binned.groupBy("monitor_id", "bin", "offset").count()
    candidates = offset_counts.join(median_bins.drop("count"), ["monitor_id", "bin"])
    return filter_to_rank(candidates, "offset").select(
        "monitor_id", col("offset").alias("skew")
    )
