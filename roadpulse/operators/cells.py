"""Operators on cells. A cell holds one monitor's ``speed_sum`` and ``vehicle_count`` for a minute.

A DataFrame of cells may contain exact duplicate rows, as a dump of the key-value store does. Most
operators deduplicate in a shuffle that they need anyway; the others call ``deduplicate_cells``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    col,
    count,
    count_if,
    lit,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
    xxhash64,
)

from roadpulse.functions import clock, packing
from roadpulse.functions.speeds import is_jammed, mean_speed, speed_class
from roadpulse.operators.columns import with_columns_no_pushdown
from roadpulse.session import repartition_by_input_size
from roadpulse.settings import DAY, HOUR, MINUTE

CELL_COLUMNS = ["monitor_id", "minute_ts", "speed_sum", "vehicle_count"]
PACKED_COLUMNS = ["hash_key", "hash_field", "hash_value"]


def find_malformed_cells(packed: DataFrame, since: datetime | None = None) -> DataFrame:
    """Parse a key-value dump and return its valid cells, optionally from the minute ``since`` on."""
    if since is not None:
        packed = packed.filter(_packed_since_predicate(since))
    return (
        _parse_packed(packed)
        .filter(_rejection_reason().isNull())
        .select(
            packing.parse_key_monitor_id(col("hash_key")).alias("monitor_id"),
            _minute_timestamp().alias("minute_ts"),
            packing.parse_speed_sum(col("hash_value")).alias("speed_sum"),
            "vehicle_count",
        )
    )


def malformed_cells(packed: DataFrame) -> DataFrame:
    """Return the distinct malformed rows of a dump, with their ``reason`` and ``n_copies``.

    Duplicates are counted after the shuffle, so scan tasks do not hold any rows in memory.
    """
    with_reason = _parse_packed(packed).select(
        *PACKED_COLUMNS, _rejection_reason().alias("reason")
    )
    return (
        repartition_by_input_size(
            with_reason.filter(col("reason").isNotNull()), *PACKED_COLUMNS
        )
        .groupBy(*PACKED_COLUMNS, "reason")
        .agg(count("*").alias("n_copies"))
    )


def pack_cells(cells: DataFrame) -> DataFrame:
    """Convert cells to key-value form."""
    return cells.withColumns(packed_columns()).select(*PACKED_COLUMNS)


def packed_columns() -> dict[str, Column]:
    """Return the column expressions for a cell's key, field and value."""
    return {
        "hash_key": packing.pack_key(col("monitor_id"), col("minute_ts")),
        "hash_field": clock.format_hour_minute("minute_ts"),
        "hash_value": packing.pack_value(col("speed_sum"), col("vehicle_count")),
    }


def with_packed_minute(packed: DataFrame) -> DataFrame:
    """Return key-value rows with ``minute_ts`` parsed from the key and field; null if invalid."""
    return _parse_packed(packed).select(
        *PACKED_COLUMNS, _minute_timestamp().alias("minute_ts")
    )


def deduplicate_cells(cells: DataFrame) -> DataFrame:
    """Remove exact duplicate cells."""
    return deduplicate_cells_by_period(
        cells, "hour", clock.period_index("minute_ts", HOUR)
    ).drop("hour")


def deduplicate_cells_by_period(
    cells: DataFrame, period_name: str, period: Column
) -> DataFrame:
    """Add ``period`` as the column ``period_name``, partition by monitor and period, and deduplicate.

    Duplicates are dropped after the shuffle; otherwise each task would have to hold all it scans.
    """
    with_period = cells.select(*CELL_COLUMNS, period.alias(period_name))
    return repartition_by_input_size(with_period, "monitor_id", period_name).distinct()


def with_mean_and_class(cells: DataFrame) -> DataFrame:
    """Add ``mean_speed`` and ``speed_class``."""
    return cells.withColumns(
        {"mean_speed": mean_speed(), "speed_class": speed_class(mean_speed())}
    )


def hourly_counts(cells: DataFrame, *group_columns: Column) -> DataFrame:
    """Count distinct cells as ``n_cells`` per monitor, ``hour_start`` and ``group_columns``.

    An hour's minutes fit in a 64-bit bitmask, so up to 60 cells are shuffled as one row.
    """
    minute_of_hour = (clock.seconds_into_period("minute_ts", HOUR) / MINUTE).cast("int")
    minute_bit = call_function("shiftleft", lit(1).cast("long"), minute_of_hour)
    hour_start = clock.period_start("minute_ts", HOUR).alias("hour_start")
    return cells.groupBy("monitor_id", hour_start, *group_columns).agg(
        bit_count(bit_or(minute_bit)).cast("long").alias("n_cells")
    )


def hourly_totals(cells: DataFrame) -> DataFrame:
    """Sum already deduplicated cells per monitor and ``hour_start``, adding a ``fingerprint``."""
    hour_start = clock.period_start("minute_ts", HOUR).alias("hour_start")
    return cells.groupBy("monitor_id", hour_start).agg(
        *_sum_aggregates(),
        count("*").alias("n_cells"),
        count_if(is_jammed(mean_speed())).alias("n_jammed"),
        bit_xor(xxhash64(*CELL_COLUMNS)).alias("fingerprint"),
    )


def resample_cells(cells: DataFrame, step_seconds: int) -> DataFrame:
    """Sum minute cells into steps of whole minutes, with each step's start as ``minute_ts``."""
    if step_seconds % MINUTE:
        raise ValueError(f"minute cells cannot be cut into steps of {step_seconds} s")
    if step_seconds == MINUTE:
        return cells
    step_start = clock.period_start("minute_ts", step_seconds).alias("minute_ts")
    return (
        deduplicate_cells(cells)
        .groupBy("monitor_id", step_start)
        .agg(*_sum_aggregates())
    )


def between(cells: DataFrame, start: datetime | None, end: datetime) -> DataFrame:
    """Filter cells to the minutes from ``start``, if given, through ``end``, inclusive."""
    cells = cells.filter(col("minute_ts") <= clock.timestamp_literal(end))
    return (
        cells.filter(col("minute_ts") >= clock.timestamp_literal(start))
        if start
        else cells
    )


def latest_minute(cells: DataFrame) -> datetime:
    """Return the latest ``minute_ts``, which jobs use as the current time; the epoch if empty."""
    return clock.from_epoch_seconds(
        cells.agg(F.max(unix_seconds("minute_ts"))).first()[0] or 0
    )


def latest_packed_minute(packed: DataFrame) -> datetime:
    """Return a dump's ``latest_minute``, parsing only its latest day if that has a valid cell."""
    key_prefixes = packed.select(
        packing.extract_key_prefix(col("hash_key")).alias("head")
    ).distinct()
    date_digits = key_prefixes.select(
        packing.parse_key_date_digits(col("head")).alias("digits")
    )
    latest_day = (
        date_digits.agg(
            F.max(unix_date(packing.digits_to_date(col("digits"))))
        ).first()[0]
        or 0
    )
    latest = latest_minute(
        find_malformed_cells(packed, since=clock.from_epoch_seconds(latest_day * DAY))
    )
    return (
        latest if latest != clock.EPOCH else latest_minute(find_malformed_cells(packed))
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("speed_sum", "vehicle_count")]


def _packed_since_predicate(since: datetime) -> Column:
    """Build a filter for key-value rows from the minute ``since`` on.

    Keys and fields sort by time, so plain comparisons let the scan skip older rows.
    """
    since_utc = since.astimezone(UTC)
    day = since_utc.date().isoformat().replace("-", "")
    key = col("hash_key")
    day_upper_bound = f"{int(day) + 1:08d}"
    return (key >= day) & (
        (key >= day_upper_bound) | (col("hash_field") >= f"{since_utc:%H%M}")
    )


def _parse_packed(packed: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        packed.select(
            *PACKED_COLUMNS,
            packing.parse_key_date_digits(col("hash_key")).alias("key_digits"),
        ),
        key_date=packing.digits_to_date(col("key_digits")),
        field_seconds=packing.parse_field_seconds(col("hash_field")),
        vehicle_count=packing.parse_vehicle_count(col("hash_value")),
    )


def _minute_timestamp() -> Column:
    return timestamp_seconds(
        unix_date("key_date").cast("long") * DAY + col("field_seconds")
    )


def _rejection_reason() -> Column:
    return (
        when(col("key_date").isNull(), "bad_key")
        .when(col("field_seconds").isNull(), "bad_field")
        .when(col("vehicle_count").isNull(), "bad_value")
        .when(col("vehicle_count") == 0, "zero_count")
    )
