"""UTC time arithmetic on epoch seconds, independent of the session time zone."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from roadpulse.settings import DAY, HOUR, MINUTE

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
WEEK = 7 * DAY
FIRST_MONDAY_OFFSET = 4 * DAY


@dataclass(frozen=True)
class Span:
    """Time intervals, stored in ``stretches`` as inclusive ``(start, end)`` epoch seconds."""

    stretches: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, intervals: Iterable[tuple[int, int]]) -> "Span":
        """Create a span from one or more intervals."""
        return cls(tuple(sorted(map(tuple, intervals))))

    @classmethod
    def at(cls, dt: datetime) -> "Span":
        """Create a span covering the single second at ``dt``."""
        return cls.of([(to_epoch_seconds(dt), to_epoch_seconds(dt))])

    @property
    def first(self) -> datetime:
        """The earliest time in the span."""
        return from_epoch_seconds(self.stretches[0][0])

    @property
    def last(self) -> datetime:
        """The latest time in the span."""
        return from_epoch_seconds(max(end for _, end in self.stretches))

    def hours(self) -> list[datetime]:
        """Return the start of each clock hour that overlaps an interval."""
        hour_indices = {
            hour
            for start, end in self.stretches
            for hour in range(start // HOUR, end // HOUR + 1)
        }
        return [from_epoch_seconds(index * HOUR) for index in sorted(hour_indices)]

    def widened(self, before: int = 0, after: int = 0) -> "Span":
        """Return a span with each interval padded by ``before`` and ``after`` seconds."""
        return Span.of((start - before, end + after) for start, end in self.stretches)

    def aligned(self, period: int) -> "Span":
        """Return a span with each interval expanded to whole periods of ``period`` seconds."""
        return Span.of(
            (start - start % period, end - end % period + period - 1)
            for start, end in self.stretches
        )

    def bounds(self, ts: str) -> Column:
        """Build a pushdown predicate for ``ts`` from the span's first through its last second."""
        start = to_epoch_seconds(self.first)
        end = to_epoch_seconds(self.last) + 1
        return expr(
            f"{ts} >= timestamp_seconds({start}) AND {ts} < timestamp_seconds({end})"
        )


def to_epoch_seconds(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch seconds."""
    return (dt - EPOCH) // timedelta(seconds=1)


def from_epoch_seconds(seconds: int) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return EPOCH + timedelta(seconds=seconds)


def floor_time(dt: datetime, period: int) -> datetime:
    """Round ``dt`` down to a multiple of ``period`` seconds, in UTC."""
    return from_epoch_seconds(to_epoch_seconds(dt) // period * period)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_seconds(lit(to_epoch_seconds(dt)))


def period_index(ts: Column | str, period: int) -> Column:
    """Return the index of the epoch-aligned period containing ``ts``."""
    return floor(unix_seconds(ts) / period)


def seconds_into_period(ts: Column | str, period: int) -> Column:
    """Return the offset of ``ts`` within its epoch-aligned period, in whole seconds."""
    return pmod(unix_seconds(ts), lit(period))


def period_start(ts: Column | str, period: int) -> Column:
    """Return the start of the epoch-aligned period containing ``ts``."""
    return timestamp_seconds(period_index(ts, period) * period)


def week_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its week (Monday 00:00 UTC)."""
    return add_seconds(
        period_start(add_seconds(ts, -FIRST_MONDAY_OFFSET), WEEK), FIRST_MONDAY_OFFSET
    )


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to ``ts``."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("long") * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def format_date(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyyMMdd`` in UTC."""
    return replace(utc_date(ts).cast("string"), lit("-"))


def format_hour(ts: Column | str) -> Column:
    """Format ``ts`` as ``HH`` in UTC."""
    return _pad_two_digits(floor(seconds_into_period(ts, DAY) / HOUR))


def format_hour_minute(ts: Column | str) -> Column:
    """Format ``ts`` as ``HHmm`` in UTC."""
    return concat(
        format_hour(ts), _pad_two_digits(floor(seconds_into_period(ts, HOUR) / MINUTE))
    )


def format_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyyMMddHHmmss`` in UTC."""
    return concat(
        format_date(ts),
        format_hour_minute(ts),
        _pad_two_digits(seconds_into_period(ts, MINUTE)),
    )


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
