"""Key-value encoding of cells: key ``yyyyMMdd_<id>``, field ``HHmm``, value ``<sum>_<count>``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    dayofmonth,
    floor,
    lit,
    make_date,
    substr,
    substring,
    substring_index,
    when,
)

from roadpulse.functions import clock
from roadpulse.settings import HOUR, MINUTE

_KEY_PATTERN = r"(?s)\A[0-9]{8}_."
_FIELD_PATTERN = r"\A(?:[01][0-9]|2[0-3])[0-5][0-9]\z"
_VALUE_PATTERN = r"\A[0-9]{1,15}_[0-9]{1,15}\z"


def pack_key(monitor_id: Column, minute_ts: Column) -> Column:
    """Build the storage key for a monitor and day."""
    return concat(clock.format_date(minute_ts), lit("_"), monitor_id)


def pack_value(speed_sum: Column, vehicle_count: Column) -> Column:
    """Serialize a cell's totals as ``<sum>_<count>``."""
    return concat(speed_sum.cast("string"), lit("_"), vehicle_count.cast("string"))


def extract_key_prefix(key: Column) -> Column:
    """Return the key prefix that determines the result of ``parse_key_date_digits``.

    The prefix has low cardinality within a day.
    """
    return substring(key, 1, 10)


def parse_key_date_digits(key: Column) -> Column:
    """Parse a key's leading ``yyyyMMdd`` as an integer; null unless an id follows it."""
    return when(key.rlike(_KEY_PATTERN), substring_index(key, "_", 1).cast("int"))


def digits_to_date(digits: Column) -> Column:
    """Convert a ``yyyyMMdd`` integer to a date; null if the date is invalid.

    Uses arithmetic because it is much faster than a date parser.
    """
    year = (digits / 10_000).cast("int")
    month = (digits / 100).cast("int") % 100
    day = digits % 100
    date = date_add(make_date(year, month, lit(1)), day - 1)
    return when((year >= 1) & month.between(1, 12), when(dayofmonth(date) == day, date))


def parse_key_monitor_id(key: Column) -> Column:
    """Extract the monitor id from a key, including any underscores in the id."""
    return substr(key, lit(10))


def parse_field_seconds(field: Column) -> Column:
    """Parse an ``HHmm`` field into seconds since midnight; null if the time is invalid."""
    digits = field.cast("int")
    return when(
        field.rlike(_FIELD_PATTERN), floor(digits / 100) * HOUR + digits % 100 * MINUTE
    )


def parse_speed_sum(value: Column) -> Column:
    """Parse the speed sum. Only valid for values where ``parse_vehicle_count`` is not null."""
    return substring_index(value, "_", 1).try_cast("long")


def parse_vehicle_count(value: Column) -> Column:
    """Parse the vehicle count; null unless the value matches ``<digits>_<digits>``."""
    return when(
        value.rlike(_VALUE_PATTERN), substring_index(value, "_", -1).cast("long")
    )
