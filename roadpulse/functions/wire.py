"""Encode and parse the wire format of a reading: ``{"monitor_id":"0417","speed":"063"}``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    greatest,
    json_object_keys,
    length,
    lit,
    lpad,
    size,
    struct,
    substring_index,
    to_json,
    when,
)

# Minimum number of digits in a serialized monitor id and speed.
ID_DIGITS = 4
SPEED_DIGITS = 3

_PAYLOAD_SCHEMA = "struct<monitor_id: string, speed: string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CANONICAL_PAYLOAD_PATTERN = (
    r'\A\{"monitor_id":"[^"\\\x00-\x1f]++","speed":"[0-9]{1,9}"\}\z'
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def zero_pad(value: Column, min_width: int) -> Column:
    """Left-pad ``value`` with zeros to ``min_width``; longer values are never truncated."""
    text = value.cast("string")
    return lpad(text, greatest(length(text), lit(min_width)), "0")


def encode_payload(monitor_id: Column, speed: Column) -> Column:
    """Serialize a reading as a JSON message."""
    return to_json(
        struct(
            zero_pad(monitor_id, ID_DIGITS).alias("monitor_id"),
            zero_pad(speed, SPEED_DIGITS).alias("speed"),
        )
    )


def parse_json_object(payload: Column, schema: str) -> Column:
    """Parse ``payload`` with ``schema``; null unless it is exactly one standard JSON object.

    ``from_json`` ignores anything after the first value. No trailing text can close both an
    array and an object, so the payload is wrapped in each and must parse as the only member.
    """
    parsed_array = from_json(
        concat(lit("["), payload, lit("]")), f"array<{schema}>", _STRICT_JSON_OPTIONS
    )
    wrapper_keys = json_object_keys(concat(lit('{"":'), payload, lit("}")))
    return when(size(wrapper_keys) == 1, get(parsed_array, 0))


def is_canonical_payload(payload: Column) -> Column:
    """Check whether a payload is a valid reading in the exact format that the publisher emits."""
    return payload.rlike(_CANONICAL_PAYLOAD_PATTERN)


def parse_payload(payload: Column, is_canonical: Column) -> Column:
    """Extract ``monitor_id`` and ``speed`` as strings; null if the payload is not a JSON object.

    Nearly all payloads are canonical, and splitting those on their quotes is several times faster
    than running the JSON parser.
    """
    monitor_id = substring_index(substring_index(payload, '"', 4), '"', -1)
    speed = substring_index(substring_index(payload, '"', -2), '"', 1)
    fast_path_fields = struct(monitor_id.alias("monitor_id"), speed.alias("speed"))
    return when(is_canonical, fast_path_fields).otherwise(
        parse_json_object(payload, _PAYLOAD_SCHEMA)
    )


def parse_speed(text: Column) -> Column:
    """Parse an ASCII integer with an optional sign and surrounding spaces.

    Return null if the text is malformed or the value does not fit in 32 bits.
    """
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))
