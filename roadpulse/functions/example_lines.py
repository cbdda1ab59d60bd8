"""The text form of an example, as training logs hold it: ``(4.0,[41.5,-1.0,38.0])``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    split,
    substr,
    substring_index,
)

_NUMBER_PATTERN = r"-?[0-9]++\.[0-9]++(?:E-?[0-9]++)?+"
# The possessive quantifier prevents a stack overflow in the regex engine on long lines.
_EXAMPLE_PATTERN = (
    rf"\A\({_NUMBER_PATTERN},\[{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})*+\]\)\z"
)
_RESULT_PATTERN = rf"\A(?:{_NUMBER_PATTERN}|NaN)\z"


def format_example(label: Column, features: Column) -> Column:
    """Format an example as a line, with enough precision for features to round-trip exactly."""
    return concat(
        lit("("),
        label.cast("double").cast("string"),
        lit(",["),
        array_join(features.cast("array<string>"), ","),
        lit("])"),
    )


def is_example(line: Column) -> Column:
    """Check whether a line is a complete example."""
    return line.rlike(_EXAMPLE_PATTERN)


def is_result(line: Column) -> Column:
    """Check whether a line is the accuracy value that ends a block of examples."""
    return line.rlike(_RESULT_PATTERN)


def parse_label(line: Column) -> Column:
    """Parse the label from an example line."""
    return substr(substring_index(line, ",", 1), lit(2)).try_cast("double")


def parse_features(line: Column) -> Column:
    """Parse the feature array from an example line."""
    features_csv = substring_index(substring_index(line, "]", 1), "[", -1)
    return split(features_csv, ",").try_cast("array<double>")
