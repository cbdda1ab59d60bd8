"""Column helpers for building query plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, sequence, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown for downstream filters on them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a parser
    would be re-evaluated for every reference. It cannot push such a filter below a generator.
    """
    fields = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(fields)))


def explode_range(first: Column | int, last: Column | int) -> Column:
    """Generate one row for each integer from ``first`` to ``last``, inclusive."""
    return explode(sequence(lit(first), lit(last)))
