"""All jobs and reports, exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

Queries that write data use a new warehouse under ``spark.checkpoint.dir``. Most have a reference
SQL definition of the same name in ``sql/``, which the tests run on DuckDB.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadpulse.queries import examples, feed, fitting, live, models, series, traffic

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: value
        for module in (feed, series, examples, fitting, models, traffic, live)
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
