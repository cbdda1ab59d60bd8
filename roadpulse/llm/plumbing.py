"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    make_valid_utf8,
    struct,
)

from roadpulse.llm.arrays import slice_by_size, list_offsets, lengths_to_offsets

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF, in slices of about ``slice_bytes`` bytes.

    Values are never split, so working memory scales with the largest value rather than the number
    of rows in an Arrow batch. As a side effect, this lowers the session's Arrow batch limit from
    64 MB to 8 MB unless it is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_BYTES_CONF, conf.get(_BATCH_BYTES_CONF, "8m"))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(_estimate_byte_sizes(batch), slice_bytes):
                yield func(batch[row_slice])
        # Python workers are reused across tasks, so release unused memory before going idle.
        pa.default_memory_pool().release_unused()

    # Marked nondeterministic only to stop the optimizer from duplicating the call at each use.
    return arrow_udf(process_batches, return_type).asNondeterministic()(values)


def sanitize_utf8(column: str = "text") -> Column:
    """Cast a column to string and replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def nest_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unnest_row(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, overwriting fields of the same name."""
    fields = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.select("row.*").columns
    }
    return rows.select(*(fields | {name: col(name) for name in result_cols}).values())


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    while name in map(str.lower, rows.columns):
        name += "_"
    return name


def literal_map(entries: dict) -> Column:
    """Build a literal map column from a dict."""
    return create_map(*(lit(part) for entry in entries.items() for part in entry))


def _estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes."""
    if pa.types.is_struct(values.type):
        return sum(map(_estimate_byte_sizes, values.flatten()))
    if pa.types.is_list(values.type):
        if pa.types.is_primitive(values.type.value_type):
            return 8 * np.diff(list_offsets(values))
        return np.diff(
            lengths_to_offsets(_estimate_byte_sizes(values.flatten()))[
                list_offsets(values)
            ]
        )
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    return pc.binary_length(values).fill_null(0).to_numpy()
