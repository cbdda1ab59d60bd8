"""Running aggregates over ordered groups of any size.

``Window.partitionBy(key)`` sends all rows of a key to one task. To avoid that skew, each key is
split into consecutive chunks. Windows run within a chunk, and their results are merged with
partial aggregates from the other chunks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from roadpulse.session import materialize

Aggregate = tuple[Callable[[Column], Column], Column]

_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: coalesce(a + b, a, b, lit(0)),
    F.min: least,
    F.max: greatest,
}


def assign_range_chunks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range partition the rows evenly by ``order`` and add the partition id as ``chunk``.

    Range boundaries are sampled, so the result is materialized to keep chunk ids stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("chunk", spark_partition_id())
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    chunk: Column,
    order: Sequence[str],
    before: Mapping[str, Aggregate] | None = None,
    after: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the rows of the same key that come ``before`` or ``after`` each row.

    An aggregate is ``(F.sum | F.min | F.max, value)`` and excludes the current row. Over an empty
    frame, a sum is 0 and the others are null. Keys and chunks must not be null, and ``chunk`` must
    be non-decreasing in ``order``.
    """
    agg_specs = [
        (name, agg_func, value, direction)
        for direction, aggregates in ((asc, before), (desc, after))
        for name, (agg_func, value) in (aggregates or {}).items()
    ]
    chunk_key = [*key, "_chunk"]
    chunked = df.withColumn("_chunk", chunk)
    within_chunk = chunked.withColumns(
        {
            f"_inside_{name}": agg_func(value).over(
                _preceding_window(chunk_key, order, direction)
            )
            for name, agg_func, value, direction in agg_specs
        }
    )
    partial_aggs = chunked.groupBy(*chunk_key).agg(
        *(agg_func(value).alias(name) for name, agg_func, value, _ in agg_specs)
    )
    across_chunks = partial_aggs.select(
        *chunk_key,
        *(
            agg_func(name)
            .over(_preceding_window(key, ["_chunk"], direction))
            .alias(f"_outside_{name}")
            for name, agg_func, _, direction in agg_specs
        ),
    )
    return within_chunk.join(across_chunks, chunk_key).select(
        *df.columns,
        *(
            _MERGE_FUNCTIONS[agg_func](
                col(f"_inside_{name}"), col(f"_outside_{name}")
            ).alias(name)
            for name, agg_func, _, _ in agg_specs
        ),
    )


def row_count() -> Aggregate:
    """Return a row count aggregate. Used in ``before``, it gives a zero-based row number."""
    return F.sum, lit(1)


def _preceding_window(partition_cols: Sequence[str], order: Sequence[str], direction):
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
