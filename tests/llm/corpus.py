"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row ROW_ words lines found draw key salt count bits mentions address place a.b".split()


def frame(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df, *extra_columns):
    """Add columns with conflicting names that an operator must pass through unchanged."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def kept_clashes(row) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def words(seed, n, syllables="ba de fi go ku la me ni po ru sa te".split()):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n)]


def generate_text(seed, n=80):
    return " ".join(words(seed, n))


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
