"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    when,
)

from roadpulse.operators.columns import explode_range

# A hot key holds more than 1 / FREQUENCY_SHARES of the rows. There are always fewer than
# FREQUENCY_SHARES such keys, which bounds the broadcast size regardless of data volume.
FREQUENCY_SHARES = 4096
MIN_ROWS_PER_SALT = 32


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the hot values of ``key``, each with its number of salt buckets, ``n_salts``."""
    rows_per_salt = df.agg(
        greatest(count("*") / FREQUENCY_SHARES, lit(MIN_ROWS_PER_SALT))
    ).scalar()
    return (
        df.groupBy(key)
        .count()
        .select(key, ceil(col("count") / rows_per_salt).cast("int").alias("n_salts"))
        .filter(col("n_salts") > 1)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted inner or left join where ``left`` may be skewed on the first join key.

    Rows of ``left`` with a hot key are salted by a hash of their ``spread_by`` columns, and the
    matching rows of ``right`` are replicated for each salt; other keys are not replicated. Pass
    ``hot`` when ``find_hot_keys`` can run on a cheaper DataFrame than ``left``. It only affects
    partitioning: the result is the same as an unsalted join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot salt a {how} join")
    key = on[0]
    hot_keys = broadcast(find_hot_keys(left, key) if hot is None else hot)
    n_salts = coalesce("n_salts", lit(1))
    # Null keys never match, so they can go to any partition.
    salt = pmod(
        F.hash(*spread_by), when(col(key).isNull(), FREQUENCY_SHARES).otherwise(n_salts)
    )
    salted = left.join(hot_keys, key, "left").withColumn("salt", salt)
    replicated = right.join(hot_keys, key, "left").withColumn(
        "salt", explode_range(0, n_salts - 1)
    )
    return (
        salted.drop("n_salts")
        .join(replicated.drop("n_salts"), [*on, "salt"], how)
        .drop("salt")
    )
