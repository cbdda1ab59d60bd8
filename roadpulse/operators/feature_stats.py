"""Completeness and predictive power of related monitors as features for a target's model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    posexplode,
    row_number,
    size,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from roadpulse.operators.columns import explode_range
from roadpulse.operators.frames import Strips
from roadpulse.operators.relations import explode_lists, members
from roadpulse.operators.skew import find_hot_keys, salted_join
from roadpulse.session import materialize
from roadpulse.settings import LAGS


def profile_features(lists: DataFrame, cells: DataFrame, lags: int = LAGS) -> DataFrame:
    """Compute the missing rate, mean and standard deviation per target and feature slot."""
    pairs = lists.select(
        "target_id",
        size("input_ids").alias("width"),
        posexplode("input_ids").alias("pos", "monitor_id"),
    )
    profiles = _aggregate_by_pair_and_lag(
        pairs,
        cells,
        lags,
        count("*").alias("n_examples"),
        count_if(col("earlier").isNull()).alias("n_missing"),
        avg("earlier").alias("mean_value"),
        stddev_samp("earlier").alias("stddev_value"),
    )
    return profiles.select(
        "target_id",
        ((lags - col("minutes_back")) * col("width") + col("pos")).alias("slot"),
        "monitor_id",
        "minutes_back",
        "n_examples",
        "n_missing",
        (col("n_missing") / col("n_examples")).alias("missing_rate"),
        "mean_value",
        "stddev_value",
    )


def lag_correlations(lists: DataFrame, cells: DataFrame, lags: int = LAGS) -> DataFrame:
    """Correlate each listed monitor's lagged speed with the target's speed, for each lag."""
    pairs = explode_lists(lists).filter(col("monitor_id").isNotNull())
    join_keys = ["target_id", "pos", "minutes_back", "monitor_id"]
    return (
        pairs.withColumn("minutes_back", explode_range(1, lags))
        .join(
            _aggregate_by_pair_and_lag(pairs, cells, lags, *_correlation_aggregates()),
            join_keys,
            "left",
        )
        .fillna({"n_pairs": 0})
    )


def best_predictors(
    lists: DataFrame,
    relations: DataFrame,
    cells: DataFrame,
    top_n: int = 4,
    min_pairs: int = 30,
) -> DataFrame:
    """Return each target's ``top_n`` monitors within two hops, by lag-1 speed correlation."""
    neighbours = members(lists)
    second_hop = relations.withColumnRenamed("target_id", "monitor_id")
    reachable_ids = array_append(coalesce("related_ids", array()), col("monitor_id"))
    candidates = materialize(
        salted_join(
            neighbours, second_hop, ["monitor_id"], "left", spread_by=["target_id"]
        )
        .select("target_id", explode(reachable_ids).alias("monitor_id"))
        .filter(col("monitor_id") != col("target_id"))
        .distinct()
    )
    # Round to six decimals so floating-point summation order does not decide ties.
    rounded_corr = F.round("correlation", 6)
    rank_window = Window.partitionBy("target_id").orderBy(
        rounded_corr.desc(), "monitor_id"
    )
    return (
        _aggregate_by_pair_and_lag(candidates, cells, 1, *_correlation_aggregates())
        .filter((col("n_pairs") >= min_pairs) & col("correlation").isNotNull())
        .withColumn("choice_no", row_number().over(rank_window))
        .filter(col("choice_no") <= top_n)
        .select("target_id", "choice_no", "monitor_id", "n_pairs", "correlation")
    )


def _aggregate_by_pair_and_lag(
    pairs: DataFrame, cells: DataFrame, lags: int, *aggregates: Column
) -> DataFrame:
    """Aggregate over the target's ``mean_speed`` and the paired monitor's ``earlier`` speed."""
    strips = Strips.of(cells, lead=lags)
    aligned = strips.beside(
        strips.of_targets(pairs), ["target_id"], find_hot_keys(pairs, "monitor_id")
    )
    return (
        strips.each_cell(aligned.withColumn("minutes_back", explode_range(1, lags)))
        .withColumn("earlier", strips.earlier("strip", col("minutes_back")))
        .groupBy(*pairs.columns, "minutes_back")
        .agg(*aggregates)
    )


def _correlation_aggregates() -> list[Column]:
    lagged = col("earlier")
    target = when(lagged.isNotNull(), col("mean_speed"))
    # Rounding error can give a constant series a tiny variance, so compare min and max instead.
    both_vary = (F.max(target) > F.min(target)) & (F.max(lagged) > F.min(lagged))
    pearson = try_divide(
        covar_pop(target, lagged), stddev_pop(target) * stddev_pop(lagged)
    )
    return [
        count(lagged).alias("n_pairs"),
        when(both_vary, pearson).alias("correlation"),
    ]
