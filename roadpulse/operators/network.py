"""The monitor network: a graph with an edge from each target to each of its related monitors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    get,
    struct,
    unix_seconds,
)

from roadpulse.functions import clock
from roadpulse.functions.speeds import is_jammed, mean_speed
from roadpulse.operators import graph
from roadpulse.operators.columns import explode_range
from roadpulse.operators.congestion import find_jam_runs
from roadpulse.operators.skew import find_hot_keys, salted_join
from roadpulse.session import materialize
from roadpulse.settings import MINUTE


def build_edges(relations: DataFrame) -> DataFrame:
    """Build edges from targets ``a`` to related monitors ``b``. Self-loops keep isolated nodes."""
    neighbour_ids = array_append(coalesce("related_ids", array()), col("target_id"))
    edges = relations.select(
        col("target_id").alias("a"), explode(array_distinct(neighbour_ids)).alias("b")
    )
    return edges.filter(col("b").isNotNull())


def find_monitor_components(relations: DataFrame) -> DataFrame:
    """Return the minimum monitor id and the size of each monitor's connected component."""
    return graph.connected_components(build_edges(relations)).select(
        col("node").alias("monitor_id"), "component_id", "component_size"
    )


def distances_to_jams(relations: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each monitor's hop count to the nearest monitor with a jammed cell in ``cells``."""
    jammed = cells.filter(is_jammed(mean_speed())).select(
        col("monitor_id").alias("node")
    )
    nearest = graph.nearest_sources(build_edges(relations), jammed)
    return nearest.toDF("monitor_id", "hops", "jam_monitor_id")


def find_jam_clusters(relations: DataFrame, cells: DataFrame) -> DataFrame:
    """Cluster jammed cells that are adjacent in time or in the network into one row per jam.

    Graph nodes are whole episodes rather than cells, so only network edges need to be traversed.
    """
    node = concat_ws(" ", "monitor_id", unix_seconds("episode_start")).alias("node")
    episodes = materialize(
        find_jam_runs(cells).select(
            node, "monitor_id", "first_minute", "last_minute", "n_minutes"
        )
    )
    lineage = graph.contract_graph(_overlapping_episodes(relations, episodes))
    origin = F.min(struct("first_minute", "monitor_id"))
    return (
        episodes.join(lineage, "node", "left")
        .groupBy(coalesce(get("ancestors", 0), "node").alias("cluster"))
        .agg(
            origin["monitor_id"].alias("origin_monitor_id"),
            origin["first_minute"].alias("first_minute"),
            F.max("last_minute").alias("last_minute"),
            F.sum("n_minutes").alias("n_cells"),
            count_distinct("monitor_id").alias("n_monitors"),
        )
        .drop("cluster")
    )


def _overlapping_episodes(relations: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return pairs of episodes at adjacent monitors that overlap by at least one minute."""
    first, last = (
        clock.period_index(name, MINUTE) for name in ("first_minute", "last_minute")
    )
    minute = explode_range(first, last).alias("minute")
    edges = (
        build_edges(relations)
        .filter(col("a") != col("b"))
        .toDF("monitor_id", "neighbour")
    )
    # Salt high-degree monitors across tasks before exploding each edge by its jammed minutes.
    edge_episodes = salted_join(
        edges, episodes, ["monitor_id"], spread_by=["neighbour"]
    )
    candidates = edge_episodes.select("neighbour", minute, col("node").alias("a"))
    jammed = episodes.select(
        col("monitor_id").alias("neighbour"), minute, col("node").alias("b")
    )
    hot_keys = find_hot_keys(edges, "neighbour")
    return salted_join(
        candidates, jammed, ["neighbour", "minute"], spread_by=["a"], hot=hot_keys
    )
