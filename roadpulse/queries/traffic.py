"""Traffic analytics on the stored series: congestion, daily patterns and the road network."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import clearance, congestion, network, profiles
from roadpulse.queries.inputs import Inputs


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitor's jam episodes with their start time, duration and severity."""
    return congestion.find_jam_episodes(Inputs(spark, data_dir).cells())


def forecast_jam_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how soon each active jam will clear, based on historical jam durations."""
    data = Inputs(spark, data_dir)
    return clearance.forecast_clearance(data.cells(), data.now())


def most_congested_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten bottlenecks, ranked by jammed minutes."""
    return congestion.top_bottlenecks(Inputs(spark, data_dir).cells())


def network_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide speed and the share of jammed monitors per minute."""
    return congestion.network_by_minute(Inputs(spark, data_dir).cells())


def active_monitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting and jammed monitors per hour, day and week."""
    return congestion.active_monitors(Inputs(spark, data_dir).cells())


def corridor_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed, jammed monitors and the slowest point per target corridor and minute."""
    data = Inputs(spark, data_dir)
    return congestion.aggregate_corridors(data.lists(), data.cells())


def jam_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how soon a jam at the target follows one at a related monitor."""
    data = Inputs(spark, data_dir)
    return congestion.measure_jam_propagation(data.lists(), data.cells())


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitor's typical speed and jam probability per 15-minute slot of the day."""
    return profiles.daily_profiles(Inputs(spark, data_dir).cells())


def unusual_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely incidents: minutes below half the speed at the same time on earlier days."""
    return profiles.detect_slowdowns(Inputs(spark, data_dir).cells())


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitor's one-minute transition probabilities between speed classes."""
    return profiles.transitions(Inputs(spark, data_dir).cells())


def relation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of monitors, which can be stored and trained independently."""
    return network.find_monitor_components(Inputs(spark, data_dir)["monitor_relations"])


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jams across neighbouring monitors and report their origin, duration and extent."""
    data = Inputs(spark, data_dir)
    return network.find_jam_clusters(data["monitor_relations"], data.cells())


def hops_to_nearest_jam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitor's hop count to the nearest jam in the latest minute."""
    data = Inputs(spark, data_dir)
    return network.distances_to_jams(
        data["monitor_relations"], data.cells(since=data.now())
    )
