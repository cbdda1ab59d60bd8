"""Check that approximate aggregates match the exact results within their stated error bounds."""

import numpy as np

from roadpulse.queries import feed, series, traffic
from tests.compare import index_by_key, collect_spark_rows, fetch_sql_rows


def assert_percentile(estimate, values, quantile, rank_error):
    values = np.array(values)
    assert estimate in values
    assert np.mean(values < estimate) <= quantile + rank_error
    assert np.mean(values <= estimate) >= quantile - rank_error


def test_speed_percentiles(spark, data_dir):
    reference_sql = """
        SELECT monitor_id, date_trunc('hour', ts) AS hour_start, list(speed) AS speeds
        FROM readings GROUP BY ALL"""
    expected = index_by_key(
        fetch_sql_rows(data_dir, reference_sql), "monitor_id", "hour_start"
    )
    actual = index_by_key(
        collect_spark_rows(series.speed_percentiles(spark, data_dir)),
        "monitor_id",
        "hour_start",
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert row["vehicle_count"] == len(expected[key]["speeds"])
        for percentile in (15, 50, 85):
            assert_percentile(
                row[f"p{percentile}"], expected[key]["speeds"], percentile / 100, 0.01
            )


def test_arrival_delay_percentiles(spark, data_dir):
    reference_sql = """
        SELECT time_bucket(INTERVAL 15 MINUTE, received_at) AS period_start,
               list((epoch_us(received_at) - epoch_us(sent_at)) / 1e6) AS delays
        FROM valid_messages WHERE sent_at IS NOT NULL GROUP BY ALL"""
    expected = index_by_key(fetch_sql_rows(data_dir, reference_sql), "period_start")
    actual = index_by_key(
        collect_spark_rows(feed.arrival_delay_percentiles(spark, data_dir)),
        "period_start",
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        delays = expected[key]["delays"]
        assert (row["n_messages"], row["max_delay"]) == (len(delays), max(delays))
        for percentile in (50, 95, 99):
            assert_percentile(row[f"p{percentile}"], delays, percentile / 100, 0.001)


def test_active_monitor_counts(spark, data_dir):
    reference_sql = """
        SELECT grain, date_trunc(grain, minute_ts) AS period_start, count(*) AS n_cells,
               count(DISTINCT monitor_id) AS active_monitors,
               count(DISTINCT monitor_id) FILTER (jammed) AS jammed_monitors
        FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM cells) GROUP BY ALL"""
    expected = index_by_key(
        fetch_sql_rows(data_dir, reference_sql), "grain", "period_start"
    )
    counts = traffic.active_monitor_counts(spark, data_dir)
    actual = index_by_key(collect_spark_rows(counts), "grain", "period_start")
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert row["n_cells"] == expected[key]["n_cells"]
        for column in ("active_monitors", "jammed_monitors"):
            assert (
                abs(row[column] - expected[key][column]) <= 0.05 * expected[key][column]
            )
