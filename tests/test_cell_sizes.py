"""Check that the number of cells each task holds in memory stays bounded as a dump grows."""

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    lit,
    pmod,
    spark_partition_id,
    timestamp_seconds,
    xxhash64,
)

from roadpulse import session
from roadpulse.operators import cells, profiles
from roadpulse.plans import intake
from roadpulse.sources import folders
from tests.compare import assert_rows
from tests.made_up import MIDNIGHT
from tests.tasks import recorded_tasks


def make_hour_of_cells(spark, n_monitors):
    row_id = col("id")
    return spark.range(n_monitors * 60).select(
        floor(row_id / 60).cast("string").alias("monitor_id"),
        timestamp_seconds(int(MIDNIGHT.timestamp()) + row_id % 60 * 60).alias(
            "minute_ts"
        ),
        pmod(xxhash64(row_id), lit(500)).alias("speed_sum"),
        (row_id % 5 + 1).alias("vehicle_count"),
    )


@pytest.mark.parametrize("n_monitors", [300, 1200])
def test_deduplication_partitions_scale_with_input_size(
    spark, tmp_path, monkeypatch, n_monitors
):
    monkeypatch.setattr(session, "FILE_BYTES_PER_TASK", 5000, raising=False)
    cells_df = make_hour_of_cells(spark, n_monitors)
    path = f"{tmp_path}/100% of cells"
    cells_df.union(cells_df).write.parquet(path)
    deduplicated_df = cells.deduplicate_cells(spark.read.parquet(path))
    partition_sizes = [
        size
        for _, size in deduplicated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_monitors * 60 and max(partition_sizes) < 4000


def test_removes_only_exact_duplicates_without_map_side_aggregation(spark):
    extra_rows = [
        ("0", MIDNIGHT, 9999, 1),
        (None, MIDNIGHT, 1, 1),
        ("0", None, None, None),
    ]
    cells_df = make_hour_of_cells(spark, 2)
    cells_df = cells_df.union(
        spark.createDataFrame(extra_rows, "a string, b timestamp, c long, d long")
    )
    expected = cells_df.toArrow().to_pylist()
    with recorded_tasks(spark) as tasks:
        assert_rows(
            cells.deduplicate_cells(cells_df.union(cells_df)),
            [row.values() for row in expected],
        )
    assert {task.memory for task in tasks if task.sent} == {0}


def test_estimates_total_bytes_from_file_sample(spark, tmp_path):
    files = [tmp_path / f"part {number}" for number in range(20)]
    for file in files:
        file.write_bytes(bytes(7))
    assert (
        folders.estimate_total_bytes(
            spark, [file.as_uri() for file in files], most_looks=3
        )
        == 140
    )
    assert folders.estimate_total_bytes(spark, []) == 0


def test_migration_writes_cells_without_sorting(spark, warehouse):
    hour_df = make_hour_of_cells(spark, 5)
    unpacked_df = hour_df.union(
        hour_df.withColumn("minute_ts", expr("minute_ts + INTERVAL 1 HOUR"))
    )
    with recorded_tasks(spark) as tasks:
        series = intake.migrate(cells.pack_cells(unpacked_df), warehouse)
    assert {task.memory for task in tasks if task.written} == {0}
    stored_df = series.read().select(*cells.CELL_COLUMNS)
    assert_rows(stored_df, [row.values() for row in unpacked_df.toArrow().to_pylist()])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("n_monitors", [300, 1200])
def test_malformed_row_count_partitions_scale_with_input_size(
    spark, tmp_path, monkeypatch, n_monitors
):
    monkeypatch.setattr(session, "FILE_BYTES_PER_TASK", 5000)
    # Build a synthetic dump in which every value has a trailing newline.
    malformed_value = concat("hash_value", lit("\n"))
    packed_df = cells.pack_cells(make_hour_of_cells(spark, n_monitors)).withColumn(
        "hash_value", malformed_value
    )
    packed_df.union(packed_df).write.parquet(f"{tmp_path}/dump")
    with recorded_tasks(spark) as tasks:
        malformed_rows = cells.malformed_cells(
            spark.read.parquet(f"{tmp_path}/dump")
        ).collect()
    assert sorted(malformed_rows) == sorted(
        (*row, "bad_value", 2) for row in packed_df.collect()
    )
    assert {task.memory for task in tasks if task.sent} == {0}
    assert 0 < max(task.received for task in tasks) < 4000


def test_daily_profiles_use_single_shuffle(spark):
    cells_df = make_hour_of_cells(spark, 5)
    with recorded_tasks(spark) as tasks:
        profile_rows = profiles.daily_profiles(cells_df.union(cells_df)).collect()
    assert [(row.n_cells, row.n_days) for row in profile_rows] == [(15, 1)] * 20
    assert any(task.received for task in tasks)
    assert not any(task.received and task.sent for task in tasks)
