"""Tests for sliding windows, per-minute cells and the series ingestion jobs."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from roadpulse.functions import clock
from roadpulse.functions.speeds import speed_class
from roadpulse.operators import cells, congestion, windows
from roadpulse.operators.cells import CELL_COLUMNS
from roadpulse.plans import intake
from roadpulse.settings import WindowSpec
from roadpulse.sources import layouts
from roadpulse.sources.datasets import SCHEMAS, read_dataset
from roadpulse.sources.warehouse import Warehouse
from tests.compare import (
    assert_rows,
    list_parquet_files,
    get_physical_plan,
    collect_spark_rows,
)
from tests.made_up import BAD_CELLS, at, packed

READINGS = [
    ("0005", at(0, s), v) for s, v in [(5, 10), (25, 20), (35, 30), (45, 40), (55, 50)]
]


def make_readings_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["speed_readings"])


def make_packed_cells_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["packed_cells"])


def test_snapshot_uses_last_window_ending_in_each_minute(spark):
    series_df = windows.snapshot_series(
        make_readings_df(spark, [*READINGS, ("0006", at(0, 10), 60)])
    )
    expected = [
        ("0005", at(0), at(0, 50), 70, 2),
        ("0005", at(1), at(1, 10), 50, 1),
        ("0006", at(0), at(0, 30), 60, 1),
    ]
    assert_rows(series_df, expected)


@pytest.mark.parametrize(
    "spec", [WindowSpec(), WindowSpec(15, 15), WindowSpec(120, 30)]
)
def test_readings_are_counted_once_per_overlapping_window(spark, spec):
    windows_df = windows.sliding_windows(make_readings_df(spark, READINGS), spec)
    overlap = spec.length // spec.slide
    totals_df = windows_df.agg(F.sum("speed_sum"), F.sum("vehicle_count"))
    assert_rows(totals_df, [(150 * overlap, 5 * overlap)])


@pytest.mark.parametrize("length, slide", [(14, 7), (25, 10), (5, 10), (20, 0)])
def test_window_spec_rejects_invalid_length_or_slide(length, slide):
    with pytest.raises(ValueError):
        WindowSpec(length, slide)


def test_speed_class_boundaries(spark):
    cases = [
        (0.0, 0),
        (9.99, 0),
        (10.0, 1),
        (99.99, 9),
        (100.0, 10),
        (1e15, 10),
        (None, None),
    ]
    speeds_df = spark.createDataFrame(cases, "speed double, expected int")
    assert_rows(speeds_df.select("speed", speed_class(col("speed"))), cases)


def test_packed_keys_require_valid_date(spark):
    days = [
        (y, m, d)
        for y in (0, 1, 1900, 2000, 2023, 2024)
        for m in range(14)
        for d in range(33)
    ]
    packed_df = make_packed_cells_df(
        spark, [("%04d%02d%02d_a" % day, "2359", "1_1") for day in days]
    )
    expected = []
    for day in days:
        try:
            expected.append(
                (clock.to_epoch_seconds(datetime(*day, 23, 59, tzinfo=UTC)),)
            )
        except ValueError:
            continue
    assert_rows(
        cells.find_malformed_cells(packed_df).select(unix_seconds("minute_ts")),
        expected,
    )


def test_unpack_and_pack_round_trip(spark, odd_dir):
    packed_df = read_dataset(spark, odd_dir, "packed_cells")
    repacked_df = cells.pack_cells(cells.find_malformed_cells(packed_df))
    assert_rows(
        repacked_df, [row for row in packed_df.collect() if tuple(row) not in BAD_CELLS]
    )


def test_latest_packed_minute_ignores_malformed_rows(spark):
    packed_df = make_packed_cells_df(
        spark, [packed("a", at(-1), 5), packed("b", at(-1500), 5), *BAD_CELLS]
    )
    assert cells.latest_packed_minute(packed_df) == at(-1)


def test_since_filter_is_pushed_down_to_scan(spark, odd_dir):
    packed_df = read_dataset(spark, odd_dir, "packed_cells")
    recent_df = cells.find_malformed_cells(packed_df, since=at(-2))
    assert "GreaterThanOrEqual(hash_key,20240303)" in get_physical_plan(recent_df)
    all_rows = collect_spark_rows(cells.find_malformed_cells(packed_df))
    assert_rows(
        recent_df, [row.values() for row in all_rows if row["minute_ts"] >= at(-2)]
    )


def test_jam_episode_spans_multiple_days(spark):
    minutes = [*range(-2, 2 * 1440 + 1), 2 * 1440 + 2, 3 * 1440 - 1, 4 * 1440]
    jammed_df = cells.find_malformed_cells(
        make_packed_cells_df(spark, [packed("a", at(m), 15) for m in minutes])
    )
    expected = [(at(-2), 2883), (at(2882), 1), (at(4319), 1), (at(5760), 1)]
    assert_rows(
        congestion.find_jam_episodes(jammed_df).select("first_minute", "n_minutes"),
        expected,
    )


def test_backfill_overwrites_only_matching_cells(spark, warehouse):
    intake.migrate(
        make_packed_cells_df(
            spark, [packed("0005", at(0), 1), packed("0005", at(7), 2)]
        ),
        warehouse,
    )
    intake.backfill(make_readings_df(spark, READINGS), warehouse)
    series = intake.backfill(
        make_readings_df(spark, [*READINGS, ("0005", at(0, 56), 7)]), warehouse
    )
    expected = [(at(0), 70), (at(1), 57), (at(7), 2)]
    assert_rows(series.read().select("minute_ts", "speed_sum"), expected)


def test_rerunning_migration_writes_no_new_files(spark, odd_dir, warehouse):
    packed_df = read_dataset(spark, odd_dir, "packed_cells")
    intake.migrate(packed_df, warehouse)
    files_before = list_parquet_files(warehouse.root)
    intake.migrate(packed_df, warehouse)
    assert list_parquet_files(warehouse.root) == files_before
    assert warehouse.table(layouts.MALFORMED_CELLS).read().count() == len(BAD_CELLS)


def test_uploads_are_idempotent_and_write_only_affected_partitions(
    spark, odd_dir, warehouse
):
    series = intake.migrate(read_dataset(spark, odd_dir, "packed_cells"), warehouse)
    older_files = series.read_day(at(-2000).date()).inputFiles()
    uploads_df = read_dataset(spark, odd_dir, "window_totals")
    intake.apply_uploads(uploads_df, warehouse)
    merged_rows = collect_spark_rows(series.read())
    rerun_df = intake.apply_uploads(uploads_df, warehouse)
    assert_rows(rerun_df.select("outcome").distinct(), [("replaced",)])
    assert_rows(series.read(), [row.values() for row in merged_rows])
    assert older_files and series.read_day(at(-2000).date()).inputFiles() == older_files
    assert not warehouse.table(layouts.UNUSABLE_UPLOADS).read().isEmpty()


def test_upload_result_is_independent_of_batching_and_order(spark, tmp_path):
    existing = [("b", at(0), 7, 1), ("d", at(0), 8, 1)]
    initial = [
        (1, "a", at(0, 20), 30, 1),
        (2, "a", at(0, 50), 90, 1),
        (3, "b", at(0, 10), 5, 1),
    ]
    initial += [
        (4, "c", at(0, 10), 6, 1),
        (5, "d", at(0, 10), 1, 1),
        (6, "d", at(0, 40), 2, 1),
    ]
    corrections = [
        (7, "a", at(0, 20), 10, 1),
        (8, "b", at(0, 10), 0, 0),
        (9, "c", at(0, 10), 0, 0),
    ]
    corrections += [(10, "d", at(0, 40), 0, 0)]
    expected = [
        ("a", at(0), at(0, 50), 90, 1),
        ("b", at(0), None, 7, 1),
        ("d", at(0), at(0, 10), 1, 1),
    ]
    for case_index, batches in enumerate(
        [[initial + corrections], [initial, corrections], [corrections, initial]]
    ):
        warehouse = Warehouse(spark, f"{tmp_path}/{case_index}")
        series = intake.upsert_cells(
            spark.createDataFrame(existing, CELL_COLUMNS), warehouse
        )
        for uploads in batches:
            intake.apply_uploads(
                spark.createDataFrame(uploads, SCHEMAS["window_totals"]), warehouse
            )
        assert_rows(series.read(), expected)


def test_expiry_archives_cells_once_despite_failures_and_late_data(
    spark, warehouse, monkeypatch
):
    def upsert_rows(*rows):
        return intake.upsert_cells(spark.createDataFrame(rows, CELL_COLUMNS), warehouse)

    series = upsert_rows(
        ("a", at(-4320), 10, 1),
        ("a", at(-2880), 20, 1),
        ("a", at(-2879), 30, 2),
        ("a", at(), 1, 1),
    )
    archive = warehouse.table(layouts.HOURLY_ARCHIVE)
    current_day_files = series.read_day(at().date()).inputFiles()
    intake.expire_cells(warehouse, days_to_keep=3)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(type(series), "replace")
        intake.expire_cells(warehouse)
    assert (
        len(intake.expire_cells(warehouse)) == 2 == len(intake.expire_cells(warehouse))
    )
    upsert_rows(("a", at(-4319), 50, 1))
    intake.expire_cells(warehouse)
    assert_rows(
        archive.read(), [("a", at(-4320), 60, 2, 2, 1), ("a", at(-2880), 50, 3, 2, 1)]
    )
    assert series.read().inputFiles() == current_day_files
