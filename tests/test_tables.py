"""Tests for warehouse tables and shared directory resolution."""

import os
import time
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from roadpulse import session
from roadpulse.functions.clock import Span
from roadpulse.sources import folders, tables
from roadpulse.sources.tables import TableLayout
from tests.compare import assert_rows, list_parquet_files, get_physical_plan
from tests.made_up import at

SCHEMA = "id string, ts timestamp, value int"
DATED = TableLayout("dated", SCHEMA, ("id", "ts"), "ts")
UNDATED = TableLayout("undated", SCHEMA, ("id",))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def test_upsert_keeps_latest_write_per_key_including_nulls(warehouse, rows):
    table = warehouse.table(DATED)
    assert table.read().isEmpty() and table.latest_time() is None
    table.upsert(rows(("a", at(-1), 1), ("a", at(), 2), (None, None, 3)))
    table.upsert(rows(("a", at(), None), (None, None, 4)))
    assert_rows(table.read(), [("a", at(-1), 1), ("a", at(), None), (None, None, 4)])
    assert table.latest_time() == at()


def test_time_filtered_reads_prune_partitions_without_shuffle(warehouse, rows):
    table = warehouse.table(DATED)
    table.merge(rows(("a", at(-1), 1), ("a", at(), 2), ("a", at(1), 3)))
    span = Span.at(at()).widened(after=60)
    for df in (
        table.read_day(at().date()),
        table.read(since=at()),
        table.read_span(span),
    ):
        assert_rows(df.select("value"), [(2,), (3,)])
        assert all("period=20240304/" in path for path in df.inputFiles())
        assert "Exchange" not in get_physical_plan(df)


def test_write_order_is_independent_of_file_timestamps(warehouse, rows):
    warehouse.table(DATED).upsert(rows(("a", at(), 10)))
    for path in Path(warehouse.root).rglob("*"):
        os.utime(path, (time.time() + 3600,) * 2)
    warehouse.table(DATED).upsert(rows(("a", at(), 99)))
    assert_rows(warehouse.table(DATED).read(), [("a", at(), 99)])
    assert {file.parent.name for file in list_parquet_files(warehouse.root)} == {
        "write_no=1",
        "write_no=2",
    }


def test_partial_write_is_not_visible_to_readers(warehouse, rows, monkeypatch):
    table = warehouse.table(DATED)
    original_move = folders.move
    table.upsert(rows(("a", at(-1), 1), ("a", at(), 2)))

    def move_then_crash(*args):
        original_move(*args)
        raise OSError("made-up crash between two periods")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "move", move_then_crash)
        table.replace(rows(("b", at(-1), 3), ("b", at(), 4)))
    warehouse.table(DATED).upsert(rows(("c", at(-1), 5)))
    assert_rows(table.read(), [("a", at(-1), 1), ("a", at(), 2), ("c", at(-1), 5)])


@pytest.mark.parametrize("hourly", [False, True])
def test_replace_fully_overwrites_only_affected_days(warehouse, rows, hourly):
    table = warehouse.table(replace(DATED, hourly=hourly))
    table.replace(rows(("a", at(-1), 1), ("a", at(), 2), ("a", at(90), 2)))
    table.replace(rows(("b", at(5), 3)))
    assert_rows(table.read(), [("a", at(-1), 1), ("b", at(5), 3)])


def test_replace_with_empty_input_truncates_unpartitioned_table(warehouse, rows):
    table = warehouse.table(UNDATED)
    table.replace(rows(("a", at(), 1)))
    table.replace(rows())
    assert table.read().isEmpty()


def test_read_day_rejects_unpartitioned_table(warehouse):
    with pytest.raises(ValueError, match="not divided by time"):
        warehouse.table(UNDATED).read_day(at().date())


def test_revise_writes_only_changed_rows(spark, warehouse, rows):
    table = warehouse.table(DATED)
    table.upsert(rows(("kept", at(), 1), ("changed", at(), 2), ("gone", at(-1), 3)))
    new_rows = [("kept", at(), 1), ("changed", at(), 20), ("added", None, 4)]
    table.revise(table.read(), rows(*new_rows))
    assert_rows(table.read(), new_rows)
    assert spark.read.parquet(table.path).count() == 3 + 3


def test_replace_preserves_reader_snapshot_and_existing_files(warehouse, rows):
    table = warehouse.table(DATED)
    table.upsert(rows(("a", at(), 1)))
    snapshot_df = table.read()
    files_before = list_parquet_files(table.path)
    table.replace(rows(("b", at(), 2)))
    assert_rows(snapshot_df, [("a", at(), 1)])
    assert files_before < list_parquet_files(table.path)


def test_compaction_preserves_rows_and_aborts_on_concurrent_write(
    warehouse, rows, monkeypatch
):
    table = warehouse.table(DATED)
    table.upsert(rows(("a", at(), 1), ("b", at(), 1), ("c", at(), 1)))
    table.revise(table.read(), rows(("a", at(), 2), ("b", at(), 1)))

    def inject_concurrent_write(compacted_df):
        warehouse.table(DATED).upsert(rows(("b", at(), 3)))
        return tables.Table._rebalanced(table, compacted_df)

    with monkeypatch.context() as patch:
        patch.setattr(table, "_rebalanced", inject_concurrent_write)
        table.fold()
    assert not table.superseded_folders()
    table.fold()
    assert_rows(table.read(), [("a", at(), 2), ("b", at(), 3)])
    assert len(table.superseded_folders()) == 3 and "Exchange" not in get_physical_plan(
        table.read()
    )


def test_frequently_written_and_closed_partitions_auto_compact(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_FOLD", 3)
    table = warehouse.table(DATED)
    for value, minute in enumerate([-1, -1, 0, 0, 0, 0]):
        table.upsert(rows(("a", at(minute), value)))
    assert_rows(table.read(), [("a", at(-1), 1), ("a", at(), 5)])
    assert "Exchange" not in get_physical_plan(table.read())


def test_shared_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session.shared_folder(spark)
    conf = {"spark.checkpoint.dir": "hdfs:///a/"}
    stub_session = SimpleNamespace(conf=conf, sparkContext=spark.sparkContext)
    assert session.new_folder(stub_session, "job").startswith("hdfs:///a/job-")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
