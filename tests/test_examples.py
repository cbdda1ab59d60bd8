"""Tests for lagged feature frames, the feature table and the text export."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, timestamp_seconds

from roadpulse.functions import example_lines
from roadpulse.functions.models import is_training_example
from roadpulse.operators import frames
from roadpulse.plans import features
from roadpulse.queries import examples
from roadpulse.queries.definitions import with_shared_ctes
from roadpulse.queries.inputs import Inputs
from roadpulse.session import overridden
from roadpulse.settings import FrameSpec, TrainingSpec
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan
from tests.made_up import at

CELLS_SCHEMA = (
    "monitor_id string, minute_ts timestamp, speed_sum long, vehicle_count long"
)
INPUT_LISTS_SCHEMA = "target_id string, input_ids array<string>"
EXAMPLES_SCHEMA = (
    "target_id string, label_ts timestamp, label int, features array<double>"
)
ALL_EXAMPLES_SQL = with_shared_ctes(
    "SELECT target_id, label_ts, label, features FROM examples"
)


def test_lags_are_time_based_across_gaps_and_midnight(spark):
    missing_cells = {(4, 1), (5, 2)}
    cells = [
        (f"000{m}", at(k - 2), 10 * m + k, 1)
        for m in (4, 5)
        for k in range(5)
        if (m, k) not in missing_cells
    ]
    input_lists_df = spark.createDataFrame(
        [("0005", ["0004", "0005"])], INPUT_LISTS_SCHEMA
    )
    examples_df = frames.build_examples(
        input_lists_df, spark.createDataFrame(cells, CELLS_SCHEMA)
    )
    expected = [
        (at(-2), 5, [-1, -1, -1, -1, -1, -1]),
        (at(-1), 5, [-1, -1, -1, -1, 40, 50]),
        (at(1), 5, [40, 50, -1, 51, 42, -1]),
        (at(2), 5, [-1, 51, 42, -1, 43, 53]),
    ]
    assert_rows(examples_df.select("label_ts", "label", "features"), expected)


def test_frame_spec_configures_features_and_labels(spark):
    cells_df = spark.createDataFrame(
        [("a", at(0), 30, 1), ("a", at(60), 90, 1)], CELLS_SCHEMA
    )
    spec = FrameSpec(step=3600, lags=2, missing=0.0, class_width=25, n_classes=3)
    examples_df = frames.build_examples(
        spark.createDataFrame([("a", ["a"])], INPUT_LISTS_SCHEMA), cells_df, spec
    )
    assert_rows(examples_df.select("label", "features"), [(1, [0, 0]), (2, [0, 30])])


@pytest.mark.parametrize("block_steps", [1, 2, 7])
def test_examples_are_independent_of_block_size(spark, odd_dir, block_steps):
    inputs = Inputs(spark, odd_dir)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        examples_df = frames.build_examples(
            inputs.lists(), inputs.cells(), block_steps=block_steps
        )
        assert_matches_sql(
            examples_df.select(*frames.EXAMPLE_COLUMNS), ALL_EXAMPLES_SQL, odd_dir
        )


def test_build_examples_scans_cells_once_without_python_udfs(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_physical_plan(frames.build_examples(inputs.lists(), inputs.cells()))
    assert plan.count("packed_cells.parquet") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("train_percent, expected", [(17, False), (18, True)])
def test_train_test_split_hash_is_stable(spark, train_percent, expected):
    spec = TrainingSpec(train_percent=train_percent)
    is_train = is_training_example(
        lit("0005"), timestamp_seconds(lit(1704067200)), spec
    )
    assert_rows(spark.range(1).select(is_train), [(expected,)])


def test_store_examples_overwrites_only_affected_days(spark, warehouse):
    initial_rows = [("a", at(-1), 1, [1.0]), ("a", at(), 2, [2.0])]
    features.store_examples(
        spark.createDataFrame(initial_rows, EXAMPLES_SCHEMA), warehouse
    )
    update_df = spark.createDataFrame([("b", at(90), 3, [-1.0])], EXAMPLES_SCHEMA)
    table = features.store_examples(update_df, warehouse)
    assert_rows(table.read(), [("a", at(-1), 1, [1.0], 0), ("b", at(90), 3, [-1.0], 1)])


def test_exported_examples_round_trip(spark, data_dir):
    lines_df = examples.export_example_lines(spark, data_dir)
    assert_matches_sql(lines_df.drop("line_text"), ALL_EXAMPLES_SQL, data_dir)
    assert lines_df.filter(~example_lines.is_example(col("line_text"))).isEmpty()


def test_only_successful_export_replaces_previous_export(spark, tmp_path):
    examples_df = spark.createDataFrame([("a", at(), 0, [41.5, -1.0])], EXAMPLES_SCHEMA)

    def export(label):
        return features.export_lines(
            examples_df.withColumn("label", lit(label)), str(tmp_path)
        )

    assert export(1) == export(2) == f"{tmp_path}/current"
    with pytest.raises(Exception, match="made-up failure"):
        export(raise_error("made-up failure").cast("int"))
    expected_line = f"a\t{int(at().timestamp())}\t(2.0,[41.5,-1.0])"
    assert (
        "".join(map(Path.read_text, tmp_path.glob("current/part-*")))
        == f"{expected_line}\n"
    )
    assert_rows(
        spark.read.text(str(tmp_path), recursiveFileLookup=True), [(expected_line,)]
    )
