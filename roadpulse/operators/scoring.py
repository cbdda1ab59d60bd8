"""Score historical cells and generate forecasts with saved classifiers.

A *models* DataFrame has valid ``target_id``, ``model_path``, ``input_ids``, ``weights`` and
``intercepts`` columns. Models are matched to their strips with a regular join, so their number is
not limited by broadcast size. Each model always uses its own ``input_ids``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    posexplode_outer,
    transform,
    try_divide,
)

from roadpulse.functions import clock
from roadpulse.functions.speeds import class_midpoint, is_congested, speed_class
from roadpulse.learning import arrays, softmax
from roadpulse.operators.cells import CELL_COLUMNS, between, resample_cells
from roadpulse.operators.columns import explode_range
from roadpulse.operators.frames import Strips, find_hot_monitors
from roadpulse.operators.registry import split_blocks_by_model, with_models
from roadpulse.operators.skew import salted_join
from roadpulse.session import materialize, run_concurrently
from roadpulse.settings import MINUTE, FrameSpec

ONE_MINUTE = timedelta(seconds=MINUTE)

_OUTCOMES_TYPE = "array<struct<prediction: int, probability: double, n_missing: int, fresh: boolean>>"
# Number of blocks scored per NumPy call, sized so that the scores fit in the CPU cache.
_BLOCKS_PER_BATCH = 128


def score_history(models: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the true ``label``, ``prediction`` and ``probability`` for each target cell."""
    strips = Strips.of(cells)
    return _score_cells(
        strips, strips.of_targets(models), ["target_id"], find_hot_monitors(models)
    )


def score_versions(models: DataFrame, cells: DataFrame) -> DataFrame:
    """Score cells like ``score_history``, allowing multiple models per target."""
    strips = Strips.of(cells)
    blocks = salted_join(
        models, strips.as_own(), ["target_id"], spread_by=["model_path"]
    )
    return _score_cells(strips, blocks, ["model_path"], find_hot_monitors(models))


def score_as_served(
    registry: DataFrame, saved_models: DataFrame, strips: Strips
) -> DataFrame:
    """Score cells like ``score_history``, using the model registered at each minute, if any."""
    blocks = strips.of_targets(registry.select("target_id").distinct())
    model_ranges = with_models(
        split_blocks_by_model(registry, blocks, strips.block_steps), saved_models
    )
    served_blocks = model_ranges.join(blocks, ["target_id", "block"])
    scored = _score_cells(
        strips,
        served_blocks,
        ["target_id", "first_offset"],
        find_hot_monitors(saved_models),
    )
    return scored.filter(_in_offset_range())


def outage_impact(models: DataFrame, cells: DataFrame) -> DataFrame:
    """Count each model's correct predictions over all history, with and without each input monitor.

    A block's frames are built once, and every input outage is scored in the same task.
    """
    strips = Strips.of(cells)
    count_columns = ("n_scored", "n_correct", "n_correct_without", "n_changed")
    strip_length = strips.length

    @arrow_udf("array<array<long>>")
    def score_outages(*columns: pa.Array) -> pa.Array:
        return _count_outages(*map(arrays.Ragged.of, columns), strip_length)

    input_ids = col("input_ids")
    first_positions = expr(
        "transform(input_ids, id -> coalesce(array_position(input_ids, id), 0))"
    )
    target_speeds = F.slice("own", strips.lead + 1, strips.block_steps)
    labels = transform(
        target_speeds, lambda speed: coalesce(speed_class(speed), lit(-1))
    )
    block_counts = score_outages(
        *_model_columns(FrameSpec()), first_positions, labels
    ).alias("tallies")
    totals = (
        strips.gathered(
            strips.of_targets(models), ["target_id"], find_hot_monitors(models)
        )
        .select("target_id", input_ids, block_counts)
        .select("target_id", input_ids, explode_outer("tallies").alias("tally"))
        .groupBy(
            "target_id", input_ids[col("tally")[0].cast("int") - 1].alias("monitor_id")
        )
        .agg(
            *(
                F.sum(col("tally")[i]).alias(name)
                for i, name in enumerate(count_columns, 1)
            )
        )
    )
    monitor_id = explode(array_distinct(array_compact(input_ids))).alias("monitor_id")
    accuracy_drop = try_divide(col("n_correct") - col("n_correct_without"), "n_scored")
    all_inputs = models.select("target_id", monitor_id).join(
        totals, ["target_id", "monitor_id"], "left"
    )
    return all_inputs.fillna(0).withColumn("accuracy_drop", accuracy_drop)


def forecast(
    models: DataFrame,
    cells: DataFrame,
    start: datetime,
    hot_monitors: DataFrame | None = None,
    spec: FrameSpec = FrameSpec(),
) -> DataFrame:
    """Return each model's forecast for the step beginning at ``start``, using earlier minute cells.

    For repeated forecasts, compute ``find_hot_monitors(models)`` once and pass it in.
    """
    resampled = resample_cells(
        between(cells, start - spec.reach, start - ONE_MINUTE), spec.step
    )
    blocks = models.withColumn(
        "block", lit(clock.to_epoch_seconds(start) // spec.step).cast("long")
    )
    strips = Strips.of(resampled, spec.lags, spec.step, block_steps=1)
    return forecast_blocks(
        blocks,
        strips,
        find_hot_monitors(models) if hot_monitors is None else hot_monitors,
        spec,
    )


def forecast_blocks(
    blocks: DataFrame,
    strips: Strips,
    hot_monitors: DataFrame,
    spec: FrameSpec = FrameSpec(),
) -> DataFrame:
    """Return each model's forecasts for the steps in its ``block``.

    If present, ``first_offset`` and ``end_offset`` restrict a row to that range. ``fresh``
    indicates whether any of the model's inputs has a cell in the previous step.
    """
    if "first_offset" not in blocks.columns:
        full_range = {"first_offset": lit(0), "end_offset": lit(strips.block_steps)}
        blocks = blocks.withColumns(full_range)
    return (
        _with_predictions(
            strips, blocks, ["target_id", "first_offset"], hot_monitors, spec
        )
        .select("*", posexplode_outer("outcomes").alias("offset", "outcome"))
        .filter(_in_offset_range())
        .select(
            "target_id",
            strips.step_start().alias("forecast_ts"),
            "model_path",
            col("outcome.prediction").alias("predicted_class"),
            is_congested(col("outcome.prediction"), spec.class_width).alias(
                "congested"
            ),
            "outcome.n_missing",
            "outcome.fresh",
        )
    )


def forecast_ahead(
    models: DataFrame, cells: DataFrame, now: datetime, horizon: int = 5
) -> DataFrame:
    """Forecast ``horizon`` minutes past ``now``, feeding each minute's forecasts into the next.

    Each predicted class is converted to its midpoint speed. Monitors without a model are
    forward-filled with their speed at ``now``.
    """
    models = materialize(models)
    observed = between(cells, now + ONE_MINUTE - FrameSpec().reach, now).select(
        *CELL_COLUMNS
    )
    forward_filled = (
        between(observed, now, now)
        .join(models, col("monitor_id") == col("target_id"), "left_anti")
        .withColumn("ahead", explode_range(1, horizon))
        .withColumn("minute_ts", clock.add_seconds("minute_ts", col("ahead") * MINUTE))
    )
    input_cells, hot_monitors = run_concurrently(
        cells.sparkSession,
        lambda: materialize(observed.unionByName(forward_filled.select(*CELL_COLUMNS))),
        lambda: materialize(find_hot_monitors(models)),
    )
    forecasts = []
    for minutes_ahead in range(1, horizon + 1):
        step_forecast = materialize(
            forecast(
                models, input_cells, now + minutes_ahead * ONE_MINUTE, hot_monitors
            )
        )
        speed = class_midpoint(col("predicted_class"))
        input_cells = input_cells.union(
            step_forecast.select("target_id", "forecast_ts", speed, lit(1))
        )
        forecasts.append(step_forecast.withColumn("minutes_ahead", lit(minutes_ahead)))
    return reduce(DataFrame.unionByName, forecasts).select(
        "target_id", "minutes_ahead", "forecast_ts", "predicted_class"
    )


def _in_offset_range() -> Column:
    return (col("offset") >= col("first_offset")) & (col("offset") < col("end_offset"))


def _score_cells(
    strips: Strips,
    blocks: DataFrame,
    key_columns: Sequence[str],
    hot_monitors: DataFrame,
) -> DataFrame:
    outcome = col("outcomes")[col("offset")]
    scored = strips.each_cell(
        _with_predictions(strips, blocks, key_columns, hot_monitors)
    ).withColumns(
        {
            "label_ts": col("minute_ts"),
            "label": speed_class(col("mean_speed")),
            "prediction": outcome["prediction"],
            "probability": outcome["probability"],
        }
    )
    return scored.drop("own", "outcomes", "minute_ts")


def _with_predictions(
    strips: Strips,
    blocks: DataFrame,
    key_columns: Sequence[str],
    hot_monitors: DataFrame,
    spec: FrameSpec = FrameSpec(),
) -> DataFrame:
    """Replace each block's model columns with an ``outcomes`` array holding one entry per step."""
    strip_length = strips.length

    @arrow_udf(_OUTCOMES_TYPE)
    def predict(inputs: pa.Array, weights: pa.Array, intercepts: pa.Array) -> pa.Array:
        return _predict_blocks(inputs, weights, intercepts, spec, strip_length)

    return (
        strips.gathered(blocks, key_columns, hot_monitors)
        .withColumn("outcomes", predict(*_model_columns(spec)))
        .drop("input_ids", "inputs", "weights", "intercepts")
    )


def _model_columns(spec: FrameSpec) -> list[Column]:
    intercepts = coalesce("intercepts", array_repeat(lit(0.0), spec.n_classes))
    return [flatten("inputs"), flatten("weights"), intercepts]


def _strips_to_frames(speeds: np.ndarray, lags: int) -> np.ndarray:
    """Convert ``(block, input, position)`` strips to ``(block, feature, step)`` frames."""
    n_steps = speeds.shape[2] - lags
    lagged = sliding_window_view(speeds, n_steps, axis=2)[:, :, :lags]
    return lagged.transpose(0, 2, 1, 3).reshape(len(speeds), -1, n_steps)


def _count_outages(
    inputs: arrays.Ragged,
    weights: arrays.Ragged,
    intercepts: arrays.Ragged,
    first_positions: arrays.Ragged,
    labels: arrays.Ragged,
    strip_length: int,
) -> pa.Array:
    """Return each distinct input's first position (1-based) and four outage counts, per block."""
    spec, block_counts = FrameSpec(), []
    for row in range(len(inputs.sizes)):
        has_label = labels[row] >= 0
        positions = np.setdiff1d(first_positions[row], 0)
        frames = _strips_to_frames(inputs[row].reshape(1, -1, strip_length), spec.lags)[
            :, :, has_label
        ]
        outage_mask = (
            np.tile(first_positions[row], spec.lags)
            == np.append(-1, positions)[:, None]
        )
        masked_frames = np.where(
            outage_mask[:, :, None] | np.isnan(frames), spec.missing, frames
        )
        model = weights[row].reshape(1, spec.n_classes, -1), intercepts[row][None]
        predictions = softmax.class_scores(*model, masked_frames).argmax(axis=1)
        n_correct = (predictions == labels[row][has_label]).sum(axis=1)
        n_changed = (predictions[1:] != predictions[0]).sum(axis=1)
        counts = np.broadcast_arrays(
            positions, has_label.sum(), n_correct[0], n_correct[1:], n_changed
        )
        block_counts.append(np.column_stack(counts).tolist())
    return pa.array(block_counts, pa.list_(pa.list_(pa.int64())))


def _predict_blocks(
    inputs: pa.Array,
    weights: pa.Array,
    intercepts: pa.Array,
    spec: FrameSpec,
    strip_length: int,
) -> pa.Array:
    """Score every frame in an Arrow batch of blocks with NumPy, as Spark has no matrix product."""
    n_steps = strip_length - spec.lags
    inputs, weights, intercepts = map(arrays.Ragged.of, (inputs, weights, intercepts))
    dtypes = {
        "prediction": "int32",
        "probability": "float64",
        "n_missing": "int32",
        "fresh": "bool",
    }
    out = {
        name: np.empty((len(inputs.sizes), n_steps), dtype)
        for name, dtype in dtypes.items()
    }
    for rows in arrays.batch_by_shape(
        inputs.sizes[:, None], lambda _: _BLOCKS_PER_BATCH
    ):
        speeds = inputs.stack(rows).reshape(len(rows), -1, strip_length)
        frames = _strips_to_frames(speeds, spec.lags)
        is_missing = np.isnan(frames)
        scores = softmax.class_scores(
            weights.stack(rows).reshape(len(rows), spec.n_classes, -1),
            intercepts.stack(rows),
            np.where(is_missing, spec.missing, frames),
        )
        out["prediction"][rows] = scores.argmax(axis=1)
        out["probability"][rows] = softmax.top_probability(scores)
        out["n_missing"][rows] = is_missing.sum(axis=1)
        out["fresh"][rows] = ~is_missing[:, -speeds.shape[1] :].all(axis=1)
    outcomes = pa.StructArray.from_arrays(
        [values.ravel() for values in out.values()], list(out)
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(outcomes) + 1, n_steps, dtype="int32"), outcomes
    )
