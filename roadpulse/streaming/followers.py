"""Change handlers for tables derived from the series: examples, forecasts, accuracy and models.

A handler joins the changed cells to the input lists that include their monitors, recomputes only
the affected targets and minutes from the stored series, and writes the rows that changed. It is
stateless, so restarts and late data need no special handling.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from roadpulse.functions import clock
from roadpulse.functions.clock import Span
from roadpulse.functions.speeds import mean_speed, speed_class
from roadpulse.operators import evaluation, frames, registry, relations, scoring
from roadpulse.operators.skew import salted_join
from roadpulse.plans import serving
from roadpulse.plans.training import train_from_series
from roadpulse.session import cached, materialize, run_concurrently
from roadpulse.settings import (
    HOUR,
    LAGS,
    MIN_ACCURACY,
    MINUTE,
    QUARTER_HOUR,
    TrainingSpec,
)
from roadpulse.sources import layouts
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.collector import ChangedCells, ChangeHandler

# A cell is used as a lag feature for this many seconds after its timestamp.
_LOOKBACK = LAGS * MINUTE
# Block size in minutes for batches with a short time span, such as live batches.
_SHORT_BLOCK_MINUTES = 5


def examples(input_lists: DataFrame, warehouse: Warehouse) -> ChangeHandler:
    """Return a handler that keeps the feature table up to date."""
    index = _InputMonitorIndex(input_lists)
    series = warehouse.table(layouts.SERIES)
    table = warehouse.table(layouts.EXAMPLES)
    n_missing = frames.count_missing_features(col("features"))

    def handle_changes(changes: ChangedCells) -> None:
        span, block_steps = _get_affected_blocks(changes)
        affected_blocks = index.lists.join(index.due(changes, block_steps), "target_id")
        cells = series.read_span(span.widened(before=_LOOKBACK))
        examples_df = frames.build_examples(
            affected_blocks, cells, block_steps=block_steps, hubs=index.hubs
        )
        table.merge(examples_df.withColumn("n_missing", n_missing), span)

    return handle_changes


def make_forecast_handler(
    models: DataFrame, warehouse: Warehouse, scored: bool = False
) -> ChangeHandler:
    """Return a handler that uses fixed ``models`` to forecast each minute after an input reports.

    With ``scored``, it also updates each target's accuracy per quarter hour as the labels arrive.
    """
    index = _InputMonitorIndex(models)
    forecaster = _Forecaster(warehouse, scored)

    def handle_changes(changes: ChangedCells) -> None:
        with cached(
            index.due(changes, _get_affected_blocks(changes)[1])
        ) as affected_blocks:
            forecaster.issue(
                index.lists.join(affected_blocks, "target_id"),
                index.hubs,
                affected_blocks,
                changes,
            )

    return handle_changes


def make_registry_forecast_handler(
    warehouse: Warehouse, scored: bool = False
) -> ChangeHandler:
    """Like ``make_forecast_handler``, but use the registry's active model for each minute.

    The active models are reloaded only when the registry or the hour changes.
    """
    table = warehouse.table(layouts.REGISTRY)
    forecaster = _Forecaster(warehouse, scored)

    @lru_cache(maxsize=2)
    def load_active_models(
        since: datetime, _files: frozenset[str]
    ) -> tuple[DataFrame, _InputMonitorIndex]:
        entries = materialize(registry.entries_active_since(table.read(), since))
        model_paths = entries.select("target_id", "model_path").distinct()
        models = serving.load_standard_models(entries, warehouse)
        return entries, _InputMonitorIndex(registry.with_models(model_paths, models))

    def handle_changes(changes: ChangedCells) -> None:
        hour = clock.floor_time(changes.span.first, HOUR)
        entries, index = load_active_models(hour, frozenset(table.read().inputFiles()))
        _, block_steps = _get_affected_blocks(changes)
        with cached(index.due(changes, block_steps)) as affected_blocks:
            model_ranges = registry.split_blocks_by_model(
                entries, affected_blocks, block_steps
            )
            bounds = affected_blocks.toDF("target_id", "block", "first", "end")
            clipped_ranges = (
                model_ranges.join(bounds, ["target_id", "block"])
                .withColumn("first_offset", greatest("first_offset", "first"))
                .withColumn("end_offset", least("end_offset", "end"))
                .filter("first_offset < end_offset")
            )
            blocks = clipped_ranges.join(index.lists, ["target_id", "model_path"])
            forecaster.issue(blocks, index.hubs, affected_blocks, changes)

    return handle_changes


class HourlyTrainingHandler:
    """A handler that retrains on each completed hour and registers the models that pass.

    Training runs in a background thread, so a failure is raised in a later batch.
    """

    def __init__(
        self,
        targets: DataFrame,
        related: DataFrame,
        warehouse: Warehouse,
        spec: TrainingSpec = TrainingSpec(),
    ):
        self._train = lambda as_of: train_from_series(
            targets, related, warehouse, as_of, spec
        )
        self._trainer = ThreadPoolExecutor(
            max_workers=1, thread_name_prefix="hourly-training"
        )
        self._runs: dict[datetime, Future] = {}

    def __call__(self, changes: ChangedCells) -> None:
        # An hour's first cells appear before it starts, so wait for its second minute.
        for hour in changes.span.widened(MINUTE, -MINUTE).hours():
            if hour not in self._runs:
                self._runs[hour] = self._trainer.submit(
                    self._train, hour - scoring.ONE_MINUTE
                )
        for hour in [hour for hour, future in self._runs.items() if future.done()]:
            self._runs.pop(hour).result()

    def wait(self) -> None:
        """Block until all training runs submitted so far have finished."""
        for future in list(self._runs.values()):
            future.result()


def chain_handlers(*handlers: ChangeHandler) -> ChangeHandler:
    """Return a handler that runs ``handlers`` sequentially."""

    def handle_changes(changes: ChangedCells) -> None:
        for handler in handlers:
            handler(changes)

    return handle_changes


class _InputMonitorIndex:
    """Materialized input lists or models, indexed by their input monitors."""

    def __init__(self, input_lists: DataFrame):
        self.lists = materialize(input_lists)
        self.members, self.hubs = run_concurrently(
            input_lists.sparkSession,
            lambda: materialize(relations.members(self.lists)),
            lambda: materialize(frames.find_hot_monitors(self.lists)),
        )

    def due(self, changes: ChangedCells, block_steps: int) -> DataFrame:
        """Return each ``target_id`` and ``block`` with a changed cell or a frame that uses one.

        The affected frames range from ``first_offset`` to ``end_offset`` (exclusive).
        """
        minutes = changes.keys.withColumn(
            "minute", clock.period_index("minute_ts", MINUTE)
        )
        block_range_sql = (
            f"floor(minute / {block_steps}), floor((minute + {LAGS}) / {block_steps})"
        )
        offset_sql = f"minute - block * {block_steps}"
        monitor_blocks = (
            minutes.selectExpr("*", f"explode(sequence({block_range_sql})) AS block")
            .groupBy("monitor_id", "block")
            .agg(
                expr(f"min({offset_sql}) + 1 AS first"),
                expr(f"max({offset_sql}) + {LAGS + 1} AS end"),
            )
        )
        target_blocks = salted_join(
            self.members,
            monitor_blocks,
            ["monitor_id"],
            spread_by=["target_id"],
            hot=self.hubs,
        )
        return target_blocks.groupBy("target_id", "block").agg(
            F.min("first").alias("first_offset"), F.max("end").alias("end_offset")
        )


class _Forecaster:
    """Maintains the live forecast and accuracy tables."""

    def __init__(self, warehouse: Warehouse, scored: bool):
        self.series, self.issued = map(
            warehouse.table, (layouts.SERIES, layouts.FORECASTS)
        )
        self.scores = warehouse.table(layouts.LIVE_ACCURACY) if scored else None

    def issue(
        self,
        blocks: DataFrame,
        hot_monitors: DataFrame,
        affected_blocks: DataFrame,
        changes: ChangedCells,
    ) -> None:
        span, block_steps = _get_affected_blocks(changes)
        cells = self.series.read_span(changes.span.widened(_LOOKBACK, _LOOKBACK))
        strips = frames.Strips.of(cells, block_steps=block_steps)
        self.issued.merge(
            scoring.forecast_blocks(blocks, strips, hot_monitors).filter("fresh"), span
        )
        if self.scores:
            targets = affected_blocks.select("target_id").union(
                changes.keys.select("monitor_id")
            )
            self._score(targets, span.aligned(QUARTER_HOUR))

    def _score(self, targets: DataFrame, span: Span) -> None:
        labels = self.series.read_span(span).select(
            col("monitor_id").alias("target_id"),
            col("minute_ts").alias("forecast_ts"),
            speed_class(mean_speed()).alias("label"),
        )
        predictions = self.issued.read_span(span).join(
            targets, "target_id", "left_semi"
        )
        labeled_df = predictions.withColumnRenamed(
            "predicted_class", "prediction"
        ).join(labels, ["target_id", "forecast_ts"])
        period_start = clock.period_start("forecast_ts", QUARTER_HOUR).alias(
            "period_start"
        )
        accuracy_df = evaluation.with_accuracy(
            evaluation.count_correct_predictions(labeled_df, "target_id", period_start)
        )
        flagged_df = accuracy_df.withColumn("degraded", col("accuracy") <= MIN_ACCURACY)
        self.scores.merge(flagged_df, span)


def _get_affected_blocks(changes: ChangedCells) -> tuple[Span, int]:
    """Return the span of blocks that the changes can affect, and the block size in minutes."""
    max_duration = max(last - first for first, last in changes.span.stretches)
    block_steps = (
        _SHORT_BLOCK_MINUTES if max_duration < QUARTER_HOUR else frames.BLOCK_STEPS
    )
    return (
        changes.span.widened(after=_LOOKBACK).aligned(block_steps * MINUTE),
        block_steps,
    )
