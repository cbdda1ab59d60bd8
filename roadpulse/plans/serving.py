"""Serving jobs that generate forecasts from registered models and track their accuracy."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, max_by, size, when

from roadpulse.functions import clock
from roadpulse.functions.models import frame_spec_to_struct, is_valid_model
from roadpulse.functions.speeds import is_congested, mean_speed, speed_class
from roadpulse.operators import evaluation, registry, scoring
from roadpulse.session import materialize, run_concurrently
from roadpulse.settings import LAGS, MIN_ACCURACY, MINUTE, FrameSpec
from roadpulse.sources import layouts, model_files
from roadpulse.sources.cell_stores import CellStore
from roadpulse.sources.tables import empty_dataframe
from roadpulse.sources.warehouse import Warehouse


def load_registry_and_models(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Load the registry and the saved models that use the default frame spec.

    The registry is read first so that no entry refers to a model saved after the models were read.
    """
    entries = warehouse.table(layouts.REGISTRY).read()
    return entries, load_standard_models(entries, warehouse)


def load_standard_models(entries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the registered models with the default frame spec, which per-minute jobs require."""
    return load_registered_models(entries, warehouse).filter(
        col("frame") == frame_spec_to_struct(FrameSpec())
    )


def load_registered_models(entries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the models referenced by registry entries, each with its ``frame``.

    Paths with a URI scheme are read as files; all others are keys in the warehouse's models table.
    """
    paths = entries.groupBy("model_path").agg(F.min("as_of").alias("as_of"))
    file_models = model_files.load_models(
        paths.filter(col("model_path").rlike(r"^[\w+.-]+:/"))
    )
    table_models = (
        warehouse.table(layouts.MODELS).read().join(entries, "model_path", "left_semi")
    )
    models = table_models.select(*file_models.columns).union(
        file_models.filter(col("input_ids").isNotNull())
    )
    return models.withColumn(
        "frame", coalesce("frame", frame_spec_to_struct(FrameSpec()))
    )


def forecast_next_minute(
    cells: DataFrame,
    entries: DataFrame,
    saved_models: DataFrame,
    warehouse: Warehouse,
    now: datetime,
) -> DataFrame:
    """Store and return each target's forecast for the minute after ``now``.

    Overwrites existing forecasts for that minute. Targets without a usable model are written to
    the unserved targets table.
    """
    forecast_ts = _next_step(now, MINUTE)
    forecasts = scoring.forecast(
        registry.current_models(entries, saved_models), cells, forecast_ts
    )
    unserved_targets = registry.unserved_targets(entries, saved_models)
    return _store_forecasts(forecasts, {forecast_ts}, unserved_targets, warehouse)


def forecast_next_step(
    store: CellStore, warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Forecast like ``forecast_next_minute``, using the warehouse's registry and any frame spec.

    Each model forecasts the first step after ``now``, as defined by the frame spec saved with it.
    """
    entries = registry.current_entries(warehouse.table(layouts.REGISTRY).read())
    registered_models = load_registered_models(entries, warehouse).drop("as_of")
    target_paths = entries.select("target_id", "model_path")
    models = materialize(target_paths.join(registered_models, "model_path", "left"))
    forecasts = [empty_dataframe(warehouse.spark, layouts.FORECASTS.schema)]
    forecast_times, is_valid = set(), lit(False)
    for frame_row in models.agg(collect_set("frame")).first()[0]:
        spec = FrameSpec(*frame_row)
        forecast_ts = _next_step(now, spec.step)
        is_valid_for_spec = (
            col("frame") == frame_spec_to_struct(spec)
        ) & is_valid_model(spec)
        cells = store.cells(forecast_ts - spec.reach).filter(
            col("minute_ts") <= clock.timestamp_literal(now)
        )
        spec_forecasts = scoring.forecast(
            models.filter(is_valid_for_spec), cells, forecast_ts, spec=spec
        )
        forecasts.append(spec_forecasts.drop("fresh"))
        forecast_times = forecast_times | {forecast_ts}
        is_valid = is_valid | is_valid_for_spec
    reason = when(col("frame").isNull(), "missing").otherwise("unsound")
    unserved_targets = models.filter(~is_valid.eqNullSafe(True)).withColumn(
        "reason", reason
    )
    forecast_times = forecast_times or {_next_step(now, MINUTE)}
    return _store_forecasts(
        reduce(DataFrame.union, forecasts), forecast_times, unserved_targets, warehouse
    )


def forecast_with_fallback(
    cells: DataFrame,
    target_inputs: DataFrame,
    models: DataFrame,
    pooled_model: DataFrame,
    warehouse: Warehouse,
    now: datetime,
) -> DataFrame:
    """Store and return a forecast for each target, using the best available ``source``.

    The fallback order is ``model`` (the target's own), ``pooled`` (the single row of
    ``pooled_model``, if the feature count matches), ``persistence`` (the latest speed class), then
    ``none``. Overwrites existing forecasts for that minute.
    """
    forecast_ts = _next_step(now, MINUTE)
    target_models = models.select(
        "target_id", *registry.MODEL_COLUMNS, lit("model").alias("model_path")
    )
    weights = pooled_model.select("weights").scalar()
    fallback_models = (
        target_inputs.join(target_models, "target_id", "left_anti")
        .select(
            "target_id", "input_ids", weights.alias("weights"), lit(None), lit("pooled")
        )
        .filter(size("input_ids") * LAGS == size(col("weights")[0]))
    )
    serving_models = materialize(
        target_models.join(target_inputs, "target_id", "left_semi").union(
            fallback_models
        )
    )
    model_forecasts = scoring.forecast(serving_models, cells, forecast_ts)
    unserved_targets = target_inputs.join(serving_models, "target_id", "left_anti")
    latest_class = max_by(speed_class(mean_speed()), "minute_ts").alias("latest")
    past_cells = cells.filter(col("minute_ts") < clock.timestamp_literal(forecast_ts))
    # Aggregate first: the join would shuffle every cell once the targets are too big to broadcast.
    latest_by_target = past_cells.groupBy(col("monitor_id").alias("target_id")).agg(
        latest_class
    )
    source = when(col("latest").isNull(), "none").otherwise("persistence")
    forecasts = (
        model_forecasts.select(
            "target_id", col("model_path").alias("source"), "predicted_class"
        )
        .union(
            unserved_targets.join(latest_by_target, "target_id", "left").select(
                "target_id", source, "latest"
            )
        )
        .withColumn("forecast_ts", clock.timestamp_literal(forecast_ts))
        .withColumn("congested", is_congested(col("predicted_class")))
    )
    table = warehouse.table(layouts.FALLBACK_FORECASTS)
    table.revise(table.read_at(forecast_ts), forecasts)
    return table.read_at(forecast_ts)


def record_accuracy(
    cells: DataFrame,
    entries: DataFrame,
    saved_models: DataFrame,
    warehouse: Warehouse,
    measured_at: datetime,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Upsert each current model's accuracy since training into the metrics table and return it."""
    models = registry.current_models(entries, saved_models)
    metrics = evaluation.accuracy_since_training(models, cells, min_accuracy)
    table = warehouse.table(layouts.MODEL_METRICS)
    table.upsert(
        metrics.withColumn("measured_at", clock.timestamp_literal(measured_at))
    )
    return table.read_at(measured_at)


def _next_step(now: datetime, step: int) -> datetime:
    return clock.floor_time(now, step) + timedelta(seconds=step)


def _store_forecasts(
    forecasts: DataFrame,
    forecast_times: set[datetime],
    unserved_targets: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    table = warehouse.table(layouts.FORECASTS)

    def read_forecasts() -> DataFrame:
        return reduce(DataFrame.union, map(table.read_at, forecast_times))

    run_concurrently(
        warehouse.spark,
        lambda: table.revise(read_forecasts(), forecasts),
        lambda: warehouse.table(layouts.UNSERVED_TARGETS).replace(unserved_targets),
    )
    return read_forecasts()
