"""End-to-end pipelines that produce forecasts from messages or cells."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from roadpulse.functions import clock
from roadpulse.operators import relations
from roadpulse.operators.scoring import ONE_MINUTE
from roadpulse.plans import serving, training
from roadpulse.settings import TrainingSpec
from roadpulse.sources import layouts
from roadpulse.sources.cell_stores import CellStore, SeriesStore
from roadpulse.sources.topics import Topic
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming import collector
from roadpulse.streaming.runner import DRAIN, await_streams


def collect_train_forecast(
    topic: Topic,
    targets: DataFrame,
    related_monitors: DataFrame,
    warehouse: Warehouse,
    spec: TrainingSpec = TrainingSpec(),
) -> DataFrame:
    """Drain the topic into the series, train on the last hour and forecast the next minute.

    On restart, the collector resumes from its checkpoint, and downstream stages are skipped if they
    already completed for the same latest minute. Returns one summary row per valid target.
    """
    await_streams(collector.collect_series(topic, warehouse, DRAIN))
    series = SeriesStore(warehouse)
    now = series.now()
    training.train_from_series(targets, related_monitors, warehouse, now, spec)
    if not warehouse.is_done("forecast", now):
        serving.forecast_next_step(series, warehouse, now)
        warehouse.mark_done("forecast", now)
    return _summarize_run(
        relations.usable_lists(targets, related_monitors), warehouse, now
    )


def train_and_forecast(
    store: CellStore,
    targets: DataFrame,
    related_monitors: DataFrame,
    warehouse: Warehouse,
    spec: TrainingSpec,
) -> DataFrame:
    """Train on the store's latest cells, then forecast with the registered models.

    Returns the run's fits, each with ``forecast_ts`` and, if it was accepted, ``predicted_class``.
    """
    now = store.now()
    recent_cells = store.cells(spec.first_cell(now))
    fits = training.train_and_register(
        recent_cells, targets, related_monitors, warehouse, now, spec
    )
    forecasts = serving.forecast_next_step(store, warehouse, now)
    predictions = forecasts.select(
        "target_id", lit(True).alias("accepted"), "predicted_class"
    )
    forecast_ts = clock.add_seconds(
        clock.period_start("as_of", spec.frame.step), spec.frame.step
    )
    fits_with_ts = fits.withColumn("forecast_ts", forecast_ts)
    return fits_with_ts.join(predictions, ["target_id", "accepted"], "left")


def _summarize_run(
    input_lists: DataFrame, warehouse: Warehouse, now: datetime
) -> DataFrame:
    forecast_ts = now + ONE_MINUTE
    examples = warehouse.table(layouts.RUN_EXAMPLES).read_at(now)
    fits = warehouse.table(layouts.EVALUATIONS).read_at(now)
    forecasts = warehouse.table(layouts.FORECASTS).read_at(forecast_ts)
    return (
        input_lists.join(examples.groupBy("target_id").count(), "target_id", "left")
        .join(fits, "target_id", "left")
        .join(forecasts, "target_id", "left")
        .select(
            "target_id",
            clock.timestamp_literal(forecast_ts).alias("forecast_ts"),
            coalesce("count", lit(0)).alias("n_examples"),
            "weights",
            "accuracy",
            "predicted_class",
        )
    )
