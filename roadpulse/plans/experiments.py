"""Jobs that fit models on all history to compare methods. Models are saved but never registered."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size

from roadpulse.functions import clock
from roadpulse.learning import classifiers, jam_warning, regression
from roadpulse.operators import frames, splits
from roadpulse.plans.training import save_classifiers, overwrite_run
from roadpulse.session import materialize
from roadpulse.settings import FitSpec
from roadpulse.sources import layouts
from roadpulse.sources.warehouse import Warehouse

STANDARD_LIST_SIZE = 5
# Clean data converges in about ten iterations; each fault code in the examples adds a few more.
_CONVERGENCE_MAX_ITER = 1000


def regularized_spec(penalty: float, fit_intercept: bool = True) -> FitSpec:
    """Return a regularized ``FitSpec`` with enough iterations to converge."""
    return FitSpec(fit_intercept, penalty, _CONVERGENCE_MAX_ITER, tolerance=1e-3)


TUNING_GRID = tuple(
    regularized_spec(penalty, intercept)
    for intercept in (True, False)
    for penalty in (0.01, 0.1, 1.0)
)


def tune_on_last_day(
    input_lists: DataFrame,
    cells: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    specs: Sequence[FitSpec] = TUNING_GRID,
) -> DataFrame:
    """Run a grid search per target, evaluate on the last day, and save the ``chosen`` model."""
    examples = splits.hold_out_last_day(frames.build_examples(input_lists, cells), now)
    fits = classifiers.fit_groups(
        materialize(examples.drop("mean_speed")), "target_id", specs
    )
    fits = materialize(classifiers.mark_best_fits(fits))
    save_classifiers(
        fits.filter("chosen"),
        input_lists,
        warehouse.table(layouts.CANDIDATE_MODELS),
        now,
    )
    return fits


def replay_hourly_training(
    input_lists: DataFrame, cells: DataFrame, spec: FitSpec = FitSpec()
) -> DataFrame:
    """Backtest hourly retraining per target: fit on each hour and evaluate on the next."""
    examples = splits.split_by_hour(frames.build_examples(input_lists, cells))
    return classifiers.fit_single_chunk_groups(
        examples, ["target_id", "hour_start"], [spec]
    )


def fit_speed_models(
    input_lists: DataFrame, cells: DataFrame, warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Fit and save a speed regression model per target, and evaluate it on the last day."""
    examples = splits.hold_out_last_day(frames.build_examples(input_lists, cells), now)
    fits = materialize(regression.fit_speeds(examples))
    models = fits.join(input_lists, "target_id").withColumn(
        "as_of", clock.timestamp_literal(now)
    )
    warehouse.table(layouts.SPEED_MODELS).merge(models)
    return fits


def fit_pooled(
    input_lists: DataFrame, cells: DataFrame, warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Fit one classifier to convergence for all targets with a standard input count, and save it.

    Returns the saved model and its metrics as one row, or no rows if either split is empty.
    """
    standard_lists = input_lists.filter(size("input_ids") == STANDARD_LIST_SIZE)
    examples = splits.split_by_hash(frames.build_examples(standard_lists, cells))
    pooled_examples = materialize(
        examples.drop("target_id", "mean_speed").withColumn("pool", lit(0))
    )
    fit = classifiers.fit_groups(
        pooled_examples, "pool", [FitSpec(max_iterations=_CONVERGENCE_MAX_ITER)]
    )
    pooled_model = fit.withColumnRenamed("train_objective", "train_loss")
    return overwrite_run(layouts.POOLED_MODELS, pooled_model, warehouse, now)


def fit_jam_warning(
    input_lists: DataFrame, cells: DataFrame, model_dir: str, now: datetime
) -> DataFrame:
    """Fit the jam warning model on all but the last day, and save it to a new directory.

    Returns the reloaded model's probabilities for the last day.
    """
    features = materialize(jam_warning.build_jam_features(input_lists, cells))
    jam_warning.fit_warning_model(
        features.filter(jam_warning.is_labelled_before_last_day(now))
    ).save(model_dir)
    last_day = features.filter(jam_warning.is_labelled_in_last_day(now))
    return jam_warning.predict_jam_probability(PipelineModel.load(model_dir), last_day)
