"""Model training queries: the production training run and experiments on the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from roadpulse.learning import clustering
from roadpulse.operators import profiles, registry
from roadpulse.plans import chain, experiments, serving, training
from roadpulse.queries.inputs import Inputs
from roadpulse.session import new_folder, run_concurrently
from roadpulse.settings import HOUR, MINUTE, FrameSpec, TrainingSpec
from roadpulse.sources import layouts
from roadpulse.sources.cell_stores import PackedStore
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming import collector
from roadpulse.streaming.runner import DRAIN, await_streams

_SIZES = ("n_train", "n_test")


def train_target_models(
    spark: SparkSession, data_dir: str, spec: TrainingSpec = TrainingSpec()
) -> DataFrame:
    """Fit a classifier per target on the last hour; save and register those above min accuracy."""
    fits, _ = _train(spark, data_dir, spec)
    return fits.select(
        "target_id", "as_of", *_SIZES, "weights", "accuracy", "accepted", "model_name"
    )


def register_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training and return each target's current registry entry, whether new or unchanged."""
    _, warehouse = _train(spark, data_dir)
    current_entries = registry.current_entries(warehouse.table(layouts.REGISTRY).read())
    return current_entries.select("target_id", "as_of", "model_path", "accuracy")


def messages_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages, train, register and forecast the next minute from a cold start."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "chain")
    targets = inputs["model_targets"]
    monitor_relations = inputs["monitor_relations"]
    return chain.collect_train_forecast(
        inputs.topic(), targets, monitor_relations, warehouse
    )


def train_from_collected_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into the key-value store, train on its last two hours, save model files, forecast."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "collected")
    collector.adopt_packed_store(inputs["packed_cells"], warehouse)
    await_streams(collector.collect_packed(inputs.topic(), warehouse, DRAIN))
    spec = TrainingSpec(lookback=2 * HOUR, model_folder=new_folder(spark, "models"))
    targets = inputs["model_targets"]
    monitor_relations = inputs["monitor_relations"]
    fits = chain.train_and_forecast(
        PackedStore(warehouse), targets, monitor_relations, warehouse, spec
    )
    return fits.select(
        "target_id", "as_of", *_SIZES, "weights", "accuracy", "predicted_class"
    )


def custom_frame_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and forecast with five-minute steps, six lags and six classes of 20 km/h."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "custom-frame")
    frame = FrameSpec(
        step=5 * MINUTE, lags=6, missing=-5.0, class_width=20, n_classes=6
    )
    spec = TrainingSpec(
        lookback=None, frame=frame, model_folder=new_folder(spark, "models")
    )
    targets = inputs["model_targets"]
    monitor_relations = inputs["monitor_relations"]
    fits = chain.train_and_forecast(inputs, targets, monitor_relations, warehouse, spec)
    return fits.select(
        "target_id", "forecast_ts", *_SIZES, "weights", "accuracy", "predicted_class"
    )


def fit_target_classifiers(
    spark: SparkSession, data_dir: str, penalty: float = 0.01
) -> DataFrame:
    """Fit a regularized classifier on each target's history and evaluate it on the last day."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "classifiers")
    specs = [experiments.regularized_spec(penalty)]
    fits = experiments.tune_on_last_day(
        inputs.lists(), inputs.cells(), warehouse, inputs.now(), specs
    )
    return fits.select(
        "target_id", *_SIZES, "weights", "intercepts", "train_objective", "accuracy"
    )


def tune_target_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each target's intercept and penalty hyperparameters by accuracy on the last day."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "tuning")
    fits = experiments.tune_on_last_day(
        inputs.lists(), inputs.cells(), warehouse, inputs.now()
    )
    return fits.select(
        "target_id",
        "fit_intercept",
        "penalty",
        *_SIZES,
        "train_objective",
        "accuracy",
        "chosen"
    )


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hourly retraining: fit each target on one hour and forecast the next."""
    inputs = Inputs(spark, data_dir)
    return experiments.replay_hourly_training(inputs.lists(), inputs.cells()).select(
        "target_id", "hour_start", *_SIZES, "weights", "accuracy", "majority_accuracy"
    )


def fit_pooled_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one classifier across all targets, as a fallback for those without an accepted model."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "pooled")
    return experiments.fit_pooled(
        inputs.lists(), inputs.cells(), warehouse, inputs.now()
    ).drop("as_of")


def forecast_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every valid target using its own model, the pooled model or its latest class."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "fallback")
    target_inputs = inputs.lists()
    cells = inputs.cells()
    now = inputs.now()
    pooled_model = experiments.fit_pooled(target_inputs, cells, warehouse, now)
    forecasts = serving.forecast_with_fallback(
        cells, target_inputs, inputs.models(), pooled_model, warehouse, now
    )
    weights = when(col("source") == "pooled", pooled_model.select("weights").scalar())
    return forecasts.withColumn("pooled_weights", weights)


def fit_speed_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of each target's next speed in km/h and report its RMSE on the last day."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "regression")
    fits = experiments.fit_speed_models(
        inputs.lists(), inputs.cells(), warehouse, inputs.now()
    )
    return fits.select("target_id", *_SIZES, "train_rmse", "test_rmse", "baseline_rmse")


def fit_jam_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability of a jam within five minutes; score each target's last day of cells."""
    inputs = Inputs(spark, data_dir)
    model_dir = new_folder(spark, "jam-warning")
    return experiments.fit_jam_warning(
        inputs.lists(), inputs.cells(), model_dir, inputs.now()
    )


def cluster_monitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster monitors by speed class distribution into eight groups that could share a model."""
    return clustering.cluster_profiles(
        profiles.class_profiles(Inputs(spark, data_dir).cells())
    )


def _train(
    spark: SparkSession, data_dir: str, spec: TrainingSpec = TrainingSpec()
) -> tuple[DataFrame, Warehouse]:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "training")
    now, _ = run_concurrently(
        spark,
        inputs.now,
        lambda: training.import_registry(inputs["model_registry"], warehouse),
    )
    recent_cells = inputs.cells(since=spec.first_cell(now))
    targets = inputs["model_targets"]
    monitor_relations = inputs["monitor_relations"]
    return (
        training.train_and_register(
            recent_cells, targets, monitor_relations, warehouse, now, spec
        ),
        warehouse,
    )
