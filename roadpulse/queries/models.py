"""Queries for the model registry, forecasting and model evaluation."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

from roadpulse.functions import clock
from roadpulse.operators import evaluation, registry, scoring
from roadpulse.plans import serving, training
from roadpulse.queries.inputs import Inputs
from roadpulse.session import new_folder
from roadpulse.settings import FrameSpec
from roadpulse.sources import model_files
from roadpulse.sources.warehouse import Warehouse


def forecast_next_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each target's next-minute speed class and congestion with its registered model."""
    data = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "forecast")
    now = data.now()
    recent_df = data.cells(since=now - FrameSpec().reach)
    registry_df = data["model_registry"]
    models_df = data["saved_models"]
    return serving.forecast_next_minute(
        recent_df, registry_df, models_df, warehouse, now
    )


def recursive_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 5
) -> DataFrame:
    """Forecast ``horizon`` minutes ahead, feeding all targets' predictions back in as inputs."""
    data = Inputs(spark, data_dir)
    now = data.now()
    recent_df = data.cells(since=now - FrameSpec().reach)
    return scoring.forecast_ahead(data.models(), recent_df, now, horizon)


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each target's full history with its current model."""
    scored_df = _scored_history(Inputs(spark, data_dir))
    return scored_df.select(
        "target_id", "label_ts", "label", "prediction", "probability"
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current model's accuracy over its target's full history."""
    scored_df = _scored_history(Inputs(spark, data_dir))
    return evaluation.with_accuracy(
        evaluation.count_correct_predictions(scored_df, "target_id")
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current models' predicted probabilities with their observed accuracy."""
    return evaluation.compute_calibration(_scored_history(Inputs(spark, data_dir)))


def evaluate_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each current model's accuracy since training and flag models that need retraining."""
    data = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "metrics")
    registry_df = data["model_registry"]
    models_df = data["saved_models"]
    metrics_df = serving.record_accuracy(
        data.cells(), registry_df, models_df, warehouse, datetime.now(UTC)
    )
    return metrics_df.drop("measured_at")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide confusion matrix of speed classes for the current models."""
    return evaluation.compute_confusion_matrix(_scored_history(Inputs(spark, data_dir)))


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per current model and class; accuracy hides missed jams."""
    return evaluation.precision_and_recall(_scored_history(Inputs(spark, data_dir)))


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily accuracy using the model that was registered at each point in time."""
    data = Inputs(spark, data_dir)
    return evaluation.backtest(
        data["model_registry"], data["saved_models"], data.cells()
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved versions of each target's model on the last 24 hours of data."""
    data = Inputs(spark, data_dir)
    day_ago = data.now() - timedelta(days=1)
    recent_df = data.cells(since=day_ago - FrameSpec().reach)
    in_eval_window = col("label_ts") > clock.timestamp_literal(day_ago)
    return evaluation.rank_versions(
        data["model_registry"], data["saved_models"], recent_df, in_eval_window
    )


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-target accuracy for three naive baselines that a trained model should beat."""
    data = Inputs(spark, data_dir)
    return evaluation.evaluate_baselines(data.lists(), data.cells())


def gate_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the accuracy gate to recorded runs and report each target's failure streak."""
    return registry.apply_accuracy_gate(Inputs(spark, data_dir)["model_evaluations"])


def register_accepted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted runs to the registry and return each target's current entry."""
    data = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "registry")
    registry_table = training.import_registry(data["model_registry"], warehouse)
    training.register_evaluations(data["model_evaluations"], warehouse)
    origin = when(col("eval_id").isNull(), "registry").otherwise("evaluation")
    current_df = registry.current_entries(registry_table.read())
    return current_df.select(
        "target_id", "as_of", "model_path", "accuracy", origin.alias("origin")
    )


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered model's serving period and whether it was a regression."""
    return registry.serving_periods(Inputs(spark, data_dir)["model_registry"])


def audit_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling paths and invalid or orphaned models; save and register are separate writes."""
    data = Inputs(spark, data_dir)
    return registry.audit_model_paths(data["model_registry"], data["saved_models"])


def outdated_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serving models whose target's input monitor list has changed since training."""
    data = Inputs(spark, data_dir)
    return registry.find_changed_inputs(data.models(), data.lists())


def monitor_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each current model's accuracy loss from an outage of one of its input monitors."""
    data = Inputs(spark, data_dir)
    return scoring.outage_impact(data.models(), data.cells())


def relocate_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy valid models to a new directory and return each registry entry's status and model."""
    data = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "relocation")
    registry_df = data["model_registry"]
    models_df = data["saved_models"]
    updated_registry = training.relocate_models(
        registry_df, models_df, new_folder(spark, "models"), warehouse
    )
    old_paths_df = registry_df.select("entry_id", col("model_path").alias("old_path"))
    paths_df = updated_registry.read().join(old_paths_df, "entry_id")
    is_moved = col("model_path") != col("old_path")
    loaded_df = model_files.load_models(
        paths_df.filter(is_moved).select("model_path").distinct()
    )
    skip_reasons_df = models_df.select(
        col("model_path").alias("old_path"), lit("unsound").alias("why")
    )
    return (
        paths_df.join(loaded_df, "model_path", "left")
        .join(skip_reasons_df, "old_path", "left")
        .select(
            *("entry_id", "target_id", "as_of", "old_path"),
            coalesce(when(is_moved, "moved"), "why", lit("missing")).alias("status"),
            when(is_moved, substring_index("model_path", "/", -1)).alias("new_name"),
            *registry.MODEL_COLUMNS,
        )
    )


def _scored_history(data: Inputs) -> DataFrame:
    return scoring.score_history(data.models(), data.cells())
