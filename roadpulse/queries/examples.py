"""Queries for targets, their related monitors and training examples."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions import clock
from roadpulse.learning import classifiers
from roadpulse.operators import (
    feature_stats,
    frames,
    relations,
    splits,
    training_logs,
    windows,
)
from roadpulse.plans import features
from roadpulse.queries.inputs import Inputs
from roadpulse.settings import DAY, MINUTE, FrameSpec, TrainingSpec
from roadpulse.sources.warehouse import Warehouse


def validate_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each target's list of related monitors and count those with no data."""
    inputs = Inputs(spark, data_dir)
    return relations.check_targets(
        inputs["model_targets"], inputs["monitor_relations"], inputs.cells()
    )


def select_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets that can be modelled, each with its input monitors in feature order."""
    return Inputs(spark, data_dir).lists()


def default_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each numbered monitor's default input list: itself and two IDs on either side."""
    return relations.build_default_lists(Inputs(spark, data_dir).cells())


def read_related_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's cells for each target's related monitors, by input list position."""
    inputs = Inputs(spark, data_dir)
    today_cells = inputs.cells(since=clock.floor_time(inputs.now(), DAY))
    return relations.related_cells(inputs.lists(), today_cells)


def training_examples(
    spark: SparkSession, data_dir: str, spec: TrainingSpec = TrainingSpec()
) -> DataFrame:
    """Build the last hour's examples: three minutes of lagged speeds, labelled by the next class."""
    inputs = Inputs(spark, data_dir)
    now = inputs.now()
    recent_cells = inputs.cells(since=spec.first_cell(now))
    examples = frames.examples_between(
        inputs.lists(), recent_cells, spec.first_label(now), now
    )
    return examples.select(*frames.EXAMPLE_COLUMNS)


def labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the last hour's examples to ``pyspark.ml`` types, returning vectors as arrays."""
    vectors = classifiers.to_labelled_vectors(training_examples(spark, data_dir))
    return vectors.withColumn("features", vector_to_array("features"))


def align_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the last hour's examples to one row per feature, with its monitor and minute."""
    return frames.explode_features(
        training_examples(spark, data_dir), Inputs(spark, data_dir).lists()
    )


def history_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build examples from the full history and store them as a feature table."""
    inputs = Inputs(spark, data_dir)
    examples = frames.build_examples(inputs.lists(), inputs.cells())
    return features.store_examples(
        examples, Warehouse.scratch(spark, "features")
    ).read()


def coarse_step_examples(
    spark: SparkSession, data_dir: str, step: int = 5 * MINUTE, lags: int = 6
) -> DataFrame:
    """Build examples directly from readings, by default with five-minute steps and six lags."""
    inputs = Inputs(spark, data_dir)
    series = windows.tumbling_series(inputs.readings(), step)
    examples = frames.build_examples(inputs.lists(), series, FrameSpec(step, lags))
    return examples.select(*frames.EXAMPLE_COLUMNS)


def export_example_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all examples as lines in the training log format and read them back."""
    inputs = Inputs(spark, data_dir)
    output_dir = Warehouse.scratch(spark, "export").path("example_lines")
    features.export_lines(
        frames.build_examples(inputs.lists(), inputs.cells()), output_dir
    )
    return features.read_export(spark, output_dir)


def import_training_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the examples in legacy training logs, each with the accuracy of its log block."""
    return training_logs.parse_logs(Inputs(spark, data_dir)["training_logs"])


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to a deterministic 60/40 train/test split."""
    inputs = Inputs(spark, data_dir)
    return splits.split_by_hash(splits.target_labels(inputs.lists(), inputs.cells()))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the latest examples for testing, keeping training labels out of test features."""
    inputs = Inputs(spark, data_dir)
    return splits.split_by_time(splits.target_labels(inputs.lists(), inputs.cells()))


def trainable_targets(
    spark: SparkSession, data_dir: str, spec: TrainingSpec = TrainingSpec()
) -> DataFrame:
    """Check whether each target has both training and test examples in the last hour."""
    inputs = Inputs(spark, data_dir)
    labels = splits.target_labels(
        inputs.lists(), inputs.cells(since=spec.first_label(inputs.now()))
    )
    return splits.count_split_sizes(inputs.lists(), splits.split(labels, spec))


def label_distribution(
    spark: SparkSession, data_dir: str, spec: TrainingSpec = TrainingSpec()
) -> DataFrame:
    """Compare each target's speed class distribution in the training hour with its full history."""
    inputs = Inputs(spark, data_dir)
    return splits.compute_label_distribution(
        inputs.lists(), inputs.cells(), spec.first_label(inputs.now())
    )


def feature_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing rate and summary statistics of observed values per target and feature."""
    inputs = Inputs(spark, data_dir)
    return feature_stats.profile_features(inputs.lists(), inputs.cells())


def neighbour_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each target's speed with its related monitors' at lags of one to three minutes."""
    inputs = Inputs(spark, data_dir)
    return feature_stats.lag_correlations(inputs.lists(), inputs.cells())


def suggest_related_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an input list for each target from its four most predictive nearby monitors."""
    inputs = Inputs(spark, data_dir)
    return feature_stats.best_predictors(
        inputs.lists(), inputs["monitor_relations"], inputs.cells()
    )
