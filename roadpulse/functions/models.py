"""Model naming, validation, accuracy threshold checks and a deterministic train/test split."""

from dataclasses import astuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    isnan,
    lit,
    md5,
    size,
    struct,
    unix_seconds,
)

from roadpulse.functions import clock
from roadpulse.settings import MIN_ACCURACY, FrameSpec, TrainingSpec

# Registry path prefix for models that are stored as table rows.
MODEL_FOLDER = "/roads/models"
# Schema of the ``FrameSpec`` that a model was trained with. Null means the default spec.
FRAME_SCHEMA = (
    "struct<step: int, lags: int, missing: double, class_width: int, n_classes: int>"
)


def model_name(target_id: Column, as_of: Column) -> Column:
    """Build the model version name ``model<target id>_<yyyyMMddHHmmss>``."""
    return concat(lit("model"), target_id, lit("_"), clock.format_timestamp(as_of))


def model_path(target_id: Column, as_of: Column, folder: str = MODEL_FOLDER) -> Column:
    """Build the path under which a model version is saved and registered."""
    return concat(lit(f"{folder}/"), model_name(target_id, as_of))


def frame_spec_to_struct(spec: FrameSpec) -> Column:
    """Convert a ``FrameSpec`` to the struct that is saved with a model."""
    return struct(*map(lit, astuple(spec))).cast(FRAME_SCHEMA)


def exceeds_min_accuracy(
    accuracy: Column, min_accuracy: float = MIN_ACCURACY
) -> Column:
    """Check whether accuracy is strictly above the threshold; false for null and NaN.

    NaN is excluded explicitly because Spark orders it above any number.
    """
    return accuracy.isNotNull() & ~isnan(accuracy) & (accuracy > min_accuracy)


def is_valid_model(spec: FrameSpec = FrameSpec()) -> Column:
    """Check whether a saved model has a finite weight for every class and input feature."""
    n_inputs = size("input_ids")
    weights = col("weights")
    intercepts = col("intercepts")
    is_valid = (
        (n_inputs >= 1)
        & (size(weights) == spec.n_classes)
        & forall(weights, lambda row: _is_finite_array(row, n_inputs * spec.lags))
        & (intercepts.isNull() | _is_finite_array(intercepts, spec.n_classes))
    )
    return coalesce(is_valid, lit(False))


def is_training_example(
    target_id: Column, label_ts: Column, spec: TrainingSpec = TrainingSpec()
) -> Column:
    """Check whether an example belongs to the training set.

    Unlike ``randomSplit``, hashing the key gives the same assignment regardless of partitioning,
    task retries or the other examples in the dataset.
    """
    key = concat_ws("|", lit(str(spec.seed)), target_id, unix_seconds(label_ts))
    return conv(md5(key).substr(1, 8), 16, 10).cast("long") % 100 < spec.train_percent


def _is_finite_array(values: Column, expected_size: Column | int) -> Column:
    return (size(values) == expected_size) & forall(
        values, lambda x: F.abs(x) < float("inf")
    )
