"""Labels and train/test splits. The ``side`` column holds each example's split."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    floor,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from roadpulse.functions import clock
from roadpulse.functions.models import is_training_example
from roadpulse.functions.speeds import mean_speed, speed_class
from roadpulse.operators.cells import deduplicate_cells, hourly_counts
from roadpulse.operators.columns import explode_range
from roadpulse.operators.relations import of_targets
from roadpulse.session import materialize
from roadpulse.settings import DAY, HOUR, N_CLASSES, FrameSpec, TrainingSpec

TRAIN, TEST, GAP = "train", "test", "gap"


def target_labels(input_lists: DataFrame, cells: DataFrame) -> DataFrame:
    """Return ``target_id``, ``label_ts`` and ``label`` for each example, without features."""
    return of_targets(deduplicate_cells(cells), input_lists).select(
        "target_id",
        col("minute_ts").alias("label_ts"),
        speed_class(mean_speed()).alias("label"),
    )


def split(examples: DataFrame, spec: TrainingSpec = TrainingSpec()) -> DataFrame:
    """Add the ``side`` column using the split method configured in ``spec``."""
    return (split_by_time if spec.chronological else split_by_hash)(examples, spec)


def split_by_hash(
    examples: DataFrame, spec: TrainingSpec = TrainingSpec()
) -> DataFrame:
    """Assign a deterministic, pseudo-random train/test split."""
    return examples.withColumn(
        "side",
        _split_name(is_training_example(col("target_id"), col("label_ts"), spec)),
    )


def split_by_time(
    examples: DataFrame, spec: TrainingSpec = TrainingSpec()
) -> DataFrame:
    """Assign each target's earliest examples to the training set and its latest to the test set.

    Examples after the cutoff whose frames overlap a training label go to ``gap`` to avoid leakage.
    """
    # Use daily counts to find the cutoff day, so only that day has to be sorted.
    with_day = materialize(
        examples.withColumn("day", clock.period_index("label_ts", DAY))
    )
    target_window = Window.partitionBy("target_id")
    n_train = floor(F.sum("count").over(target_window) * spec.train_percent / 100)
    n_earlier = F.sum("count").over(target_window.orderBy("day")) - col("count")
    cutoff_days = (
        with_day.groupBy("target_id", "day")
        .count()
        .withColumn("n_wanted", n_train - n_earlier)
        .filter(col("n_wanted").between(1, col("count")))
    )
    row_number = F.row_number().over(
        Window.partitionBy("target_id", "day").orderBy("label_ts")
    )
    cutoffs = (
        with_day.join(cutoff_days, ["target_id", "day"])
        .withColumn("number", row_number)
        .filter(col("number") == col("n_wanted"))
        .select("target_id", col("label_ts").alias("cut"))
    )
    since_cutoff = clock.seconds_between("cut", "label_ts")
    split_name = when(since_cutoff <= 0, TRAIN).when(
        since_cutoff <= spec.frame.reach.total_seconds(), GAP
    )
    return with_day.join(cutoffs, "target_id", "left").select(
        *examples.columns, split_name.otherwise(TEST).alias("side")
    )


def hold_out_last_day(examples: DataFrame, now: datetime) -> DataFrame:
    """Assign examples less than 24 hours old at ``now`` to test, and the rest to training."""
    age = clock.seconds_between("label_ts", clock.timestamp_literal(now))
    return examples.withColumn("side", _split_name(age >= DAY))


def split_by_hour(
    examples: DataFrame, frame_spec: FrameSpec = FrameSpec()
) -> DataFrame:
    """Build walk-forward splits for hourly retraining, keyed by each run's ``hour_start``.

    An example is test data for its own hour, and training data for the next hour if it falls
    within the lookback window.
    """
    hour = clock.period_start("label_ts", HOUR)
    assignments = array(
        struct(hour.alias("hour_start"), lit(TEST).alias("side")),
        struct(
            clock.add_seconds(hour, HOUR).alias("hour_start"), lit(TRAIN).alias("side")
        ),
    )
    in_lookback = (
        clock.seconds_into_period("label_ts", HOUR)
        >= (frame_spec.lags - 1) * frame_spec.step
    )
    return examples.select("*", inline(assignments)).filter(
        (col("side") == TEST) | in_lookback
    )


def count_split_sizes(input_lists: DataFrame, examples: DataFrame) -> DataFrame:
    """Return the train and test sizes per target, and whether both sets are non-empty.

    Targets without examples are included.
    """
    is_training = col("side") == TRAIN
    sizes = examples.groupBy("target_id").agg(
        count_if(is_training).alias("n_train"),
        count_if(col("side") == TEST).alias("n_test"),
        size(collect_set(when(is_training, col("label")))).alias("n_train_classes"),
    )
    return (
        input_lists.select("target_id")
        .join(sizes, "target_id", "left")
        .fillna(0)
        .withColumn("trainable", (col("n_train") > 0) & (col("n_test") > 0))
    )


def compute_label_distribution(
    input_lists: DataFrame, cells: DataFrame, recent_from: datetime
) -> DataFrame:
    """Return class counts and proportions per target, overall and since ``recent_from``."""
    is_recent = col("minute_ts") >= clock.timestamp_literal(recent_from)
    counts = (
        hourly_counts(
            cells, speed_class(mean_speed()).alias("label"), is_recent.alias("recent")
        )
        .groupBy(col("monitor_id").alias("target_id"), "label")
        .agg(
            F.sum("n_cells").alias("n_history"),
            F.sum(when(col("recent"), col("n_cells"))).alias("n_recent"),
        )
    )
    classes = input_lists.select(
        "target_id", explode_range(0, N_CLASSES - 1).alias("label")
    )
    target_window = Window.partitionBy("target_id")
    shares = {
        f"share_{period}": try_divide(
            f"n_{period}", F.sum(f"n_{period}").over(target_window)
        )
        for period in ("history", "recent")
    }
    return (
        classes.join(counts, ["target_id", "label"], "left")
        .fillna(0)
        .withColumns(shares)
    )


def _split_name(is_training: Column) -> Column:
    return when(is_training, TRAIN).otherwise(TEST)
