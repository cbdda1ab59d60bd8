"""Evaluate saved models and naive baseline forecasts against observed speed classes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    unix_micros,
    when,
)

from roadpulse.functions import clock
from roadpulse.functions.models import is_valid_model
from roadpulse.functions.speeds import speed_class
from roadpulse.operators.frames import Strips
from roadpulse.operators.ordered import (
    assign_range_chunks,
    row_count,
    with_running_aggregates,
)
from roadpulse.operators.registry import MODEL_COLUMNS, current_entries
from roadpulse.operators.scoring import score_as_served, score_history, score_versions
from roadpulse.settings import DAY, MIN_ACCURACY, MINUTE, N_CLASSES


def count_correct_predictions(
    scored: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Compute ``n_scored`` and ``n_correct`` per group from ``label`` and ``prediction``."""
    return scored.groupBy(*group_cols).agg(
        count("*").alias("n_scored"),
        count_if(col("label") == col("prediction")).alias("n_correct"),
    )


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` to prediction counts. Null counts become 0, and their accuracy is null."""
    filled = counts.fillna(0, ["n_scored", "n_correct"])
    return filled.withColumn("accuracy", try_divide("n_correct", "n_scored"))


def accuracy_since_training(
    models: DataFrame, cells: DataFrame, min_accuracy: float = MIN_ACCURACY
) -> DataFrame:
    """Compute each current model's accuracy since training and flag those that need retraining."""
    post_training = score_history(models, cells).filter(
        col("label_ts") > col("trained_at")
    )
    counts = models.select("target_id", "model_path").join(
        count_correct_predictions(post_training, "target_id"), "target_id", "left"
    )
    return with_accuracy(counts).withColumn(
        "needs_retraining", col("accuracy") <= min_accuracy
    )


def compute_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count the cells for every pair of true and predicted class."""
    pair_id = col("id").cast("int")
    class_pairs = scored.sparkSession.range(N_CLASSES**2, numPartitions=1).select(
        (pair_id / N_CLASSES).cast("int").alias("label"),
        (pair_id % N_CLASSES).alias("prediction"),
    )
    counts = scored.groupBy("label", "prediction").agg(count("*").alias("n_cells"))
    label_total = F.sum("n_cells").over(Window.partitionBy("label"))
    return (
        class_pairs.join(counts, ["label", "prediction"], "left")
        .fillna(0)
        .withColumn("share_of_label", try_divide("n_cells", label_total))
    )


def precision_and_recall(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per target for each observed or predicted class."""
    is_actual = col("label") == col("speed_class")
    is_predicted = col("prediction") == col("speed_class")
    counts = (
        scored.groupBy("target_id", "label", "prediction")
        .count()
        .withColumn(
            "speed_class", explode(array_distinct(array("label", "prediction")))
        )
        .groupBy("target_id", "speed_class")
        .agg(
            _count_where(is_actual).alias("n_actual"),
            _count_where(is_predicted).alias("n_predicted"),
            _count_where(is_actual & is_predicted).alias("n_correct"),
        )
    )
    return counts.withColumns(
        {
            "precision_score": try_divide("n_correct", "n_predicted"),
            "recall_score": try_divide("n_correct", "n_actual"),
            "f1_score": 2 * col("n_correct") / (col("n_actual") + col("n_predicted")),
        }
    )


def compute_calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Bin by predicted-class probability and compute each bin's mean probability and accuracy."""
    bin_index = least(floor(col("probability") * n_bins), lit(n_bins - 1))
    return scored.groupBy(bin_index.cast("int").alias("probability_band")).agg(
        count("*").alias("n_scored"),
        avg("probability").alias("mean_probability"),
        avg((col("label") == col("prediction")).cast("double")).alias("accuracy"),
    )


def backtest(
    registry: DataFrame, saved_models: DataFrame, cells: DataFrame
) -> DataFrame:
    """Compute daily accuracy per registered target, using the models that served it at the time."""
    strips = Strips.of(cells).stored()
    keys = ["target_id", "cell_date"]
    cell_counts = (
        strips.each_cell(strips.of_targets(registry.select("target_id").distinct()))
        .groupBy("target_id", clock.utc_date("minute_ts").alias("cell_date"))
        .agg(count("*").alias("n_cells"))
    )
    scored = score_as_served(registry, saved_models, strips)
    counts = count_correct_predictions(
        scored.withColumn("cell_date", clock.utc_date("label_ts")), *keys
    )
    daily_accuracy = with_accuracy(cell_counts.join(counts, keys, "left"))
    return daily_accuracy.withColumnRenamed("n_scored", "n_served")


def rank_versions(
    registry: DataFrame, saved_models: DataFrame, cells: DataFrame, time_filter: Column
) -> DataFrame:
    """Rank each target's valid models by their number of correct predictions.

    Only cells whose ``label_ts`` satisfies ``time_filter`` are counted.
    """
    valid_models = saved_models.filter(is_valid_model())
    scored = score_versions(
        valid_models.select("target_id", "model_path", *MODEL_COLUMNS), cells
    )
    current = current_entries(registry).select(
        "target_id", "model_path", lit(1).alias("current")
    )
    versions = with_accuracy(
        valid_models.select("model_path", "target_id", "as_of")
        .join(
            count_correct_predictions(scored.filter(time_filter), "model_path"),
            "model_path",
            "left",
        )
        .join(current, ["model_path", "target_id"], "left")
    ).withColumns({"by_hits": -col("n_correct"), "by_age": -unix_micros("as_of")})
    keys = ["target_id"]
    order_cols = ["by_hits", "by_age", "model_path"]
    chunked = assign_range_chunks(versions, keys + order_cols)
    return with_running_aggregates(
        chunked, keys, col("chunk"), order_cols, {"n_better": row_count()}
    ).select(
        "model_path",
        "target_id",
        "n_scored",
        "n_correct",
        "accuracy",
        (col("n_better") + 1).cast("int").alias("version_rank"),
        col("current").isNotNull().alias("is_current"),
    )


def evaluate_baselines(lists: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute majority-class, persistence and previous-day baseline accuracy per target."""
    strips = Strips.of(cells, lead=1)
    blocks = strips.of_targets(lists.select("target_id"))
    next_day = col("block") + DAY // (MINUTE * strips.block_steps)
    yesterday = blocks.select(
        "target_id", next_day.alias("block"), col("own").alias("yesterday")
    )
    label = speed_class(col("mean_speed"))
    per_class = (
        strips.each_cell(blocks.join(yesterday, ["target_id", "block"], "left"))
        .groupBy("target_id", label.alias("label"))
        .agg(
            count("*").alias("n"),
            count_if(label == speed_class(strips.earlier("own", 1))).alias(
                "n_persisted"
            ),
            count_if(label == speed_class(strips.earlier("yesterday", 0))).alias(
                "n_repeated"
            ),
        )
    )
    n_examples = F.sum("n")
    return per_class.groupBy("target_id").agg(
        n_examples.alias("n_examples"),
        max_by("label", struct("n", -col("label"))).alias("majority_class"),
        (F.max("n") / n_examples).alias("majority_accuracy"),
        (F.sum("n_persisted") / n_examples).alias("persistence_accuracy"),
        (F.sum("n_repeated") / n_examples).alias("yesterday_accuracy"),
    )


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
