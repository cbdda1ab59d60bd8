"""The model registry: an append-only history of the pointer from each target to its model.

The latest entry is active, even if an older model was more accurate. If its model is missing or
invalid, the target is not served; there is no fallback to older entries.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    coalesce,
    col,
    count,
    first,
    floor,
    isnan,
    lead,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    when,
)

from roadpulse.functions import clock
from roadpulse.functions.models import (
    is_valid_model,
    model_name,
    model_path,
    exceeds_min_accuracy,
)
from roadpulse.operators.ordered import (
    assign_range_chunks,
    row_count,
    with_running_aggregates,
)
from roadpulse.settings import DAY, MIN_ACCURACY, MINUTE

MODEL_COLUMNS = ["input_ids", "weights", "intercepts"]
_ID_BUCKETS = 1024


def latest_entries(registry: DataFrame, *key: str) -> DataFrame:
    """Return the latest entry per ``key`` by ``as_of``, breaking ties by highest ``entry_id``."""
    entry = struct(*(name for name in registry.columns if name not in key))
    latest = max_by(entry, struct("as_of", "entry_id")).alias("entry")
    return registry.groupBy(*key).agg(latest).select(*key, "entry.*")


def current_entries(registry: DataFrame) -> DataFrame:
    """Return the active entry for each target."""
    return latest_entries(registry, "target_id")


def entries_active_since(registry: DataFrame, start: datetime) -> DataFrame:
    """Return the entries that are active at or after ``start``."""
    is_earlier = col("as_of") < clock.timestamp_literal(start)
    return current_entries(registry.filter(is_earlier)).unionByName(
        registry.filter(~is_earlier)
    )


def with_models(df: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Inner join to valid models on ``model_path``, adding the model columns and ``trained_at``."""
    valid_models = saved_models.filter(is_valid_model()).select(
        "model_path", col("as_of").alias("trained_at"), *MODEL_COLUMNS
    )
    return df.join(valid_models, "model_path")


def current_models(registry: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Return the model currently serving each target."""
    return with_models(
        current_entries(registry).select("target_id", "model_path"), saved_models
    )


def unserved_targets(registry: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Return targets whose current model is ``missing`` or invalid (``unsound``)."""
    reason = when(col("sound").isNull(), "missing").when(~col("sound"), "unsound")
    return (
        current_entries(registry)
        .join(_model_validity(saved_models), "model_path", "left")
        .select("target_id", "model_path", reason.alias("reason"))
        .dropna(subset="reason")
    )


def find_changed_inputs(models: DataFrame, lists: DataFrame) -> DataFrame:
    """Find models whose inputs differ from their target's list, with the added and dropped ids.

    If both are empty, only the order or the duplicates have changed.
    """
    current_lists = lists.withColumnRenamed("input_ids", "listed_ids")

    def diff_ids(left: str, right: str) -> Column:
        return sort_array(array_compact(array_except(left, right)))

    return (
        models.join(current_lists, "target_id")
        .filter(col("input_ids") != col("listed_ids"))
        .select(
            "target_id",
            "model_path",
            diff_ids("listed_ids", "input_ids").alias("added_ids"),
            diff_ids("input_ids", "listed_ids").alias("dropped_ids"),
        )
    )


def audit_model_paths(registry: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Return the ``status`` of every saved or registered model path."""
    entry_counts = registry.groupBy("model_path").agg(count("*").alias("n_entries"))
    current = current_entries(registry).select(
        "model_path", lit(True).alias("is_current")
    )
    status = (
        when(col("sound").isNull(), "missing")
        .when(~col("sound"), "unsound")
        .when(col("n_entries") == 0, "unregistered")
        .when(col("is_current"), "serving")
        .otherwise("superseded")
    )
    return (
        entry_counts.join(current.distinct(), "model_path", "left")
        .join(_model_validity(saved_models), "model_path", "full")
        .fillna({"n_entries": 0, "is_current": False})
        .select("model_path", "n_entries", "is_current", status.alias("status"))
    )


def serving_periods(registry: DataFrame) -> DataFrame:
    """Return each entry's validity interval (SCD type 2), with no gaps or overlaps per target."""
    versions = assign_range_chunks(
        latest_entries(registry, "target_id", "as_of"), ["target_id", "as_of"]
    )
    history = with_running_aggregates(
        versions,
        ["target_id"],
        col("chunk"),
        ["as_of"],
        before={
            "n_before": row_count(),
            "previous": (F.max, struct("as_of", "accuracy")),
        },
        after={"valid_to": (F.min, col("as_of"))},
    )
    previous_accuracy = col("previous.accuracy")
    is_downgrade = ~isnan(previous_accuracy) & (col("accuracy") < previous_accuracy)
    return history.select(
        "target_id",
        col("as_of").alias("valid_from"),
        "valid_to",
        (col("n_before") + 1).cast("int").alias("version_no"),
        "model_path",
        "accuracy",
        coalesce(is_downgrade, lit(False)).alias("is_downgrade"),
    )


def split_blocks_by_model(
    registry: DataFrame, blocks: DataFrame, block_minutes: int
) -> DataFrame:
    """Split each target's ``block`` of minutes at model changes, using an as-of join.

    Each segment has the ``model_path`` active from ``first_offset`` up to ``end_offset``. An entry
    takes effect in the first minute that starts after its ``as_of``. Entries and block starts are
    unioned into one timeline, so cost scales with the sum of their counts rather than the product.
    """
    effective = registry.withColumn("minute", clock.period_index("as_of", MINUTE) + 1)
    changes = latest_entries(effective, "target_id", "minute")
    block_starts = blocks.select(
        "target_id", (col("block") * block_minutes).alias("minute")
    )
    timeline = (
        changes.select("target_id", "minute", "model_path")
        .unionByName(
            block_starts.withColumn("asked", lit(True)), allowMissingColumns=True
        )
        .groupBy("target_id", "minute")
        .agg(F.max("model_path").alias("model_path"), F.max("asked").alias("asked"))
    )
    change = when(col("model_path").isNotNull(), struct("minute", "model_path"))
    day = floor(col("minute") * MINUTE / DAY)
    filled = with_running_aggregates(
        timeline, ["target_id"], day, ["minute"], {"last": (F.max, change)}
    )
    segments = filled.select(
        "target_id",
        floor(col("minute") / block_minutes).alias("block"),
        pmod("minute", lit(block_minutes)).alias("first_offset"),
        coalesce("model_path", "last.model_path").alias("model_path"),
        "asked",
    )
    block_window = Window.partitionBy("target_id", "block").orderBy("first_offset")
    bounded = segments.withColumns(
        {
            "end_offset": lead("first_offset", 1, block_minutes).over(block_window),
            "asked": first("asked").over(block_window),
        }
    )
    return bounded.filter("asked").drop("asked")


def apply_accuracy_gate(
    evaluations: DataFrame, min_accuracy: float = MIN_ACCURACY
) -> DataFrame:
    """Flag accepted evaluations, name their models and count consecutive failures per target."""
    accepted = exceeds_min_accuracy(col("accuracy"), min_accuracy).alias("accepted")
    runs = evaluations.select("eval_id", "target_id", "as_of", accepted).distinct()
    key = ["target_id"]
    chunk = col("chunk")
    order = ["as_of", "eval_id"]
    chunked = assign_range_chunks(runs, key + order)
    numbered = with_running_aggregates(chunked, key, chunk, order, {"n": row_count()})
    passed_index = when(col("accepted"), col("n"))
    with_last_passed = with_running_aggregates(
        numbered, key, chunk, order, {"last_passed": (F.max, passed_index)}
    )
    name = model_name(col("target_id"), col("as_of"))
    return with_last_passed.select(
        *runs.columns,
        when(col("accepted"), name).alias("model_name"),
        (col("n") - coalesce(passed_index, "last_passed", lit(-1))).alias(
            "failures_in_a_row"
        ),
    )


def unregistered_runs(
    evaluations: DataFrame, registry: DataFrame, min_accuracy: float = MIN_ACCURACY
) -> DataFrame:
    """Build entries for accepted evaluations that are not yet registered or superseded.

    A rerun for the same target and time has a higher ``eval_id`` and supersedes earlier runs.
    """
    run_key = ["target_id", "as_of"]
    registered = registry.groupBy(*run_key).agg(F.max("eval_id").alias("merged_id"))
    return (
        evaluations.filter(exceeds_min_accuracy(col("accuracy"), min_accuracy))
        .groupBy(*run_key)
        .agg(
            F.max("eval_id").alias("eval_id"),
            max_by("accuracy", "eval_id").alias("accuracy"),
        )
        .join(registered, run_key, "left")
        .filter(col("merged_id").isNull() | (col("eval_id") > col("merged_id")))
        .withColumn("model_path", model_path(col("target_id"), col("as_of")))
        .drop("merged_id")
    )


def with_entry_ids(entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Assign new entries (one per target and time) unique ids above the registry's maximum.

    Each hash bucket is numbered independently, with a stride equal to the bucket count, so no
    single task has to process all entries.
    """
    bucket = pmod(F.hash("target_id", "as_of"), lit(_ID_BUCKETS))
    row_number = F.row_number().over(
        Window.partitionBy(bucket).orderBy("target_id", "as_of")
    )
    max_id = registry.agg(coalesce(F.max("entry_id"), lit(0))).scalar()
    return entries.withColumn(
        "entry_id", max_id + row_number.cast("long") * _ID_BUCKETS - bucket
    )


def _model_validity(saved_models: DataFrame) -> DataFrame:
    return saved_models.select("model_path", is_valid_model().alias("sound"))
