"""Jobs that train, save and register models."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from roadpulse.functions import clock
from roadpulse.functions.models import (
    frame_spec_to_struct,
    is_valid_model,
    model_name,
    model_path,
    exceeds_min_accuracy,
)
from roadpulse.learning.classifiers import fit_groups
from roadpulse.operators import frames, registry, relations, splits
from roadpulse.session import materialize, run_concurrently
from roadpulse.settings import MIN_ACCURACY, MINUTE, FrameSpec, TrainingSpec
from roadpulse.sources import layouts, model_files
from roadpulse.sources.tables import TableLayout, Table
from roadpulse.sources.warehouse import Warehouse


def import_registry(entries: DataFrame, warehouse: Warehouse) -> Table:
    """Initialize the warehouse's registry from ``entries`` if it does not exist yet."""
    table = warehouse.table(layouts.REGISTRY)
    if table.is_new():
        table.replace(entries.withColumn("eval_id", lit(None)))
    return table


def import_models(saved_models: DataFrame, warehouse: Warehouse) -> None:
    """Merge existing saved models into the warehouse, with nulls for their unknown settings."""
    null_settings = dict.fromkeys(["fit_intercept", "penalty", "frame"], lit(None))
    warehouse.table(layouts.MODELS).merge(saved_models.withColumns(null_settings))


def train_and_register(
    cells: DataFrame,
    targets: DataFrame,
    monitor_relations: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    spec: TrainingSpec = TrainingSpec(),
) -> DataFrame:
    """Fit and evaluate a model per target; save and register those above the accuracy threshold.

    Returns one row per fitted target. Writes are idempotent, and only models read back from
    storage are registered, so an interrupted run can be completed by rerunning it.
    """
    as_of = clock.floor_time(as_of, MINUTE)
    target_statuses = relations.target_lists(targets, monitor_relations)
    target_inputs = relations.usable_lists(targets, monitor_relations)

    unsplit_examples = frames.examples_between(
        target_inputs, cells, spec.first_label(as_of), as_of, spec.frame
    )
    examples = overwrite_run(
        layouts.RUN_EXAMPLES, splits.split(unsplit_examples, spec), warehouse, as_of
    )
    is_accepted = exceeds_min_accuracy(col("accuracy"), spec.min_accuracy)
    evaluation_columns = {
        "as_of": clock.timestamp_literal(as_of),
        "accepted": is_accepted,
    }
    fits = fit_groups(examples, "target_id", [spec.fit], spec.frame.n_classes)
    fits = materialize(fits.withColumns(evaluation_columns))

    reason = when(col("status") == "ok", "too_few_examples").otherwise(col("status"))
    skipped_targets = target_statuses.join(fits, "target_id", "left_anti").withColumn(
        "reason", reason
    )
    accepted_fits = fits.filter("accepted")
    run_concurrently(
        warehouse.spark,
        lambda: overwrite_run(
            layouts.SKIPPED_TARGETS, skipped_targets, warehouse, as_of
        ),
        lambda: overwrite_run(layouts.EVALUATIONS, fits, warehouse, as_of),
        lambda: _save_and_register(
            accepted_fits, target_inputs, warehouse, as_of, spec
        ),
    )

    name = model_name(col("target_id"), col("as_of"))
    return fits.withColumn("model_name", when(col("accepted"), name))


def train_from_series(
    targets: DataFrame,
    monitor_relations: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    spec: TrainingSpec = TrainingSpec(),
) -> None:
    """Train on the stored series, unless the run for ``as_of`` has already completed."""
    if not warehouse.is_done("training", as_of):
        cells = warehouse.table(layouts.SERIES).read(since=spec.first_cell(as_of))
        train_and_register(cells, targets, monitor_relations, warehouse, as_of, spec)
        warehouse.mark_done("training", as_of)


def save_classifiers(
    fits: DataFrame,
    target_inputs: DataFrame,
    table: Table,
    as_of: datetime,
    frame: FrameSpec = FrameSpec(),
) -> DataFrame:
    """Save one model per target with its settings and input order; return those at ``as_of``."""
    table.merge(
        _build_model_versions(fits, target_inputs, as_of, frame), clock.Span.at(as_of)
    )
    return table.read_at(as_of)


def relocate_models(
    entries: DataFrame, saved_models: DataFrame, output_dir: str, warehouse: Warehouse
) -> Table:
    """Copy every valid model to ``output_dir``, then write the registry with the new paths.

    Entries for missing or invalid models keep their paths. An interrupted run is safe to retry.
    """
    files = model_files.save_models(saved_models.filter(is_valid_model()), output_dir)
    updated_entries = entries.join(
        files.select("model_path", "file_path"), "model_path", "left"
    )
    if "eval_id" not in entries.columns:
        updated_entries = updated_entries.withColumn("eval_id", lit(None))
    table = warehouse.table(layouts.REGISTRY)
    table.merge(
        updated_entries.withColumn("model_path", coalesce("file_path", "model_path"))
    )
    return table


def overwrite_run(
    layout: TableLayout, rows: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Overwrite the table's rows for ``as_of`` with ``rows`` and read them back."""
    table = warehouse.table(layout)
    run_rows = rows.withColumn("as_of", clock.timestamp_literal(as_of))
    table.revise(table.read_at(as_of), run_rows)
    return table.read_at(as_of)


def register_evaluations(
    evaluations: DataFrame, warehouse: Warehouse, min_accuracy: float = MIN_ACCURACY
) -> None:
    """Add a registry entry for each accepted evaluation that is not registered yet."""
    table = warehouse.table(layouts.REGISTRY)
    existing_entries = table.read()
    new_runs = registry.unregistered_runs(evaluations, existing_entries, min_accuracy)
    table.upsert(registry.with_entry_ids(new_runs, existing_entries))


def _save_and_register(
    accepted_fits: DataFrame,
    target_inputs: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    spec: TrainingSpec,
) -> None:
    if spec.model_folder:
        versions = _build_model_versions(
            accepted_fits, target_inputs, as_of, spec.frame
        )
        files = model_files.save_models(versions, spec.model_folder)
        paths = files.select("target_id", "as_of", col("file_path").alias("model_path"))
        saved_models = model_files.load_models(paths)
    else:
        saved_models = save_classifiers(
            accepted_fits,
            target_inputs,
            warehouse.table(layouts.MODELS),
            as_of,
            spec.frame,
        )
    table = warehouse.table(layouts.REGISTRY)
    existing_entries = table.read()
    entry_columns = ["target_id", "as_of", "model_path", "accuracy"]
    new_entries = (
        saved_models.filter(is_valid_model(spec.frame))
        .join(accepted_fits.select("target_id", "accuracy"), "target_id")
        .join(existing_entries, entry_columns, "left_anti")
        .select(*entry_columns, lit(None).cast("long").alias("eval_id"))
    )
    table.upsert(registry.with_entry_ids(new_entries, existing_entries))


def _build_model_versions(
    fits: DataFrame, target_inputs: DataFrame, as_of: datetime, frame: FrameSpec
) -> DataFrame:
    as_of_col = clock.timestamp_literal(as_of)
    path = model_path(col("target_id"), as_of_col)
    version_columns = {
        "as_of": as_of_col,
        "model_path": path,
        "frame": frame_spec_to_struct(frame),
    }
    return fits.join(target_inputs, "target_id").withColumns(version_columns)
