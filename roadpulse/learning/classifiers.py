"""Speed-class models: one multinomial logistic regression per group of examples.

The input has ``label_ts``, ``label``, ``features`` and ``side`` (the train/test split). Each group
with both train and test examples yields one row per spec: its key and the ``FIT_SCHEMA`` columns.

Each group is split into *chunks* of bounded size, and each Newton step aggregates their partial
sums. One Spark job advances all groups and specs by a step. A single-chunk group needs no
aggregation, so it runs the same steps locally in one task.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    flatten,
    floor,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse.learning import arrays, softmax
from roadpulse.operators.columns import explode_range
from roadpulse.operators.splits import TEST, TRAIN
from roadpulse.session import materialize, task_count
from roadpulse.settings import N_CLASSES, FitSpec

# One fitted model. The objective is the mean training log loss plus the L2 penalty. Both
# accuracies use the test split; majority_accuracy always predicts the most common training label.
FIT_SCHEMA = (
    "n_train long, n_test long, fit_intercept boolean, penalty double, "
    "weights array<array<double>>, intercepts array<double>, train_objective double, "
    "accuracy double, majority_accuracy double"
)
# Feature values per chunk: 4 MB, or three weeks of per-minute examples for a standard target.
VALUES_PER_CHUNK = 500_000
# The task count scales with the input, so each task handles at most about this many chunks.
_CHUNKS_PER_TASK = 16
# Number of partial sums merged at each node of the tree aggregation.
_FAN_IN = 64


def fit_groups(
    examples: DataFrame,
    key: str,
    specs: Sequence[FitSpec],
    n_classes: int = N_CLASSES,
    chunk_values: int = VALUES_PER_CHUNK,
) -> DataFrame:
    """Fit groups of any size. ``examples`` is scanned repeatedly, so it should be materialized.

    ``chunk_values`` affects the models only through floating-point summation order.
    """
    is_train = col("side") == TRAIN
    n_features = size("features")
    group_stats = materialize(
        examples.groupBy(key).agg(
            F.sum(n_features).alias("n_values"),
            ceil(F.sum(n_features) / chunk_values).alias("n_chunks"),
            F.max(n_features).alias("n_slots"),
            collect_set(when(is_train, col("label"))).alias("labels"),
            (bool_or(is_train) & bool_or(col("side") == TEST)).alias("trainable"),
        )
    )
    is_multi_chunk = col("n_chunks") > 1
    parallelism = task_count(examples.sparkSession)
    single_chunk_values, multi_chunk_values = group_stats.agg(
        *(
            F.sum(when(cond, col("n_values")))
            for cond in (~is_multi_chunk, is_multi_chunk)
        )
    ).first()

    def count_tasks(n_values: int | None) -> int:
        return parallelism * math.ceil(
            (n_values or 1) / (parallelism * _CHUNKS_PER_TASK * chunk_values)
        )

    if not multi_chunk_values:
        return fit_single_chunk_groups(
            examples, [key], specs, n_classes, count_tasks(single_chunk_values)
        )
    # Shuffling by key would send a whole group to one task. Each multi-chunk group holds more than
    # a chunk of examples, so there are few enough keys to broadcast.
    multi_chunk_groups = group_stats.where(is_multi_chunk)
    single_chunk_examples = examples.join(
        broadcast(multi_chunk_groups.select(key)), key, "left_anti"
    )
    trainable = multi_chunk_groups.where("trainable")
    multi_chunk_fits = _fit_multi_chunk_groups(
        examples, trainable, key, specs, n_classes, count_tasks(multi_chunk_values)
    )
    return fit_single_chunk_groups(
        single_chunk_examples, [key], specs, n_classes, count_tasks(single_chunk_values)
    ).union(multi_chunk_fits)


def fit_single_chunk_groups(
    examples: DataFrame,
    key: Sequence[str],
    specs: Sequence[FitSpec],
    n_classes: int = N_CLASSES,
    n_tasks: int | None = None,
) -> DataFrame:
    """Fit groups that are known to be small, such as one hour of a target's examples."""

    def fit_chunk(row: dict, chunk: _Chunk) -> Iterator[dict]:
        for spec, model in zip(
            specs, softmax.fit_param_grid(chunk.x, chunk.y, n_classes, specs)
        ):
            yield row | chunk.outcome(model).as_fit(model, spec)

    chunks = _build_chunks(examples, key, n_tasks or task_count(examples.sparkSession))
    chunks = chunks.where((size("y") > 0) & (size("test_y") > 0))
    return _flat_map_chunks(
        chunks, fit_chunk, f"{chunks.select(*key).schema.toDDL()}, {FIT_SCHEMA}"
    )


def mark_best_fits(fits: DataFrame) -> DataFrame:
    """Mark each target's most accurate fit as ``chosen``, preferring the simpler model on ties."""
    rank_window = Window.partitionBy("target_id").orderBy(
        desc("accuracy"), desc("penalty"), "fit_intercept"
    )
    return fits.withColumn("chosen", row_number().over(rank_window) == 1)


def to_labelled_vectors(examples: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Convert examples to ``pyspark.ml`` format, with label metadata that covers unseen classes."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    converted = examples.withColumns(
        {"label": col("label").cast("double"), "features": array_to_vector("features")}
    )
    return converted.withMetadata("label", label_metadata)


class _Outcome(NamedTuple):
    """Additive evaluation statistics for a fitted model on a set of examples."""

    train_labels: np.ndarray
    test_labels: np.ndarray
    loss: float
    n_correct: int

    def plus(self, other: "_Outcome") -> "_Outcome":
        return _Outcome(*map(np.add, self, other))

    def as_fit(self, model: tuple[np.ndarray, np.ndarray], spec: FitSpec) -> dict:
        weights, intercepts = model
        n_train = self.train_labels.sum()
        n_test = self.test_labels.sum()
        return {
            "n_train": n_train,
            "n_test": n_test,
            "fit_intercept": spec.fit_intercept,
            "penalty": spec.penalty,
            "weights": list(weights),
            "intercepts": intercepts,
            "train_objective": self.loss / n_train
            + spec.penalty / 2 * np.square(weights).sum(),
            "accuracy": self.n_correct / n_test,
            "majority_accuracy": self.test_labels[self.train_labels.argmax()] / n_test,
        }


class _Chunk(NamedTuple):
    """Feature matrices ``(example, feature)`` and labels for the train and test splits."""

    x: np.ndarray
    y: np.ndarray
    test_x: np.ndarray
    test_y: np.ndarray

    def outcome(self, model: tuple[np.ndarray, np.ndarray]) -> _Outcome:
        weights, intercepts = model
        score = partial(softmax.class_scores, weights[None], intercepts[None])
        return _Outcome(
            np.bincount(self.y, minlength=len(weights)),
            np.bincount(self.test_y, minlength=len(weights)),
            softmax.log_losses(score(self.x.T[None]), self.y[None]).sum(),
            np.sum(score(self.test_x.T[None])[0].argmax(axis=0) == self.test_y),
        )


def _fit_multi_chunk_groups(
    examples: DataFrame,
    group_stats: DataFrame,
    key: str,
    specs: Sequence[FitSpec],
    n_classes: int,
    n_tasks: int,
) -> DataFrame:
    """Fit multi-chunk groups, caching chunks so steps shuffle only optimizer states and sums."""
    key_schema = examples.select(key).schema.toDDL()
    state_schema = f"{key_schema}, setting int, n_chunks long, search binary"

    def init_states(group: dict) -> Iterator[dict]:
        search = softmax.Search.start(group["labels"], n_classes, group["n_slots"])
        state = {"search": pickle.dumps(vars(search))}
        return (
            group | state | {"setting": spec_index} for spec_index in range(len(specs))
        )

    def compute_sums(row: dict, chunk: _Chunk) -> softmax.Sums:
        return _deserialize_search(row).measure(
            softmax.DesignMatrix(chunk.x, chunk.y), specs[row["setting"]]
        )

    def update_state(row: dict, sums: softmax.Sums) -> dict:
        search = _deserialize_search(row).advanced(sums, specs[row["setting"]])
        return {"search": pickle.dumps(vars(search)), "finished": search.finished}

    def evaluate_chunk(row: dict, chunk: _Chunk) -> _Outcome:
        return chunk.outcome(_deserialize_search(row).model())

    def build_fit_row(row: dict, metrics: _Outcome) -> dict:
        return metrics.as_fit(_deserialize_search(row).model(), specs[row["setting"]])

    group_examples = examples.join(broadcast(group_stats.select(key, "n_chunks")), key)
    chunk_id = pmod(xxhash64("label_ts", "features"), col("n_chunks"))
    chunks = _build_chunks(
        group_examples.withColumn("chunk", chunk_id), [key, "chunk"], n_tasks
    ).persist()
    aggregate = partial(
        _aggregate_chunk_terms,
        chunks,
        key,
        n_tasks,
        group_stats.agg(F.max("n_chunks")).first()[0] or 1,
    )
    try:
        active, finished = _flat_map_rows(group_stats, init_states, state_schema), []
        while not (finished and active.isEmpty()):
            updated = aggregate(
                active,
                compute_sums,
                softmax.Sums,
                update_state,
                f"{state_schema}, finished boolean",
            )
            finished.append(updated.where("finished").drop("finished"))
            active = updated.where("NOT finished").drop("finished")
        final_states = reduce(DataFrame.union, finished)
        return aggregate(
            final_states,
            evaluate_chunk,
            _Outcome,
            build_fit_row,
            f"{key_schema}, {FIT_SCHEMA}",
        )
    finally:
        chunks.unpersist()


def _aggregate_chunk_terms(
    chunks: DataFrame,
    key: str,
    n_tasks: int,
    most_chunks: int,
    searches: DataFrame,
    term: Callable[[dict, _Chunk], tuple],
    kind: type,
    conclude: Callable[[dict, tuple], dict],
    schema: str,
) -> DataFrame:
    """For each search, tree-aggregate ``term`` over its group's chunks, then apply ``conclude``."""
    partial_schema = f"{searches.schema.toDDL()}, chunk long, sum binary"

    def serialize_sum(_: dict, total: tuple) -> dict:
        return {"sum": pickle.dumps(tuple(total))}

    def aggregate_level(
        partials: DataFrame, finalize: Callable, output_schema: str
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = None
            for row in (row for batch in batches for row in batch.to_pylist()):
                partial_sum = kind(*pickle.loads(row["sum"]))
                total = total.plus(partial_sum) if total else partial_sum
            yield pa.RecordBatch.from_pylist([row | finalize(row, total)], arrow_schema)

        nodes = partials.withColumn("chunk", floor(col("chunk") / _FAN_IN))
        return nodes.groupBy(key, "setting", "chunk").applyInArrow(
            merge_partials, output_schema
        )

    def compute_partial(row: dict, chunk: _Chunk) -> list[dict]:
        return [row | serialize_sum(row, term(row, chunk))]

    chunk_states = searches.withColumn("chunk", explode_range(0, col("n_chunks") - 1))
    chunk_states = chunk_states.repartition(n_tasks, key, "chunk")
    joined = chunks.join(chunk_states.hint("shuffle_hash"), [key, "chunk"])
    partials = _flat_map_chunks(joined, compute_partial, partial_schema)
    while most_chunks > _FAN_IN:
        partials, most_chunks = (
            aggregate_level(partials, serialize_sum, partial_schema),
            most_chunks / _FAN_IN,
        )
    return materialize(aggregate_level(partials, conclude, schema))


def _deserialize_search(row: dict) -> softmax.Search:
    return softmax.Search(**pickle.loads(row["search"]))


def _build_chunks(examples: DataFrame, key: Sequence[str], n_tasks: int) -> DataFrame:
    """Build one row per ``key`` with the ``_Chunk`` fields flattened in a deterministic order."""

    def collect_split(name: str) -> Column:
        example = when(col("side") == name, struct("label_ts", "label", "features"))
        return sort_array(collect_list(example)).alias(name)

    train, test = col(TRAIN), col(TEST)
    fields = flatten(train.features), train.label, flatten(test.features), test.label
    splits = (
        examples.repartition(n_tasks, *key)
        .groupBy(*key)
        .agg(collect_split(TRAIN), collect_split(TEST))
    )
    return splits.select(*key, *fields).toDF(*key, *_Chunk._fields)


def _flat_map_chunks(chunks: DataFrame, action: Callable, schema: str) -> DataFrame:
    """Flat-map ``action(row, chunk)`` over the chunks, where ``row`` holds the other columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_columns, output_rows = [
                arrays.Ragged.of(batch[name]) for name in _Chunk._fields
            ], []
            for i, row in enumerate(batch.drop_columns(_Chunk._fields).to_pylist()):
                x, y, test_x, test_y = (column[i] for column in chunk_columns)
                shape = -1, (len(x) + len(test_x)) // (len(y) + len(test_y))
                output_rows += action(
                    row, _Chunk(x.reshape(shape), y, test_x.reshape(shape), test_y)
                )
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return chunks.mapInArrow(map_batches, schema)


def _flat_map_rows(rows: DataFrame, action: Callable, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = [
                output_row for row in batch.to_pylist() for output_row in action(row)
            ]
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return rows.mapInArrow(map_batches, schema)
