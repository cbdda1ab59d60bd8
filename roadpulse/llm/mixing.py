"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Targets specify only marginals. Iterative proportional fitting (raking) converts them into one
sampling probability per combination of values, changing the corpus's joint distribution as little
as possible. Each observed combination is a *cell*. When the cells table is small enough to
broadcast, only token totals are shuffled and documents are sampled map-side.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    least,
    lit,
    lower,
    map_contains_key,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from roadpulse.llm.plumbing import nest_row, literal_map, unnest_row
from roadpulse.operators.skew import find_hot_keys, salted_join
from roadpulse.session import materialize, shared_folder
from roadpulse.sources import folders

# Relative weights of a column's values. In a mapping, the None key covers null and unlisted values.
# A DataFrame has one (``value``, ``weight``) row for each value to sample, including null.
Weights = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Weights]

DIMENSIONS = ("source", "lang", "topic")
# Above these cell counts, raking and the document join use shuffle joins, with the same results.
CELLS_PER_TASK = 1_000_000
MAX_BROADCAST_CELLS = 100_000
MAX_SWEEPS = 2000
_TOLERANCE = 1e-9
_MAX_SCALE = 1e12
# Share assigned to values with no tokens, since a zero weight would exclude their documents.
_NEGLIGIBLE_FRACTION = 1e-12

DEFAULT_TOPIC = "general"
# Keywords used to classify documents by topic.
TOPIC_KEYWORDS = {
    "computing": "algorithm compiler database password server software token".split(),
    "finance": "bank dividend inflation investor loan mortgage revenue".split(),
    "health": "clinical diagnosis disease patient symptoms therapy vaccine".split(),
    "legal": "copyright court lawsuit liability license plaintiff statute".split(),
    "science": "experiment galaxy hypothesis molecule physics species theorem".split(),
    "sport": "championship coach football league olympic stadium tournament".split(),
}


def with_tokens_and_topic(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` columns to a corpus that lacks them.

    Tokens are runs of letters and digits. The topic with the most distinct keyword matches in the
    full text is chosen, with ties broken by name. Null texts and texts with no matches get
    ``general``. Existing columns with these names are overwritten.
    """
    text = lower(coalesce(col("text").cast("string"), lit("")))
    vocabulary = lit([word for words in keywords.values() for word in words])
    rows = nest_row(
        docs, words=regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    ).withColumns(
        {
            "n_tokens": size("words").cast("long"),
            "found": array_intersect("words", vocabulary),
        }
    )
    scores = [
        struct((-size(array_intersect("found", lit(list(words))))), lit(topic))
        for topic, words in keywords.items()
    ]
    topic = when(size("found") > 0, array_min(array(scores))["col2"]).otherwise(
        DEFAULT_TOPIC
    )
    return unnest_row(rows.withColumn("topic", topic), "n_tokens", "topic")


def sample_to_targets(
    docs: DataFrame,
    targets: Targets | None = None,
    token_share: float = 0.6,
    seed: int = 0,
) -> DataFrame:
    """Sample about ``token_share`` of ``n_tokens`` to match the targets, adding ``probability``.

    Targets default to ``tempered_targets`` over source, language and topic. Sampling is without
    replacement: a value with too few tokens is kept in full, and its shortfall is redistributed.

    Sampling depends only on ``seed`` and ``doc_id`` (or ``text`` if the id is null), so it is
    deterministic and duplicate rows are kept or dropped together. Null or negative token counts
    are treated as zero. All columns are preserved, but an existing ``probability`` is overwritten.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    token_sum = F.sum(greatest(col("n_tokens").cast("long"), lit(0))).alias("n_tokens")
    totals = materialize(docs.groupBy(*(targets or DIMENSIONS)).agg(token_sum))
    targets = targets or tempered_targets(totals)
    sample_rates = calibrate_probabilities(totals, targets, token_share)
    doc_hash = xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), col("text")))
    uniform_draw = shiftrightunsigned(doc_hash, 11) / 2**53
    rows = nest_row(docs, combination=_combination_key(targets), draw=uniform_draw)
    if sample_rates.count() <= MAX_BROADCAST_CELLS:
        joined = rows.join(broadcast(sample_rates), "combination")
    else:
        hot_keys = materialize(find_hot_keys(rows, "combination"))
        joined = salted_join(
            rows, sample_rates, ["combination"], spread_by=["draw"], hot=hot_keys
        )
    return unnest_row(joined.filter("draw < probability"), "probability")


def tempered_targets(
    docs: DataFrame, columns: Sequence[str] = DIMENSIONS, exponent: float = 0.7
) -> Targets:
    """Weight each value by its token share raised to ``exponent``, which upweights rare values.

    Every value, including null, gets its own weight regardless of frequency.
    """
    share = try_divide(F.sum("n_tokens"), docs.agg(F.sum("n_tokens")).scalar()).alias(
        "share"
    )
    weight = (
        when(col("share") > 0, col("share")).otherwise(_NEGLIGIBLE_FRACTION) ** exponent
    )
    return {
        column: docs.groupBy(col(column).cast("string").alias("value"))
        .agg(share)
        .select("value", weight.alias("weight"))
        for column in columns
    }


def calibrate_probabilities(
    docs: DataFrame, targets: Targets, token_share: float
) -> DataFrame:
    """Return ``n_tokens`` and the sampling ``probability`` for each observed ``combination``."""
    token_sum = coalesce(F.sum("n_tokens").cast("long"), lit(0)).alias("n_tokens")
    cells = materialize(
        docs.groupBy(_combination_key(targets).alias("combination")).agg(token_sum)
    )
    n_cells, n_tokens = cells.agg(count("*"), token_sum).first()
    weighted = _with_groups_and_weights(cells, targets, n_cells)
    budget = token_share * n_tokens
    if n_cells > CELLS_PER_TASK:
        with _temp_checkpointer(docs.sparkSession) as checkpoint:
            return _rake_with_joins(
                materialize(weighted), len(targets), budget, checkpoint
            )
    # Sort so that floating-point sums do not depend on the input partitioning.
    sorted_cells = weighted.repartition(1).sortWithinPartitions("combination")
    schema = "combination array<string>, n_tokens long, probability double"
    return materialize(
        sorted_cells.mapInArrow(partial(_rake_in_task, len(targets), budget), schema)
    )


def rake(
    tokens: np.ndarray,
    groups: np.ndarray,
    weights: Sequence[np.ndarray],
    budget: float,
    max_sweeps: int = MAX_SWEEPS,
) -> np.ndarray:
    """Fit a sampling probability per cell so that the expected marginals follow ``weights``.

    ``groups[d]`` holds each cell's index into ``weights[d]``. Each dimension in turn scales its
    groups to their targets (Deming and Stephan, 1940), with probabilities capped at 1. If the
    targets conflict, the last dimension is matched most closely.
    """
    scale = np.all(
        [weight[group] > 0 for weight, group in zip(weights, groups)], 0
    ).astype(float)
    target_marginals = [
        _allocate_capped_budget(
            weight, np.bincount(group, tokens * scale, len(weight)), budget
        )
        for weight, group in zip(weights, groups)
    ]
    for _ in range(max_sweeps):
        max_error = 0.0
        for group, target in zip(groups, target_marginals):
            expected = np.bincount(group, tokens * np.minimum(scale, 1), len(target))
            factor = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            scale = np.minimum(scale * factor[group], _MAX_SCALE)
            max_error = max(max_error, np.abs(factor - 1).max())
        if max_error < _TOLERANCE:
            break
    return np.minimum(scale, 1)


def _allocate_capped_budget(
    weight: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget in proportion to weight, capping each group at its available tokens."""
    is_capped = available == 0
    while not is_capped.all():
        tokens_per_weight = (budget - available[is_capped].sum()) / weight[
            ~is_capped
        ].sum()
        target = np.where(is_capped, available, weight * tokens_per_weight)
        if (target <= available).all():
            return target
        is_capped |= target > available
    return available


def _rake_in_task(
    n_dimensions: int, budget: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        cells = pa.Table.from_batches(batches)
        groups = []
        weights = []
        for d in range(n_dimensions):
            values = pc.list_element(cells["combination"], d).combine_chunks()
            codes = values.dictionary_encode(null_encoding="encode").indices.to_numpy()
            _, first_idx, group = np.unique(
                codes, return_index=True, return_inverse=True
            )
            groups.append(group)
            weights.append(cells[f"weight_{d}"].to_numpy()[first_idx])
        tokens = cells["n_tokens"].to_numpy().astype(float)
        probability = rake(tokens, np.array(groups), weights, budget)
        sample_rates = cells.select(["combination", "n_tokens"]).append_column(
            "probability", [probability]
        )
        yield from sample_rates.to_batches()


def _rake_with_joins(
    cells: DataFrame,
    n_dimensions: int,
    budget: float,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run the ``rake`` algorithm with DataFrame joins, so that it scales to any number of cells."""
    keys = [f"group_{d}" for d in range(n_dimensions)]
    hot_keys = {key: materialize(find_hot_keys(cells, key)) for key in keys}

    def join_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
        return salted_join(
            df, groups, [key], spread_by=["combination"], hot=hot_keys[key]
        )

    is_eligible = array_min(array(*(f"weight_{d}" for d in range(n_dimensions)))) > 0
    cells = initial_cells = cells.withColumn("scale", is_eligible.cast("double"))
    probability = least("scale", lit(1.0))
    expected = F.sum(col("n_tokens") * probability)
    for d, key in enumerate(keys):
        weight = first(f"weight_{d}").alias("weight")
        groups = materialize(
            initial_cells.groupBy(key).agg(weight, expected.alias("available"))
        )
        target = least(
            "available", col("weight") * _compute_tokens_per_weight(groups, budget)
        )
        cells = join_groups(cells, groups.select(key, target.alias(f"target_{d}")), key)
        cells = checkpoint(cells.drop(f"weight_{d}"))
    scale = least(col("scale") * col("factor"), lit(_MAX_SCALE))
    for _ in range(MAX_SWEEPS):
        cells, max_error = cells.withColumn("before", col("scale")), 0.0
        for d, key in enumerate(keys):
            factor = coalesce(try_divide(first(f"target_{d}"), expected), lit(1.0))
            factors = materialize(cells.groupBy(key).agg(factor.alias("factor")))
            cells = checkpoint(
                join_groups(cells, factors, key)
                .withColumn("scale", scale)
                .drop("factor")
            )
            max_error = max(
                max_error, factors.agg(F.max(F.abs(col("factor") - 1))).first()[0]
            )
        # With conflicting targets the error never reaches zero, so also stop once cells converge.
        if (
            max_error < _TOLERANCE
            or cells.filter(~_has_converged(col("before"), col("scale"))).isEmpty()
        ):
            break
    return materialize(
        cells.select("combination", "n_tokens", probability.alias("probability"))
    )


def _has_converged(before: Column, after: Column) -> Column:
    """Check whether a scale is stable or saturated (rising beyond 1, or falling when near 0)."""
    is_saturated = when(after > before, before >= 1).otherwise(before < _TOLERANCE)
    return is_saturated | (F.abs(after - before) <= _TOLERANCE * before)


@contextmanager
def _temp_checkpointer(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints to a new temporary folder, retaining only the last two."""
    checkpoints: list[ExitStack] = []

    def checkpoint(df: DataFrame) -> DataFrame:
        checkpoints.append(stack.enter_context(ExitStack()))
        folder = checkpoints[-1].enter_context(
            folders.staging(spark, shared_folder(spark))
        )
        df.write.parquet(f"{folder}/rows")
        if len(checkpoints) > 2:
            checkpoints.pop(0).close()
        return spark.read.schema(df.schema).parquet(f"{folder}/rows")

    with ExitStack() as stack:
        yield checkpoint


def _compute_tokens_per_weight(groups: DataFrame, budget: float) -> float:
    """Find the tokens per unit ``weight`` that fill the budget, capping groups at ``available``."""
    rate, prev_n_uncapped = 0.0, None
    while True:
        is_capped = col("available") <= col("weight") * rate
        n_uncapped, uncapped_weight, capped_tokens = groups.agg(
            count_if(~is_capped),
            F.sum(when(~is_capped, col("weight"))),
            F.sum(when(is_capped, col("available")).otherwise(0)),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return rate
        rate = max(rate, (budget - capped_tokens) / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _with_groups_and_weights(
    cells: DataFrame, targets: Targets, n_cells: int
) -> DataFrame:
    """Add ``group_<d>`` and ``weight_<d>`` columns for every dimension ``d``."""
    # Wrap the value in an array to make the join key null-safe.
    group_cols = {
        f"group_{d}": array(col("combination")[d]) for d in range(len(targets))
    }
    cells = keyed_cells = cells.withColumns(group_cols)
    for d, (key, weights) in enumerate(zip(group_cols, targets.values())):
        if isinstance(weights, DataFrame):
            lookup = weights.select(
                array(col("value").cast("string")).alias(key), "weight"
            )
            if n_cells <= MAX_BROADCAST_CELLS:
                cells = cells.join(broadcast(lookup), key, "left")
            else:
                hot_keys = find_hot_keys(keyed_cells, key)
                cells = salted_join(
                    cells,
                    lookup,
                    [key],
                    "left",
                    spread_by=["combination"],
                    hot=hot_keys,
                )
            weight = coalesce(col("weight").cast("double"), lit(0.0))
        else:
            explicit_weight = try_element_at(_weights_to_map(weights), col(key)[0])
            weight = coalesce(explicit_weight, lit(float(weights.get(None, 0))))
        cells = cells.withColumn(f"weight_{d}", weight).drop("weight")
    return cells


def _weights_to_map(weights: Mapping[str | None, float]) -> Column:
    entries = {
        value: float(weight) for value, weight in weights.items() if value is not None
    }
    return literal_map(entries).cast("map<string, double>")


def _combination_key(targets: Targets) -> Column:
    """Build an array of the target columns' values, using null for values not in a mapping."""
    values = []
    for column, weights in targets.items():
        value = col(column).cast("string")
        if not isinstance(weights, DataFrame):
            value = when(map_contains_key(_weights_to_map(weights), value), value)
        values.append(value)
    return array(values)
