"""Build lagged feature vectors and labelled examples from a target's related monitors.

A *frame* is the feature vector of a monitor list at one time step: the monitors' mean speeds over
the preceding ``lags`` steps, oldest step first and then in list order. Gaps keep their slots.

Joining cell by cell would shuffle every cell ``lags`` times for each list containing its monitor.
Instead, time is split into *blocks*, and a monitor's speeds in a block are packed into one array, a
*strip*, with ``lags`` steps of lookback. Only strips are joined and shuffled; frames are sliced
from them at the very end. No group is larger than one list in one block.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    flatten,
    floor,
    get,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    when,
)

from roadpulse.functions import clock
from roadpulse.functions.speeds import mean_speed, speed_class
from roadpulse.operators.cells import between, resample_cells
from roadpulse.operators.columns import explode_range
from roadpulse.operators.skew import find_hot_keys, salted_join
from roadpulse.session import materialize, repartition_for_compute
from roadpulse.settings import LAGS, MINUTE, FrameSpec

BLOCK_STEPS = 30
EXAMPLE_COLUMNS = ["target_id", "label_ts", "label", "features"]


@dataclass(frozen=True)
class Strips:
    """Time series packed into one ``strip`` array per ``monitor_id`` and ``block``.

    Each strip starts with ``lead`` steps of lookback. A step without a cell is null.
    """

    rows: DataFrame
    lead: int
    step: int
    block_steps: int

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        lead: int = LAGS,
        step: int = MINUTE,
        block_steps: int = BLOCK_STEPS,
        values: Sequence[str] = ("mean_speed",),
    ) -> "Strips":
        """Pack cells into strips in one shuffle, concatenating strips for multiple ``values``."""
        index = col("index")
        blocks = explode_range(
            floor(index / block_steps), floor((index + lead) / block_steps)
        )
        indexed = (
            cells.withColumn("mean_speed", mean_speed())
            .select(
                "monitor_id",
                clock.period_index("minute_ts", step).alias("index"),
                *values,
            )
            .withColumn("block", blocks)
            .withColumn("place", index - col("block") * block_steps + lead)
        )
        # Fixed-width aggregates stay in whole-stage codegen; collect_list is many times slower.
        agg_sql = ", ".join(
            f"max({value}) FILTER (WHERE place = {position})"
            for value in values
            for position in range(lead + block_steps)
        )
        rows = indexed.groupBy("monitor_id", "block").agg(
            expr(f"array({agg_sql})").alias("strip")
        )
        return cls(rows, lead, step, block_steps)

    @property
    def length(self) -> int:
        """The number of steps in a strip."""
        return self.lead + self.block_steps

    def stored(self) -> "Strips":
        """Return a materialized copy, so a plan that reuses the strips computes them only once."""
        return replace(self, rows=materialize(self.rows))

    def as_own(self) -> DataFrame:
        """Return the rows with columns renamed to ``target_id``, ``block`` and ``own``."""
        return self.rows.toDF("target_id", "block", "own")

    def of_targets(self, targets: DataFrame) -> DataFrame:
        """Join each target's strips as ``own``, also matching on ``block`` if present."""
        join_keys = [name for name in ("target_id", "block") if name in targets.columns]
        return targets.join(self.as_own(), join_keys)

    def beside(
        self, df: DataFrame, salt_cols: Sequence[str], hubs: DataFrame
    ) -> DataFrame:
        """Left-join ``strip`` on ``monitor_id`` and ``block``, salting the hot keys in ``hubs``."""
        join_keys = ["monitor_id", "block"]
        return salted_join(
            df, self.rows, join_keys, "left", spread_by=salt_cols, hot=hubs
        )

    def gathered(
        self, blocks: DataFrame, keys: Sequence[str], hubs: DataFrame
    ) -> DataFrame:
        """Collect the strips for each row's ``input_ids``, in order, into an ``inputs`` column.

        ``keys`` and ``block`` identify a row. Its other columns are kept only at the first
        position, so wide columns such as weights are not shuffled once per input.
        """
        group_cols = [*keys, "block"]
        passthrough = struct(
            *(name for name in blocks.columns if name not in group_cols)
        )
        exploded = blocks.select(
            *group_cols,
            passthrough.alias("rest"),
            posexplode("input_ids").alias("pos", "monitor_id"),
        ).withColumn("rest", when(col("pos") == 0, col("rest")))
        null_strip = array_repeat(lit(None).cast("double"), self.length)
        indexed_strip = struct("pos", coalesce("strip", null_strip).alias("strip"))
        return (
            repartition_for_compute(self.beside(exploded, keys, hubs), *group_cols)
            .groupBy(*group_cols)
            .agg(
                first("rest", ignorenulls=True).alias("rest"),
                sort_array(collect_list(indexed_strip))["strip"].alias("inputs"),
            )
            .select(*group_cols, "rest.*", "inputs")
        )

    def each_cell(self, blocks: DataFrame, strip_col: str = "own") -> DataFrame:
        """Explode strips to one row per cell, with ``offset``, ``minute_ts`` and ``mean_speed``."""
        block_values = F.slice(strip_col, self.lead + 1, self.block_steps)
        return (
            blocks.select("*", posexplode(block_values).alias("offset", "mean_speed"))
            .filter(col("mean_speed").isNotNull())
            .withColumn("minute_ts", self.step_start())
        )

    def step_start(self) -> Column:
        """Return the timestamp of a row's ``offset`` within its ``block``."""
        index = col("block") * self.block_steps + col("offset")
        return timestamp_seconds(index * self.step)

    def earlier(self, strip_col: str, lag: Column | int) -> Column:
        """Return the value ``lag`` steps (at most ``lead``) before ``offset``; null if missing."""
        return get(strip_col, col("offset") + self.lead - lag)


def find_hot_monitors(lists: DataFrame) -> DataFrame:
    """Return the monitors that appear in enough lists to require salted joins."""
    return find_hot_keys(
        lists.select(explode("input_ids").alias("monitor_id")), "monitor_id"
    )


def build_examples(
    lists: DataFrame,
    cells: DataFrame,
    spec: FrameSpec = FrameSpec(),
    block_steps: int = BLOCK_STEPS,
    hubs: DataFrame | None = None,
) -> DataFrame:
    """Build one example per target cell, with its class as ``label`` and frame as ``features``.

    The label is derived from ``mean_speed``. If ``lists`` has a ``block`` column, only those blocks
    are built. For repeated calls, precompute ``find_hot_monitors(lists)`` and pass it as ``hubs``.
    """
    strips = Strips.of(cells, spec.lags, spec.step, block_steps)
    targets = lists.select(
        *(c for c in ("target_id", "block", "input_ids") if c in lists.columns)
    )
    hubs = find_hot_monitors(lists) if hubs is None else hubs
    blocks = strips.gathered(strips.of_targets(targets), ["target_id"], hubs)
    width = col("width")

    def speeds_at(position: Column) -> Column:
        return transform(
            "inputs", lambda strip: coalesce(strip[position], lit(spec.missing))
        )

    grid = flatten(transform(sequence(lit(0), lit(strips.length - 1)), speeds_at))
    grids = blocks.withColumn("width", size("input_ids")).withColumn("grid", grid)
    return strips.each_cell(grids).select(
        "target_id",
        col("minute_ts").alias("label_ts"),
        speed_class(col("mean_speed"), spec.class_width, spec.n_classes).alias("label"),
        F.slice("grid", col("offset") * width + 1, width * spec.lags).alias("features"),
        "mean_speed",
    )


def examples_between(
    lists: DataFrame,
    cells: DataFrame,
    start: datetime | None,
    end: datetime,
    spec: FrameSpec = FrameSpec(),
) -> DataFrame:
    """Build examples labelled from ``start`` through ``end``, using only the required cells."""
    resampled = resample_cells(
        between(cells, start and start - spec.reach, end), spec.step
    )
    examples = build_examples(lists, resampled, spec)
    return (
        examples.filter(col("label_ts") >= clock.timestamp_literal(start))
        if start
        else examples
    )


def explode_features(
    examples: DataFrame, lists: DataFrame, spec: FrameSpec = FrameSpec()
) -> DataFrame:
    """Return one row per example and ``slot`` with its source cell; missing speeds are null."""
    slot, width = col("slot"), size("input_ids")
    lag = spec.lags - floor(slot / width)
    return (
        examples.join(lists, "target_id")
        .select("*", posexplode("features").alias("slot", "speed"))
        .select(
            "target_id",
            "label_ts",
            slot,
            col("input_ids")[slot % width].alias("monitor_id"),
            clock.add_seconds("label_ts", -lag * spec.step).alias("minute_ts"),
            nullif("speed", lit(spec.missing)).alias("speed"),
        )
    )


def count_missing_features(features: Column, spec: FrameSpec = FrameSpec()) -> Column:
    """Count the features equal to the missing-value sentinel."""
    return size(features) - size(array_remove(features, spec.missing))
