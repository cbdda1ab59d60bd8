"""A network-wide model of the probability that a target is jammed within five minutes."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    least,
    lit,
    size,
    zip_with,
)

from roadpulse.functions import clock
from roadpulse.functions.speeds import is_jammed
from roadpulse.operators.columns import explode_range
from roadpulse.operators.frames import Strips, find_hot_monitors
from roadpulse.session import materialize
from roadpulse.settings import DAY, FLOW_SPEED, JAM_SPEED, MINUTE

HORIZON = 5
RECENT_MINUTES = 3

# Each feature is a bucketized speed: 0 if null, else 1 plus the number of bounds it exceeds.
FEATURES = [f"own_{lag}" for lag in range(RECENT_MINUTES)] + [
    "slowest_before",
    "slowest_after",
]
LEVEL_BOUNDS = (JAM_SPEED, FLOW_SPEED, 50, 80)


def build_jam_features(lists: DataFrame, cells: DataFrame) -> DataFrame:
    """Build the point-in-time ``FEATURES`` and the ``jam_follows`` label for each target cell.

    The features cover the target's recent speeds and the slowest monitors listed before and after
    it, so that input lists of any length can share one model.
    """
    # Anchor each example at the end of its horizon, so one strip holds every minute it needs.
    strips = Strips.of(cells, lead=HORIZON + RECENT_MINUTES - 1)
    blocks = strips.gathered(
        strips.of_targets(lists), ["target_id"], find_hot_monitors(lists)
    )
    target_pos = array_position("input_ids", col("target_id")).cast("int")
    block_speeds = blocks.select(
        "target_id",
        "block",
        "own",
        _elementwise_min_speed(F.slice("inputs", 1, target_pos - 1)).alias("before"),
        _elementwise_min_speed(F.slice("inputs", target_pos + 1, size("inputs"))).alias(
            "after"
        ),
    )
    recent_speeds = [
        strips.earlier("own", HORIZON + lag) for lag in range(RECENT_MINUTES)
    ]
    neighbour_speeds = [strips.earlier(side, HORIZON) for side in ("before", "after")]
    min_future_speed = least(*(strips.earlier("own", lag) for lag in range(HORIZON)))
    return (
        block_speeds.withColumn("offset", explode_range(0, strips.block_steps - 1))
        .filter(recent_speeds[0].isNotNull())
        .select(
            "target_id",
            clock.add_seconds(strips.step_start(), -HORIZON * MINUTE).alias(
                "minute_ts"
            ),
            coalesce(is_jammed(min_future_speed), lit(False)).alias("jam_follows"),
            *(
                _bucketize_speed(speed).alias(name)
                for speed, name in zip(recent_speeds + neighbour_speeds, FEATURES)
            ),
        )
    )


def is_labelled_before_last_day(now: datetime) -> Column:
    """Match examples whose label was known 24 hours before ``now``."""
    return _age_seconds(now) >= DAY + HORIZON * MINUTE


def is_labelled_in_last_day(now: datetime) -> Column:
    """Match examples from the last 24 hours whose label is known at ``now``."""
    return (_age_seconds(now) < DAY) & (_age_seconds(now) >= HORIZON * MINUTE)


def fit_warning_model(training: DataFrame) -> PipelineModel:
    """Fit the jam classifier, falling back to a persistence forecast unless both labels occur.

    Identical examples are first aggregated into weighted rows. There are only a few thousand
    distinct ones, so the history is scanned once regardless of the number of iterations.
    """
    label = col("jam_follows").cast("double").alias("label")
    weighted_examples = materialize(training.groupBy(*FEATURES, label).count())
    if weighted_examples.select("label").distinct().count() < 2:
        fallback_sql = "SELECT *, double(own_0 = 1) AS jam_probability FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=fallback_sql)])
    levels = [
        (name, level) for name in FEATURES for level in range(len(LEVEL_BOUNDS) + 1)
    ]
    one_hot_sql = ", ".join(
        f"double({name} = {level}) AS {name}_is_{level}" for name, level in levels
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {one_hot_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"{n}_is_{level}" for n, level in levels], outputCol="features"
        ),
        LogisticRegression(
            family="binomial", weightCol="count", regParam=1e-3, maxIter=25
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_examples)


def predict_jam_probability(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict the ``jam_probability`` of each example."""
    scored = model.transform(examples)
    if "jam_probability" not in scored.columns:
        scored = scored.withColumn("jam_probability", vector_to_array("probability")[1])
    return scored.select("target_id", "minute_ts", "jam_follows", "jam_probability")


def _elementwise_min_speed(strips: Column) -> Column:
    """Return the minimum speed across strips at each time step."""

    def merge_min(acc: Column, strip: Column) -> Column:
        return zip_with(acc, strip, lambda a, b: least(a, b))

    return aggregate(strips, array().cast("array<double>"), merge_min)


def _bucketize_speed(speed: Column) -> Column:
    return coalesce(
        1 + sum((speed > bound).cast("int") for bound in LEVEL_BOUNDS), lit(0)
    )


def _age_seconds(now: datetime) -> Column:
    return clock.seconds_between("minute_ts", clock.timestamp_literal(now))
