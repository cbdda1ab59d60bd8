"""Run the library's jobs from the command line."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from roadpulse import queries
from roadpulse.functions import clock
from roadpulse.operators import frames, registry
from roadpulse.operators.cells import between
from roadpulse.plans import chain, experiments, features, intake, serving, training
from roadpulse.queries.inputs import Inputs
from roadpulse.session import build_session
from roadpulse.settings import (
    MIN_ACCURACY,
    MINUTE,
    FitSpec,
    FrameSpec,
    TrainingSpec,
    WindowSpec,
)
from roadpulse.sources import layouts
from roadpulse.sources.cell_stores import CellStore, DumpStore, PackedStore, SeriesStore
from roadpulse.sources.datasets import read_files, stream_files
from roadpulse.sources.topics import open_topic
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming import collector, followers, speeds, watch
from roadpulse.streaming.runner import Pace, await_streams

Arguments = argparse.Namespace

STREAMS = {
    "messages": collector.record_messages,
    "packed-store": collector.collect_packed,
    "sliding-windows": speeds.keep_sliding_windows,
    "sent-minutes": speeds.keep_sent_minutes,
    "latest-speeds": speeds.keep_latest_speeds,
    "readings": speeds.land_readings,
    "jam-alerts": watch.watch_jams,
    "silences": watch.watch_silences,
}


def publish(args: Arguments, warehouse: Warehouse) -> None:
    """Send readings to a topic as JSON messages."""
    topic = open_topic(args.topic)
    if args.stream:
        incoming = stream_files(warehouse.spark, args.source, "speed_readings")
        await_streams(
            speeds.publish(incoming, topic, warehouse, _build_trigger_config(args))
        )
    else:
        intake.publish_archive(
            read_files(warehouse.spark, args.source, "speed_readings"), topic, warehouse
        )


def collect(args: Arguments, warehouse: Warehouse) -> None:
    """Keep the minute series up to date from a topic, and optionally what depends on it."""
    data = Inputs(warehouse.spark, args.data)
    following = []
    if (args.examples or args.retrain) and not args.data:
        raise SystemExit("--examples and --retrain need --data")
    if args.examples:
        following.append(followers.examples(data.lists(), warehouse))
    steps = (
        [followers.make_registry_forecast_handler(warehouse, scored=True)]
        if args.forecast
        else []
    )
    if args.retrain:
        targets = data["model_targets"]
        related = data["monitor_relations"]
        retraining = followers.HourlyTrainingHandler(
            targets, related, warehouse, _build_training_spec(args)
        )
        # A drain has no later batch that could pick up the new models, so it waits for them.
        pause = [lambda _: retraining.wait()] if args.drain else []
        steps = [retraining, *pause, *steps]
    following.append(followers.chain_handlers(*steps))
    topic = open_topic(args.topic)
    windows = WindowSpec(args.window, args.slide)
    await_streams(
        collector.collect_series(
            topic, warehouse, _build_trigger_config(args), following, windows
        )
    )


def stream(args: Arguments, warehouse: Warehouse) -> None:
    """Keep one of the other live tables up to date from a topic."""
    await_streams(
        STREAMS[args.job](
            open_topic(args.topic), warehouse, _build_trigger_config(args)
        )
    )


def quarantine(args: Arguments, warehouse: Warehouse) -> None:
    """Store the unusable ones among recorded messages."""
    received = read_files(warehouse.spark, args.source, "speed_messages")
    intake.quarantine_messages(received, warehouse, args.strict)


def backfill(args: Arguments, warehouse: Warehouse) -> None:
    """Rebuild the minute series from archived readings."""
    intake.backfill(
        read_files(warehouse.spark, args.source, "speed_readings"), warehouse
    )


def migrate(args: Arguments, warehouse: Warehouse) -> None:
    """Load a dump of the key-value store into the minute series."""
    packed = read_files(warehouse.spark, args.source, "packed_cells")
    (collector.adopt_packed_store if args.keep_packed else intake.migrate)(
        packed, warehouse
    )


def uploads(args: Arguments, warehouse: Warehouse) -> None:
    """Merge uploaded window totals into the minute series."""
    totals = read_files(warehouse.spark, args.source, "window_totals")
    intake.apply_uploads(totals, warehouse).groupBy("outcome").count().show()


def correct_clocks(args: Arguments, warehouse: Warehouse) -> None:
    """Estimate the monitors' clock errors, and store recorded messages with corrected times."""
    intake.correct_clocks(
        read_files(warehouse.spark, args.source, "speed_messages"), warehouse
    )


def relocate(args: Arguments, warehouse: Warehouse) -> None:
    """Copy existing saved models to a folder, and take over their registry with the new paths."""
    data = Inputs(warehouse.spark, args.data)
    entries = data["model_registry"]
    saved = data["saved_models"]
    training.relocate_models(entries, saved, args.model_folder, warehouse)


def adopt(args: Arguments, warehouse: Warehouse) -> None:
    """Take over existing saved models and their registry."""
    data = Inputs(warehouse.spark, args.data)
    training.import_models(data["saved_models"], warehouse)
    training.import_registry(data["model_registry"], warehouse)


def examples(args: Arguments, warehouse: Warehouse) -> None:
    """Build the examples of the whole series, into the feature table or as text."""
    lists = Inputs(warehouse.spark, args.data).lists()
    built = frames.build_examples(lists, _get_cell_store(args, warehouse).cells())
    if args.export:
        print(features.export_lines(built, args.export))
    else:
        features.store_examples(built, warehouse)


def train(args: Arguments, warehouse: Warehouse) -> None:
    """Fit a model per target; save and register those that pass the accuracy gate."""
    data = Inputs(warehouse.spark, args.data)
    spec = _build_training_spec(args)
    now = _resolve_as_of(args, warehouse)
    recent = _get_cell_store(args, warehouse).cells(spec.first_cell(now))
    targets = data["model_targets"]
    related = data["monitor_relations"]
    fits = training.train_and_register(recent, targets, related, warehouse, now, spec)
    fits.groupBy("accepted").count().show()


def register(args: Arguments, warehouse: Warehouse) -> None:
    """Append recorded evaluations that pass the accuracy gate to the registry."""
    evaluations = read_files(warehouse.spark, args.source, "model_evaluations")
    training.register_evaluations(evaluations, warehouse, args.min_accuracy)


def forecast(args: Arguments, warehouse: Warehouse) -> None:
    """Forecast the coming minute, or whatever step each registered model was trained for."""
    store = _get_cell_store(args, warehouse)
    now = _resolve_as_of(args, warehouse)
    serving.forecast_next_step(store, warehouse, now).groupBy(
        "congested"
    ).count().show()


def fallback(args: Arguments, warehouse: Warehouse) -> None:
    """Fit the pooled classifier, and forecast every usable target from its best source."""
    lists = Inputs(warehouse.spark, args.data).lists()
    now = _resolve_as_of(args, warehouse)
    cells = between(_get_cell_store(args, warehouse).cells(), None, now)
    models = registry.current_models(*serving.load_registry_and_models(warehouse))
    pooled = experiments.fit_pooled(lists, cells, warehouse, now)
    forecasts = serving.forecast_with_fallback(
        cells, lists, models, pooled, warehouse, now
    )
    forecasts.groupBy("source").count().show()


def evaluate(args: Arguments, warehouse: Warehouse) -> None:
    """Record the accuracy of each registered model since it was trained."""
    entries, saved = serving.load_registry_and_models(warehouse)
    cells = _get_cell_store(args, warehouse).cells()
    now = datetime.now(UTC)
    results = serving.record_accuracy(
        cells, entries, saved, warehouse, now, args.min_accuracy
    )
    results.groupBy("needs_retraining").count().show()


def run_all(args: Arguments, warehouse: Warehouse) -> None:
    """Collect, train and forecast; after a stop, go on from the last finished stage."""
    data = Inputs(warehouse.spark, args.data)
    topic = open_topic(args.topic)
    targets = data["model_targets"]
    related = data["monitor_relations"]
    summary = chain.collect_train_forecast(
        topic, targets, related, warehouse, _build_training_spec(args)
    )
    summary.drop("weights").show()


def compact(args: Arguments, warehouse: Warehouse) -> None:
    """Fold all of a table's writes together now, and print the folders that may be expired."""
    table = warehouse.table(layouts.LAYOUTS_BY_NAME[args.table])
    table.fold()
    for folder in table.superseded_folders():
        print(folder)


def expire(args: Arguments, warehouse: Warehouse) -> None:
    """Move old minute cells into the hourly archive, and print the folders that may be expired."""
    for folder in intake.expire_cells(warehouse, args.days_to_keep):
        print(folder)


def show(args: Arguments, warehouse: Warehouse) -> None:
    """Print or export the current rows of a table."""
    table = warehouse.table(layouts.LAYOUTS_BY_NAME[args.table])
    _write_or_show(table.read_day(args.day) if args.day else table.read(), args)


def query(args: Arguments, warehouse: Warehouse) -> None:
    """Print or export the result of a query on a folder of input tables."""
    _write_or_show(queries.catalog()[args.name](warehouse.spark, args.data), args)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="roadpulse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *option_groups: Callable) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(action=action, warehouse=None)
        for add_options in option_groups:
            add_options(sub)
        return sub

    sub = command(publish, _warehouse, _source, _topic, _pacing)
    sub.add_argument(
        "--stream", action="store_true", help="follow the source as files arrive"
    )
    sub = command(collect, _warehouse, _topic, _pacing, _training)
    sub.add_argument("--data", help="folder with model_targets and monitor_relations")
    sub.add_argument("--window", type=int, default=WindowSpec.length, help="in seconds")
    sub.add_argument("--slide", type=int, default=WindowSpec.slide, help="in seconds")
    sub.add_argument("--examples", action="store_true", help="keep the feature table")
    sub.add_argument(
        "--retrain", action="store_true", help="train and register models hourly"
    )
    sub.add_argument(
        "--forecast", action="store_true", help="keep forecasts and their accuracy"
    )
    command(stream, _warehouse, _topic, _pacing).add_argument("job", choices=STREAMS)
    sub = command(quarantine, _warehouse, _source)
    sub.add_argument("--strict", action="store_true", help="fail on an invalid message")
    command(backfill, _warehouse, _source)
    sub = command(migrate, _warehouse, _source)
    sub.add_argument(
        "--keep-packed", action="store_true", help="start the key-value table instead"
    )
    command(uploads, _warehouse, _source)
    command(correct_clocks, _warehouse, _source)
    command(adopt, _warehouse, _data)
    sub = command(relocate, _warehouse, _data)
    sub.add_argument(
        "--model-folder", required=True, help="folder to copy the models to"
    )
    command(examples, _warehouse, _data, _store).add_argument(
        "--export", help="folder for text"
    )
    command(train, _warehouse, _data, _store, _as_of, _training, _frame)
    command(register, _warehouse, _source, _gate)
    command(forecast, _warehouse, _store, _as_of)
    command(fallback, _warehouse, _data, _store, _as_of)
    command(evaluate, _warehouse, _store, _gate)
    command(run_all, _warehouse, _topic, _data, _training)
    command(compact, _warehouse, _table)
    command(expire, _warehouse).add_argument("--days-to-keep", type=int, default=2)
    command(show, _warehouse, _table, _output).add_argument(
        "--day", type=date.fromisoformat
    )
    command(query, _data, _output).add_argument(
        "name", choices=queries.catalog(), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.action(args, Warehouse(spark, args.warehouse))


def _warehouse(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--warehouse", required=True, help="folder of stored tables and checkpoints"
    )


def _data(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--data", required=True, help="folder of input tables, as <name>.parquet"
    )


def _source(sub: argparse.ArgumentParser) -> None:
    sub.add_argument("--source", required=True, help="Parquet file or folder to read")


def _topic(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--topic", required=True, help="kafka://<brokers>/<topic>, or a folder"
    )


def _table(sub: argparse.ArgumentParser) -> None:
    sub.add_argument("table", choices=layouts.LAYOUTS_BY_NAME)


def _output(sub: argparse.ArgumentParser) -> None:
    sub.add_argument("--output", help="new folder to write all rows to, as Parquet")


def _store(sub: argparse.ArgumentParser) -> None:
    instead = sub.add_mutually_exclusive_group()
    instead.add_argument(
        "--dump", help="read cells from this key-value dump, not from the series"
    )
    instead.add_argument(
        "--packed", action="store_true", help="read the collector's packed store"
    )


def _frame(sub: argparse.ArgumentParser) -> None:
    sub.add_argument("--step-minutes", type=int, default=FrameSpec.step // MINUTE)
    sub.add_argument(
        "--lags", type=int, default=FrameSpec.lags, help="steps in a frame"
    )
    sub.add_argument(
        "--missing", type=float, default=FrameSpec.missing, help="filler for gaps"
    )
    sub.add_argument(
        "--class-width", type=int, default=FrameSpec.class_width, help="in km/h"
    )
    sub.add_argument("--classes", type=int, default=FrameSpec.n_classes)


def _as_of(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--as-of", type=_utc_time, help="the current minute (default: the newest)"
    )


def _pacing(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--drain", action="store_true", help="process what is there, then end"
    )
    sub.add_argument(
        "--interval", type=float, default=Pace.interval, help="seconds per batch"
    )


def _gate(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--min-accuracy", type=float, default=MIN_ACCURACY, help="must be exceeded"
    )


def _training(sub: argparse.ArgumentParser) -> None:
    _gate(sub)
    sub.add_argument(
        "--lookback-minutes", type=int, default=TrainingSpec.lookback // MINUTE
    )
    sub.add_argument("--whole-history", action="store_true", help="ignore the lookback")
    sub.add_argument(
        "--model-folder", help="save models here as files, not in the warehouse"
    )
    sub.add_argument(
        "--chronological", action="store_true", help="hold out the newest examples"
    )
    sub.add_argument("--fit-intercept", action="store_true")
    sub.add_argument("--penalty", type=float, default=FitSpec.penalty)


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return clock.floor_time(
        moment if moment.tzinfo else moment.replace(tzinfo=UTC), MINUTE
    )


def _build_trigger_config(args: Arguments) -> Pace:
    return Pace(args.drain, args.interval)


def _build_training_spec(args: Arguments) -> TrainingSpec:
    frame = FrameSpec()
    if "lags" in args:
        step = args.step_minutes * MINUTE
        frame = FrameSpec(step, args.lags, args.missing, args.class_width, args.classes)
    return TrainingSpec(
        lookback=None if args.whole_history else args.lookback_minutes * MINUTE,
        frame=frame,
        model_folder=args.model_folder,
        chronological=args.chronological,
        min_accuracy=args.min_accuracy,
        fit=FitSpec(args.fit_intercept, args.penalty),
    )


def _get_cell_store(args: Arguments, warehouse: Warehouse) -> CellStore:
    if args.dump:
        return DumpStore(read_files(warehouse.spark, args.dump, "packed_cells"))
    return PackedStore(warehouse) if args.packed else SeriesStore(warehouse)


def _resolve_as_of(args: Arguments, warehouse: Warehouse) -> datetime:
    now = args.as_of or _get_cell_store(args, warehouse).now()
    if now == clock.EPOCH:
        raise SystemExit("the series is empty: run collect, backfill or migrate first")
    return now


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show()
