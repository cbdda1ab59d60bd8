"""Parquet tables with upserts: writes append, and reads return the latest version of each key.

A write takes the table's next sequence number and adds ``period=<yyyyMMdd[HH]>/write_no=<n>`` to
each partition that it touches. It becomes visible only once its commit marker, written last, is in
``_commits``. A ``whole`` write supersedes earlier writes to its partitions, which is also how
compaction works.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    struct,
    unix_seconds,
    year,
)
from pyspark.sql.types import StructType

from roadpulse.functions import clock
from roadpulse.functions.clock import Span
from roadpulse.session import materialize
from roadpulse.settings import DAY, HOUR
from roadpulse.sources import folders

PATCH, WHOLE = "patch", "whole"
# The partition for rows without a timestamp. It sorts after every date.
UNDATED_PARTITION = 9_999_999_999
# Compact a partition once it exceeds this many live writes, or goes untouched for this many writes.
WRITES_PER_FOLD = 16


@dataclass(frozen=True)
class TableLayout:
    """A table's name, schema and key, and the timestamp column that it is partitioned by.

    All versions of a key must fall in the same partition. ``notes`` are metadata columns that only
    the table's own job needs; they are null unless written, and read only on request. A table that
    is not ``read_live`` accumulates writes and compacts each partition once, when it goes idle.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    time_column: str | None = None
    hourly: bool = False
    notes: str = ""
    read_live: bool = True

    def period_column(self) -> Column:
        """Return an expression for each row's partition value."""
        if self.time_column is None:
            return lit(UNDATED_PARTITION)
        day = clock.utc_date(self.time_column)
        period = year(day).cast("long") * 10_000 + month(day) * 100 + dayofmonth(day)
        if self.hourly:
            period = period * 100 + floor(
                clock.seconds_into_period(self.time_column, DAY) / HOUR
            )
        return coalesce(period, lit(UNDATED_PARTITION))

    def period_of(self, timestamp: datetime) -> int:
        """Return the partition value for ``timestamp``."""
        if self.time_column is None:
            raise ValueError(f"the table {self.name} is not divided by time")
        return int(
            timestamp.astimezone(UTC).strftime("%Y%m%d%H" if self.hourly else "%Y%m%d")
        )


class Table:
    """A partitioned Parquet table. Keys must be unique within a single write."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._committed: dict[int, str] = {}
        self._last_patched: dict[int, int] = {}
        self._last_seen = 0

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the current rows; with ``since``, only undated rows and those at or after it."""
        if since is None:
            return self.read_periods(self.periods())
        periods = [
            period
            for period in self.periods()
            if period >= self.layout.period_of(since)
        ]
        row_time = col(self.layout.time_column)
        return self.read_periods(
            periods, row_time.isNull() | (row_time >= clock.timestamp_literal(since))
        )

    def read_day(self, day: date) -> DataFrame:
        """Read the current rows for one UTC day."""
        hours = (datetime.combine(day, time(hour), UTC) for hour in range(24))
        return self.read_periods(map(self.layout.period_of, hours))

    def read_at(self, timestamp: datetime) -> DataFrame:
        """Read the current rows whose time column equals ``timestamp``."""
        return self.read_span(Span.at(timestamp))

    def read_span(self, span: Span, notes: bool = False) -> DataFrame:
        """Read the current rows within a span's bounds, from the partitions that it overlaps."""
        periods = map(self.layout.period_of, span.hours())
        return self.read_periods(periods, span.bounds(self.layout.time_column), notes)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the current rows of the partitions that ``rows`` belong to."""
        affected_periods = (
            self.periods() and rows.agg(collect_set(self._period)).first()[0]
        )
        return self.read_periods(affected_periods)

    def read_periods(
        self,
        periods: Iterable[int],
        time_filter: Column | None = None,
        notes: bool = False,
    ) -> DataFrame:
        """Read the current rows of ``periods``. Only partitions with multiple writes are shuffled."""
        single_write_paths, multi_write_paths = [], []
        for period in sorted(set(periods)):
            live_paths = [
                self._folder(period, write_no) for write_no in self._live_writes(period)
            ]
            (multi_write_paths if len(live_paths) > 1 else single_write_paths).extend(
                live_paths
            )
        dfs = (
            [self._scan(single_write_paths, time_filter)]
            if single_write_paths or not multi_write_paths
            else []
        )
        if multi_write_paths:
            value_columns = [
                name for name in self._stored.names if name not in self.layout.key
            ]
            latest = (
                expr(f"max_by({name}, write_no) AS {name}") for name in value_columns
            )
            dfs.append(
                self._scan(multi_write_paths, time_filter)
                .groupBy(*self.layout.key)
                .agg(*latest)
            )
        columns = self._stored.names[:-1] if notes else self._visible
        dfs = [df.filter("removed IS NOT TRUE").selectExpr(*columns) for df in dfs]
        return dfs[0].union(dfs[1]) if dfs[1:] else dfs[0]

    def latest_time(self) -> datetime | None:
        """Return the maximum timestamp, from the newest partition that has one."""
        max_seconds = F.max(unix_seconds(self.layout.time_column))
        for period in reversed(self.periods()):
            seconds = self.read_periods([period]).agg(max_seconds).first()[0]
            if seconds is not None:
                return clock.from_epoch_seconds(seconds)
        return None

    def periods(self) -> list[int]:
        """List the partition values that have a directory, oldest first."""
        return self._numbered(self.path, "period=")

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return not any(map(self._live_writes, self.periods()))

    def has_files(self, period: int) -> bool:
        """Return whether reading a partition would open any file."""
        live_paths = (
            self._folder(period, write_no) for write_no in self._live_writes(period)
        )
        return any(folders.list_children(self.spark, folder) for folder in live_paths)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows by key without reading the existing data."""
        self._patch(self._conformed(rows))

    def merge(self, rows: DataFrame, span: Span | None = None) -> None:
        """Upsert rows by key, skipping unchanged rows.

        Passing a ``span`` that covers all the rows saves a pass over them.
        """
        rows = self._conformed(rows).select(*self._visible)
        if self.periods():
            rows = rows if span else materialize(rows)
            rows = rows.subtract(
                self.read_span(span) if span else self.read_around(rows)
            )
        self._patch(rows if span else self._rebalanced(rows))

    def revise(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Write only the upserts and tombstones that turn the stored ``old_df`` into ``new_df``."""
        old_df, new_df = (
            self._conformed(df).select(struct(*self._visible))
            for df in (old_df, new_df)
        )
        join_condition = expr(
            " AND ".join(f"old.{name} <=> new.{name}" for name in self.layout.key)
        )
        diff_df = (
            old_df.toDF("old")
            .join(new_df.toDF("new"), join_condition, "full")
            .filter("NOT old <=> new")
            .selectExpr("coalesce(new, old) AS row", "new IS NULL AS removed")
        )
        self._patch(diff_df.select("row.*", "removed"))

    def replace(self, rows: DataFrame, periods: Iterable[int] = ()) -> None:
        """Overwrite ``periods`` and the days in ``rows``; without a time column, the whole table."""
        day_divisor = 100 if self.layout.hourly else 1

        def get_overwritten_periods(written_periods: list[int]) -> list[int]:
            days = (
                {p // day_divisor for p in written_periods}
                if self.layout.time_column
                else {UNDATED_PARTITION}
            )
            return [
                *periods,
                *(period for period in self.periods() if period // day_divisor in days),
            ]

        self._write(
            self._rebalanced(self._conformed(rows)), WHOLE, get_overwritten_periods
        )

    def fold(self, periods: Iterable[int] | None = None) -> None:
        """Compact partitions that have multiple writes, unless a concurrent write intervenes."""
        next_write_no = self._last_number() + 1
        candidates = self.periods() if periods is None else periods
        if to_compact := [
            period for period in candidates if len(self._live_writes(period)) > 1
        ]:
            rows = self._rebalanced(self.read_periods(to_compact, notes=True))
            if self.layout.time_column:
                # Sort by time so that reads of the last few minutes skip most of each file.
                rows = rows.sortWithinPartitions("period", self.layout.time_column)
            self._write(rows, WHOLE, lambda _: to_compact, next_write_no)

    def superseded_folders(self) -> list[str]:
        """List directories that no new reader will open, for the retention policy to expire."""
        return [
            self._folder(period, write_no)
            for period in self.periods()
            for first_live in self._live_writes(period)[:1]
            for write_no in self._writes(period)
            if write_no < first_live
        ]

    @cached_property
    def _visible(self) -> list[str]:
        return StructType.fromDDL(self.layout.schema).names

    @cached_property
    def _stored(self) -> StructType:
        ddl_parts = self.layout.schema, self.layout.notes, "removed boolean"
        return StructType.fromDDL(", ".join(filter(None, ddl_parts)))

    @cached_property
    def _period(self) -> Column:
        return self.layout.period_column()

    def _conformed(self, rows: DataFrame) -> DataFrame:
        columns = {*self._visible, *rows.columns} - {"removed"}
        types = {field.name: field.dataType.simpleString() for field in self._stored}
        casts = (
            f"CAST({name} AS {types[name]}) AS {name}"
            for name in types
            if name in columns
        )
        return rows.selectExpr(*casts)

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files, splitting large partitions across tasks."""
        aqe_enabled = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        with_period = rows.withColumn("period", self._period)
        return with_period.hint("rebalance", "period") if aqe_enabled else with_period

    def _scan(self, paths: list[str], time_filter: Column | None) -> DataFrame:
        schema = (
            StructType([*self._stored]).add("period", "long").add("write_no", "long")
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        rows = (
            reader.parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema.toDDL())
        )
        return rows if time_filter is None else rows.filter(time_filter)

    def _patch(self, rows: DataFrame) -> None:
        written_periods = self._write(rows, PATCH)
        self._last_patched |= dict.fromkeys(written_periods, self._last_seen)
        idle_cutoff = self._last_seen - WRITES_PER_FOLD
        idle_periods = [
            period
            for period, write_no in self._last_patched.items()
            if write_no <= idle_cutoff
        ]
        candidates = written_periods if self.layout.read_live else []
        fragmented_periods = [
            p for p in candidates if len(self._live_writes(p)) > WRITES_PER_FOLD
        ]
        if to_compact := idle_periods + fragmented_periods:
            self.fold(to_compact)
            self._last_patched = {
                p: n for p, n in self._last_patched.items() if p not in to_compact
            }

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        get_overwritten_periods: Callable[[list[int]], list[int]] = lambda _: [],
        write_no: int | None = None,
    ) -> list[int]:
        """Commit rows under the next free number, or only ``write_no``; return their partitions.

        ``get_overwritten_periods`` takes those partitions and returns any others that need a write
        directory even if they receive no rows.
        """
        with folders.staging(self.spark, self.path) as staging_dir:
            staged_path = f"{staging_dir}/rows"
            with_period = (
                rows
                if "period" in rows.columns
                else rows.withColumn("period", self._period)
            )
            with_period.write.partitionBy("period").parquet(staged_path)
            periods = self._numbered(staged_path, "period=")
            overwritten_periods = get_overwritten_periods(periods)
            if not (periods or overwritten_periods) or (
                write_no and not self._mark(write_no, "claimed")
            ):
                return []
            while not write_no:
                next_write_no = self._last_number() + 1
                write_no = (
                    next_write_no if self._mark(next_write_no, "claimed") else None
                )
            for period in periods:
                folders.move(
                    self.spark,
                    f"{staged_path}/period={period}",
                    self._folder(period, write_no),
                )
        for period in overwritten_periods:
            folders.make_folder(self.spark, self._folder(period, write_no))
        self._mark(write_no, kind)
        self._last_seen = write_no
        return periods

    def _last_number(self) -> int:
        """Find the last claimed write number by exponential search; the sequence has no gaps."""
        stride = 1
        while stride:
            if folders.exists(
                self.spark, self._marker(self._last_seen + stride, "claimed")
            ):
                self._last_seen, stride = self._last_seen + stride, stride * 2
            else:
                stride //= 2
        return self._last_seen

    def _live_writes(self, period: int) -> list[int]:
        """List a partition's committed writes, starting from its latest full overwrite."""
        live_writes = []
        for write_no in reversed(self._writes(period)):
            for kind in (PATCH, WHOLE):
                is_uncached = write_no not in self._committed
                if is_uncached and folders.exists(
                    self.spark, self._marker(write_no, kind)
                ):
                    self._committed[write_no] = kind
            if write_no in self._committed:
                live_writes.insert(0, write_no)
                if self._committed[write_no] == WHOLE:
                    break
        return live_writes

    def _writes(self, period: int) -> list[int]:
        return self._numbered(f"{self.path}/period={period}", "write_no=")

    def _numbered(self, folder: str, prefix: str) -> list[int]:
        names = folders.list_children(self.spark, folder)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def _folder(self, period: int, write_no: int) -> str:
        return f"{self.path}/period={period}/write_no={write_no}"

    def _marker(self, write_no: int, state: str) -> str:
        return f"{self.path}/_commits/{write_no // 10_000}/{write_no}.{state}"

    def _mark(self, write_no: int, state: str) -> bool:
        return folders.make_marker(self.spark, self._marker(write_no, state))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    empty_df = spark.range(1).filter(lit(False))
    return empty_df.select(lit(None).cast(f"struct<{schema}>").alias("row")).select(
        "row.*"
    )
