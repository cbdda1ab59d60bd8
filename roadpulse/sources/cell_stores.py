"""Storage backends for minute cells. Each exposes ``cells(since)`` and the latest minute."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame

from roadpulse.functions import clock
from roadpulse.operators.cells import (
    latest_minute,
    latest_packed_minute,
    find_malformed_cells,
)
from roadpulse.sources import layouts
from roadpulse.sources.tables import UNDATED_PARTITION
from roadpulse.sources.warehouse import Warehouse


class CellStore(Protocol):
    """Interface for reading the minute cells of all monitors."""

    def cells(self, since: datetime | None = None) -> DataFrame:
        """Return all cells, or only those at or after ``since`` if given."""

    def now(self) -> datetime:
        """Return the latest minute with a cell, or the Unix epoch if there is none."""


@dataclass(frozen=True)
class DumpStore:
    """Cell store backed by a dump of the key-value store."""

    packed: DataFrame

    def cells(self, since: datetime | None = None) -> DataFrame:
        return find_malformed_cells(self.packed, since)

    def now(self) -> datetime:
        return latest_packed_minute(self.packed)


@dataclass(frozen=True)
class SeriesStore:
    """Cell store backed by the warehouse's typed series table."""

    warehouse: Warehouse

    def cells(self, since: datetime | None = None) -> DataFrame:
        return self.warehouse.table(layouts.SERIES).read(since)

    def now(self) -> datetime:
        return self.warehouse.table(layouts.SERIES).latest_time() or clock.EPOCH


@dataclass(frozen=True)
class PackedStore:
    """Cell store backed by the current state of the packed collector's key-value table."""

    warehouse: Warehouse

    def cells(self, since: datetime | None = None) -> DataFrame:
        return find_malformed_cells(
            self.warehouse.table(layouts.PACKED_STORE).read(since)
        )

    def now(self) -> datetime:
        table = self.warehouse.table(layouts.PACKED_STORE)
        hourly_partitions = (
            table.read_periods([p])
            for p in reversed(table.periods())
            if p != UNDATED_PARTITION
        )
        latest_minutes = (
            latest_minute(find_malformed_cells(packed_df))
            for packed_df in hourly_partitions
        )
        return next(
            (minute for minute in latest_minutes if minute != clock.EPOCH), clock.EPOCH
        )
