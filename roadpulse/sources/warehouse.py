"""The root directory for all of a deployment's job output."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from roadpulse.session import new_folder
from roadpulse.sources import folders
from roadpulse.sources.tables import TableLayout, Table


@dataclass(frozen=True)
class Warehouse:
    """Tables, exports, stream checkpoints and stage completion markers under one ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """Create an empty warehouse in the session's shared directory."""
        return cls(spark, new_folder(spark, purpose))

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([str(self.root).rstrip("/"), *parts])

    def table(self, layout: TableLayout) -> Table:
        """Return the table with this layout, whether or not it has been written yet."""
        return Table(self.spark, self.path(layout.name), layout)

    def is_done(self, stage: str, as_of: datetime) -> bool:
        """Return whether ``stage`` has completed for ``as_of``."""
        return folders.exists(self.spark, self._marker(stage, as_of))

    def mark_done(self, stage: str, as_of: datetime) -> None:
        """Mark ``stage`` as complete for ``as_of``."""
        folders.make_folder(self.spark, self._marker(stage, as_of))

    def _marker(self, stage: str, as_of: datetime) -> str:
        return self.path("done", stage, f"{as_of.astimezone(UTC):%Y%m%d%H%M%S}")
