"""Accessors that load and prepare a data directory's input tables for the queries."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.cells import latest_packed_minute, find_malformed_cells
from roadpulse.operators.readings import valid_readings
from roadpulse.operators.registry import current_models
from roadpulse.operators.relations import usable_lists
from roadpulse.sources.datasets import dataset_path, read_dataset
from roadpulse.sources.topics import FolderTopic


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory with one ``<name>.parquet`` per table in ``sources.datasets``."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_dataset(self.spark, self.data_dir, name)

    def readings(self) -> DataFrame:
        """Return the valid archived readings."""
        return valid_readings(self["speed_readings"])

    def cells(self, since: datetime | None = None) -> DataFrame:
        """Return the cells in the key-value dump, optionally starting at the minute ``since``."""
        return find_malformed_cells(self["packed_cells"], since)

    def now(self) -> datetime:
        """Return the latest minute that has a cell."""
        return latest_packed_minute(self["packed_cells"])

    def lists(self) -> DataFrame:
        """Return the valid targets with their related monitors."""
        return usable_lists(self["model_targets"], self["monitor_relations"])

    def models(self) -> DataFrame:
        """Return the current registered model for each target."""
        return current_models(self["model_registry"], self["saved_models"])

    def topic(self) -> FolderTopic:
        """Return a file-backed topic of recorded messages to use in place of the live topic."""
        return FolderTopic(dataset_path(self.data_dir, "speed_messages"))
