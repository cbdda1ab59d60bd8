"""Sources and sinks for speed messages: a Kafka topic, or a Parquet directory as a substitute.

Both are read as ``message_id``, ``sent_at``, ``received_at`` and ``payload``, and both take
``sent_at`` and ``payload`` for publishing.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from roadpulse.sources import datasets, folders

# A Kafka message id packs the offset into this many low bits, with the partition above them.
_OFFSET_BITS = 47
_SENT_AT_HEADER = "sent_at_micros"
_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


class Topic(ABC):
    """A stream of keyless messages."""

    @abstractmethod
    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    @abstractmethod
    def send(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Publish messages, using ``delivery`` as an idempotency key if the topic supports it."""


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by Parquet files, read recursively. ``options`` go to the file source.

    There is no broker to record arrival times, so publishing sets ``received_at`` to ``sent_at``.
    """

    path: str
    options: Mapping[str, str] = field(
        default_factory=lambda: {"maxBytesPerTrigger": str(2**36)}
    )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return datasets.stream_files(
            spark,
            self.path,
            "speed_messages",
            **_RECURSIVE_LOOKUP_OPTIONS,
            **self.options,
        )

    def send(self, messages: DataFrame, delivery: str | None = None) -> None:
        message_id = xxhash64(F.uuid())
        received_at = col("sent_at")
        received_df = messages.withColumns(
            {"message_id": message_id, "received_at": received_at}
        )
        self.deliver(received_df, delivery)

    def deliver(self, received_df: DataFrame, delivery: str | None = None) -> None:
        """Atomically add a subdirectory of messages that already have ids and arrival times."""
        spark = received_df.sparkSession
        target_path = f"{self.path}/delivery={delivery or uuid.uuid4()}"
        if not folders.exists(spark, target_path):
            with folders.staging(spark, self.path) as staging_dir:
                columns = "message_id", "sent_at", "received_at", "payload"
                received_df.select(*columns).write.parquet(f"{staging_dir}/messages")
                folders.move(spark, f"{staging_dir}/messages", target_path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return datasets.read_files(
            spark, self.path, "speed_messages", **_RECURSIVE_LOOKUP_OPTIONS
        )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic; needs the ``spark-sql-kafka`` package. ``options`` go to source and sink."""

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }
        return self.messages(spark.readStream.format("kafka").options(**options).load())

    def messages(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. Keys are dropped; timestamps become ``received_at``."""
        sent_at_headers = F.filter(
            "headers", lambda header: header["key"] == _SENT_AT_HEADER
        )
        sent_micros = get(sent_at_headers, 0)["value"].cast("string").try_cast("long")
        partition_bits = shiftleft(col("partition").cast("long"), _OFFSET_BITS)
        return records.select(
            (partition_bits + col("offset")).alias("message_id"),
            timestamp_micros(sent_micros).alias("sent_at"),
            coalesce("timestamp", current_timestamp()).alias("received_at"),
            col("value").cast("string").alias("payload"),
        )

    def records(self, messages: DataFrame) -> DataFrame:
        """Convert outgoing messages to keyless Kafka records."""
        sent_at_header = struct(
            lit(_SENT_AT_HEADER).alias("key"),
            unix_micros("sent_at").cast("string").cast("binary").alias("value"),
        )
        return messages.select(
            col("payload").alias("value"), array(sent_at_header).alias("headers")
        )

    def send(self, messages: DataFrame, delivery: str | None = None) -> None:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }
        self.records(messages).write.format("kafka").options(**options).mode(
            "append"
        ).save()


def open_topic(uri: str) -> Topic:
    """Create a topic from ``kafka://<brokers>/<topic>[?option=value&...]`` or a directory path."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(
            parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(uri)
