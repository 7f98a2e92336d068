"""Keyed message logs, backed by a Kafka topic or a Parquet directory that emulates one."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)

from tickflow.schemas import MESSAGE_SCHEMA
from tickflow.sources.datasets import stream_files
from tickflow.storage import files
from tickflow.storage.tables import AppendTable

_KAFKA_SCHEME = "kafka://"

# A hot symbol skews one topic partition, so large offset ranges are split across tasks.
_RECORDS_PER_TASK = 1_000_000

# Offsets reserved per FolderTopic batch: the per-partition range of monotonically_increasing_id.
_OFFSETS_PER_DELIVERY = 2**33


class Topic(Protocol):
    """A message log with the columns of ``schemas.MESSAGE_SCHEMA``."""

    def read(self) -> DataFrame:
        """Read all currently available messages."""

    def stream(self, paced: bool = True) -> DataFrame:
        """Stream the backlog, in a single batch unless ``paced``, followed by new messages."""

    def stream_newest(self, bookmark_dir: str) -> DataFrame:
        """Stream only the messages that arrive after the stream is first started.

        The topic may persist its starting position in ``bookmark_dir``.
        """

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Append ``(msg_key, msg_value)`` rows. ``delivery_id`` identifies the producing batch."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each batch is written exactly once."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return AppendTable(self.spark, self.path, MESSAGE_SCHEMA).read()

    def stream(self, paced: bool = True) -> DataFrame:
        files.make_folder(self.spark, self.path)
        return stream_files(self.spark, self.path, MESSAGE_SCHEMA, paced)

    def stream_newest(self, bookmark_dir: str) -> DataFrame:
        bookmark_table = AppendTable(
            self.spark, bookmark_dir, {"skipped_until": "bigint"}
        )
        if not bookmark_table.has("start"):
            max_msg_time = unix_micros(F.max("msg_time")).alias("skipped_until")
            bookmark_table.append(self.read().agg(max_msg_time), "start")
        skipped_until = bookmark_table.read().first().skipped_until
        if skipped_until is None:
            return self.stream()
        return self.stream().filter(
            col("msg_time") > timestamp_micros(lit(skipped_until))
        )

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        table = AppendTable(self.spark, self.path, MESSAGE_SCHEMA)
        # Rewriting a batch would create new file names, which readers would treat as new input.
        if table.has(delivery_id):
            return
        base_offset = len(table.deliveries()) * _OFFSETS_PER_DELIVERY
        metadata_cols = {
            "msg_offset": monotonically_increasing_id() % _OFFSETS_PER_DELIVERY
            + base_offset,
            "msg_partition": spark_partition_id(),
            "msg_time": current_timestamp(),
        }
        missing_cols = {
            name: value
            for name, value in metadata_cols.items()
            if name not in messages.columns
        }
        table.append(messages.withColumns(missing_cols), delivery_id)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Writes are at-least-once: a batch replayed after a failure is sent again. Messages are
    partitioned by key.
    """

    spark: SparkSession
    servers: str
    name: str

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self._subscription("earliest")
        )
        return from_kafka(reader.load())

    def stream(self, paced: bool = True) -> DataFrame:
        return self._stream(self._subscription("earliest"), paced)

    def stream_newest(self, bookmark_dir: str) -> DataFrame:
        return self._stream(self._subscription("latest"), paced=True)

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        to_kafka(messages).write.format("kafka").options(**options).save()

    def _stream(self, options: dict[str, str], paced: bool) -> DataFrame:
        batch_size = self.spark.sparkContext.defaultParallelism * _RECORDS_PER_TASK
        rate_limit = {"maxOffsetsPerTrigger": str(batch_size)} if paced else {}
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**options, **rate_limit)
            .load()
        )

    def _subscription(self, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
        }


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        col("timestamp").alias("msg_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to key/value rows for the Kafka sink."""
    return messages.select(col("msg_key").alias("key"), col("msg_value").alias("value"))


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name`` or at a directory path."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, location.rstrip("/"))
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}servers/topic, got {location}")
    return KafkaTopic(spark, servers, name)
