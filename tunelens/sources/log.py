"""The play log, which the producer publishes to and the consumers read from.

A log is backed by a Kafka topic or a directory of Parquet files. Both expose their messages with
``schemas.PLAY_MESSAGES_SCHEMA``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelens.functions.columns import conform_to_schema, zero_if_null
from tunelens.operators.sliced_window import SlicedWindow
from tunelens.schemas import LOG_POSITION_SCHEMA, PLAY_MESSAGES_SCHEMA
from tunelens.sources.inputs import create_empty_df, read_files, stream_files
from tunelens.sources.tables import AppendTable

KAFKA_SCHEME = "kafka://"
# A message id packs the partition into the high bits and the offset into this many low bits.
OFFSET_BITS = 48
FILE_LOG_PARTITIONS = 4096


class PlayLog(Protocol):
    """The log interface used by producers and consumers."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest message, at most ``batch_limit`` files or offsets per batch."""

    def publish(
        self,
        plays_df: DataFrame,
        value: Column,
        delivery_id: str | None = None,
        tie_breakers: Sequence[str] = (),
    ) -> None:
        """Append each play's ``value``, keyed by ``listener`` and ordered by ``played_at``.

        ``delivery_id`` is an idempotency key that a log may use to detect a retry of the last call.
        """


def open_log(spark: SparkSession, location: str) -> PlayLog:
    """Open a Kafka log for ``kafka://host:port[,host:port]/topic``, or a file log for a path."""
    if location.startswith(KAFKA_SCHEME):
        servers, _, topic = location.removeprefix(KAFKA_SCHEME).partition("/")
        if not servers or not topic:
            raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {location}")
        return KafkaLog(spark, servers, topic)
    return FileLog(spark, location)


class FileLog:
    """A file-backed log for one producer at a time. Retrying the last delivery is idempotent.

    Like a Kafka topic, it hashes listeners into log partitions, each with its own offsets.
    ``schema`` may extend the log schema with extra columns, which are stored with each message.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType = PLAY_MESSAGES_SCHEMA
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._table = AppendTable(spark, root, schema)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._table.read()

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream the messages. The stream can start before anything has been published."""
        batches = self._table.batches
        if not batches.files.exists(batches.root):
            batches.files.make_folder(batches.root)
        return stream_files(
            self._spark, batches.root, self._schema, files_per_batch=batch_limit
        )

    def publish(
        self,
        plays_df: DataFrame,
        value: Column,
        delivery_id: str | None = None,
        tie_breakers: Sequence[str] = (),
    ) -> None:
        """Append the messages, in time order within each log partition."""
        batches = self._table.batches
        last_batch = batches.newest()
        marker = f"_delivery-{delivery_id}"
        if (
            delivery_id
            and last_batch is not None
            and batches.files.exists(f"{batches.path(last_batch)}/{marker}")
        ):
            return
        partition = F.pmod(
            _compute_partition_hash(tie_breakers), F.lit(FILE_LOG_PARTITIONS)
        )
        partitioned_df = plays_df.withColumn("log_partition", partition)
        sort_cols = ["played_at", "listener", *tie_breakers]
        numbered_df = (
            SlicedWindow.over(partitioned_df, ["log_partition"], sort_cols)
            .row_number("_number")
            .rows
        )

        def write(staging_dir: str) -> None:
            # The offsets are safe to broadcast: at most one row per log partition.
            joined_df = numbered_df.join(
                F.broadcast(self._offsets(last_batch, staging_dir)),
                "log_partition",
                "left",
            )
            offset = F.col("_number") + zero_if_null("log_offset")
            message_cols = {
                "message_id": _build_message_id(F.col("log_partition"), offset),
                "log_offset": offset,
                # Use the event time so that backfilled messages are not treated as late.
                "appended_at": F.coalesce("played_at", F.current_timestamp()),
                "value": value,
            }
            conform_to_schema(
                joined_df.withColumns(message_cols), self._schema
            ).write.parquet(staging_dir, mode="append")
            if delivery_id:
                batches.files.make_folder(f"{staging_dir}/{marker}")

        batches.commit(write)

    def _offsets(self, last_batch: int | None, staging_dir: str) -> DataFrame:
        """Return each partition's highest offset, saving it with this batch for the next one."""
        if last_batch is None:
            return create_empty_df(self._spark, LOG_POSITION_SCHEMA)
        batch_dir = self._table.batches.path(last_batch)
        offsets_subdir = "_before/offsets"
        offsets_df = read_files(self._spark, batch_dir, LOG_POSITION_SCHEMA)
        if self._table.batches.files.exists(f"{batch_dir}/{offsets_subdir}"):
            offsets_df = offsets_df.union(
                read_files(
                    self._spark, f"{batch_dir}/{offsets_subdir}", LOG_POSITION_SCHEMA
                )
            )
        max_offsets_df = offsets_df.groupBy("log_partition").agg(
            F.max("log_offset").alias("log_offset")
        )
        max_offsets_df.write.parquet(f"{staging_dir}/{offsets_subdir}")
        return read_files(
            self._spark, f"{staging_dir}/{offsets_subdir}", LOG_POSITION_SCHEMA
        )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log with at-least-once delivery. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    topic: str

    def source_options(self, batch_limit: int | None = None) -> dict[str, str]:
        """Return the Kafka source options.

        The source starts at the earliest offset, discovers new partitions within a minute and
        skips lost offsets instead of failing.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "kafka.metadata.max.age.ms": "60000",
            "failOnDataLoss": "false",
        }
        return options | (
            {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
        )

    def read(self) -> DataFrame:
        """Read all messages retained in the topic."""
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.source_options())
        )

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream the topic, with at most ``batch_limit`` messages per micro-batch."""
        options = self.source_options(batch_limit)
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def publish(
        self,
        plays_df: DataFrame,
        value: Column,
        delivery_id: str | None = None,
        tie_breakers: Sequence[str] = (),
    ) -> None:
        """Send the messages. ``delivery_id`` is ignored, as Kafka cannot detect a retried call."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        to_kafka_records(plays_df, value, tie_breakers).write.save(
            format="kafka", **options
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the log schema."""
    partition = F.col("partition").cast("bigint")
    return records_df.select(
        _build_message_id(partition, F.col("offset")).alias("message_id"),
        partition.alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").cast("string").try_cast("bigint").alias("listener"),
        F.col("value").cast("string"),
    )


def to_kafka_records(
    plays_df: DataFrame, value: Column, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Convert plays to records for Spark's Kafka sink.

    Repartitions by listener, as Kafka preserves a key's order only if one producer sends that key.
    """
    partitioned_df = plays_df.repartition(_compute_partition_hash(tie_breakers))
    sorted_df = partitioned_df.sortWithinPartitions("played_at", *tie_breakers)
    return sorted_df.select(
        F.col("listener").cast("string").alias("key"), value.alias("value")
    )


def _compute_partition_hash(tie_breakers: Sequence[str]) -> Column:
    """Hash the listener. Null listeners need no ordering, so they are spread across partitions."""
    return F.nvl2(
        "listener", F.xxhash64("listener"), F.xxhash64("played_at", *tie_breakers)
    )


def _build_message_id(partition: Column, offset: Column) -> Column:
    return F.shiftleft(partition, OFFSET_BITS) + offset
