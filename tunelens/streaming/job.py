"""Base classes for streaming jobs: query lifecycle, checkpointing and micro-batch handling."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tunelens.functions.times import interval_text
from tunelens.plans.messages.intake import TRIGGER_INTERVAL
from tunelens.session import cached, is_local
from tunelens.sources.files import FileSystem
from tunelens.sources.keyed_table import KeyedTable
from tunelens.sources.tables import AppendTable, SnapshotTable

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

# For jobs whose state grows with key cardinality and must be kept off the JVM heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_NUMBERED_DIR_GLOBS = ("version=*", "*/version=*", "*/batch=*")
_UNLIMITED = 2**31 - 1


class StreamJob(ABC):
    """A streaming job that stores its checkpoints, and by default its tables, under ``job_dir``.

    Restarting with the same directory resumes from the last checkpoint.
    """

    # Spark config for the job's queries. Values already set on the session take precedence.
    settings: Mapping[str, str] = {}
    # State with a small, fixed key set uses one partition to avoid thousands of small files.
    has_few_keys = False

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.home = job_dir.rstrip("/")

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by checkpoint name."""

    def start(
        self, *streams: DataFrame, every: timedelta | None = TRIGGER_INTERVAL
    ) -> list[StreamingQuery]:
        """Start the job's queries. With ``every=None``, process the available data and stop."""
        self._refuse_orphaned_tables()
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": interval_text(every)}
        )
        with _override_config(self.spark, self._query_settings()):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=self.checkpoint(name)
                )
                for name, writer in self.writers(*streams).items()
            ]

    def run(
        self, *streams: DataFrame, every: timedelta | None = TRIGGER_INTERVAL
    ) -> None:
        """Start the job and await termination. If any query fails, stop the others."""
        _await_all(self.start(*streams, every=every))

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then return."""
        self.run(*streams, every=None)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named query."""
        return f"{self.home}/checkpoints/{name}"

    def identity(self) -> str:
        """Return a job ID that is unique to the job directory and stable across restarts."""
        fs = FileSystem(self.spark, self.home)
        if not fs.labels(self.home, "identity"):
            fs.make_folder(f"{self.home}/identity={uuid.uuid4().hex}")
        return fs.labels(self.home, "identity")[0]

    def each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> DataStreamWriter:
        """Build a writer that caches and logs each micro-batch, calling ``handler`` if non-empty.

        The row count also forces the stateful operators to run when ``handler`` skips a replayed
        batch that is already committed. Their state would otherwise fall behind.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # This coalesce merges no partitions. It drops the batch's output ordering, which
            # Spark 4.1 fails to propagate to the cache after a sort-based aggregation.
            with cached(batch_df.coalesce(_UNLIMITED)) as cached_df:
                row_count = cached_df.count()
                logger.info(
                    "%s: batch %d has %d rows", type(self).__name__, batch_id, row_count
                )
                if row_count:
                    handler(cached_df, batch_id)

        return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)

    def _refuse_orphaned_tables(self) -> None:
        """Raise if the job directory has tables but no checkpoint.

        A new checkpoint restarts batch IDs at 0, so new batches would look already committed.
        """
        fs = FileSystem(self.spark, self.home)
        if fs.exists(f"{self.home}/checkpoints"):
            return
        if any(
            fs.any_matches(f"{self.home}/{pattern}") for pattern in _NUMBERED_DIR_GLOBS
        ):
            raise FileExistsError(
                f"{self.home} has tables but no checkpoint; use a new folder"
            )

    def _query_settings(self) -> dict[str, str]:
        defaults = dict(self.settings)
        if is_local(self.spark):
            # State partitions are never coalesced, and 200 are too many for one machine.
            defaults[_SHUFFLE_PARTITIONS_KEY] = str(
                self.spark.sparkContext.defaultParallelism
            )
        unset_keys = (key for key in defaults if self.spark.conf.get(key, None) is None)
        settings = {key: defaults[key] for key in unset_keys}
        return settings | ({_SHUFFLE_PARTITIONS_KEY: "1"} if self.has_few_keys else {})


class TableJob(StreamJob):
    """A streaming job that writes a single output ``table``."""

    table: AppendTable | SnapshotTable | KeyedTable

    def result(self) -> DataFrame:
        """Read the output table as of the last committed batch."""
        return self.table.read()


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    try:
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


@contextmanager
def _override_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. Queries copy it at startup and keep the values."""
    original_values = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
