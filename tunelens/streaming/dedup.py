"""Streaming deduplication of plays whose messages may be redelivered at any later time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tunelens.functions.columns import all_not_null
from tunelens.functions.times import interval_text
from tunelens.operators.ranking import first_per_key
from tunelens.plans.messages.codec import decode_messages
from tunelens.schemas import FLOAT, LONG, PLAY_KEY, TEXT, TIME, build_schema
from tunelens.sources.tables import AppendTable
from tunelens.streaming.job import ROCKSDB_STATE_STORE_CONFIG, TableJob

UNIQUE_PLAY_SCHEMA = build_schema(
    listener=LONG,
    track_id=TEXT,
    played_at=TIME,
    source=TEXT,
    message_id=LONG,
    track_name=TEXT,
    artist=TEXT,
    valence=FLOAT,
)


class Deduplicator(TableJob):
    """Appends each play with a non-null ``played_at`` in the batch where it first appears.

    Duplicates can arrive at any time, so by default the on-disk state never expires. If duplicates
    are known to reach the log within some interval of each other, pass that interval as ``memory``
    to bound the state with a watermark.
    """

    settings = ROCKSDB_STATE_STORE_CONFIG

    def __init__(
        self, spark: SparkSession, base_dir: str, memory: timedelta | None = None
    ) -> None:
        super().__init__(spark, base_dir)
        self.table = AppendTable(spark, f"{self.home}/plays", UNIQUE_PLAY_SCHEMA)
        self._memory = memory

    def writers(self, messages_df: DataFrame) -> dict[str, DataStreamWriter]:
        plays_df = decode_messages(messages_df, only=UNIQUE_PLAY_SCHEMA.names).filter(
            all_not_null("played_at")
        )
        if self._memory is None:
            return {
                "plays": self.each_batch(
                    _deduplicate_plays(plays_df), self.table.append, "update"
                )
            }
        watermarked_df = plays_df.withWatermark(
            "appended_at", interval_text(self._memory)
        )
        deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(list(PLAY_KEY))
        return {"plays": self.each_batch(deduplicated_df, self.table.append)}


def _deduplicate_plays(plays_df: DataFrame) -> DataFrame:
    """Return one row for each play not seen in an earlier batch.

    ``dropDuplicates`` would shuffle all duplicates of a play to one task, whereas an aggregation
    combines them before the shuffle. A play is new if it was first and last seen in the same batch.
    """
    # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across retries.
    timestamped_df = plays_df.select(
        *UNIQUE_PLAY_SCHEMA.names, F.current_timestamp().alias("batch_time")
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return first_per_key(timestamped_df, PLAY_KEY, ["message_id"], is_new).filter(
        "is_new"
    )
