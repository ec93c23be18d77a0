"""Backfill the tracks table with missing plays from the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null
from tunelens.functions.times import utc_date
from tunelens.operators.ranking import first_per_key
from tunelens.operators.sliced_window import number_rows
from tunelens.plans.messages.codec import decode_messages
from tunelens.schemas import LONG, PLAY_KEY, TRACKS_SCHEMA, build_schema
from tunelens.session import cached
from tunelens.sources.tables import AppendTable, SnapshotTable

# A stored play with its source message id, which is null for rows from the initial load.
TRACED_TRACK_SCHEMA = build_schema(TRACKS_SCHEMA, message_id=LONG)
# The initial load precedes all micro-batches, whose ids start at 0.
INITIAL_LOAD_BATCH_ID = -1

_MESSAGE_COLUMNS = [name for name in TRACED_TRACK_SCHEMA.names if name != "id"]


class TracksTable:
    """File-backed table of plays that assigns auto-incrementing ids to new rows."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = AppendTable(spark, location, TRACED_TRACK_SCHEMA)

    def load(self, tracks: DataFrame) -> None:
        """Initialize the table with a copy of ``tracks``. Subsequent loads are no-ops."""
        self._table.append(
            tracks.withColumn("message_id", F.lit(None)), INITIAL_LOAD_BATCH_ID
        )

    def insert(self, plays: DataFrame, batch_id: int | None = None) -> None:
        """Append decoded messages, assigning sequential ids after the current maximum."""
        numbered = number_rows(plays, ["message_id"], "id")
        new_id = F.col("id") + self._table.highest("id")
        self._table.append(numbered.withColumn("id", new_id), batch_id)

    def read(self) -> DataFrame:
        """Read all plays, from both the initial load and later inserts."""
        return self._table.read()

    def merge(self, messages: DataFrame, quarantine_table: SnapshotTable) -> None:
        """Insert missing plays from the log and quarantine messages with no timestamp."""
        is_undated = F.col("played_at").isNull()
        decoded = decode_messages(messages).withColumn(
            "value", F.when(is_undated, F.col("value"))
        )
        with (
            cached(decoded) as plays,
            cached(
                find_missing_plays(plays.select(*_MESSAGE_COLUMNS), self.read())
            ) as missing,
        ):
            quarantine_table.upsert(plays.filter(is_undated), ["message_id"])
            if not missing.isEmpty():
                self.insert(missing)


def find_missing_plays(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the first decoded message for each timestamped play missing from ``tracks``.

    A single aggregation both deduplicates resent messages and excludes existing plays: existing
    rows have a null message id, so they sort first among rows with the same play key.
    """
    log_plays = plays.filter(all_not_null("played_at"))
    # One row per day is small enough to broadcast, and keeps other days out of the shuffle.
    log_days = F.broadcast(
        log_plays.select(utc_date("played_at").alias("day")).distinct()
    )
    existing = tracks.join(log_days, utc_date("played_at") == F.col("day"), "left_semi")
    combined = log_plays.unionByName(
        existing.select(*PLAY_KEY), allowMissingColumns=True
    )
    return first_per_key(combined, PLAY_KEY, ["message_id"]).filter(
        all_not_null("message_id")
    )
