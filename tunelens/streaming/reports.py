"""Streaming jobs that update the dashboard metrics incrementally.

All are aggregations: partial aggregation before the shuffle prevents skew from hot keys, and
checkpointing ensures each message is counted exactly once.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tunelens.functions.columns import all_not_null
from tunelens.functions.mood import mood_label
from tunelens.functions.scores import finite_or_null
from tunelens.functions.times import HOUR, interval_text
from tunelens.operators.ranking import last_per_key
from tunelens.plans.dashboard import panels
from tunelens.plans.dashboard.sketches import distinct_sketch
from tunelens.plans.dashboard.summary import sum_and_count_aggs
from tunelens.plans.messages.codec import decode_messages
from tunelens.schemas import (
    DOUBLE,
    FLOAT,
    INT,
    LONG,
    PLAY_MESSAGES_SCHEMA,
    SONG_KEY,
    TEXT,
    TIME,
    build_schema,
)
from tunelens.session import run_concurrently
from tunelens.sources.inputs import create_empty_df
from tunelens.sources.keyed_table import KeyedTable
from tunelens.sources.tables import AppendTable, SnapshotTable
from tunelens.streaming.job import ROCKSDB_STATE_STORE_CONFIG, StreamJob, TableJob
from tunelens.streaming.lateness import LATE_MESSAGE_SCHEMA, is_late

_MOOD_COLUMNS = ("valence", "energy")


class LiveTopArtists(TableJob):
    """Publishes the top artists after each batch, based on running counts for all artists.

    Counts never decrease, so the new ranking needs only the previous ranking and the artists
    updated in the batch. State for other artists is not read.
    """

    settings = ROCKSDB_STATE_STORE_CONFIG

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        schema = build_schema(position=INT, artist=TEXT, plays=LONG)
        self.table = SnapshotTable(spark, f"{self.home}/top_artists", schema)

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        by_artist = decode_messages(messages, only=["artist"]).groupBy("artist")
        counts = by_artist.agg(F.count("*").alias("plays"))
        return {"chart": self.each_batch(counts, self._publish, "update")}

    def _publish(self, updated_counts: DataFrame, batch_id: int) -> None:
        candidates = panels.artist_chart(updated_counts).union(
            self.table.read(before=batch_id)
        )
        counts = candidates.groupBy("artist").agg(F.max("plays").alias("plays"))
        self.table.replace(panels.artist_chart(counts), batch_id)


class LiveMoodDistribution(TableJob):
    """Publishes the play count and share per mood after each batch."""

    has_few_keys = True

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        schema = build_schema(mood_label=TEXT, plays=LONG, share=DOUBLE)
        self.table = SnapshotTable(spark, f"{self.home}/mood_distribution", schema)

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        mood_counts = panels.plays_by_mood(decode_messages(messages, only=["valence"]))
        return {"moods": self.each_batch(mood_counts, self._publish, "complete")}

    def _publish(self, mood_counts: DataFrame, batch_id: int) -> None:
        self.table.replace(panels.mood_chart(mood_counts), batch_id)


class LivePeakHours(TableJob):
    """Upserts the play count and mean valence for each local hour of day updated by a batch."""

    has_few_keys = True

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        schema = build_schema(hour=INT, plays=LONG, avg_mood=DOUBLE)
        self.table = SnapshotTable(spark, f"{self.home}/peak_hours", schema)

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        plays = decode_messages(messages, only=["valence"]).withColumn(
            "valence", finite_or_null("valence")
        )
        return {
            "hours": self.each_batch(
                panels.plays_by_hour(plays), self._upsert, "update"
            )
        }

    def _upsert(self, hourly_stats: DataFrame, batch_id: int) -> None:
        self.table.upsert(hourly_stats, ["hour"], batch_id)


class LiveTotals(TableJob):
    """Publishes totals after each batch. The artist count is approximate, so state is one row."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        schema = build_schema(
            total_tracks=LONG,
            unique_artists=LONG,
            avg_valence=DOUBLE,
            avg_energy=DOUBLE,
        )
        self.table = SnapshotTable(spark, f"{self.home}/overall_stats", schema)

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "totals": self.each_batch(
                self._totals(messages), self.table.replace, "complete"
            )
        }

    def result(self) -> DataFrame:
        """Return the published totals, or the totals of an empty input before the first batch."""
        if self.table.versions.newest() is None:
            return self._totals(create_empty_df(self.spark, PLAY_MESSAGES_SCHEMA))
        return self.table.read()

    @staticmethod
    def _totals(messages: DataFrame) -> DataFrame:
        return decode_messages(messages, only=["artist", "valence", "energy"]).agg(
            F.count("*").alias("total_tracks"),
            F.hll_sketch_estimate(distinct_sketch("artist")).alias("unique_artists"),
            F.avg(finite_or_null("valence")).alias("avg_valence"),
            F.avg(finite_or_null("energy")).alias("avg_energy"),
        )


class LiveLatestPlays(TableJob):
    """Tracks each listener's latest play by event time, so late data never overwrites newer data.

    The state store holds one row per listener, and each batch upserts only the listeners in it.
    """

    settings = ROCKSDB_STATE_STORE_CONFIG

    CARD = build_schema(
        listener=LONG,
        message_id=LONG,
        played_at=TIME,
        track_name=TEXT,
        artist=TEXT,
        valence=FLOAT,
        mood_label=TEXT,
    )

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.table = KeyedTable(
            spark, f"{self.home}/latest_plays", self.CARD, ["listener"]
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        plays = decode_messages(messages, only=[*SONG_KEY, "valence"])
        labeled_plays = plays.withColumn("mood_label", mood_label()).select(
            *self.CARD.names
        )
        valid_plays = labeled_plays.filter(all_not_null("listener", "played_at"))
        latest_plays = last_per_key(
            valid_plays, ["listener"], ["played_at", "message_id"]
        )
        return {"cards": self.each_batch(latest_plays, self.table.upsert, "update")}


class LiveMoodWindows(StreamJob):
    """Aggregates mood scores over sliding event-time windows.

    Late messages are counted and stored separately. They count toward their windows however late
    they arrive, so no watermark can close a window. The sums are therefore kept in a table instead
    of the state store, and each batch updates only the affected windows.
    """

    WIDTH = HOUR
    STEP = timedelta(minutes=15)
    SUMS = build_schema(
        window_start=TIME,
        plays=LONG,
        late_plays=LONG,
        valence_sum=DOUBLE,
        valence_count=LONG,
        energy_sum=DOUBLE,
        energy_count=LONG,
    )

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.table = KeyedTable(
            spark, f"{self.home}/windows", self.SUMS, ["window_start"]
        )
        self.late = AppendTable(spark, f"{self.home}/late", LATE_MESSAGE_SCHEMA)

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        plays = decode_messages(messages, only=_MOOD_COLUMNS).filter(
            all_not_null("played_at")
        )
        plays = plays.withColumn("value", F.when(is_late(), F.col("value")))
        return {"windows": self.each_batch(plays, self._add)}

    def result(self) -> DataFrame:
        """Return the play counts and mean scores for all windows so far."""
        means = (
            F.try_divide(f"{x}_sum", f"{x}_count").alias(f"avg_{x}")
            for x in _MOOD_COLUMNS
        )
        return self.table.read().select("window_start", "plays", "late_plays", *means)

    def _add(self, plays: DataFrame, batch_id: int) -> None:
        window = F.window(
            "played_at", interval_text(self.WIDTH), interval_text(self.STEP)
        )
        on_time_scores = {
            name: F.when(~is_late(), finite_or_null(name)) for name in _MOOD_COLUMNS
        }
        sums = (
            plays.withColumns(on_time_scores)
            .groupBy(window["start"].alias("window_start"))
            .agg(
                F.count_if(~is_late()).alias("plays"),
                F.count_if(is_late()).alias("late_plays"),
                *sum_and_count_aggs(*_MOOD_COLUMNS),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.table.add_sums(sums, batch_id),
            lambda: self.late.append_if_any(plays.filter(is_late()), batch_id),
        )
