"""Streaming detection of poller outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.columns import is_true, all_not_null
from tunelens.operators.sessions import merge_spans, aggregate_play_spans
from tunelens.plans.polls.activity import MAX_POLL_GAP
from tunelens.plans.polls.events import POLL_KEY
from tunelens.schemas import BOOLEAN, LONG, TIME, build_schema
from tunelens.session import cached, run_concurrently
from tunelens.sources.tables import AppendTable, SnapshotTable
from tunelens.streaming.lateness import DEFAULT_WATERMARK_DELAY, FeedWatermark
from tunelens.streaming.settling import BufferedStreamJob

HEARTBEAT_SCHEMA = build_schema(listener=LONG, poll_ts=TIME, is_playing=BOOLEAN)
OUTAGE_SCHEMA = build_schema(
    listener=LONG, running_since=TIME, last_poll_at=TIME, was_playing=BOOLEAN
)

_SPAN_COLUMNS = ("listener", "span_start", "span_end", "was_playing")


class PollerWatchdog(BufferedStreamJob):
    """Appends an outage row whenever a listener's player polls stop for more than 90 seconds.

    A poller that stops during playback has probably crashed. An outage is confirmed once the
    watermark (the feed's latest poll time minus ``watermark_delay``) reaches the end of that gap.
    Late polls could invalidate an alert that was already emitted, so they are routed to ``overdue``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        watermark_delay: timedelta = DEFAULT_WATERMARK_DELAY,
    ) -> None:
        super().__init__(spark, base_path, HEARTBEAT_SCHEMA)
        self.silences = AppendTable(spark, f"{self.home}/silences", OUTAGE_SCHEMA)
        self.running = SnapshotTable(spark, f"{self.home}/running", OUTAGE_SCHEMA)
        self.overdue = AppendTable(spark, f"{self.home}/overdue", HEARTBEAT_SCHEMA)
        self._clock = FeedWatermark(spark, f"{self.home}/clock", watermark_delay)

    def result(self) -> DataFrame:
        """Return the outages emitted so far."""
        return self.silences.read()

    def intake(self, player_polls: DataFrame) -> DataFrame:
        return player_polls.filter(all_not_null(*POLL_KEY)).select(
            *HEARTBEAT_SCHEMA.names
        )

    def settle(self, batch_df: DataFrame, batch_id: int, is_final: bool) -> None:
        is_late = is_true(F.col("poll_ts") <= self._clock.time_before(batch_id))
        # End of input does not imply an outage, so keep the watermark delay on the final batch.
        watermark = self._clock.advance(
            batch_df, "poll_ts", F.lit(0), batch_id, is_final=False
        )
        on_time_polls = batch_df.filter(~is_late).withColumnRenamed(
            "poll_ts", "played_at"
        )
        was_playing = F.max_by(is_true("is_playing"), "played_at").alias("was_playing")
        new_spans = aggregate_play_spans(
            on_time_polls, ["listener"], was_playing, gap=MAX_POLL_GAP
        ).select(*_SPAN_COLUMNS)
        sessions = (
            merge_spans(
                new_spans.union(self.running.read(before=batch_id)),
                ["listener"],
                MAX_POLL_GAP,
            )
            .groupBy("listener", "session_start")
            .agg(F.max("span_end"), F.max_by("was_playing", "span_end"))
            .toDF(*OUTAGE_SCHEMA.names)
        )
        has_ended = F.col("last_poll_at") + MAX_POLL_GAP <= watermark
        with cached(sessions):
            run_concurrently(
                self.spark,
                lambda: self.silences.append_if_any(
                    sessions.filter(has_ended), batch_id
                ),
                lambda: self.running.replace(sessions.filter(~has_ended), batch_id),
                lambda: self.overdue.append_if_any(batch_df.filter(is_late), batch_id),
            )
