"""The streaming producer and a standalone job for its track change detection."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.operators.joins import lookup_join
from tunelens.operators.ranking import last_per_key
from tunelens.plans.polls import events
from tunelens.plans.polls.events import POLL_EVENT_SCHEMA
from tunelens.plans.polls.ledger import PollLedger
from tunelens.plans.polls.producer import publish_plays, make_score_lookup
from tunelens.plans.scoring.asking import OnDemandScores
from tunelens.schemas import LONG, TEXT, TIME, build_schema
from tunelens.session import cached, run_concurrently
from tunelens.sources.keyed_table import KeyedTable
from tunelens.sources.log import PlayLog
from tunelens.sources.tables import AppendTable, SnapshotTable
from tunelens.streaming.lateness import DEFAULT_WATERMARK_DELAY, FeedWatermark
from tunelens.streaming.settling import BufferedStreamJob

LAST_EVENT_SCHEMA = build_schema(listener=LONG, poll_ts=TIME, track_id=TEXT)


class TrackChangeDetector(BufferedStreamJob):
    """Processes each listener's poll events in event-time order and emits track changes.

    While the job runs, an event is buffered in ``held`` until the feed has a poll that is
    ``watermark_delay`` newer. Until then an earlier poll, or the other snapshot of the same poll,
    can still supersede it. A bounded run flushes the buffer at the end. An event that arrives after
    a later one for the same listener was processed is recorded as late in the ``ledger``, which
    reports what it would have changed.

    State is stored in tables so that a hot listener can be split across tasks. Each step upserts
    only the listeners whose events it processes.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        poller_state: DataFrame,
        watermark_delay: timedelta = DEFAULT_WATERMARK_DELAY,
    ) -> None:
        super().__init__(spark, job_dir, POLL_EVENT_SCHEMA)
        self.last_events = KeyedTable(
            spark, f"{self.home}/last_events", LAST_EVENT_SCHEMA, ["listener"]
        )
        self.held = SnapshotTable(spark, f"{self.home}/held", POLL_EVENT_SCHEMA)
        self.ledger = PollLedger(spark, self.home)
        self._clock = FeedWatermark(spark, f"{self.home}/clock", watermark_delay)
        self._saved = events.get_last_published_tracks(poller_state)

    @abstractmethod
    def emit(self, new_plays: DataFrame, step: int) -> None:
        """Emit a step's events whose track differs from ``previous_track_id``."""

    def settle(self, df: DataFrame, step: int, is_final: bool) -> None:
        watermark = self._clock.advance(df, "poll_ts", F.lit(0), step, is_final)
        pending = df.filter(events.is_event()).unionByName(self.held.read(before=step))
        status = (
            F.when(F.col("poll_ts") <= F.col("decided_until"), "behind")
            .when(F.col("poll_ts") > watermark, "held")
            .otherwise("due")
        )
        with cached(
            self._last_events_of(pending.select("listener"), step)
        ) as previous_events:
            processed_until = previous_events.select(
                "listener", F.col("poll_ts").alias("decided_until")
            )
            candidates = lookup_join(
                events.deduplicate_polls(pending), processed_until, ["listener"]
            )
            with cached(candidates.withColumn("fate", status)) as classified:
                self._decide(classified, previous_events, step)

    def _last_events_of(self, listeners: DataFrame, step: int) -> DataFrame:
        initial_state = self._saved.join(listeners.distinct(), "listener", "left_semi")
        stored_state = self.last_events.read(before=step, like=listeners)
        combined = stored_state.unionByName(initial_state, allowMissingColumns=True)
        return last_per_key(combined, ["listener"], ["poll_ts"])

    def _decide(
        self, classified: DataFrame, previous_events: DataFrame, step: int
    ) -> None:
        ready, buffered, late = (
            classified.filter(F.col("fate") == status).select(*POLL_EVENT_SCHEMA.names)
            for status in ("due", "held", "behind")
        )
        latest_events = last_per_key(
            ready.select(*LAST_EVENT_SCHEMA.names), ["listener"], ["poll_ts"]
        )
        self.ledger.set_aside(late, step)
        with cached(events.with_previous_track(ready, previous_events)) as processed:
            run_concurrently(
                self.spark,
                lambda: self.emit(processed.filter(events.is_new_play()), step),
                lambda: self.ledger.decided.append(processed, step),
                lambda: self.last_events.upsert(latest_events, step),
                lambda: self.held.replace(buffered, step),
            )


class TrackChangeJob(TrackChangeDetector):
    """Appends a row for each track change detected in the player polls."""

    @property
    def changes(self) -> AppendTable:
        """The table of track changes."""
        schema = build_schema(LAST_EVENT_SCHEMA, previous_track_id=TEXT)
        return AppendTable(self.spark, f"{self.home}/changes", schema)

    def intake(self, player_polls: DataFrame) -> DataFrame:
        return events.extract_player_observations(player_polls)

    def emit(self, new_plays: DataFrame, step: int) -> None:
        self.changes.append(new_plays, step)


class LiveProducer(TrackChangeDetector):
    """Combines both poll feeds, drops consecutive duplicates, and publishes plays with ``scores``.

    Songs without scores are scored by ``on_demand`` if provided, and otherwise get the defaults.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        poller_state: DataFrame,
        scores: DataFrame,
        log: PlayLog,
        watermark_delay: timedelta = DEFAULT_WATERMARK_DELAY,
        on_demand: OnDemandScores | None = None,
    ) -> None:
        super().__init__(spark, job_dir, poller_state, watermark_delay)
        self._add_scores = make_score_lookup(scores, on_demand)
        self._log = log

    def intake(self, player_polls: DataFrame, history_polls: DataFrame) -> DataFrame:
        return events.extract_observations(player_polls, history_polls)

    def emit(self, new_plays: DataFrame, step: int) -> None:
        publish_plays(
            self._log, new_plays, self._add_scores, f"{self.identity()}-{step}"
        )
