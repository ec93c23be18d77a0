"""Batch producer that reads polls, publishes scored play messages and saves poller state."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.columns import conform_to_schema, is_true
from tunelens.operators.joins import lookup_join
from tunelens.plans.messages.codec import decode_lossless, encode_play
from tunelens.plans.polls import events
from tunelens.plans.polls.ledger import PollLedger
from tunelens.plans.scoring.answers import get_latest_scores
from tunelens.plans.scoring.asking import OnDemandScores
from tunelens.plans.scoring.features import with_scores
from tunelens.schemas import (
    FLOAT_FEATURES_SCHEMA,
    POLLER_STATE_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from tunelens.session import cached
from tunelens.sources.log import PlayLog
from tunelens.sources.tables import SnapshotTable

# Extends the poller state with the track ID replaced by the latest run, the timestamp of the event
# that replaced it, and the event-time high-water mark across all runs.
SAVED_STATE_SCHEMA = build_schema(
    POLLER_STATE_SCHEMA, previous_track_id=TEXT, last_event_at=TIME, handled_until=TIME
)

# Adds the four score columns to new plays.
ScoringTransform = Callable[[DataFrame], DataFrame]


class PollerState:
    """Stores each listener's last published track. A failed save leaves the old state intact.

    ``initial`` is the pollers' existing state, used until this table is first written.
    """

    def __init__(
        self, spark: SparkSession, location: str, initial: DataFrame | None = None
    ) -> None:
        self.ledger = PollLedger(spark, location)
        self._table = SnapshotTable(spark, location, SAVED_STATE_SCHEMA)
        null_ts = F.lit(None).cast(TIME)
        self._initial = (
            None if initial is None else initial.withColumn("handled_until", null_ts)
        )

    def read(self) -> DataFrame:
        """Return the last saved state."""
        return self._table.read(initial=self._initial)

    def admit(self, poll_events: DataFrame) -> DataFrame:
        """Return the events that are newer than their listener's high-water mark.

        The rest are recorded in the ``ledger`` as late events, unless an earlier run has seen them.
        """
        if self._table.versions.newest() is None:
            return poll_events
        joined = lookup_join(
            poll_events, self.read().select("listener", "handled_until"), ["listener"]
        )
        is_late = is_true(F.col("poll_ts") <= F.col("handled_until"))
        self.ledger.set_aside(joined.filter(is_late))
        return joined.filter(~is_late).drop("handled_until")

    def advance(
        self, poll_events: DataFrame, after: Sequence[Callable[[], None]] = ()
    ) -> None:
        """Upsert each listener's latest track, committing once the ``after`` actions have run."""
        latest_tracks = poll_events.groupBy("listener").agg(
            F.max_by("track_id", F.struct("poll_ts", -events.precedence())).alias(
                "track_id"
            ),
            F.max("poll_ts").alias("last_event_at"),
        )
        saved_tracks = events.get_last_published_tracks(self.read(), "handled_until")
        joined = saved_tracks.withColumnRenamed("track_id", "previous_track_id").join(
            latest_tracks, "listener", "full"
        )
        updates = {
            "last_track_id": F.nvl2("last_event_at", "track_id", "previous_track_id"),
            "handled_until": F.greatest("handled_until", "last_event_at"),
        }
        self._table.replace(joined.withColumns(updates), after=after)


def make_score_lookup(
    scores: DataFrame, on_demand: OnDemandScores | None = None
) -> ScoringTransform:
    """Build a lookup on ``scores`` (one row per song). Misses use ``on_demand`` or the defaults."""

    def add_scores(plays: DataFrame) -> DataFrame:
        return with_scores(
            plays, on_demand.complete(scores, plays) if on_demand else scores
        )

    return add_scores


def publish_plays(
    log: PlayLog,
    new_plays: DataFrame,
    add_scores: ScoringTransform,
    delivery_id: str | None = None,
) -> None:
    """Score new plays and publish them to the log, using the poll timestamp as ``played_at``."""
    scored = add_scores(new_plays.select(*events.POLL_EVENT_SCHEMA.names))
    with cached(scored.withColumnRenamed("poll_ts", "played_at")) as plays:
        log.publish(plays, encode_play(), delivery_id)


def read_published_plays(log: PlayLog) -> DataFrame:
    """Read the producer's messages back from the log as scored events."""
    plays = decode_lossless(log.read()).withColumnRenamed("played_at", "poll_ts")
    return conform_to_schema(
        plays, build_schema(events.POLL_EVENT_SCHEMA, FLOAT_FEATURES_SCHEMA)
    )


@dataclass(frozen=True)
class Producer:
    """Publishes the new plays in a batch of polls, skipping polls that were already processed.

    Songs without a model answer are scored by ``on_demand`` if set, and otherwise get the defaults.
    """

    log: PlayLog
    state: PollerState
    on_demand: OnDemandScores | None = None

    def run(
        self, player_polls: DataFrame, history_polls: DataFrame, answers: DataFrame
    ) -> None:
        """Publish new plays, scored from each song's latest row in ``answers``."""
        add_scores = make_score_lookup(get_latest_scores(answers), self.on_demand)
        self.run_with(player_polls, history_polls, add_scores)

    def run_with(
        self,
        player_polls: DataFrame,
        history_polls: DataFrame,
        add_scores: ScoringTransform,
    ) -> None:
        """Publish, then save state. A crash in between duplicates plays (at-least-once)."""
        raw_events = events.extract_events(player_polls, history_polls)
        last_tracks = events.get_last_published_tracks(self.state.read())
        poll_events = events.deduplicate_polls(self.state.admit(raw_events))
        polls = player_polls.select(*events.POLL_KEY).union(
            history_polls.select(*events.POLL_KEY)
        )
        with cached(
            events.with_previous_track(poll_events, last_tracks, polls)
        ) as processed:
            write_actions = [
                lambda: publish_plays(
                    self.log, processed.filter(events.is_new_play()), add_scores
                ),
                lambda: self.state.ledger.decided.append(processed),
            ]
            self.state.advance(processed, after=write_actions)
