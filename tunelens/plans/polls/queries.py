"""Queries that run the producer and poll reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.columns import is_distinct_from
from tunelens.plans.messages.codec import decode_lossless
from tunelens.plans.polls import activity, events, history
from tunelens.plans.polls.producer import PollerState, Producer, read_published_plays
from tunelens.plans.scoring import asking
from tunelens.plans.scoring.scorers import Scorer, rehearsal_scorer
from tunelens.schemas import (
    BOOLEAN,
    PLAY_MESSAGES_SCHEMA,
    POLL_TABLES,
    AUDIO_FEATURES,
    SONG_KEY,
    TEXT,
    build_schema,
)
from tunelens.session import make_workspace_path
from tunelens.sources.inputs import read_table, read_tables
from tunelens.sources.log import FileLog


def ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer over the polls and return the published plays."""
    base_path = make_workspace_path(spark, "producer")
    log = FileLog(spark, f"{base_path}/log")
    state = PollerState(
        spark, f"{base_path}/state", read_table(spark, data_dir, "poller_state")
    )
    Producer(log, state).run(
        *read_tables(spark, data_dir, *POLL_TABLES, "mood_answers")
    )
    return read_published_plays(log)


def score_while_publishing(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Run the producer with inline scoring and return the published plays with scorer responses.

    ``scorer`` defaults to the configured model, or to ``rehearsal_scorer`` if none is configured.
    """
    base_path = make_workspace_path(spark, "scoring-producer")
    log = FileLog(
        spark,
        f"{base_path}/log",
        build_schema(PLAY_MESSAGES_SCHEMA, reply=TEXT, used_default=BOOLEAN),
    )
    state = PollerState(
        spark, f"{base_path}/state", read_table(spark, data_dir, "poller_state")
    )
    resolved_scorer = scorer or asking.configured_model() or rehearsal_scorer
    polls = read_tables(spark, data_dir, *POLL_TABLES)
    Producer(log, state).run_with(
        *polls, lambda plays: asking.with_replies(plays, resolved_scorer)
    )
    published = decode_lossless(log.read()).withColumnRenamed("played_at", "poll_ts")
    scores = (F.col(name).cast("float") for name in AUDIO_FEATURES)
    return published.select(
        *events.POLL_KEY,
        "track_id",
        *SONG_KEY,
        "source",
        "reply",
        "used_default",
        *scores,
    )


def current_poll_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened events for player snapshots with a usable track playing."""
    return events.current_events(read_table(spark, data_dir, "player_polls"))


def recent_poll_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened events for history snapshots whose latest play is at most 10 minutes old."""
    return events.recent_events(read_table(spark, data_dir, "history_polls"))


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each poll did or did not produce a published play."""
    observations = events.extract_observations(
        *read_tables(spark, data_dir, *POLL_TABLES)
    )
    return events.classify_polls(
        observations, read_table(spark, data_dir, "poller_state")
    )


def update_poller_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each listener's last track and return the state with a ``changed`` flag."""
    initial = read_table(spark, data_dir, "poller_state")
    state = PollerState(spark, make_workspace_path(spark, "poller-state"), initial)
    state.advance(events.extract_events(*read_tables(spark, data_dir, *POLL_TABLES)))
    return state.read().select(
        "listener",
        "previous_track_id",
        "last_track_id",
        "last_event_at",
        is_distinct_from("previous_track_id", "last_track_id").alias("changed"),
    )


def list_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten latest plays in each history snapshot, one line per play."""
    return history.history_listing(read_table(spark, data_dir, "history_polls"))


def rebuild_play_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all history plays with their actual timestamps and whether a player poll saw them."""
    return history.reconstruct_play_history(
        *read_tables(spark, data_dir, "history_polls", "player_polls")
    )


def artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks and listeners per credited artist, including guests omitted from plays."""
    return history.credit_counts(
        history.polled_tracks(*read_tables(spark, data_dir, *POLL_TABLES))
    )


def listening_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's spans of uninterrupted playback and their durations."""
    return activity.compute_playback_spans(read_table(spark, data_dir, "player_polls"))


def artist_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's skip rate, which play counts alone do not capture."""
    return activity.skips_by_artist(read_table(spark, data_dir, "player_polls"))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poller's outages and whether they started during playback."""
    return activity.silences(*read_tables(spark, data_dir, *POLL_TABLES))
