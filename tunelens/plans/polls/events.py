"""Extract play events from music service snapshots.

A poll requests the current track, falling back to the last played one, and yields at most one
event. An event is a new play if its track differs from that of the listener's previous event.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import is_distinct_from, evaluate_once, all_not_null
from tunelens.functions.text import strip
from tunelens.functions.times import (
    MINUTE,
    gap_exceeds,
    micros,
    micros_between,
    parse_service_time,
)
from tunelens.operators.ranking import first_per_key
from tunelens.operators.sliced_window import SlicedWindow
from tunelens.schemas import FLAT_TRACK_SCHEMA, LONG, TEXT, TIME, build_schema

POLL_KEY = ("listener", "poll_ts")
POLL_EVENT_SCHEMA = build_schema(
    build_schema(listener=LONG, poll_ts=TIME), FLAT_TRACK_SCHEMA, source=TEXT
)

CURRENTLY_PLAYING = "currently_playing"
RECENTLY_PLAYED = "recently_played"
SOURCES = (CURRENTLY_PLAYING, RECENTLY_PLAYED)
STALE = "stale"
NOTHING = "nothing"
# In precedence order: of a poll's two snapshots, the one whose type is listed first is kept.
OBSERVATION_TYPES = (*SOURCES, STALE, NOTHING)

# A history entry older than this at poll time is stale and produces no event.
FRESHNESS_LIMIT = timedelta(minutes=10)


def extract_player_observations(player_polls: DataFrame) -> DataFrame:
    """Flatten each player snapshot and set ``source`` to its observation type."""
    item = F.col("item")
    observation_type = F.when(
        F.col("is_playing") & _is_usable(item), CURRENTLY_PLAYING
    ).otherwise(NOTHING)
    snapshots = player_polls.filter(all_not_null(*POLL_KEY))
    return snapshots.select(
        *POLL_KEY, *_flatten_track(item), observation_type.alias("source")
    )


def extract_history_observations(
    history_polls: DataFrame, limit: timedelta = FRESHNESS_LIMIT
) -> DataFrame:
    """Flatten each history snapshot's latest entry and set ``source`` to its observation type."""
    latest_entry = F.get("items", 0)
    entries = evaluate_once(
        history_polls.filter(all_not_null(*POLL_KEY)).select(
            *POLL_KEY, latest_entry.alias("entry")
        ),
        "true_played_at",
        parse_service_time("entry.played_at"),
    )
    track = F.col("entry.track")
    observation_type = (
        F.when(~_is_usable(track) | F.col("true_played_at").isNull(), NOTHING)
        .when(gap_exceeds("true_played_at", "poll_ts", limit), STALE)
        .otherwise(RECENTLY_PLAYED)
    )
    return entries.select(
        *POLL_KEY,
        *_flatten_track(track),
        observation_type.alias("source"),
        "true_played_at"
    )


def extract_observations(
    player_polls: DataFrame, history_polls: DataFrame
) -> DataFrame:
    """Union the observations from both feeds. Also supports streaming DataFrames."""
    history = extract_history_observations(history_polls).select(
        *POLL_EVENT_SCHEMA.names
    )
    return extract_player_observations(player_polls).unionByName(history)


def is_event() -> Column:
    """Check whether an observation is a currently playing or recently played track."""
    return F.col("source").isin(*SOURCES)


def extract_events(player_polls: DataFrame, history_polls: DataFrame) -> DataFrame:
    """Return the events from both feeds, without deduplicating by poll."""
    return extract_observations(
        player_polls.filter("is_playing"), history_polls
    ).filter(is_event())


def current_events(
    player_polls: DataFrame, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return distinct events, projected to ``columns``, for polls with a usable track playing."""
    observations = extract_player_observations(player_polls.filter("is_playing"))
    return observations.filter(is_event()).select(*columns).distinct()


def recent_events(
    history_polls: DataFrame, limit: timedelta = FRESHNESS_LIMIT
) -> DataFrame:
    """Return one event for each poll whose latest history entry is usable and fresh."""
    events = (
        extract_history_observations(history_polls, limit).filter(is_event()).distinct()
    )
    age = micros_between("true_played_at", "poll_ts")
    return events.withColumn("minutes_ago", age / micros(MINUTE))


def precedence() -> Column:
    """Return an observation's rank within its poll. The lowest rank takes precedence."""
    return F.array_position(F.lit(list(OBSERVATION_TYPES)), F.col("source"))


def deduplicate_polls(observations: DataFrame) -> DataFrame:
    """Keep the highest-precedence observation per poll, which also drops duplicate snapshots."""
    return first_per_key(observations, POLL_KEY, [precedence()])


def get_last_published_tracks(poller_state: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each listener's last published ``track_id``, plus any ``extra_cols``."""
    return poller_state.select(
        "listener", strip("last_track_id").alias("track_id"), *extra_cols
    )


def with_previous_track(
    events: DataFrame, last_tracks: DataFrame, spread_like: DataFrame | None = None
) -> DataFrame:
    """Add ``previous_track_id`` to events (one per poll), seeded from ``last_tracks``.

    Each last track is added as an event with a null timestamp, so it sorts first for its listener.
    """
    timeline = events.unionByName(
        last_tracks.select("listener", "track_id"), allowMissingColumns=True
    )
    window = SlicedWindow.over(timeline, ["listener"], ["poll_ts"], spread_like)
    return window.lag(previous_track_id="track_id").rows.filter(all_not_null("poll_ts"))


def is_new_play() -> Column:
    """Check whether an event's track differs from the listener's previous track (null-safe)."""
    return is_distinct_from("track_id", "previous_track_id")


def classify_polls(observations: DataFrame, poller_state: DataFrame) -> DataFrame:
    """Assign each poll an ``outcome``: 'published', 'repeat', 'stale' or 'nothing'."""
    polls = deduplicate_polls(observations.select(*POLL_KEY, "source", "track_id"))
    events = with_previous_track(
        polls.filter(is_event()), get_last_published_tracks(poller_state), observations
    )
    outcome = F.when(is_new_play(), "published").otherwise("repeat")
    non_events = polls.filter(~is_event()).select(
        *POLL_KEY, F.col("source").alias("outcome")
    )
    classified_events = events.select(*polls.columns, outcome.alias("outcome"))
    return classified_events.unionByName(non_events, allowMissingColumns=True)


def _is_usable(track: Column) -> Column:
    """Require an album and artist, which excludes ads (no track) and spoken episodes."""
    return track["album"].isNotNull() & F.get(track["artists"], 0).isNotNull()


def _flatten_track(track: Column) -> list[Column]:
    return [
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        F.get(track["artists"], 0)["name"].alias("artist"),
        track["album"]["name"].alias("album"),
        track["duration_ms"].alias("duration_ms"),
    ]
