"""Artist sessions: periods of continuous plays of an artist across all listeners.

Null artists are treated as a single group. Functions that take a ``key`` can sessionize by
another column instead, such as the listener.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null
from tunelens.functions.mood import LOWEST_MOOD, MOOD_THRESHOLDS, mood_label
from tunelens.functions.times import MINUTE, utc_text
from tunelens.operators.sessions import PLAY_ORDER, SESSION_GAP, sessionize
from tunelens.operators.sliced_window import SlicedWindow


def flag_session_starts(tracks: DataFrame, key: str = "artist") -> DataFrame:
    """Flag session starts by the gap since the previous play per key. Only starts get an id."""
    plays = (
        SlicedWindow.over(tracks, [key], PLAY_ORDER)
        .lag(prev_played_at="played_at")
        .rows
    )
    gap_minutes = (
        F.unix_seconds("played_at") - F.unix_seconds("prev_played_at")
    ) / MINUTE.total_seconds()
    is_new_session = F.coalesce(gap_minutes > SESSION_GAP / MINUTE, F.lit(True))
    return plays.select(
        "id",
        key,
        "played_at",
        "prev_played_at",
        gap_minutes.alias("gap_minutes"),
        is_new_session.cast("int").alias("new_session"),
        F.when(is_new_session, utc_text("played_at")).alias("session_id"),
    )


def assign_session_ids(tracks: DataFrame, key: str = "artist") -> DataFrame:
    """Assign each timestamped play a session id, session number and position in the session."""
    plays = tracks.select("id", key, "played_at")
    sessionized = sessionize(plays.filter(all_not_null("played_at")), [key]).select(
        *plays.columns,
        utc_text("session_start").alias("session_id"),
        "session_no",
        "play_no"
    )
    undated = plays.filter(F.col("played_at").isNull())
    return sessionized.unionByName(undated, allowMissingColumns=True)


def summarize_artist_sessions(tracks: DataFrame) -> DataFrame:
    """Aggregate time range, plays, listeners, mean valence and dominant mood per artist session."""
    plays = sessionize(tracks.filter(all_not_null("played_at")), ["artist"])
    sessions = plays.withColumn("mood_label", mood_label()).groupBy(
        "artist", "session_start"
    )
    return sessions.agg(
        F.max("played_at").alias("session_end"),
        F.count("*").alias("plays"),
        F.count_distinct("listener").alias("listeners"),
        F.avg("valence").alias("avg_valence"),
        _most_frequent_mood().alias("dominant_mood"),
    )


def _most_frequent_mood() -> Column:
    """Return a group's most frequent mood label. Ties go to the last label alphabetically."""
    mood_counts = [
        F.struct(
            F.count_if(F.col("mood_label") == mood).alias("plays"),
            F.lit(mood).alias("mood"),
        )
        for mood in (*MOOD_THRESHOLDS, LOWEST_MOOD)
    ]
    return F.greatest(*mood_counts)["mood"]
