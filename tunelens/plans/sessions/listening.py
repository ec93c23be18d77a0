"""Listening sessions: a listener's consecutive plays and the mood transitions between them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.columns import ColumnOrName, as_column, all_not_null
from tunelens.functions.mood import mood_label, mood_zone
from tunelens.operators.runs import find_runs
from tunelens.operators.sessions import PLAY_ORDER, is_session_start, sessionize
from tunelens.operators.sliced_window import SlicedWindow


def listener_timelines(tracks: DataFrame) -> SlicedWindow:
    """Return a window over timestamped plays, partitioned by listener and ordered by time."""
    plays = tracks.filter(all_not_null("listener", "played_at"))
    return SlicedWindow.over(plays, ["listener"], PLAY_ORDER)


def sessionize_listener_plays(tracks: DataFrame) -> DataFrame:
    """Sessionize plays by listener, dropping rows with a null listener or timestamp."""
    return sessionize(
        tracks.filter(all_not_null("listener", "played_at")), ["listener"]
    )


def count_transitions(
    tracks: DataFrame, column: ColumnOrName, changes_only: bool = False
) -> DataFrame:
    """Count in-session transitions (``steps``) of ``column`` from ``origin`` to ``target``.

    With ``changes_only``, count only transitions between different non-null values.
    """
    timelines = listener_timelines(tracks.withColumn("target", as_column(column)))
    plays = timelines.lag(origin="target", previous_at="played_at").rows
    transitions = plays.filter(~is_session_start("previous_at", "played_at"))
    if changes_only:
        transitions = transitions.filter(F.col("origin") != F.col("target"))
    return transitions.groupBy("origin", "target").agg(F.count("*").alias("steps"))


def summarize_listener_sessions(tracks: DataFrame) -> DataFrame:
    """Return one row per listening session, with its first, last and mean non-null valence."""
    scored_play_no = F.when(F.col("valence").isNotNull(), F.col("play_no"))
    sessions = sessionize_listener_plays(tracks).groupBy("listener", "session_no")
    return sessions.agg(
        F.min("played_at").alias("session_start"),
        F.max("played_at").alias("session_end"),
        F.count("*").alias("plays"),
        F.count_distinct("artist").alias("unique_artists"),
        F.min_by("valence", scored_play_no).alias("first_valence"),
        F.max_by("valence", scored_play_no).alias("last_valence"),
        F.avg("valence").alias("avg_valence"),
    )


def compute_mood_transition_probabilities(tracks: DataFrame) -> DataFrame:
    """Compute mood transition probabilities within sessions. The result has at most 25 rows."""
    origin_total = F.sum("steps").over(Window.partitionBy("origin"))
    return count_transitions(tracks, mood_label()).select(
        F.col("origin").alias("from_mood"),
        F.col("target").alias("to_mood"),
        F.col("steps").alias("transitions"),
        (F.col("steps") / origin_total).alias("probability"),
    )


def zone_streaks(tracks: DataFrame) -> DataFrame:
    """Count streaks of consecutive plays per listener and mood zone, and find the longest."""
    plays = tracks.filter(all_not_null("listener", "played_at"))
    zones = plays.select("listener", *PLAY_ORDER, mood_zone().alias("zone"))
    runs = find_runs(
        zones, ["listener"], PLAY_ORDER, lambda left, right: left.zone == right.zone
    )
    streak = F.struct(
        F.col("length").alias("longest"),
        F.col("first.played_at").alias("started_at"),
        F.col("last.played_at").alias("ended_at"),
    )
    longest_then_earliest = F.struct(-F.col("length"), "first")
    return (
        runs.filter(all_not_null("first.zone"))
        .groupBy("listener", "first.zone")
        .agg(
            F.count("*").alias("streaks"),
            F.sum("length").alias("plays"),
            F.min_by(streak, longest_then_earliest).alias("best"),
        )
        .select("listener", "zone", "streaks", "plays", "best.*")
    )
