"""Per-listener dashboard reports, computed for all listeners at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null
from tunelens.functions.mood import mood_label
from tunelens.functions.times import local_hour
from tunelens.operators.ranking import ranking_order, top_k
from tunelens.plans.dashboard.panels import TOP_ARTISTS_LIMIT, RECENT_PLAYS_LIMIT

# Sentinel values for the rolled-up dimension in subtotal rows.
ALL_HOURS = -1
ALL_MOODS = "All"


def compute_listener_totals(tracks: DataFrame) -> DataFrame:
    """Return each listener's totals, peak local hour and latest play."""
    plays = tracks.filter(all_not_null("listener"))
    play_struct = F.when(
        F.col("played_at").isNotNull(), F.struct("played_at", "id", "track_name")
    )
    totals = plays.groupBy("listener").agg(
        F.count("*").alias("plays"),
        F.count_distinct("artist").alias("unique_artists"),
        F.avg("valence").alias("avg_valence"),
        F.avg("energy").alias("avg_energy"),
        F.max(play_struct).alias("last"),
    )
    # Rank by play count, breaking ties by the earliest hour.
    peak_sort_key = F.col("count") * 24 - F.col("hour")
    peak_hours = (
        plays.groupBy("listener", local_hour("played_at").alias("hour"))
        .count()
        .groupBy("listener")
        .agg(F.max_by("hour", peak_sort_key).alias("peak_hour"))
    )
    return (
        totals.join(peak_hours, "listener")
        .withColumn("last_played_at", F.col("last.played_at"))
        .withColumn("last_track_name", F.col("last.track_name"))
        .drop("last")
    )


def top_artists_per_listener(
    tracks: DataFrame, limit: int = TOP_ARTISTS_LIMIT
) -> DataFrame:
    """Return each listener's most played artists, with ``plays`` and ``position``."""
    grouped = tracks.filter(all_not_null("listener")).groupBy("listener", "artist")
    play_counts = grouped.agg(F.count("*").alias("plays"))
    return top_k(play_counts, limit, ranking_order("plays", "artist"), per=["listener"])


def listener_artist_charts(
    tracks: DataFrame, limit: int = TOP_ARTISTS_LIMIT
) -> DataFrame:
    """Return each listener's most played artists with their share of that listener's plays."""
    totals = tracks.groupBy("listener").agg(F.count("*").alias("all_plays"))
    share = (F.col("plays") / F.col("all_plays")).alias("share")
    top_artists = top_artists_per_listener(tracks, limit).join(totals, "listener")
    return top_artists.select("listener", "position", "artist", "plays", share)


def latest_plays_per_listener(
    tracks: DataFrame, limit: int = RECENT_PLAYS_LIMIT
) -> DataFrame:
    """Return each listener's latest plays, excluding those with a null timestamp."""
    plays = tracks.filter(all_not_null("listener", "played_at"))
    return top_k(
        plays, limit, [F.desc("played_at"), F.desc("id")], per=["listener"]
    ).select(
        "listener",
        "position",
        "id",
        "played_at",
        "track_name",
        "artist",
        "album",
        "source",
        mood_label().alias("mood_label"),
    )


def build_hour_mood_cube(tracks: DataFrame) -> DataFrame:
    """Aggregate each listener's plays by local hour and mood, with subtotals and a total."""
    plays = tracks.filter(all_not_null("listener", "played_at")).withColumns(
        {"hour": local_hour("played_at"), "mood_label": mood_label()}
    )
    groupings = [["hour", "mood_label"], ["hour"], ["mood_label"], []]
    cube = plays.groupingSets(
        [["listener", *cols] for cols in groupings], "listener", *groupings[0]
    )
    metrics = cube.agg(
        F.count("*").alias("plays"), F.avg("valence").alias("avg_valence")
    )
    return metrics.fillna({"hour": ALL_HOURS, "mood_label": ALL_MOODS})
