"""The seven dashboard panels. Each reads only the columns it needs from the stored plays."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.mood import mood_colour, mood_label, mood_marker
from tunelens.functions.text import clock_text, two_decimals
from tunelens.functions.times import LOCAL_OFFSET, local_hour, to_local_timestamp
from tunelens.operators.ranking import ranking_order, top_k
from tunelens.operators.sliced_window import number_rows

# Dashboard display limits.
TOP_ARTISTS_LIMIT = 8
RECENT_PLAYS_LIMIT = 20
MAX_CARD_TRACK_LENGTH = 30
MAX_CARD_ARTIST_LENGTH = 25


def plays_and_valence_aggs() -> list[Column]:
    """Return the play count and mean valence aggregates shared by most reports."""
    return [F.count("*").alias("plays"), F.avg("valence").alias("avg_valence")]


def get_latest_plays(tracks: DataFrame, limit: int) -> DataFrame:
    """Return the latest plays with ``position``. Null timestamps sort first, as in PostgreSQL."""
    return top_k(tracks, limit, [F.desc_nulls_first("played_at"), F.desc("id")])


def last_played_card(tracks: DataFrame) -> DataFrame:
    """Return the latest play, with names truncated to fit the card and a coloured mood marker."""
    return get_latest_plays(tracks, 1).select(
        "id",
        "played_at",
        F.substring("track_name", 1, MAX_CARD_TRACK_LENGTH).alias("track"),
        F.substring("artist", 1, MAX_CARD_ARTIST_LENGTH).alias("artist"),
        F.concat_ws(" ", mood_marker(mood_label()), mood_label()).alias("mood"),
        two_decimals("valence").alias("valence_text"),
    )


def recent_plays_table(tracks: DataFrame, limit: int = RECENT_PLAYS_LIMIT) -> DataFrame:
    """Return the latest plays with local times and rounded scores."""
    return get_latest_plays(tracks, limit).select(
        "position",
        "id",
        clock_text("played_at").alias("time_ist"),
        F.col("track_name").alias("track"),
        "artist",
        "album",
        mood_label().alias("mood_label"),
        F.bround("valence", 2).alias("valence"),
        F.bround("energy", 2).alias("energy"),
        "source",
    )


def curve_points(tracks: DataFrame, utc_offset: timedelta = LOCAL_OFFSET) -> DataFrame:
    """Return one mood curve point per play, numbered in time order with null timestamps last."""
    flagged = tracks.withColumn("undated", F.col("played_at").isNull())
    return number_rows(flagged, ["undated", "played_at", "id"], "position").select(
        "id",
        "position",
        to_local_timestamp("played_at", utc_offset).alias("local_time"),
        "valence",
        "energy",
        "track_name",
        "artist",
        mood_label().alias("mood_label"),
    )


def plays_by_artist(tracks: DataFrame) -> DataFrame:
    """Return play count and mean valence per artist. Null artists form a single group."""
    return tracks.groupBy("artist").agg(*plays_and_valence_aggs())


def plays_by_mood(tracks: DataFrame) -> DataFrame:
    """Return play count and mean valence per mood label."""
    return tracks.groupBy(mood_label().alias("mood_label")).agg(
        *plays_and_valence_aggs()
    )


def select_top_artists(
    by_artist: DataFrame, limit: int = TOP_ARTISTS_LIMIT
) -> DataFrame:
    """Return the top artists by play count, with their ``position``."""
    return top_k(by_artist, limit, ranking_order("plays", "artist"))


def artist_chart(by_artist: DataFrame, limit: int = TOP_ARTISTS_LIMIT) -> DataFrame:
    """Build the top-artists panel from per-artist play counts."""
    return select_top_artists(by_artist, limit).select("position", "artist", "plays")


def mood_position() -> Column:
    """Rank moods by play count. The unpartitioned window holds at most five rows."""
    return F.row_number().over(Window.orderBy(*ranking_order("plays", "mood_label")))


def mood_chart(by_mood: DataFrame) -> DataFrame:
    """Build the mood-distribution panel from per-mood play counts."""
    return by_mood.select(
        "mood_label",
        mood_position().alias("position"),
        "plays",
        (F.col("plays") / F.sum("plays").over(Window.partitionBy())).alias("share"),
        mood_colour("mood_label").alias("colour"),
    )


def plays_by_hour(tracks: DataFrame, utc_offset: timedelta = LOCAL_OFFSET) -> DataFrame:
    """Return play count and mean valence per local hour of day. Null timestamps get a null hour."""
    by_hour = tracks.groupBy(local_hour("played_at", utc_offset).alias("hour"))
    return by_hour.agg(*plays_and_valence_aggs()).withColumnRenamed(
        "avg_valence", "avg_mood"
    )


def compute_overall_totals(tracks: DataFrame) -> DataFrame:
    """Return a single row of totals, even for an empty table."""
    totals = tracks.agg(
        F.count("*").alias("total_tracks"),
        F.count_distinct("artist").alias("unique_artists"),
        F.avg("valence").alias("avg_valence"),
        F.avg("energy").alias("avg_energy"),
    )
    return with_formatted_means(totals)


def with_formatted_means(totals: DataFrame) -> DataFrame:
    """Add mean valence and energy as display strings with two decimal places."""
    return totals.withColumns(
        {
            "valence_text": two_decimals("avg_valence"),
            "energy_text": two_decimals("avg_energy"),
        }
    )
