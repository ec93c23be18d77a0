"""Extract the snapshot data that poll events omit: older plays and additional artist credits."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import evaluate_once, is_true, all_not_null
from tunelens.functions.times import gap_exceeds, parse_service_time, period_index
from tunelens.operators.joins import lookup_join
from tunelens.plans.polls.events import FRESHNESS_LIMIT, POLL_KEY

MAX_LISTED_ENTRIES = 10


def history_listing(
    history_polls: DataFrame, max_entries: int = MAX_LISTED_ENTRIES
) -> DataFrame:
    """Format the first ``max_entries`` of each history snapshot as 'track - artist' lines."""
    entries = history_polls.select(
        *POLL_KEY,
        F.posexplode(F.slice("items.track", 1, max_entries)).alias("index", "track")
    )
    line = F.concat("track.name", F.lit(" - "), F.get("track.artists", 0)["name"])
    lines = entries.select(
        *POLL_KEY, (F.col("index") + 1).alias("position"), line.alias("line")
    )
    return lines.dropna().distinct()


def reconstruct_play_history(
    history_polls: DataFrame,
    player_polls: DataFrame,
    tolerance: timedelta = FRESHNESS_LIMIT,
) -> DataFrame:
    """Return all history plays, flagging those matched by a player poll within ``tolerance``."""
    entries = history_polls.select(*POLL_KEY, F.inline("items")).select(
        *POLL_KEY,
        F.col("played_at").alias("time_text"),
        F.col("track.id").alias("track_id")
    )
    plays = (
        evaluate_once(entries, "played_at", parse_service_time("time_text"))
        .filter(all_not_null("played_at", "track_id"))
        .groupBy("listener", "played_at", "track_id")
        .agg(
            F.count_distinct("poll_ts").alias("snapshots"),
            F.min("poll_ts").alias("first_seen_at"),
        )
    )
    joined = lookup_join(
        plays.withColumn("cell", period_index("played_at", tolerance)),
        _nearest_polls_per_bucket(player_polls, tolerance),
        ["listener", "track_id", "cell"],
    )
    seen_before = ~gap_exceeds("last_up_to_cell", "played_at", tolerance)
    seen_after = ~gap_exceeds("played_at", "first_from_cell", tolerance)
    return joined.select(
        *plays.columns, is_true(seen_before | seen_after).alias("seen_live")
    )


def _nearest_polls_per_bucket(
    player_polls: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return the two nearest playing polls for each listener, track and time bucket (``cell``).

    Buckets are ``tolerance`` wide, so a matching poll must be in the same or an adjacent bucket.
    This turns a range join into a single-row lookup.
    """
    playing = player_polls.filter("is_playing").select(
        *POLL_KEY, F.col("item.id").alias("track_id")
    )
    bucket_offset = F.col("shift")
    return (
        playing.filter(all_not_null("track_id"))
        .withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            "listener",
            "track_id",
            (period_index("poll_ts", tolerance) + bucket_offset).alias("cell"),
        )
        .agg(
            F.max(F.when(bucket_offset >= 0, F.col("poll_ts"))).alias(
                "last_up_to_cell"
            ),
            F.min(F.when(bucket_offset <= 0, F.col("poll_ts"))).alias(
                "first_from_cell"
            ),
        )
    )


def polled_tracks(player_polls: DataFrame, history_polls: DataFrame) -> DataFrame:
    """Return ``listener``, ``track_id`` and ``artists`` for every track in any snapshot."""
    player_tracks = player_polls.select("listener", F.col("item").alias("track"))
    history_tracks = history_polls.select(
        "listener", F.explode("items.track").alias("track")
    )
    return player_tracks.union(history_tracks).select(
        "listener",
        F.col("track.id").alias("track_id"),
        F.col("track.artists.name").alias("artists"),
    )


def credit_counts(tracks: DataFrame) -> DataFrame:
    """Count distinct lead tracks, guest tracks and listeners for each credited artist."""
    credits = tracks.filter(all_not_null("track_id")).select(
        "listener", "track_id", F.posexplode("artists").alias("place", "artist")
    )
    is_lead = F.col("place") == 0
    return (
        credits.filter(all_not_null("artist"))
        .groupBy("artist")
        .agg(
            F.count_distinct(F.when(is_lead, F.col("track_id"))).alias("lead_tracks"),
            F.count_distinct(F.when(~is_lead, F.col("track_id"))).alias("guest_tracks"),
            F.count_distinct("listener").alias("listeners"),
        )
    )
