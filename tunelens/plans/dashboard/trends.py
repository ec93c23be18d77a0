"""Time series reports on mood and artist popularity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null, zero_if_null
from tunelens.functions.scores import finite_or_null
from tunelens.functions.times import HOUR, micros, period_index, period_start, utc_week
from tunelens.operators.joins import lookup_join
from tunelens.operators.ranking import ranking_order, top_k
from tunelens.plans.dashboard.panels import TOP_ARTISTS_LIMIT
from tunelens.session import materialize

CURVE_BUCKET = timedelta(minutes=15)


def smooth_curves(tracks: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    """For each play, average its listener's scores over the trailing ``window_size``.

    A sliding frame would sort a skewed listener in one task and re-aggregate every frame. Instead,
    time is split into buckets of ``window_size``. Each window is then a prefix sum of the play's
    own bucket plus a suffix sum of the previous one, so a partition spans only two buckets.
    """
    plays = tracks.filter(all_not_null("listener", "played_at"))
    agg_exprs = {
        "plays": F.count("*"),
        "valence_sum": F.sum("valence"),
        "valence_count": F.count("valence"),
        "energy_sum": F.sum("energy"),
        "energy_count": F.count("energy"),
    }
    by_timestamp = plays.groupBy("listener", "played_at").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    replicated = by_timestamp.withColumn("ahead", F.explode(F.lit([0, 1]))).withColumns(
        {
            "block": period_index("played_at", window_size) + F.col("ahead"),
            "phase": F.pmod(F.unix_micros("played_at"), F.lit(micros(window_size))),
        }
    )
    in_own_bucket = F.col("ahead") == 0
    window = Window.partitionBy("listener", "block")

    def rolling_sum(name: str) -> Column:
        prefix_sum = F.sum(F.when(in_own_bucket, F.col(name))).over(
            window.orderBy("phase")
        )
        suffix_sum = F.sum(F.when(~in_own_bucket, F.col(name))).over(
            window.orderBy(F.desc("phase"))
        )
        return zero_if_null(prefix_sum) + zero_if_null(suffix_sum)

    rolling_stats = replicated.select(
        "listener",
        "played_at",
        "ahead",
        rolling_sum("plays").alias("window_plays"),
        F.try_divide(rolling_sum("valence_sum"), rolling_sum("valence_count")).alias(
            "smooth_valence"
        ),
        F.try_divide(rolling_sum("energy_sum"), rolling_sum("energy_count")).alias(
            "smooth_energy"
        ),
    )
    smoothed = rolling_stats.filter(in_own_bucket).drop("ahead")
    points = plays.select("id", "listener", "played_at")
    return lookup_join(points, smoothed, ["listener", "played_at"])


def downsample_curve(
    tracks: DataFrame, bucket_size: timedelta = CURVE_BUCKET
) -> DataFrame:
    """Downsample the mood curve into time buckets, keeping first, last, min and max valence."""
    valence = finite_or_null("valence")
    point = F.when(valence.isNotNull(), F.struct("played_at", "id", "valence"))
    buckets = (
        tracks.filter(all_not_null("played_at"))
        .groupBy(period_start("played_at", bucket_size).alias("bucket_start"))
        .agg(
            F.count("*").alias("plays"),
            F.min(point)["valence"].alias("first_valence"),
            F.max(point)["valence"].alias("last_valence"),
            F.min(valence).alias("min_valence"),
            F.max(valence).alias("max_valence"),
            F.avg(valence).alias("avg_valence"),
            F.avg(finite_or_null("energy")).alias("avg_energy"),
        )
    )
    # This unpartitioned window is bounded by the time range, not the number of plays.
    bucket_index = period_index("bucket_start", bucket_size)
    previous_index = F.lag(bucket_index).over(Window.orderBy("bucket_start"))
    return buckets.withColumn("empty_before", bucket_index - previous_index - 1)


def weekly_charts(tracks: DataFrame, limit: int = TOP_ARTISTS_LIMIT) -> DataFrame:
    """Return each UTC week's top artists with their rank and play count in the previous week.

    To avoid ranking every artist, an entry's previous rank is computed by counting the artists
    that sorted at or before it in that week.
    """
    weekly_counts = materialize(
        tracks.filter(all_not_null("played_at", "artist"))
        .groupBy(utc_week("played_at").alias("week_start"), "artist")
        .agg(F.count("*").alias("plays"))
    )
    previous_week = weekly_counts.select(
        F.date_add("week_start", 7).alias("week_start"),
        "artist",
        F.col("plays").alias("previous_plays"),
    )
    # Both broadcasts below hold at most ``limit`` rows per calendar week.
    top_artists = top_k(
        weekly_counts, limit, ranking_order("plays", "artist"), per=["week_start"]
    )
    join_keys = ["week_start", "artist"]
    returning_artists = previous_week.join(
        F.broadcast(top_artists), join_keys, "left_semi"
    )
    competitors = previous_week.toDF("week_start", "rival", "rival_plays")
    plays_diff = F.col("rival_plays") - F.col("previous_plays")
    previous_ranks = (
        competitors.join(F.broadcast(returning_artists), "week_start")
        .filter(
            (plays_diff > 0) | ((plays_diff == 0) & (F.col("rival") <= F.col("artist")))
        )
        .groupBy(*join_keys, "previous_plays")
        .agg(F.count("*").alias("previous_position"))
    )
    return top_artists.join(previous_ranks, join_keys, "left").select(
        "week_start",
        "position",
        "artist",
        "plays",
        "previous_position",
        zero_if_null("previous_plays").alias("previous_plays"),
    )
