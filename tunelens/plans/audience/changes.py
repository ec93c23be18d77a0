"""Detect trending artists and listener mood shifts against a trailing baseline.

Plays are aggregated by day first, so window partitions hold at most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null, zero_if_null
from tunelens.functions.scores import SCORE_RANGES, has_default_scores
from tunelens.functions.times import utc_date, to_local_timestamp
from tunelens.operators.ranking import ranking_order, top_k
from tunelens.plans.dashboard.panels import TOP_ARTISTS_LIMIT

TREND_DAYS = 7
MOOD_DAYS = 14
# Minimum sample sizes for a meaningful comparison between a day and its baseline.
MIN_DAILY_PLAYS = 3
MIN_BASELINE_PLAYS = 10
# Half the valence range covered by one mood label.
MIN_MOOD_SHIFT = 0.1


def find_trending_artists(
    tracks: DataFrame, limit: int = TOP_ARTISTS_LIMIT
) -> DataFrame:
    """Return each UTC day's top artists by listener growth over the prior week's daily average.

    Counting distinct listeners prevents one heavy listener or replayed rows from creating a trend.
    ``surge`` normalizes the increase by the count's expected random variation, making small and
    large artists comparable. Days before the start of the table count as zero in the baseline.
    """
    plays = tracks.filter(all_not_null("listener", "artist", "played_at"))
    by_day = plays.groupBy("artist", utc_date("played_at").alias("day"))
    daily_listeners = by_day.agg(F.count_distinct("listener").alias("listeners"))
    lookback_sum = zero_if_null(
        F.sum("listeners").over(_lookback_window(["artist"], TREND_DAYS))
    )
    with_baseline = daily_listeners.withColumn(
        "usual_listeners", lookback_sum / TREND_DAYS
    )
    baseline = F.col("usual_listeners")
    trending = with_baseline.filter(F.col("listeners") > baseline).withColumn(
        "surge", (F.col("listeners") - baseline) / F.sqrt(baseline + 1)
    )
    ranked = top_k(trending, limit, ranking_order("surge", "artist"), per=["day"])
    return ranked.select(
        "day", "position", "artist", "listeners", "usual_listeners", "surge"
    )


def detect_mood_shifts(
    tracks: DataFrame, min_shift: float = MIN_MOOD_SHIFT
) -> DataFrame:
    """Return the local days on which a listener's mean valence deviates from its trailing baseline.

    Default and out-of-range scores are excluded so that scorer failures don't cause false shifts.
    """
    in_range = F.col("valence").between(*SCORE_RANGES["valence"])
    scored = tracks.filter(
        all_not_null("listener", "played_at") & in_range & ~has_default_scores()
    )
    by_day = scored.groupBy(
        "listener", to_local_timestamp("played_at").cast("date").alias("day")
    )
    daily_totals = by_day.agg(
        F.count("*").alias("plays"), F.sum("valence").alias("valence_sum")
    )
    window = _lookback_window(["listener"], MOOD_DAYS)
    with_baseline = daily_totals.select(
        "listener",
        "day",
        "plays",
        (F.col("valence_sum") / F.col("plays")).alias("avg_valence"),
        F.sum("plays").over(window).alias("earlier_plays"),
        (F.sum("valence_sum").over(window) / F.sum("plays").over(window)).alias(
            "usual_valence"
        ),
    )
    has_min_plays = (F.col("plays") >= MIN_DAILY_PLAYS) & (
        F.col("earlier_plays") >= MIN_BASELINE_PLAYS
    )
    with_shift = with_baseline.withColumn(
        "shift", F.col("avg_valence") - F.col("usual_valence")
    )
    return with_shift.filter(has_min_plays & (F.abs("shift") >= min_shift))


def _lookback_window(partition_cols: Sequence[str], days: int) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-days, -1)
    )
