"""Weekly cohort retention and artist discovery metrics.

Plays are aggregated by week first, so window partitions hold at most one row per calendar week.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null, zero_if_null
from tunelens.functions.times import utc_week

DAYS_PER_WEEK = 7


def retention_by_cohort(tracks: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the UTC week of a listener's first play."""
    plays = tracks.filter(all_not_null("listener", "played_at"))
    activity = plays.select("listener", utc_week("played_at").alias("week")).distinct()
    cohorts = activity.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("listener"))
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / DAYS_PER_WEEK)
        .cast("int")
        .alias("weeks_later")
    )
    counts = cohorts.groupBy("cohort_week", week_offset).agg(
        F.count("*").alias("listeners")
    )
    cohort_size = F.max("listeners").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retention", F.col("listeners") / cohort_size)


def weekly_discovery(tracks: DataFrame) -> DataFrame:
    """Count newly discovered artists and their share of plays per listener and UTC week."""
    plays = tracks.filter(all_not_null("listener", "artist", "played_at"))
    counts = plays.groupBy(
        "listener", "artist", utc_week("played_at").alias("week_start")
    ).count()
    first_week = F.min("week_start").over(Window.partitionBy("listener", "artist"))
    flagged = counts.withColumn("is_new", F.col("week_start") == first_week)
    new_artist_plays = zero_if_null(F.sum(F.when(F.col("is_new"), F.col("count"))))
    return flagged.groupBy("listener", "week_start").agg(
        F.sum("count").alias("plays"),
        F.count("*").alias("artists"),
        F.count_if("is_new").alias("new_artists"),
        (new_artist_plays / F.sum("count")).alias("new_share"),
    )
