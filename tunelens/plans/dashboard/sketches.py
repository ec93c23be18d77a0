"""Approximate aggregates from mergeable sketches, whose size is bounded at any play count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tunelens.functions.columns import all_not_null
from tunelens.functions.scores import finite_or_null
from tunelens.functions.times import week_start, utc_date
from tunelens.schemas import DATE, LONG, AUDIO_FEATURES, build_schema

# Maps each distinct count's output column to its source column.
DISTINCT_COLUMNS = {
    "listeners": "listener",
    "artists": "artist",
    "track_ids": "track_id",
}
DAILY_SUMMARY_SCHEMA = build_schema(
    day=DATE, plays=LONG, **dict.fromkeys(DISTINCT_COLUMNS, BinaryType())
)

# 2**14 registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (5, 25, 50, 75, 95)
# Enough counters per potential heavy hitter to keep count error under a quarter of the threshold.
COUNTERS_PER_HEAVY_TRACK = 10
# Frequency sketches are large, so they are merged in this many groups before the final merge.
MERGE_GROUPS = 512


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values."""
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, HLL_REGISTER_BITS)


def summarize_days(tracks: DataFrame) -> DataFrame:
    """Return play counts and HLL sketches per UTC day, which can be rolled up to longer periods."""
    by_day = tracks.filter(all_not_null("played_at")).groupBy(
        utc_date("played_at").alias("day")
    )
    sketches = (
        distinct_sketch(column).alias(name) for name, column in DISTINCT_COLUMNS.items()
    )
    return by_day.agg(F.count("*").alias("plays"), *sketches)


def unique_counts_by_period(daily_summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries to plays and approximate distinct counts by day, week and overall."""
    start_dates = {
        "day": F.col("day"),
        "week": week_start("day"),
        "all": F.lit(None).cast("date"),
    }
    periods = F.map_from_arrays(
        F.lit(list(start_dates)), F.array(*start_dates.values())
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in DISTINCT_COLUMNS
    )
    return (
        daily_summaries.select("*", F.explode(periods).alias("period", "start"))
        .groupBy("period", "start")
        .agg(
            F.coalesce("start", F.min("day")).alias("period_start"),
            F.sum("plays").alias("plays"),
            *estimates,
        )
        .drop("start")
    )


def daily_score_quantiles(
    tracks: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of each score's finite values per UTC day."""
    probabilities = [percentile / 100 for percentile in percentiles]
    distributions = [
        F.struct(
            F.lit(score).alias("score"),
            F.count(finite_or_null(score)).alias("n"),
            F.percentile_approx(
                finite_or_null(score), probabilities, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for score in AUDIO_FEATURES
    ]
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        tracks.filter(all_not_null("played_at"))
        .groupBy(utc_date("played_at").alias("day"))
        .agg(F.array(*distributions).alias("distributions"))
        .select("day", F.inline("distributions"))
        .select(
            "day", "score", "n", F.explode(percentile_map).alias("percent", "estimate")
        )
        .select("day", "score", "percent", "n", "estimate")
    )


def find_heavy_hitter_tracks(
    tracks: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return tracks with at least ``1 / inverse_support`` of plays, and their estimated counts.

    Runs in one pass and shuffles only sketches. They never undercount, so no track is missed.
    """
    num_counters = F.lit(COUNTERS_PER_HEAVY_TRACK * inverse_support)
    partial_sketches = (
        tracks.filter(all_not_null("track_id"))
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("plays"),
            F.call_function("approx_top_k_accumulate", "track_id", num_counters).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows, as there would be no sketch to read.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("plays").alias("total_plays"),
        F.call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
    )
    candidates = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(2 * inverse_support)
    )
    estimates = merged.select(
        F.inline(candidates).alias("track_id", "estimated_plays"), "total_plays"
    )
    return estimates.filter(
        F.col("estimated_plays") * inverse_support >= F.col("total_plays")
    )
