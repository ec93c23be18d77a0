"""Recommend artists based on the plays of listeners with similar taste.

A listener's *anchor* is their top artist by TF-IDF: played often by them and by few others.
Listeners with the same anchor form a cohort. Artists are ranked per cohort, and each listener is
recommended the top artists they have not played. The global ranking acts as a prior and as a
fallback for small cohorts. This avoids scoring every listener against all artists.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null
from tunelens.operators.joins import lookup_join
from tunelens.operators.ranking import ranking_order, top_k
from tunelens.operators.sliced_window import SlicedWindow
from tunelens.plans.dashboard.panels import TOP_ARTISTS_LIMIT
from tunelens.plans.learning.holdout import Recency
from tunelens.session import materialize

HOLDOUT_PERIOD = timedelta(days=7)
# The global prior has the same weight as this many listeners in a cohort.
PRIOR_LISTENERS = 3
_RANKS_PER_PAGE = 1024


def select_training_plays(tracks: DataFrame) -> DataFrame:
    """Return the plays before the last week, which is held out for evaluation."""
    return tracks.filter(Recency(tracks, "played_at").at_least(HOLDOUT_PERIOD))


def suggest_artists(plays: DataFrame, limit: int = TOP_ARTISTS_LIMIT) -> DataFrame:
    """Return the ``limit`` highest-scoring artists that each listener has not played."""
    pairs = plays.filter(all_not_null("listener", "artist")).groupBy(
        "listener", "artist"
    )
    n_plays = F.count("*")
    interactions = materialize(
        pairs.agg(n_plays.alias("plays"), F.log1p(n_plays).alias("liking"))
    )
    n_listeners = max(interactions.agg(F.count_distinct("listener")).first()[0], 1)
    artists = interactions.groupBy("artist").agg(
        F.log(n_listeners / F.count("*")).alias("rarity"),
        (F.sum("liking") * PRIOR_LISTENERS / n_listeners).alias("prior"),
    )
    tf_idf_key = F.struct(F.col("plays") * F.col("rarity"), "artist")
    listeners = materialize(
        lookup_join(interactions, artists, ["artist"])
        .groupBy("listener")
        .agg(
            F.max(tf_idf_key)["artist"].alias("anchor"),
            (F.count("*") + limit).alias("depth"),
        )
    )
    rankings = _rank_candidate_artists(interactions, listeners, artists)
    candidates = lookup_join(
        _candidate_ranks(listeners), rankings, ["anchor", "rank"], "inner"
    )
    scored = candidates.groupBy("listener", "artist").agg(F.max("score").alias("score"))
    unplayed = scored.join(interactions, ["listener", "artist"], "left_anti")
    recommendations = top_k(
        unplayed, limit, ranking_order("score", "artist"), per=["listener"]
    )
    return recommendations.select("listener", "position", "artist", "score")


def _rank_candidate_artists(
    interactions: DataFrame, listeners: DataFrame, artists: DataFrame
) -> DataFrame:
    """Score and rank artists per cohort and globally. The global ranking has a null ``anchor``."""
    cohorts = lookup_join(interactions, listeners, ["listener"]).groupBy(
        "anchor", "artist"
    )
    totals = lookup_join(
        cohorts.agg(F.sum("liking").alias("liking")), artists, ["artist"]
    )
    by_cohort = totals.select(
        "anchor", "artist", (F.col("liking") + F.col("prior")).alias("score")
    )
    overall = artists.select("artist", F.col("prior").alias("score"))
    scores = materialize(by_cohort.unionByName(overall, allowMissingColumns=True))
    with_sort_key = scores.withColumn("shortfall", -F.col("score"))
    ranked = SlicedWindow.over(
        with_sort_key, ["anchor"], ["shortfall", "artist"]
    ).row_number("rank")
    return ranked.rows.drop("shortfall")


def _candidate_ranks(listeners: DataFrame) -> DataFrame:
    """Generate the ranks to look up for each listener in the cohort and global rankings.

    ``depth`` is the number of artists already played plus the number requested, so no
    recommendation is missed when played artists are filtered out.
    """
    page_starts = F.sequence(F.lit(1), F.col("depth"), F.lit(_RANKS_PER_PAGE))
    page_end = F.least(F.col("page_start") + _RANKS_PER_PAGE - 1, F.col("depth"))
    return (
        listeners.withColumn("anchor", F.explode(F.array("anchor", F.lit(None))))
        .withColumn("page_start", F.explode(page_starts))
        .select(
            "listener",
            "anchor",
            F.explode(F.sequence("page_start", page_end)).alias("rank"),
        )
    )
