"""Track-to-track and artist-to-artist transitions within listening sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.operators.graph import page_rank
from tunelens.operators.ranking import ranking_order, top_k
from tunelens.plans.sessions.listening import count_transitions

MAX_SUGGESTIONS = 5


def rank_next_tracks(tracks: DataFrame, limit: int = MAX_SUGGESTIONS) -> DataFrame:
    """Return each track's most frequent next tracks in a session, with transition probabilities."""
    transitions = count_transitions(tracks, "track_id", changes_only=True)
    outgoing_totals = transitions.groupBy("origin").agg(F.sum("steps").alias("leaving"))
    top_transitions = top_k(
        transitions, limit, ranking_order("steps", "target"), per=["origin"]
    )
    return top_transitions.join(outgoing_totals, "origin").select(
        F.col("origin").alias("track_id"),
        "position",
        F.col("target").alias("next_track_id"),
        "steps",
        (F.col("steps") / F.col("leaving")).alias("probability"),
    )


def rank_artists_by_flow(tracks: DataFrame) -> DataFrame:
    """Score artists by weighted PageRank over the graph of within-session artist transitions."""
    transitions = count_transitions(tracks, "artist", changes_only=True)
    ranks = page_rank(transitions.withColumnRenamed("steps", "weight"))
    return ranks.toDF("artist", "score", "steps_in", "steps_out")
