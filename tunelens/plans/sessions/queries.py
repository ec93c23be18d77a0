"""Entry points that run the session reports on the ``tracks`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunelens.plans.sessions import artists, listening
from tunelens.sources.inputs import read_table


def session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's gap since the artist's previous play and a session start flag."""
    return artists.flag_session_starts(read_table(spark, data_dir, "tracks"))


def session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each play to its artist session."""
    return artists.assign_session_ids(read_table(spark, data_dir, "tracks"))


def artist_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time range, size and mood of each artist session."""
    return artists.summarize_artist_sessions(read_table(spark, data_dir, "tracks"))


def listener_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listening session and how its valence changed."""
    return listening.summarize_listener_sessions(read_table(spark, data_dir, "tracks"))


def mood_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mood transition probabilities within listening sessions."""
    return listening.compute_mood_transition_probabilities(
        read_table(spark, data_dir, "tracks")
    )


def mood_zone_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listener's longest streaks in the happy and sad mood zones."""
    return listening.zone_streaks(read_table(spark, data_dir, "tracks"))
