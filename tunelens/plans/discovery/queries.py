"""Entry points that run the discovery jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunelens.plans.discovery import flow, groups, related, similarity
from tunelens.plans.polls.history import polled_tracks
from tunelens.schemas import POLL_TABLES
from tunelens.sources.inputs import read_table, read_tables


def next_track_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tracks that most often follow each track."""
    return flow.rank_next_tracks(read_table(spark, data_dir, "tracks"))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by the listening transitions that lead to them from other artists."""
    return flow.rank_artists_by_flow(read_table(spark, data_dir, "tracks"))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's eight most similar artists by session co-occurrence."""
    return related.find_cooccurring_artists(read_table(spark, data_dir, "tracks"))


def similar_mood_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five songs with a similar mood for each scored song."""
    return similarity.find_similar_songs(read_table(spark, data_dir, "song_features"))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of listeners who share at least six of their top eight artists."""
    return similarity.find_similar_listeners(read_table(spark, data_dir, "tracks"))


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists that are connected directly or transitively by shared credits."""
    return groups.group_collaborators(
        polled_tracks(*read_tables(spark, data_dir, *POLL_TABLES))
    )


def song_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map track ids to a canonical id so that re-releases count as one song."""
    return groups.group_releases(read_table(spark, data_dir, "tracks"))
