"""Entry points that run the machine learning jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunelens.plans.learning import (
    forecast,
    mood_clusters,
    name_scorer,
    recommender,
    session_end,
)
from tunelens.plans.scoring.asking import played_songs
from tunelens.session import make_workspace_path
from tunelens.sources.inputs import read_table, read_tables


def learn_mood_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a scorer based on title and artist, and return its holdout predictions."""
    features = read_table(spark, data_dir, "song_features")
    return name_scorer.train_and_predict_holdout(
        features, make_workspace_path(spark, "name-scorer")
    )


def estimate_unscored_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict valence and energy from title and artist for played songs without features."""
    tracks, features = read_tables(spark, data_dir, "tracks", "song_features")
    return name_scorer.estimate_scores(played_songs(tracks), features)


def cluster_songs_by_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group songs into five mood clusters using all four audio features."""
    return mood_clusters.cluster_songs(read_table(spark, data_dir, "song_features"))


def recommend_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend eight new artists per listener, holding out the last week of plays."""
    plays = recommender.select_training_plays(read_table(spark, data_dir, "tracks"))
    return recommender.suggest_artists(plays)


def predict_session_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session-end probability and actual outcome for each play in the last week."""
    return session_end.predict_session_ends(read_table(spark, data_dir, "tracks"))


def forecast_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly plays from earlier weeks and return them with actuals."""
    return forecast.forecast_last_week(read_table(spark, data_dir, "tracks"))
