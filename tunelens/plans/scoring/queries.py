"""Entry points that run the scoring jobs on the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.mood import mood_label
from tunelens.plans.polls import events
from tunelens.plans.scoring import answers, asking, consistency
from tunelens.plans.scoring.features import FeatureTable, with_scores
from tunelens.plans.scoring.scorers import Scorer, keyword_scorer
from tunelens.schemas import AUDIO_FEATURES, SONG_KEY
from tunelens.session import make_workspace_path
from tunelens.sources.inputs import read_files, read_table

logger = logging.getLogger(__name__)


def parse_mood_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the scores from each model answer, falling back to defaults for invalid answers."""
    parsed = answers.parse_answers(_load_answers(spark, data_dir))
    return parsed.select("answer_id", *SONG_KEY, "accepted", *AUDIO_FEATURES)


def scorer_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the model failed or returned flawed answers each day."""
    return answers.compute_daily_health(_load_answers(spark, data_dir))


def upsert_song_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest accepted scores into a copy of the feature table and return the copy."""
    feature_table = _copy_feature_table(spark, data_dir)
    feature_table.merge(
        answers.get_latest_accepted_scores(_load_answers(spark, data_dir))
    )
    return feature_table.read()


def score_new_songs(
    spark: SparkSession, data_dir: str, scorer: Scorer = keyword_scorer
) -> DataFrame:
    """Score played songs that have no features and add them to a copy of the feature table."""
    feature_table = _copy_feature_table(spark, data_dir)
    scored = asking.score_unknown_songs(
        read_table(spark, data_dir, "tracks"), feature_table, scorer
    )
    return scored.drop("failure")


def build_scoring_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write model requests as JSON Lines, one per played song with no accepted answer."""
    tracks = read_table(spark, data_dir, "tracks")
    requests = asking.build_pending_requests(tracks, _load_answers(spark, data_dir))
    output_dir = make_workspace_path(spark, "scoring-requests")
    requests.write.json(output_dir)
    return read_files(spark, output_dir, requests.schema, "json")


def enrich_with_song_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each now-playing poll with its song's stored or default scores and a mood label."""
    polls = read_table(spark, data_dir, "player_polls")
    playing_events = events.current_events(polls, [*events.POLL_KEY, *SONG_KEY])
    scored = with_scores(playing_events, read_table(spark, data_dir, "song_features"))
    return scored.withColumn("mood_label", mood_label())


def score_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each song's valence spread across plays and whether its mood label changes."""
    return consistency.valence_spread(read_table(spark, data_dir, "tracks"))


def scores_as_of_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each play's stored valence with its song's latest model answer as of play time."""
    tracks = read_table(spark, data_dir, "tracks")
    return consistency.join_answers_as_of(tracks, _load_answers(spark, data_dir))


def scoring_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the model calls needed per day if each song is scored only once."""
    return asking.compute_daily_demand(read_table(spark, data_dir, "tracks"))


def _load_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mood_answers")


def _copy_feature_table(spark: SparkSession, data_dir: str) -> FeatureTable:
    feature_table = FeatureTable(spark, make_workspace_path(spark, "song-features"))
    feature_table.load(read_table(spark, data_dir, "song_features"))
    return feature_table
