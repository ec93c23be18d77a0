"""Find unscored songs and call the scorer once per song rather than once per play."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelens.functions.columns import is_true, all_not_null, zero_if_null
from tunelens.functions.scores import DEFAULT_SCORES
from tunelens.functions.times import utc_date
from tunelens.operators.joins import lookup_join
from tunelens.plans.scoring import scorers
from tunelens.plans.scoring.answers import parse_answers
from tunelens.plans.scoring.features import FeatureTable
from tunelens.plans.scoring.scorers import PROMPT_TEMPLATE, ChatModelScorer, Scorer
from tunelens.schemas import (
    AUDIO_FEATURES,
    SONG_KEY,
    SONG_FEATURES_SCHEMA,
    TEXT,
    build_schema,
)
from tunelens.session import materialize
from tunelens.settings import from_environment, variable_name
from tunelens.sources.tables import AppendTable

# Maximum number of concurrent requests to the model service per task.
MODEL_CALLS_PER_TASK = 8

cloudpickle.register_pickle_by_value(scorers)


def configured_model() -> ChatModelScorer | None:
    """Return a scorer for the language model configured in the environment, if any."""
    url = from_environment("model_url")
    model = from_environment("model_name")
    if url and not model:
        raise ValueError(
            f"{variable_name('model_url')} needs {variable_name('model_name')}"
        )
    return ChatModelScorer(url, model, from_environment("model_key")) if url else None


def played_songs(tracks: DataFrame) -> DataFrame:
    """Count ``plays`` per song, excluding rows with a null track name or artist."""
    return (
        tracks.filter(all_not_null(*SONG_KEY))
        .groupBy(*SONG_KEY)
        .agg(F.count("*").alias("plays"))
    )


def compute_daily_demand(tracks: DataFrame) -> DataFrame:
    """Count plays, distinct songs and first-seen songs per UTC day, excluding null song keys.

    Only new songs need a model call. ``saved_share`` is the fraction of calls saved compared with
    calling the model for every play.
    """
    plays = tracks.filter(all_not_null(*SONG_KEY, "played_at"))
    daily_song_counts = plays.groupBy(
        *SONG_KEY, utc_date("played_at").alias("day")
    ).count()
    # Window partitions stay small because each song has at most one row per day.
    is_new = F.col("day") == F.min("day").over(Window.partitionBy(*SONG_KEY))
    by_day = daily_song_counts.withColumn("is_new", is_new).groupBy("day")
    return by_day.agg(
        F.sum("count").alias("plays"),
        F.count("*").alias("songs"),
        F.count_if("is_new").alias("new_songs"),
        (1 - F.count_if("is_new") / F.sum("count")).alias("saved_share"),
    )


def build_pending_requests(tracks: DataFrame, answers: DataFrame) -> DataFrame:
    """Build a prompt for each played song that has no accepted answer yet."""
    by_song = parse_answers(answers).groupBy(*SONG_KEY)
    answer_stats = by_song.agg(
        F.count("*").alias("answers"), F.bool_or("accepted").alias("scored")
    )
    songs = played_songs(tracks).join(answer_stats, list(SONG_KEY), "left")
    return songs.filter(~is_true("scored")).select(
        *SONG_KEY,
        "plays",
        zero_if_null("answers").alias("failed_answers"),
        F.format_string(PROMPT_TEMPLATE, *SONG_KEY).alias("prompt"),
    )


def call_scorer(songs: DataFrame, scorer: Scorer, calls_per_task: int = 1) -> DataFrame:
    """Call the scorer for each song and add its ``response``, or a ``failure`` if it raises.

    Results are materialized eagerly so that later actions or executor loss do not repeat the calls.
    Set ``calls_per_task`` above 1 to send concurrent requests to a remote scorer.
    """
    if calls_per_task > 1:
        # The calls are slow but the rows are small, so Spark would create too few partitions.
        songs = songs.repartition(
            songs.sparkSession.sparkContext.defaultParallelism, *SONG_KEY
        )

    def try_score(track_name: str, artist: str) -> tuple[str | None, str | None]:
        try:
            return scorer(track_name, artist).encode(errors="replace").decode(), None
        except Exception as error:
            return None, ascii(error)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            map_fn = pool.map if calls_per_task > 1 else map
            for batch in batches:
                results = list(
                    map_fn(try_score, *(batch[name].to_pylist() for name in SONG_KEY))
                )
                for index, name in enumerate(("response", "failure")):
                    values = pa.array(
                        [result[index] for result in results], pa.string()
                    )
                    batch = batch.append_column(name, values)
                yield batch

    return materialize(
        songs.mapInArrow(
            score_batches, build_schema(songs.schema, response=TEXT, failure=TEXT)
        )
    )


def score_songs(songs: DataFrame, scorer: Scorer, calls_per_task: int = 1) -> DataFrame:
    """Add the four scores to each song. ``used_default`` marks a failed call or rejected answer."""
    answers = parse_answers(call_scorer(songs, scorer, calls_per_task))
    used_default = ~F.col("accepted")
    failure = F.when(used_default, F.coalesce("failure", F.lit("answer rejected")))
    return answers.select(
        *songs.columns,
        *AUDIO_FEATURES,
        used_default.alias("used_default"),
        failure.alias("failure"),
    )


def with_fallback_scores(songs: DataFrame) -> DataFrame:
    """Add default scores and a 'no model' failure, matching the :func:`score_songs` schema."""
    defaults = {
        name: F.lit(value).cast("float") for name, value in DEFAULT_SCORES.items()
    }
    reason = F.lit(f"no model: {variable_name('model_url')} is not set")
    return songs.withColumns(
        defaults | {"used_default": F.lit(True), "failure": reason}
    )


def with_replies(plays: DataFrame, scorer: Scorer) -> DataFrame:
    """Add the scorer's ``reply``, the parsed scores and ``used_default`` to plays.

    The scorer is called once per distinct track name and artist, including null values.
    """
    responses = call_scorer(
        plays.select(*SONG_KEY).distinct(), scorer, MODEL_CALLS_PER_TASK
    )
    song_scores = parse_answers(responses).select(
        *SONG_KEY,
        F.col("response").alias("reply"),
        (~F.col("accepted")).alias("used_default"),
        *AUDIO_FEATURES,
    )
    return lookup_join(plays, song_scores, SONG_KEY)


def score_unknown_songs(
    tracks: DataFrame, features: FeatureTable, scorer: Scorer, calls_per_task: int = 1
) -> DataFrame:
    """Score the played songs missing from the feature table, merge them in and return them."""
    unscored = played_songs(tracks).join(features.read(), list(SONG_KEY), "left_anti")
    scored = score_songs(unscored, scorer, calls_per_task)
    features.merge(scored.withColumn("scored_at", F.current_timestamp()))
    return scored


class OnDemandScores:
    """Fetches missing song scores on demand for a producer and caches them at ``location``.

    Only accepted answers are cached. A song whose call fails gets the default scores and is
    retried the next time it is played.
    """

    def __init__(self, spark: SparkSession, location: str, scorer: Scorer) -> None:
        self.table = AppendTable(spark, location, SONG_FEATURES_SCHEMA)
        self._scorer = scorer

    def complete(self, known_scores: DataFrame, plays: DataFrame) -> DataFrame:
        """Extend ``known_scores`` (one row per song) with scores for other songs in ``plays``."""
        missing = materialize(
            played_songs(plays).join(known_scores, list(SONG_KEY), "left_anti")
        )
        cache_misses = missing.join(self.table.read(), list(SONG_KEY), "left_anti")
        scored = score_songs(cache_misses, self._scorer, MODEL_CALLS_PER_TASK)
        accepted = scored.filter(~F.col("used_default"))
        self.table.append_if_any(
            accepted.withColumn("scored_at", F.current_timestamp())
        )
        cached_scores = self.table.read().join(missing, list(SONG_KEY), "left_semi")
        return known_scores.select(*SONG_KEY, *AUDIO_FEATURES).union(
            cached_scores.select(*SONG_KEY, *AUDIO_FEATURES)
        )
