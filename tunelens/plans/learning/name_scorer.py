"""Estimate valence and energy from title and artist, as a better fallback than constant scores."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null
from tunelens.functions.scores import DEFAULT_SCORES, out_of_range
from tunelens.functions.text import strip
from tunelens.plans.learning.holdout import Recency
from tunelens.schemas import SONG_KEY
from tunelens.session import cached, run_concurrently

TARGETS = ("valence", "energy")
PREDICTIONS = tuple(f"predicted_{target}" for target in TARGETS)
HOLDOUT_PERIOD = timedelta(days=14)

# L2 regularization strength, equivalent to this many songs in which a term has no effect.
PRIOR_SONGS = 0.5
# Words and artists are hashed into this many features, regardless of data size. For a vocabulary
# beyond a few tens of thousands of terms, pass several times the vocabulary size instead.
DEFAULT_NUM_FEATURES = 2**17
MAX_ITERATIONS = 30


@dataclass(frozen=True)
class NameScorer:
    """Two ridge regressions that predict valence and energy from title words and artist."""

    model: PipelineModel

    @classmethod
    def train(cls, songs: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> Self:
        """Train on one or more songs with known valence and energy."""
        with cached(_with_terms(songs).select("terms", *TARGETS)) as examples:
            num_examples = examples.count()
            hashing_tf = HashingTF(
                inputCol="terms", outputCol="features", numFeatures=num_features
            )
            regressions = [
                LinearRegression(
                    labelCol=target,
                    predictionCol=prediction,
                    regParam=PRIOR_SONGS / num_examples,
                    standardization=False,
                    solver="l-bfgs",
                    maxIter=MAX_ITERATIONS,
                )
                for target, prediction in zip(TARGETS, PREDICTIONS)
            ]
            hashed = hashing_tf.transform(examples)
            fit_fns = (partial(regression.fit, hashed) for regression in regressions)
            return cls(
                PipelineModel(
                    [hashing_tf, *run_concurrently(songs.sparkSession, *fit_fns)]
                )
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved scorer."""
        return cls(PipelineModel.read().session(spark).load(path))

    def save(self, path: str) -> None:
        """Save the scorer to ``path``, which must not already exist."""
        self.model.save(path)

    def predict(self, songs: DataFrame) -> DataFrame:
        """Add valence and energy predictions, clipped to [0, 1], for any title and artist."""
        clipped = (
            F.least(F.greatest(name, F.lit(0.0)), F.lit(1.0)) for name in PREDICTIONS
        )
        predicted = self.model.transform(_with_terms(songs))
        return predicted.select(*songs.columns, *clipped).toDF(
            *songs.columns, *PREDICTIONS
        )


def train_and_predict_holdout(
    song_features: DataFrame, model_path: str, num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Train on songs scored before the holdout period, save the scorer, and predict the holdout."""
    is_training = Recency(song_features, "scored_at").at_least(HOLDOUT_PERIOD)
    labelled = _filter_labelled_songs(song_features)
    training = labelled.filter(is_training)
    holdout = labelled.filter(~is_training).select(*SONG_KEY, *TARGETS)
    if training.isEmpty():
        return holdout.limit(0).withColumns(
            dict.fromkeys(PREDICTIONS, F.lit(None).cast("double"))
        )
    scorer = NameScorer.train(training, num_features)
    scorer.save(model_path)
    return scorer.predict(holdout)


def estimate_scores(
    songs: DataFrame, song_features: DataFrame, num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Train on all labelled songs and predict unscored ones, using defaults if none is labelled."""
    unscored = songs.join(song_features, list(SONG_KEY), "left_anti")
    labelled = _filter_labelled_songs(song_features)
    if labelled.isEmpty():
        defaults = (F.lit(DEFAULT_SCORES[target]) for target in TARGETS)
        return unscored.withColumns(dict(zip(PREDICTIONS, defaults)))
    return NameScorer.train(labelled, num_features).predict(unscored)


def _filter_labelled_songs(song_features: DataFrame) -> DataFrame:
    return song_features.filter(all_not_null(*TARGETS) & ~out_of_range(*TARGETS))


def _with_terms(songs: DataFrame) -> DataFrame:
    """Add a ``terms`` column with the distinct title words and the normalized artist name."""
    title = F.lower(F.coalesce("track_name", F.lit("")))
    words = F.regexp_extract_all(title, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    artist = F.concat_ws(":", F.lit("artist"), F.lower(strip("artist")))
    return songs.withColumn("terms", F.array_append(F.array_distinct(words), artist))
