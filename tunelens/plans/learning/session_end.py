"""Predict whether a play is the last of its listening session."""

import math
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import zero_if_null
from tunelens.functions.times import local_hour
from tunelens.operators.joins import lookup_join
from tunelens.operators.sessions import SESSION_GAP
from tunelens.plans.learning.holdout import Recency
from tunelens.plans.polls.events import RECENTLY_PLAYED
from tunelens.plans.sessions.listening import sessionize_listener_plays
from tunelens.session import materialize

HOLDOUT_PERIOD = timedelta(days=7)
# Each listener's session-end rate is smoothed with this many plays at the overall rate.
PRIOR_PLAYS = 20
MAX_ITERATIONS = 15

_OUTPUT_COLUMNS = ("id", "listener", "played_at", "ends_session")


def predict_session_ends(tracks: DataFrame) -> DataFrame:
    """Hold out the last week and predict a session-end ``probability`` for each of its plays.

    The model is a logistic regression on the listener's session-end rate, the session length so
    far, the source and the time of day. Plays from the last half hour are excluded because their
    labels are not yet known.
    """
    recency = Recency(tracks, "played_at")
    is_training = recency.at_least(HOLDOUT_PERIOD)
    plays = materialize(_label_plays(tracks).filter(recency.at_least(SESSION_GAP)))
    overall_rate = plays.filter(is_training).agg(F.avg("label")).first()[0]
    if overall_rate is None:
        return plays.limit(0).select(
            *_OUTPUT_COLUMNS, F.lit(None).cast("double").alias("probability")
        )
    if overall_rate in (0, 1):
        return plays.filter(~is_training).select(
            *_OUTPUT_COLUMNS, F.lit(overall_rate).alias("probability")
        )

    listener_stats = (
        plays.filter(is_training)
        .groupBy("listener")
        .agg(F.sum("label").alias("known_ends"), F.count("*").alias("known_plays"))
    )
    examples = lookup_join(plays, listener_stats, ["listener"]).withColumn(
        "features", _build_feature_vector(is_training, overall_rate)
    )
    regression = LogisticRegression(maxIter=MAX_ITERATIONS, regParam=1e-4)
    predicted = regression.fit(examples.filter(is_training)).transform(
        examples.filter(~is_training)
    )
    return predicted.select(
        *_OUTPUT_COLUMNS, vector_to_array("probability")[1].alias("probability")
    )


def _label_plays(tracks: DataFrame) -> DataFrame:
    plays = sessionize_listener_plays(tracks).withColumnRenamed(
        "closes", "ends_session"
    )
    label = F.col("ends_session").cast("double").alias("label")
    return plays.select(*_OUTPUT_COLUMNS, "play_no", "source", label)


def _build_feature_vector(is_training: Column, overall_rate: float) -> Column:
    # Use a leave-one-out session-end rate for training rows to avoid target leakage.
    self_count = is_training.cast("int")
    ends = (
        zero_if_null("known_ends")
        - self_count * F.col("label")
        + PRIOR_PLAYS * overall_rate
    )
    end_rate = ends / (zero_if_null("known_plays") - self_count + PRIOR_PLAYS)
    angle = local_hour("played_at") * (2 * math.pi / 24)
    features = [
        F.log(end_rate / (1 - end_rate)),
        F.log("play_no"),
        F.col("source").eqNullSafe(RECENTLY_PLAYED).cast("double"),
        *(
            trig_fn(angle * harmonic)
            for harmonic in (1, 2)
            for trig_fn in (F.sin, F.cos)
        ),
    ]
    return array_to_vector(F.array(*features))
