"""Measure scorer consistency across repeated scoring of the same song."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null
from tunelens.functions.mood import mood_label
from tunelens.functions.scores import finite_or_null, has_default_scores
from tunelens.operators.as_of import join_as_of
from tunelens.operators.joins import lookup_join
from tunelens.operators.ranking import last_per_key
from tunelens.operators.sliced_window import SlicedWindow
from tunelens.plans.scoring.answers import ANSWER_ORDER, parse_answers
from tunelens.schemas import SONG_KEY
from tunelens.session import materialize


def valence_spread(tracks: DataFrame) -> DataFrame:
    """Compute the min, median and max valence of each song scored at least twice.

    The median is exact without collecting a song's values: plays are counted per distinct value,
    and a cumulative count locates the one or two middle values.
    """
    scored = tracks.filter(
        all_not_null(*SONG_KEY)
        & finite_or_null("valence").isNotNull()
        & ~has_default_scores()
    )
    value_counts = materialize(
        scored.groupBy(*SONG_KEY, "valence").agg(F.count("*").alias("times"))
    )
    play_counts = (
        value_counts.groupBy(*SONG_KEY)
        .agg(F.sum("times").alias("plays"))
        .filter(F.col("plays") >= 2)
    )
    cumulative_counts = (
        SlicedWindow.over(value_counts, SONG_KEY, ["valence"])
        .running(sums={"up_to": "times"})
        .rows
    )

    midpoint = F.col("plays") / 2
    is_median_value = midpoint.between(F.col("up_to") - F.col("times"), F.col("up_to"))
    return (
        lookup_join(cumulative_counts, play_counts, SONG_KEY, "inner")
        .groupBy(*SONG_KEY, "plays")
        .agg(
            F.min("valence").alias("min_valence"),
            F.avg(F.when(is_median_value, F.col("valence"))).alias("median_valence"),
            F.max("valence").alias("max_valence"),
            F.count_distinct(mood_label()).cast("int").alias("mood_labels"),
        )
    )


def join_answers_as_of(tracks: DataFrame, answers: DataFrame) -> DataFrame:
    """As-of join plays that have a song key and timestamp to the song's latest accepted answer.

    ``drift`` is the stored valence minus the answer's. Later answers are never used, so this shows
    what was available to the producer at play time, for example when it fell back to the defaults.
    """
    accepted = parse_answers(answers.filter(all_not_null(*SONG_KEY))).filter("accepted")
    candidates = accepted.select(
        *SONG_KEY, *ANSWER_ORDER, F.col("valence").alias("answer_valence")
    )
    versions = materialize(
        last_per_key(candidates, [*SONG_KEY, "answered_at"], ["answer_id"])
    )
    plays = tracks.filter(all_not_null(*SONG_KEY, "played_at")).select(
        "id", "played_at", *SONG_KEY, "valence"
    )
    joined = join_as_of(plays, versions, SONG_KEY, "played_at", "id", ANSWER_ORDER)
    return joined.withColumn(
        "drift", finite_or_null("valence") - finite_or_null("answer_valence")
    )
