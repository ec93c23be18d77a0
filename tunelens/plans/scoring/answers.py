"""Parse the scoring model's raw answers and compute their quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import evaluate_once, is_true, all_not_null
from tunelens.functions.json_text import has_key, get_number_field, parse_single_object
from tunelens.functions.scores import has_null_score, out_of_range, scores_or_defaults
from tunelens.functions.times import utc_date
from tunelens.operators.ranking import last_per_key
from tunelens.schemas import FLOAT, AUDIO_FEATURES, SONG_KEY

ANSWER_ORDER = ("answered_at", "answer_id")


def parse_answers(answers: DataFrame) -> DataFrame:
    """Parse ``response`` into an ``accepted`` flag and the four score columns.

    A response is accepted if it is a single JSON object with the keys valence and energy. Its
    scores are used as is, with non-numeric values set to null. Any other response gets
    the default scores.
    """
    parsed_col = "_literals"
    is_accepted = is_true(
        has_key(parsed_col, "valence") & has_key(parsed_col, "energy")
    )
    return (
        evaluate_once(answers, parsed_col, parse_single_object("response"))
        .withColumn("accepted", is_accepted)
        .withColumns(
            {name: get_number_field(parsed_col, name, FLOAT) for name in AUDIO_FEATURES}
        )
        .withColumns(scores_or_defaults(F.col("accepted")))
        .drop(parsed_col)
    )


def get_latest_scores(answers: DataFrame) -> DataFrame:
    """Return the scores from each song's latest answer, or the defaults if it is rejected."""
    latest = last_per_key(
        answers.filter(all_not_null(*SONG_KEY)), SONG_KEY, ANSWER_ORDER
    )
    return parse_answers(latest).select(*SONG_KEY, *AUDIO_FEATURES)


def get_latest_accepted_scores(answers: DataFrame) -> DataFrame:
    """Return the scores from each song's latest accepted answer as feature table rows."""
    accepted = parse_answers(answers.filter(all_not_null(*SONG_KEY))).filter("accepted")
    latest = last_per_key(
        accepted.select(*SONG_KEY, *AUDIO_FEATURES, *ANSWER_ORDER),
        SONG_KEY,
        ANSWER_ORDER,
    )
    return latest.select(
        *SONG_KEY, *AUDIO_FEATURES, F.col("answered_at").alias("scored_at")
    )


def compute_daily_health(answers: DataFrame) -> DataFrame:
    """Count failed calls and rejected, incomplete or out-of-range answers per UTC day."""
    is_accepted = F.col("accepted")
    is_failed = F.col("response").isNull()
    by_day = parse_answers(answers).groupBy(utc_date("answered_at").alias("day"))
    return by_day.agg(
        F.count("*").alias("answers"),
        F.count_if(is_failed).alias("failed_calls"),
        F.count_if(~is_failed & ~is_accepted).alias("rejected"),
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(is_accepted & has_null_score()).alias("incomplete"),
        F.count_if(is_accepted & out_of_range(*AUDIO_FEATURES)).alias("out_of_range"),
        (F.count_if(~is_accepted) / F.count("*")).alias("fallback_rate"),
    )
