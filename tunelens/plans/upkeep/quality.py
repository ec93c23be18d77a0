"""Data quality checks on stored plays, for unenforced constraints the producer should meet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import is_true
from tunelens.functions.scores import has_default_scores, has_null_score, out_of_range
from tunelens.plans.polls.events import SOURCES


def rule_violation_conditions() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a play violates it."""
    return {
        "no_listener": F.col("listener").isNull(),
        "no_track_id": F.col("track_id").isNull(),
        "no_time": F.col("played_at").isNull(),
        "no_name": ~is_true((F.col("track_name") != "") & (F.col("artist") != "")),
        "bad_duration": ~is_true(F.col("duration_ms") > 0),
        "bad_source": ~is_true(F.col("source").isin(*SOURCES)),
        "missing_score": has_null_score(),
        "score_range": out_of_range("valence", "energy", "danceability"),
        "tempo_range": out_of_range("tempo"),
        "default_scores": has_default_scores(),
    }


def build_quality_report(tracks: DataFrame) -> DataFrame:
    """Compute each rule's violation count, rate and lowest violating id in a single scan."""
    rule_metrics = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(is_violation).alias("bad_rows"),
            F.try_divide(F.count_if(is_violation), F.count("*")).alias("share"),
            F.min(F.when(is_violation, F.col("id"))).alias("first_id"),
        )
        for rule, is_violation in rule_violation_conditions().items()
    ]
    return tracks.agg(F.array(*rule_metrics).alias("findings")).select(
        F.inline("findings")
    )
