"""Incremental rollup of plays by day, artist and mood, so that reports avoid a full scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null
from tunelens.functions.mood import mood_label
from tunelens.functions.scores import finite_or_null
from tunelens.functions.times import utc_date
from tunelens.operators.segments import TimeSegments
from tunelens.plans.messages.codec import decode_messages
from tunelens.plans.upkeep.catch_up import find_missing_plays
from tunelens.schemas import DATE, DOUBLE, LONG, PLAY_KEY, TEXT, build_schema
from tunelens.session import cached, materialize, run_concurrently
from tunelens.sources.tables import PartitionedTable

GROUP_KEY_SCHEMA = build_schema(day=DATE, artist=TEXT, mood_label=TEXT)
# Store sums and counts instead of a mean, so that increments are additive.
TOTALS_SCHEMA = build_schema(plays=LONG, scored_plays=LONG, valence_sum=DOUBLE)

MIN_INCREMENTS = 3


def roll_up(plays: DataFrame) -> DataFrame:
    """Aggregate timestamped plays by day, artist and mood."""
    grouped = plays.filter(all_not_null("played_at")).groupBy(
        utc_date("played_at").alias("day"), "artist", mood_label().alias("mood_label")
    )
    return grouped.agg(
        F.count("*").alias("plays"),
        F.count(finite_or_null("valence")).alias("scored_plays"),
        F.sum(finite_or_null("valence")).alias("valence_sum"),
    )


class DailyRollup:
    """Rollup table partitioned by day. Each increment rewrites only the affected partitions."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = PartitionedTable(
            spark, location, build_schema(GROUP_KEY_SCHEMA, TOTALS_SCHEMA), F.col("day")
        )

    def add(self, plays: DataFrame, increment: int) -> None:
        """Merge new plays into the rollup. Increment numbers must increase; replays are no-ops."""
        if self.table.versions.reached(increment):
            return
        with cached(roll_up(plays)) as new_totals:
            partitions = self.table.partitions_of(new_totals)
            grouped = (
                self.table.read(partitions)
                .unionByName(new_totals)
                .groupBy(*GROUP_KEY_SCHEMA.names)
            )
            merged = grouped.agg(
                *(F.sum(name).alias(name) for name in TOTALS_SCHEMA.names)
            )
            self.table.replace(merged, partitions, increment)

    def read(self) -> DataFrame:
        """Return each group's play count and the count and mean of its finite valence values."""
        avg_valence = F.try_divide("valence_sum", "scored_plays")
        return (
            self.table.read().withColumn("avg_valence", avg_valence).drop("valence_sum")
        )


def backfill_rollup(
    rollup: DailyRollup, tracks: DataFrame, messages: DataFrame
) -> None:
    """Add the stored plays to the rollup, then the plays found only in the log, in arrival order.

    A rerun on the same inputs resumes after the last committed increment.
    """
    _, new_plays = run_concurrently(
        tracks.sparkSession,
        lambda: rollup.add(tracks, increment=0),
        lambda: _find_log_only_plays(messages, tracks),
    )
    segments = TimeSegments.covering("appended_at", new_plays, at_least=MIN_INCREMENTS)
    for index in range(segments.count):
        rollup.add(new_plays.filter(segments.number() == index), increment=index + 1)


def _find_log_only_plays(messages: DataFrame, tracks: DataFrame) -> DataFrame:
    columns = ["message_id", "appended_at", *PLAY_KEY, "artist", "valence"]
    with cached(decode_messages(messages, only=columns).select(*columns)) as log_plays:
        missing = find_missing_plays(log_plays, tracks)
        return materialize(
            missing.select("appended_at", "played_at", "artist", "valence")
        )
