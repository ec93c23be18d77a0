"""Entry points that run the audience reports on a data directory's ``tracks`` table."""

from pyspark.sql import DataFrame, SparkSession

from tunelens.plans.audience import changes, concurrency, habits
from tunelens.sources.inputs import read_table


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for each cohort of new listeners."""
    return habits.retention_by_cohort(read_table(spark, data_dir, "tracks"))


def listener_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's weekly share of plays from newly discovered artists."""
    return habits.weekly_discovery(read_table(spark, data_dir, "tracks"))


def listener_mood_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a listener's mean valence was well above or below its baseline."""
    return changes.detect_mood_shifts(read_table(spark, data_dir, "tracks"))


def trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top eight artists by listener growth."""
    return changes.find_trending_artists(read_table(spark, data_dir, "tracks"))


def peak_concurrent_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent listeners per day."""
    return concurrency.compute_daily_peak_concurrency(
        read_table(spark, data_dir, "tracks")
    )
