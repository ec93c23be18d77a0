"""Entry points for maintenance jobs on a data directory. They modify copies, never the input."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.mood import mood_label
from tunelens.operators.sliced_window import number_rows
from tunelens.plans.upkeep import cleaning, quality, spellings
from tunelens.plans.upkeep.archive import DayArchive
from tunelens.plans.upkeep.catch_up import TracksTable
from tunelens.plans.upkeep.repair import RepairableTracks
from tunelens.plans.upkeep.rollup import DailyRollup, backfill_rollup
from tunelens.schemas import (
    PLAY_KEY,
    PLAY_MESSAGES_SCHEMA,
    AUDIO_FEATURES,
    SONG_KEY,
    TRACKS_SCHEMA,
)
from tunelens.session import make_workspace_path
from tunelens.sources.compaction import CompactableTable
from tunelens.sources.inputs import read_table, read_tables
from tunelens.sources.tables import SnapshotTable

logger = logging.getLogger(__name__)

NUM_SMALL_BATCHES = 50


def merge_log_into_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill after an outage by inserting plays from the log that are not yet stored."""
    workspace_dir = make_workspace_path(spark, "merge")
    table = TracksTable(spark, f"{workspace_dir}/tracks")
    table.load(read_table(spark, data_dir, "tracks"))
    quarantine_table = SnapshotTable(
        spark, f"{workspace_dir}/undated", PLAY_MESSAGES_SCHEMA
    )
    table.merge(read_table(spark, data_dir, "play_messages"), quarantine_table)
    origin = (
        F.when(F.col("message_id").isNull(), "table").otherwise("log").alias("origin")
    )
    origin_id = F.coalesce("message_id", "id").alias("origin_id")
    return table.read().select(origin, origin_id, "*").drop("id", "message_id")


def remove_replayed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate plays caused by replayed batches, then write and return the result."""
    table = SnapshotTable(
        spark,
        make_workspace_path(spark, "cleaned-tracks"),
        cleaning.DEDUPLICATED_TRACK_SCHEMA,
    )
    table.replace(cleaning.deduplicate_plays(read_table(spark, data_dir, "tracks")))
    return table.read().select("id", *PLAY_KEY, *SONG_KEY, "copies")


def drop_consecutive_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored plays, excluding those that repeat the listener's previous track."""
    filtered = cleaning.remove_consecutive_repeats(
        read_table(spark, data_dir, "tracks")
    )
    return filtered.select("id", "listener", "played_at", "track_id", *SONG_KEY)


def repair_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scores for plays stored during scorer failures and return the repaired rows."""
    tracks, features = read_tables(spark, data_dir, "tracks", "song_features")
    table = RepairableTracks(spark, make_workspace_path(spark, "repaired-tracks"))
    table.load(tracks)
    table.repair(features)
    repaired = table.read().filter("repaired")
    return repaired.select(
        "id", *SONG_KEY, *AUDIO_FEATURES, mood_label().alias("mood_label")
    )


def archive_tracks_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plays partitioned by day and return per-partition statistics."""
    archive = DayArchive(spark, make_workspace_path(spark, "archive"))
    archive.write(read_table(spark, data_dir, "tracks"))
    return archive.contents()


def compact_plays_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plays in many small batches, compact the files and read the result."""
    table = CompactableTable(
        spark, make_workspace_path(spark, "compacted-plays"), TRACKS_SCHEMA
    )
    numbered = number_rows(read_table(spark, data_dir, "tracks"), ["id"], "batch")
    table.batches.commit_each(
        numbered.withColumn("batch", F.col("batch") % NUM_SMALL_BATCHES)
    )
    logger.info("%s", table.compact())
    return table.read_with_file_numbers()


def update_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup from stored plays, then add new log plays in arrival order."""
    rollup = DailyRollup(spark, make_workspace_path(spark, "daily-rollup"))
    tracks = read_table(spark, data_dir, "tracks")
    backfill_rollup(rollup, tracks, read_table(spark, data_dir, "play_messages"))
    return rollup.read()


def tracks_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored plays that violate each of the ten data quality rules."""
    return quality.build_quality_report(read_table(spark, data_dir, "tracks"))


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant spellings of artist names to their canonical spelling."""
    return spellings.find_artist_variants(read_table(spark, data_dir, "tracks"))
