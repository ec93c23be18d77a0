"""Queries that run the streaming jobs to completion over the tables in a data directory.

Each query runs its job with default settings and a checkpoint, and returns the job's output. Input
files are streamed in place, in no particular order. Only the two queries that simulate a restart
split the log into segments first.
"""

import uuid
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.columns import zero_if_null
from tunelens.plans.polls.producer import read_published_plays
from tunelens.plans.scoring.answers import get_latest_scores
from tunelens.schemas import CONSUMED_PLAY_SCHEMA, INPUT_SCHEMAS, POLL_TABLES
from tunelens.session import materialize, make_workspace_path
from tunelens.sources.inputs import (
    read_table,
    read_tables,
    stream_files,
    get_table_path,
)
from tunelens.sources.log import FileLog
from tunelens.sources.tables import AppendTable
from tunelens.streaming import reports, sessions
from tunelens.streaming.dashboard import LiveDashboard
from tunelens.streaming.dedup import Deduplicator
from tunelens.streaming.end_to_end import run_all_stages
from tunelens.streaming.job import StreamJob
from tunelens.streaming.producer import LiveProducer, TrackChangeJob
from tunelens.streaming.watchdog import PollerWatchdog

# Limits the micro-batch size, and therefore the work to redo after a failure.
BATCH_FILES_PER_CORE = 2

Job = TypeVar("Job", bound=StreamJob)


def stream_ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming producer over both poll feeds and return the published plays."""
    job_dir = make_workspace_path(spark, "live-producer")
    log = FileLog(spark, f"{job_dir}/log")
    poller_state, mood_answers = read_tables(
        spark, data_dir, "poller_state", "mood_answers"
    )
    job = LiveProducer(
        spark, job_dir, poller_state, materialize(get_latest_scores(mood_answers)), log
    )
    _run_on_tables(job, data_dir, *POLL_TABLES)
    return read_published_plays(log)


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the player polls and return those where a listener's track changed."""
    poller_state = read_table(spark, data_dir, "poller_state")
    job = TrackChangeJob(
        spark, make_workspace_path(spark, "track-changes"), poller_state
    )
    return _run_on_tables(job, data_dir, "player_polls").changes.read()


def stream_silent_pollers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pollers reported as inactive, and whether each stopped during playback."""
    job = PollerWatchdog(spark, make_workspace_path(spark, "watchdog"))
    return _run_on_tables(job, data_dir, "player_polls").result()


def polls_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer, consumer and mood report in sequence."""
    return run_all_stages(spark, data_dir, make_workspace_path(spark, "end-to-end"))


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the plays in the log, regardless of how late the duplicates arrive."""
    return _run_on_log(
        Deduplicator(spark, make_workspace_path(spark, "dedup")), data_dir
    ).result()


def stream_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with its artist session ID, sessionized across micro-batches."""
    job = sessions.LiveSessionIds(spark, make_workspace_path(spark, "session-ids"))
    return _run_on_log(job, data_dir).result()


def stream_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the artist session table."""
    job = sessions.LiveSessionTable(spark, make_workspace_path(spark, "session-table"))
    return _run_on_log(job, data_dir).result()


def stream_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the listening sessions emitted as closed."""
    job = sessions.ClosedSessionEmitter(spark, make_workspace_path(spark, "closed"))
    return _run_on_log(job, data_dir).result()


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live dashboard overview, aggregated incrementally per micro-batch."""
    return _run_on_log(
        LiveDashboard(spark, make_workspace_path(spark, "dashboard")), data_dir
    ).result()


def stream_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the top eight artists."""
    job = reports.LiveTopArtists(spark, make_workspace_path(spark, "top-artists"))
    return _run_on_log(job, data_dir).result()


def stream_mood_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the mood distribution."""
    job = reports.LiveMoodDistribution(
        spark, make_workspace_path(spark, "mood-distribution")
    )
    return _run_on_log(job, data_dir).result()


def stream_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the play count and mean valence per local hour."""
    job = reports.LivePeakHours(spark, make_workspace_path(spark, "peak-hours"))
    return _run_on_log(job, data_dir).result()


def stream_overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the totals, with an approximate distinct artist count."""
    job = reports.LiveTotals(spark, make_workspace_path(spark, "totals"))
    return _run_on_log(job, data_dir).result()


def stream_latest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the latest play for each listener."""
    job = reports.LiveLatestPlays(spark, make_workspace_path(spark, "latest-plays"))
    return _run_on_log(job, data_dir).result()


def stream_mood_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return mood aggregates over sliding one-hour windows."""
    job = reports.LiveMoodWindows(spark, make_workspace_path(spark, "mood-windows"))
    return _run_on_log(job, data_dir).result()


def _stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_files: int | None = None
) -> DataFrame:
    location = get_table_path(data_dir, name)
    return stream_files(
        spark, location, INPUT_SCHEMAS[name], files_per_batch=batch_files
    )


def _run_on_tables(job: Job, data_dir: str, *table_names: str) -> Job:
    batch_files = BATCH_FILES_PER_CORE * job.spark.sparkContext.defaultParallelism
    job.catch_up(
        *(_stream_table(job.spark, data_dir, name, batch_files) for name in table_names)
    )
    return job


def _run_on_log(job: Job, data_dir: str) -> Job:
    return _run_on_tables(job, data_dir, "play_messages")
