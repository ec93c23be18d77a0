"""CLI command handlers. Function names become command names and docstrings become help text."""

import argparse
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens import catalog
from tunelens.functions.columns import conform_to_schema
from tunelens.plans.dashboard import display
from tunelens.plans.dashboard.refresh import Dashboard
from tunelens.plans.polls.ledger import PollLedger
from tunelens.plans.polls.producer import PollerState, Producer
from tunelens.plans.scoring import asking
from tunelens.plans.scoring.answers import get_latest_scores
from tunelens.plans.scoring.features import FeatureTable
from tunelens.plans.upkeep.archive import DayArchive
from tunelens.schemas import INPUT_SCHEMAS, POLL_TABLES, TRACKS_SCHEMA
from tunelens.session import materialize
from tunelens.settings import database_from_environment, variable_name
from tunelens.sources.inputs import create_empty_df, read_files, stream_files
from tunelens.sources.log import open_log
from tunelens.sources.sql_table import SqlPlaysTable
from tunelens.streaming import reports, sessions
from tunelens.streaming.consumer import PlaysTable, SqlConsumer, ValidatingConsumer
from tunelens.streaming.dashboard import LiveDashboard
from tunelens.streaming.dedup import Deduplicator
from tunelens.streaming.end_to_end import run_all_stages
from tunelens.streaming.job import StreamJob
from tunelens.streaming.producer import LiveProducer
from tunelens.streaming.watchdog import PollerWatchdog

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

JDBC_SCHEME = "jdbc:"

STREAMING_JOBS: dict[str, Callable[[SparkSession, str], StreamJob]] = {
    "validate": ValidatingConsumer,
    "dedup": Deduplicator,
    "dashboard": LiveDashboard,
    "top-artists": reports.LiveTopArtists,
    "mood-distribution": reports.LiveMoodDistribution,
    "peak-hours": reports.LivePeakHours,
    "totals": reports.LiveTotals,
    "latest-plays": reports.LiveLatestPlays,
    "mood-windows": reports.LiveMoodWindows,
    "session-ids": sessions.LiveSessionIds,
    "session-table": sessions.LiveSessionTable,
    "closed-sessions": sessions.ClosedSessionEmitter,
}


def produce(spark: SparkSession, options: Options) -> None:
    """Publish new plays from a batch of polls and save each listener's last track."""
    polls = (
        read_files(spark, vars(options)[name], INPUT_SCHEMAS[name], options.poll_format)
        for name in POLL_TABLES
    )
    initial_state = _read_optional_table(spark, options, "poller_state")
    state = PollerState(spark, options.state, initial_state)
    producer = Producer(
        open_log(spark, options.log), state, _build_on_demand_scores(spark, options)
    )
    producer.run(*polls, _read_optional_table(spark, options, "mood_answers"))


def produce_live(spark: SparkSession, options: Options) -> None:
    """Continuously publish new plays as polls arrive."""
    job = LiveProducer(
        spark,
        options.state,
        _read_optional_table(spark, options, "poller_state"),
        materialize(
            get_latest_scores(_read_optional_table(spark, options, "mood_answers"))
        ),
        open_log(spark, options.log),
        timedelta(seconds=options.patience_seconds),
        _build_on_demand_scores(spark, options),
    )
    job.run(
        *(_read_poll_stream(spark, options, name) for name in POLL_TABLES),
        every=_trigger_interval(options),
    )


def consume(spark: SparkSession, options: Options) -> None:
    """Stream messages from the log into a file-based or SQL plays table."""
    if options.plays.startswith(JDBC_SCHEME):
        job = SqlConsumer(
            spark, options.checkpoint, _open_sql_table(spark, options.plays)
        )
    else:
        job = PlaysTable(spark, options.plays).consumer(options.checkpoint)
    job.run(
        open_log(spark, options.log).stream(options.batch_limit),
        every=_trigger_interval(options),
    )


def replay(spark: SparkSession, options: Options) -> None:
    """Rebuild the file-based plays table from the full log, then exit."""
    if options.plays.startswith(JDBC_SCHEME):
        raise SystemExit(
            "to rebuild a SQL table, consume into a new one with a new checkpoint"
        )
    messages = open_log(spark, options.log).stream()
    PlaysTable(spark, options.plays).replay(messages, options.checkpoint)


def compact(spark: SparkSession, options: Options) -> None:
    """Compact small batches in the file-based plays table and report file and row counts."""
    table = PlaysTable(spark, options.plays)
    if not table.exists():
        raise SystemExit(f"no consumer has stored plays at {options.plays}")
    print(table.compact())


def reconcile(spark: SparkSession, options: Options) -> None:
    """List plays that the producer missed or incorrectly published due to late-arriving polls."""
    _print_or_save(PollLedger(spark, options.state).corrections(), options)


def dashboard(spark: SparkSession, options: Options) -> None:
    """Compute and publish the seven dashboard panels."""
    Dashboard(spark, options.output).refresh(_read_plays(spark, options.plays))


def show(spark: SparkSession, options: Options) -> None:
    """Print the most recently published dashboard panels."""
    for title, panel in display.get_display_panels(
        Dashboard(spark, options.output)
    ).items():
        print(title)
        panel.show(display.MAX_DISPLAY_ROWS, truncate=False)


def live(spark: SparkSession, options: Options) -> None:
    """Run a streaming job that updates its output table from the log."""
    job = STREAMING_JOBS[options.job](spark, options.output)
    job.run(
        open_log(spark, options.log).stream(options.batch_limit),
        every=_trigger_interval(options),
    )


def watch(spark: SparkSession, options: Options) -> None:
    """Monitor pollers and record those that become inactive."""
    job = PollerWatchdog(
        spark, options.output, timedelta(seconds=options.patience_seconds)
    )
    job.run(
        _read_poll_stream(spark, options, "player_polls"),
        every=_trigger_interval(options),
    )


def score(spark: SparkSession, options: Options) -> None:
    """Score played songs missing from the feature table using the configured model."""
    model = asking.configured_model()
    if model is None:
        raise SystemExit(
            f"set {variable_name('model_url')} and {variable_name('model_name')}"
        )
    features = FeatureTable(spark, options.output)
    if not features.exists():
        features.load(_read_optional_table(spark, options, "song_features"))
    plays = _read_plays(spark, options.plays)
    asking.score_unknown_songs(plays, features, model, asking.MODEL_CALLS_PER_TASK)


def archive(spark: SparkSession, options: Options) -> None:
    """Archive plays partitioned by date, overwriting the affected partitions."""
    DayArchive(spark, options.output).write(_read_plays(spark, options.plays))


def end_to_end(spark: SparkSession, options: Options) -> None:
    """Run the producer, consumer and mood report on a data directory."""
    run_all_stages(spark, options.data, options.output).show(truncate=False)


def query(spark: SparkSession, options: Options) -> None:
    """Run a built-in query on a data directory."""
    _print_or_save(catalog.QUERIES[options.name](spark, options.data), options)


def _print_or_save(df: DataFrame, options: Options) -> None:
    if options.save_to:
        df.write.parquet(options.save_to)
    else:
        df.show()


def _trigger_interval(options: Options) -> timedelta | None:
    return None if options.once else timedelta(seconds=options.trigger_seconds)


def _read_poll_stream(spark: SparkSession, options: Options, name: str) -> DataFrame:
    return stream_files(
        spark, vars(options)[name], INPUT_SCHEMAS[name], options.poll_format
    )


def _read_optional_table(spark: SparkSession, options: Options, name: str) -> DataFrame:
    location = vars(options)[name]
    schema = INPUT_SCHEMAS[name]
    return (
        read_files(spark, location, schema)
        if location
        else create_empty_df(spark, schema)
    )


def _build_on_demand_scores(
    spark: SparkSession, options: Options
) -> asking.OnDemandScores | None:
    model = asking.configured_model()
    return (
        asking.OnDemandScores(spark, f"{options.state}/scores", model)
        if model
        else None
    )


def _open_sql_table(spark: SparkSession, location: str) -> SqlPlaysTable:
    url = None if location == JDBC_SCHEME else location
    return SqlPlaysTable(spark, database_from_environment(url))


def _read_plays(spark: SparkSession, location: str) -> DataFrame:
    """Read a snapshot of the plays from a SQL table, a consumer's table or plain Parquet files."""
    if location.startswith(JDBC_SCHEME):
        plays = (
            _open_sql_table(spark, location).read().withColumn("listener", F.lit(None))
        )
        return materialize(conform_to_schema(plays, TRACKS_SCHEMA))
    table = PlaysTable(spark, location)
    if table.exists():
        return conform_to_schema(
            table.read().withColumnRenamed("message_id", "id"), TRACKS_SCHEMA
        )
    return read_files(spark, location, TRACKS_SCHEMA)
