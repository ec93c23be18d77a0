"""The end-to-end pipeline: from polls to messages, to stored plays, to the mood report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.mood import mood_label
from tunelens.plans.polls.producer import PollerState, Producer
from tunelens.plans.upkeep.catch_up import TracksTable
from tunelens.schemas import POLL_TABLES
from tunelens.session import run_concurrently
from tunelens.sources.inputs import read_table, read_tables
from tunelens.sources.log import FileLog
from tunelens.streaming.consumer import Consumer


def run_all_stages(spark: SparkSession, data_dir: str, base_dir: str) -> DataFrame:
    """Publish the input polls, consume them into a copy of ``tracks`` and return the mood report.

    The log, poller state, checkpoint and plays are all stored under ``base_dir``.
    """
    log = FileLog(spark, f"{base_dir}/log")
    state = PollerState(
        spark, f"{base_dir}/poller_state", read_table(spark, data_dir, "poller_state")
    )
    tracks_table = TracksTable(spark, f"{base_dir}/tracks")
    input_dfs = read_tables(spark, data_dir, *POLL_TABLES, "mood_answers")
    run_concurrently(
        spark,
        lambda: Producer(log, state).run(*input_dfs),
        lambda: tracks_table.load(read_table(spark, data_dir, "tracks")),
    )
    Consumer(spark, f"{base_dir}/consumer", tracks_table.insert).catch_up(log.stream())
    return build_mood_report(tracks_table.read())


def build_mood_report(tracks_df: DataFrame) -> DataFrame:
    """Aggregate plays by mood, including how many were ingested from the log."""
    return tracks_df.groupBy(mood_label().alias("mood_label")).agg(
        F.count("*").alias("plays"),
        F.count("message_id").alias("new_plays"),
        F.count_distinct("artist").alias("unique_artists"),
        F.avg("valence").alias("avg_valence"),
        F.max("played_at").alias("last_played_at"),
    )
