"""Queries that encode, decode and audit messages using the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunelens.plans.messages import audit, codec, drift, export, intake
from tunelens.schemas import (
    FLAT_TRACK_SCHEMA,
    LONG,
    PLAY_MESSAGES_SCHEMA,
    AUDIO_FEATURES,
    SONG_KEY,
    build_schema,
)
from tunelens.session import materialize, make_workspace_path
from tunelens.sources.inputs import read_table
from tunelens.sources.log import FileLog


def parse_play_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log message into a typed play, including malformed messages."""
    plays = codec.decode_messages(read_table(spark, data_dir, "play_messages"))
    return plays.select(
        "message_id",
        "listener",
        "readable",
        *FLAT_TRACK_SCHEMA.names,
        "played_at",
        "source",
        *AUDIO_FEATURES
    )


def publish_plays_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a log from the stored plays, ordered per listener, and return its contents."""
    log = FileLog(
        spark,
        make_workspace_path(spark, "refilled-log"),
        build_schema(PLAY_MESSAGES_SCHEMA, id=LONG),
    )
    export.export_plays(read_table(spark, data_dir, "tracks"), log)
    published = codec.decode_lossless(log.read(), only=[*SONG_KEY, "valence"])
    return published.select(
        "id", "listener", "value", *SONG_KEY, "played_at", "valence"
    )


def session_starts_per_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the session starts that a streaming consumer marks with the true starts."""
    messages = read_table(spark, data_dir, "play_messages")
    plays = codec.decode_messages(messages, only=["artist"])
    return intake.session_starts_by_trigger(
        materialize(plays.select("message_id", "appended_at", "artist", "played_at"))
    )


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges of lost messages, which a consumer skips silently."""
    return audit.find_offset_gaps(read_table(spark, data_dir, "play_messages"))


def message_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order messages to help decide how long jobs wait for late data."""
    return audit.delay_profile(read_table(spark, data_dir, "play_messages"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and types seen in the log each day, and the values lost in decoding."""
    return drift.detect_schema_drift(read_table(spark, data_dir, "play_messages"))


def reconcile_log_with_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, the logged plays that are stored, missing or duplicated."""
    messages = read_table(spark, data_dir, "play_messages")
    return audit.reconcile(messages, read_table(spark, data_dir, "tracks"))
