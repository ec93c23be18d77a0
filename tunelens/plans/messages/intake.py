"""Transformations that consumers apply to a batch of decoded messages before storing it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null
from tunelens.functions.mood import mood_label
from tunelens.functions.text import strip
from tunelens.functions.times import period_start, utc_text
from tunelens.operators.sessions import with_session_start_flag, find_session_start_ids
from tunelens.sources.sql_table import breaks_column_limit

TRIGGER_INTERVAL = timedelta(seconds=30)
ACCEPTED = "accepted"


def mark_session_starts(plays: DataFrame, *batch_keys: str) -> DataFrame:
    """Set ``session_id`` on the plays that start an artist session within the input."""
    start_ids = find_session_start_ids(plays, [*batch_keys, "artist"], "message_id")
    session_id = F.when(F.col("_opens"), utc_text("played_at"))
    flagged = with_session_start_flag(plays, start_ids, "_opens")
    return flagged.withColumn("session_id", session_id).drop("_opens")


def to_stored_plays(plays: DataFrame) -> DataFrame:
    """Add the plays table's derived columns, ``session_id`` and ``mood_label``."""
    return mark_session_starts(plays).withColumn("mood_label", mood_label())


def message_status() -> Column:
    """Return 'accepted' if a decoded message fits the plays table, else the first failed check."""
    return (
        F.when(F.col("value").isNull() | (strip("value") == ""), "empty")
        .when(~F.col("readable"), "unreadable")
        .when(~F.col("well_typed"), "wrong_type")
        .when(F.col("played_at").isNull(), "no_time")
        .when(breaks_column_limit(), "too_large")
        .otherwise(ACCEPTED)
    )


def session_starts_by_trigger(
    plays: DataFrame, interval: timedelta = TRIGGER_INTERVAL
) -> DataFrame:
    """Compare the session starts found in micro-batches of ``interval`` with the true starts.

    A streaming consumer sees one batch at a time, so each artist's first play in a batch looks like
    a session start. ``true_start`` flags the plays that start a session across the full log.
    """
    batch_start = period_start("appended_at", interval).alias("batch_start")
    timed_plays = plays.filter(all_not_null("played_at")).select(
        "message_id", batch_start, "artist", "played_at"
    )
    true_start_ids = find_session_start_ids(timed_plays, ["artist"], "message_id")
    return with_session_start_flag(
        mark_session_starts(timed_plays, "batch_start"), true_start_ids, "true_start"
    )
