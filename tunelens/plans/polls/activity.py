"""Playback spans, skip rates and poller outages derived from poll timing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import is_true, all_not_null
from tunelens.functions.times import SECOND, gap_exceeds, micros, micros_between
from tunelens.operators.runs import find_runs
from tunelens.operators.sliced_window import SlicedWindow
from tunelens.plans.polls.events import POLL_KEY

POLL_INTERVAL = timedelta(seconds=30)
# A longer gap between polls counts as a poller outage.
MAX_POLL_GAP = 3 * POLL_INTERVAL
# Changing tracks before this fraction has played counts as a skip.
SKIP_COMPLETION_THRESHOLD = 0.5


def compute_playback_spans(player_polls: DataFrame) -> DataFrame:
    """Return spans of consecutive polls playing the same track, with their completion ratio."""
    return _build_spans(player_polls).select(
        "listener",
        "started_at",
        "ended_at",
        "track_id",
        "polls",
        "heard_seconds",
        "completion",
    )


def skips_by_artist(player_polls: DataFrame) -> DataFrame:
    """Compute the skip rate for each artist.

    A span is eligible only if its track's duration is known and the next poll came in time. It is a
    skip if less than half was played and another track followed. Pauses do not count as skips.
    """
    spans = _build_spans(player_polls, F.get("item.artists.name", 0).alias("artist"))
    eligible_spans = spans.filter(all_not_null("artist", "completion")).filter(
        ~gap_exceeds("ended_at", "next.poll_ts", MAX_POLL_GAP)
    )
    skips = F.count_if(
        F.isnotnull("next.track_id") & (F.col("completion") < SKIP_COMPLETION_THRESHOLD)
    )
    return eligible_spans.groupBy("artist").agg(
        F.count("*").alias("spans"),
        skips.alias("skips"),
        (skips / F.count("*")).alias("skip_rate"),
        F.avg("completion").alias("avg_completion"),
    )


def silences(player_polls: DataFrame, history_polls: DataFrame) -> DataFrame:
    """Find each listener's polling gaps across both feeds, flagging those starting mid-playback."""
    snapshots = player_polls.select(
        *POLL_KEY, is_true("is_playing").alias("playing")
    ).union(history_polls.select(*POLL_KEY, F.lit(False)))
    polls = snapshots.groupBy(*POLL_KEY).agg(F.bool_or("playing").alias("playing"))
    window = SlicedWindow.over(polls, ["listener"], ["poll_ts"], spread_like=snapshots)
    lagged_polls = window.lag(gap_start="poll_ts", was_playing="playing").rows
    intervals = F.floor(micros_between("gap_start", "poll_ts") / micros(POLL_INTERVAL))
    return lagged_polls.filter(
        gap_exceeds("gap_start", "poll_ts", MAX_POLL_GAP)
    ).select(
        "listener",
        "gap_start",
        F.col("poll_ts").alias("gap_end"),
        (intervals - 1).alias("missed_polls"),
        "was_playing",
    )


def _build_spans(player_polls: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return spans with their play time, first poll's ``extra_cols`` and the ``next`` poll."""
    observations = player_polls.select(
        *POLL_KEY,
        F.when(F.col("is_playing"), F.col("item.id")).alias("track_id"),
        "item.duration_ms",
        *extra_cols,
    )

    def is_same_span(previous: Column, current: Column) -> Column:
        within_max_gap = ~gap_exceeds(previous.poll_ts, current.poll_ts, MAX_POLL_GAP)
        return (previous.track_id == current.track_id) & within_max_gap

    spans = (
        find_runs(
            observations.distinct(),
            ["listener"],
            ["poll_ts"],
            is_same_span,
            spread_like=observations,
        )
        .select(
            "listener",
            "first.*",
            F.col("last.poll_ts").alias("ended_at"),
            "length",
            "next",
        )
        .withColumnsRenamed({"poll_ts": "started_at", "length": "polls"})
        .filter(all_not_null("track_id"))
    )
    heard_seconds = (
        micros_between("started_at", "ended_at") + micros(POLL_INTERVAL)
    ) / micros(SECOND)
    duration = F.col("duration_ms")
    completion = F.when(
        duration > 0, F.least(heard_seconds * 1000 / duration, F.lit(1.0))
    )
    return spans.withColumns({"heard_seconds": heard_seconds, "completion": completion})
