"""Concurrent listener counts, which determine the load on the pollers and the scorer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null
from tunelens.functions.times import DAY, SECOND, period_index, utc_date
from tunelens.operators.sessions import merge_spans, aggregate_play_spans
from tunelens.operators.sliced_window import SlicedWindow
from tunelens.session import materialize


def compute_daily_peak_concurrency(tracks: DataFrame) -> DataFrame:
    """Return the peak number of concurrent sessions per UTC day and when it was first reached.

    A session spans its first to its last play, inclusive. A sweep line over session starts, ends
    and midnight crossings computes concurrency as a running sum, which avoids a range join on
    the session intervals.
    """
    boundaries = materialize(_count_session_boundaries(tracks))
    delta = F.col("starts") - F.col("ends")
    cumulative = (
        SlicedWindow.over(boundaries, [], ["moment"])
        .running(sums={"left_open": delta})
        .rows
    )
    active_sessions = F.col("left_open") + F.col("ends")
    peak_sort_key = F.struct(active_sessions, -F.unix_micros("moment"))
    return cumulative.groupBy(utc_date("moment").alias("day")).agg(
        F.sum("starts").alias("sessions_started"),
        F.max(active_sessions).alias("peak_listeners"),
        F.max_by("moment", peak_sort_key).alias("peak_at"),
    )


def _count_session_boundaries(tracks: DataFrame) -> DataFrame:
    """Count session ``starts`` and ``ends`` at each ``moment``."""
    plays = tracks.filter(all_not_null("listener", "played_at"))
    spans = merge_spans(aggregate_play_spans(plays, ["listener"]), ["listener"])
    sessions = spans.groupBy("listener", "session_start").agg(
        F.max("span_end").alias("end")
    )
    days = F.sequence(period_index("session_start", DAY), period_index("end", DAY))
    midnights = F.transform(
        days, lambda day: F.timestamp_seconds(day * (DAY // SECOND))
    )
    timestamps = F.concat(
        F.array("session_start", "end"), F.slice(midnights, 2, F.size(days))
    )
    events = sessions.select(F.posexplode(timestamps).alias("kind", "moment"))
    return events.groupBy("moment").agg(
        F.count_if(F.col("kind") == 0).alias("starts"),
        F.count_if(F.col("kind") == 1).alias("ends"),
    )
