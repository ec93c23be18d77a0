"""Sessionization of plays with a 30-minute inactivity gap.

There are two approaches. :func:`sessionize` assigns a session to every play.
:func:`aggregate_play_spans` and :func:`merge_spans` pre-aggregate plays into time spans, which
suits jobs that need only session boundaries or that update stored sessions incrementally.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunelens.functions.columns import ColumnOrName, is_true, all_not_null, zero_if_null
from tunelens.functions.times import gap_exceeds, period_index
from tunelens.operators.joins import lookup_join
from tunelens.operators.slicing import SLICE_COL, Slicing
from tunelens.schemas import LONG, TIME, build_schema

# A longer gap starts a new session. A gap of exactly this length does not.
SESSION_GAP = timedelta(minutes=30)
PLAY_ORDER = ("played_at", "id")

# Boundary state for a slice: the previous slice's last play and the next slice's first play.
_BOUNDARY_SCHEMA = build_schema(
    _last_at=TIME,
    _last_session_no=LONG,
    _last_start=TIME,
    _last_play_no=LONG,
    _next_at=TIME,
)


def is_session_start(
    previous_at: ColumnOrName, played_at: ColumnOrName, gap: timedelta = SESSION_GAP
) -> Column:
    """Return whether a play has no previous play or follows it by more than ``gap``."""
    return F.coalesce(gap_exceeds(previous_at, played_at, gap), F.lit(True))


def sessionize(
    plays: DataFrame, keys: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Assign timestamped plays to sessions within each key, ordered by ``played_at`` and ``id``.

    Adds ``session_start``, the 1-based ``session_no`` and ``play_no``, and ``opens`` and ``closes``
    flags for a session's first and last play. Plays are shuffled and sorted once. Hot keys are
    sliced, and each slice resumes from the final state of the previous slice.
    """
    slicing = Slicing.of(plays, keys, PLAY_ORDER)
    if slicing:
        sliced = slicing.assign(plays)
        boundaries = _compute_slice_boundaries(
            sliced.filter(slicing.is_hot()), keys, gap
        )
        keys = [*keys, SLICE_COL]
        # Safe to broadcast: one row per hot-key slice, bounded by ``MAX_SLICES``.
        df = lookup_join(slicing.shuffle(sliced), F.broadcast(boundaries), keys)
    else:
        df = _with_null_boundaries(plays)
    window = Window.partitionBy(*keys).orderBy(*PLAY_ORDER)
    next_at = F.coalesce(F.lead("played_at").over(window), "_next_at")
    with_end_flag = df.withColumn("closes", is_session_start("played_at", next_at, gap))
    sessionized = _number_sessions(
        with_end_flag, window, "played_at", "played_at", F.lit(1), gap
    )
    return sessionized.drop(SLICE_COL, *_BOUNDARY_SCHEMA.names)


def session_time_bucket(
    played_at: ColumnOrName = "played_at", gap: timedelta = SESSION_GAP
) -> Column:
    """Return a play's time bucket of width ``gap``. A bucket never spans two sessions."""
    return period_index(played_at, gap)


def aggregate_play_spans(
    plays: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate timestamped plays to ``span_start`` and ``span_end`` per key and ``cell`` bucket."""
    return plays.groupBy(
        *keys, session_time_bucket("played_at", gap).alias("cell")
    ).agg(
        F.min("played_at").alias("span_start"),
        F.max("played_at").alias("span_end"),
        *aggregates
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Add ``session_start``, grouping spans that overlap or lie within ``gap`` into one session.

    A plain window is safe from skew here: spans per key are bounded by time range, not play count.
    """
    window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    max_previous_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.when(
        is_session_start(max_previous_end, "span_start", gap), F.col("span_start")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_starts = spans.withColumn("session_start", new_session_start)
    return with_starts.withColumn(
        "session_start", F.max("session_start").over(running_window)
    )


def find_session_start_ids(
    plays: DataFrame, keys: Sequence[str], id_col: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the id of each session's first play, breaking timestamp ties by the lowest id."""
    first_id = F.min_by(id_col, F.struct("played_at", id_col)).alias(id_col)
    spans = aggregate_play_spans(
        plays.filter(all_not_null("played_at")), keys, first_id, gap=gap
    )
    first_spans = merge_spans(spans, keys, gap).filter(
        F.col("span_start") == F.col("session_start")
    )
    return first_spans.select(id_col)


def with_session_start_flag(
    plays: DataFrame, start_ids: DataFrame, flag_col: str
) -> DataFrame:
    """Flag the plays found by :func:`find_session_start_ids`. The join on ids is never skewed."""
    flagged = plays.join(
        start_ids.withColumn(flag_col, F.lit(True)), start_ids.columns, "left"
    )
    return flagged.withColumn(flag_col, is_true(flag_col))


def _number_sessions(
    df: DataFrame,
    window: WindowSpec,
    start_col: str,
    end_col: str,
    play_count: Column,
    gap: timedelta,
) -> DataFrame:
    """Number the sessions over ordered rows, where each row represents ``play_count`` plays."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous_end = F.coalesce(F.lag(end_col).over(window), "_last_at")
    flagged = df.withColumns(
        {
            "opens": is_session_start(previous_end, start_col, gap),
            "_count": F.sum(play_count).over(running_window),
        }
    )
    is_start = F.col("opens")
    running_count = F.col("_count")
    session_start = F.max(F.when(is_start, F.col(start_col))).over(running_window)
    count_before_session = F.max(F.when(is_start, running_count - play_count)).over(
        running_window
    )
    session_cols = {
        "session_no": F.sum(is_start.cast("int")).over(running_window)
        + zero_if_null("_last_session_no"),
        "session_start": F.coalesce(session_start, "_last_start"),
        "play_no": running_count
        - F.coalesce(count_before_session, -F.col("_last_play_no")),
    }
    return flagged.withColumns(session_cols).drop("_count")


def _compute_slice_boundaries(
    hot_plays: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Compute session state at slice boundaries from the small set of hot-key spans."""
    spans = aggregate_play_spans(
        hot_plays, [*keys, SLICE_COL], F.count("*").alias("plays"), gap=gap
    )
    span_window = Window.partitionBy(*keys).orderBy(SLICE_COL, "cell")
    sessionized = _number_sessions(
        _with_null_boundaries(spans),
        span_window,
        "span_start",
        "span_end",
        F.col("plays"),
        gap,
    )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COL)
    return sessionized.groupBy(*keys, SLICE_COL).agg(
        F.lag(F.max("span_end")).over(slice_window).alias("_last_at"),
        F.lag(F.max("session_no")).over(slice_window).alias("_last_session_no"),
        F.lag(F.max("session_start")).over(slice_window).alias("_last_start"),
        F.lag(F.max_by("play_no", "cell")).over(slice_window).alias("_last_play_no"),
        F.lead(F.min("span_start")).over(slice_window).alias("_next_at"),
    )


def _with_null_boundaries(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in _BOUNDARY_SCHEMA}
    )
