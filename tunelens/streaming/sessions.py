"""Sessionization across micro-batches.

Keyed state would route all of a batch's plays for a hot artist or listener through one task, so
these jobs store sessions in tables instead. Each batch is aggregated into time spans, merged with
the previous batch's state, and committed as a new version.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType

from tunelens.functions.columns import is_true, all_not_null
from tunelens.functions.scores import finite_or_null
from tunelens.functions.times import DAY, SECOND, gap_exceeds, period_index, utc_text
from tunelens.operators.joins import lookup_join
from tunelens.operators.sessions import (
    SESSION_GAP,
    merge_spans,
    aggregate_play_spans,
    session_time_bucket,
)
from tunelens.plans.messages.codec import decode_messages
from tunelens.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TIME, build_schema
from tunelens.session import cached, run_concurrently
from tunelens.sources.keyed_table import KeyedTable
from tunelens.sources.tables import AppendTable, SnapshotTable
from tunelens.streaming.job import StreamJob
from tunelens.streaming.lateness import (
    ALLOWED_LATENESS,
    DEFAULT_WATERMARK_DELAY,
    LATE_MESSAGE_SCHEMA,
    FeedWatermark,
    is_late,
)
from tunelens.streaming.settling import BufferedStreamJob

SPAN_SCHEMA = build_schema(span_start=TIME, span_end=TIME)
_SPAN_TO_SESSION_COLUMNS = {"span_start": "session_start", "span_end": "session_end"}
_MAX_SCAN_RANGES = 16


class ArtistSessions:
    """A table with one row per artist session, holding totals over its plays.

    Each batch reads only the sessions for its artists near its dates, and writes only those it
    creates, extends or merges. Plays may arrive arbitrarily late.
    """

    def __init__(self, spark: SparkSession, location: str, **totals: DataType) -> None:
        schema = build_schema(build_schema(artist=TEXT), SPAN_SCHEMA, **totals)
        self.table = KeyedTable(spark, location, schema, ["artist", "span_start"])
        self._totals = list(totals)

    @contextmanager
    def merged_with(self, new_spans: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield new spans sessionized with nearby stored sessions, which have a null ``cell``."""
        with cached(new_spans):
            is_first_batch = self.table.versions.newest(before=batch_id) is None
            scan_filter = (
                None if is_first_batch else _build_session_scan_filter(new_spans)
            )
            stored = self.table.read(
                batch_id, scan_filter, like=new_spans.select("artist")
            )
            spans = new_spans.unionByName(stored, allowMissingColumns=True)
            with cached(merge_spans(spans, ["artist"])) as merged:
                yield merged

    def save(self, merged: DataFrame, batch_id: int) -> None:
        """Upsert sessions that have new spans, and delete those merged into another session."""
        sessions = merged.groupBy(
            "artist", F.col("session_start").alias("span_start")
        ).agg(
            F.max("span_end").alias("span_end"),
            F.max("cell").alias("cell"),
            *(F.sum(name).alias(name) for name in self._totals),
        )
        upserts = sessions.filter(all_not_null("cell"))
        changes = upserts.union(self.absorbed(merged).select(*upserts.columns))
        self.table.upsert(changes, batch_id, deleted=F.isnull("cell"))

    @staticmethod
    def absorbed(merged: DataFrame) -> DataFrame:
        """Return the stored sessions merged into one with an earlier ``session_start``."""
        return merged.filter(
            F.isnull("cell") & (F.col("span_start") > F.col("session_start"))
        )


class LiveSessionTable(StreamJob):
    """Maintains one row per artist session. Plays extend or merge sessions however late they are."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.sessions = ArtistSessions(
            spark,
            f"{self.home}/sessions",
            plays=LONG,
            scored_plays=LONG,
            valence_sum=DOUBLE,
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        plays = decode_messages(messages, only=["artist", "valence"]).filter(
            all_not_null("played_at")
        )
        projected = plays.select("artist", "played_at", "valence")
        return {"sessions": self.each_batch(projected, self._extend)}

    def result(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        avg_valence = F.try_divide("valence_sum", "scored_plays").alias("avg_valence")
        sessions = self.sessions.table.read().select(
            "artist", *SPAN_SCHEMA.names, "plays", avg_valence
        )
        return sessions.withColumnsRenamed(_SPAN_TO_SESSION_COLUMNS)

    def _extend(self, plays: DataFrame, batch_id: int) -> None:
        new_spans = aggregate_play_spans(
            plays,
            ["artist"],
            F.count("*").alias("plays"),
            F.count(finite_or_null("valence")).alias("scored_plays"),
            F.sum(finite_or_null("valence")).alias("valence_sum"),
        )
        with self.sessions.merged_with(new_spans, batch_id) as merged:
            self.sessions.save(merged, batch_id)


class LiveSessionIds(StreamJob):
    """Writes each play with its artist session ID, and routes late messages to a separate table.

    A message in a later batch can change a session's start time, and therefore its ID. Rows in
    ``plays`` are never rewritten; ``renamed`` maps the old ID to the new one. Messages can
    therefore arrive in any order, and no watermark is needed.
    """

    PLAY = build_schema(message_id=LONG, artist=TEXT, played_at=TIME)

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        id_mapping_schema = build_schema(
            build_schema(artist=TEXT), SPAN_SCHEMA, session_id=TEXT, new_session_id=TEXT
        )
        self.plays = AppendTable(
            spark, f"{self.home}/plays", build_schema(self.PLAY, session_id=TEXT)
        )
        self.renamed = AppendTable(spark, f"{self.home}/renamed", id_mapping_schema)
        self.late = AppendTable(
            spark, f"{self.home}/late", build_schema(LATE_MESSAGE_SCHEMA, artist=TEXT)
        )
        self.sessions = ArtistSessions(spark, f"{self.home}/sessions")

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        plays = decode_messages(messages, only=["artist"]).filter(
            all_not_null("played_at")
        )
        plays = plays.withColumn("value", F.when(is_late(), F.col("value")))
        return {"plays": self.each_batch(plays, self._assign)}

    def result(self) -> DataFrame:
        """Return all messages so far that have a play time, with their current session IDs."""
        assigned = self.plays.read()
        if self.renamed.batches.newest() is not None:
            spans = self.renamed.read().unionByName(self.sessions.table.read(), True)
            superseded = merge_spans(spans, ["artist"]).filter(
                all_not_null("session_id")
            )
            id_mapping = superseded.select(
                "artist", "session_id", utc_text("session_start").alias("now")
            )
            assigned = lookup_join(assigned, id_mapping, ["artist", "session_id"])
            assigned = assigned.withColumn(
                "session_id", F.coalesce("now", "session_id")
            )
        plays = assigned.unionByName(self.late.read(), allowMissingColumns=True)
        was_late = F.col("session_id").isNull().alias("is_late")
        return plays.select(*self.PLAY.names, was_late, "session_id")

    def _assign(self, messages: DataFrame, batch_id: int) -> None:
        plays = messages.filter(~is_late()).select(
            *self.PLAY.names, session_time_bucket().alias("cell")
        )
        with self.sessions.merged_with(
            aggregate_play_spans(plays, ["artist"]), batch_id
        ) as merged:
            new_id = utc_text("session_start")
            old_id = utc_text("span_start")
            assigned = lookup_join(plays, merged, ["artist", "cell"]).withColumn(
                "session_id", new_id
            )
            id_columns = {"session_id": old_id, "new_session_id": new_id}
            id_mapping = self.sessions.absorbed(merged).withColumns(id_columns)
            run_concurrently(
                self.spark,
                lambda: self.plays.append(assigned, batch_id),
                lambda: self.renamed.append_if_any(id_mapping, batch_id),
                lambda: self.late.append_if_any(messages.filter(is_late()), batch_id),
                lambda: self.sessions.save(merged, batch_id),
            )


class ClosedSessionEmitter(BufferedStreamJob):
    """Appends each listening session once, as soon as no on-time message can change it.

    The state has one row per open session and artist, which keeps the distinct artist count exact.
    Messages that arrive behind the watermark are still sessionized. Those that belong to an already
    emitted session are counted in ``fragments`` instead of forming a new session.
    """

    MESSAGE = build_schema(
        listener=LONG, artist=TEXT, played_at=TIME, appended_at=TIME, log_partition=LONG
    )

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        watermark_delay: timedelta = DEFAULT_WATERMARK_DELAY,
    ) -> None:
        super().__init__(spark, job_dir, self.MESSAGE)
        session_schema = build_schema(
            listener=LONG,
            session_start=TIME,
            session_end=TIME,
            plays=LONG,
            unique_artists=LONG,
        )
        partial_schema = build_schema(
            build_schema(listener=LONG),
            SPAN_SCHEMA,
            artist=TEXT,
            plays=LONG,
            straggles=BOOLEAN,
        )
        self.closed = AppendTable(spark, f"{self.home}/closed", session_schema)
        self.fragments = AppendTable(spark, f"{self.home}/fragments", session_schema)
        self.open = SnapshotTable(spark, f"{self.home}/open", partial_schema)
        self._clock = FeedWatermark(spark, f"{self.home}/clock", watermark_delay)

    def intake(self, messages: DataFrame) -> DataFrame:
        return decode_messages(messages, only=["artist"]).select(*self.MESSAGE.names)

    def result(self) -> DataFrame:
        """Return the closed sessions emitted so far."""
        return self.closed.read()

    def settle(self, df: DataFrame, step: int, is_final: bool) -> None:
        is_behind_watermark = gap_exceeds(
            "played_at", self._clock.time_before(step), ALLOWED_LATENESS
        )
        watermark = self._clock.advance(
            df, "appended_at", F.col("log_partition"), step, is_final
        )
        is_closed = gap_exceeds("span_end", watermark, ALLOWED_LATENESS + SESSION_GAP)
        new_partials = df.filter(F.col("listener").isNotNull() & ~is_late()).select(
            "listener",
            *(F.col("played_at").alias(name) for name in SPAN_SCHEMA.names),
            "artist",
            F.lit(1).alias("plays"),
            is_true(is_behind_watermark).alias("straggles"),
        )
        with cached(
            _merge_partial_sessions(
                new_partials.unionByName(self.open.read(before=step))
            )
        ) as partials:
            run_concurrently(
                self.spark,
                lambda: self._announce(partials.filter(is_closed), step),
                lambda: self.open.replace(partials.filter(~is_closed), step),
            )

    def _announce(self, partials: DataFrame, step: int) -> None:
        sessions = partials.groupBy("listener", *SPAN_SCHEMA.names).agg(
            F.sum("plays").alias("plays"), F.count("artist").alias("unique_artists")
        )
        behind_watermark = partials.filter("straggles")
        if (
            self.closed.batches.newest(before=step) is not None
            and not behind_watermark.isEmpty()
        ):
            emitted = self.closed.read_batches(range(step)).toDF(*sessions.columns)
            nearby_spans = emitted.filter(
                _build_session_scan_filter(behind_watermark)
            ).select("listener", *SPAN_SCHEMA.names)
            merged = merge_spans(sessions.unionByName(nearby_spans, True), ["listener"])
            span_count = F.count("*").over(
                Window.partitionBy("listener", "session_start")
            )
            candidates = merged.withColumn("pieces", span_count).filter(
                all_not_null("plays")
            )
            fragments, sessions = (
                candidates.filter(condition).select(*sessions.columns)
                for condition in ("pieces > 1", "pieces = 1")
            )
            self.fragments.append_if_any(
                fragments.withColumnsRenamed(_SPAN_TO_SESSION_COLUMNS), step
            )
        self.closed.append(sessions.withColumnsRenamed(_SPAN_TO_SESSION_COLUMNS), step)


def _build_session_scan_filter(spans: DataFrame) -> Column:
    """Build a scan predicate matching all sessions within the session gap of the spans' days.

    The days are split into ranges at the largest gaps, so one outlier timestamp from 1970 does not
    cause a full scan. Only distinct day pairs are collected, which bounds the data on the driver.
    """
    day_bounds = (
        spans.select(*(period_index(name, DAY) for name in SPAN_SCHEMA.names))
        .distinct()
        .collect()
    )
    days = sorted({day for first, last in day_bounds for day in range(first, last + 1)})
    gap_indices = [i for i in range(1, len(days)) if days[i] - days[i - 1] > 1]
    gap_indices.sort(key=lambda i: days[i - 1] - days[i])
    split_points = sorted({0, *gap_indices[: _MAX_SCAN_RANGES - 1], len(days)})

    def day_to_timestamp(day: int, offset: timedelta) -> Column:
        return F.timestamp_seconds(F.lit((day * DAY + offset) // SECOND))

    range_filters = (
        (F.col("span_end") >= day_to_timestamp(days[start], -SESSION_GAP))
        & (F.col("span_start") <= day_to_timestamp(days[stop - 1] + 1, SESSION_GAP))
        for start, stop in pairwise(split_points)
    )
    return reduce(or_, range_filters, F.lit(False))


def _merge_partial_sessions(partials: DataFrame) -> DataFrame:
    """Return one row per listening session and artist, each with the full session's span."""
    partials = partials.withColumn("cell", session_time_bucket("span_start"))
    spans = partials.groupBy("listener", "cell").agg(
        F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end")
    )
    sessions = merge_spans(spans, ["listener"]).select(
        "listener",
        "cell",
        F.col("session_start").alias("span_start"),
        F.max("span_end")
        .over(Window.partitionBy("listener", "session_start"))
        .alias("span_end"),
    )
    sessionized = lookup_join(
        partials.drop(*SPAN_SCHEMA.names), sessions, ["listener", "cell"]
    )
    return sessionized.groupBy("listener", *SPAN_SCHEMA.names, "artist").agg(
        F.sum("plays").alias("plays"), F.bool_or("straggles").alias("straggles")
    )
