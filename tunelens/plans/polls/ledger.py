"""The producers' ledger of processed and late-arriving polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.operators.ranking import first_per_key
from tunelens.plans.polls import events
from tunelens.plans.polls.events import POLL_KEY, POLL_EVENT_SCHEMA
from tunelens.schemas import LONG, TEXT, TIME, build_schema
from tunelens.sources.tables import AppendTable

PROCESSED_POLL_SCHEMA = build_schema(
    listener=LONG, poll_ts=TIME, source=TEXT, track_id=TEXT, previous_track_id=TEXT
)


class PollLedger:
    """Distinguishes duplicates of processed (``decided``) polls from late (``overdue``) polls."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.decided = AppendTable(spark, f"{base_path}/decided", PROCESSED_POLL_SCHEMA)
        self.overdue = AppendTable(spark, f"{base_path}/overdue", POLL_EVENT_SCHEMA)

    def set_aside(self, late_events: DataFrame, batch_id: int | None = None) -> None:
        """Deduplicate late events against the ledger and append the new ones to ``overdue``."""
        min_poll_micros = late_events.select(F.min(F.unix_micros("poll_ts"))).first()[0]
        if min_poll_micros is None:
            return
        existing = self.decided.read().unionByName(
            self.overdue.read(), allowMissingColumns=True
        )
        in_range = existing.filter(
            F.col("poll_ts") >= F.timestamp_micros(F.lit(min_poll_micros))
        )
        candidates = late_events.withColumn("is_new", F.lit(True)).unionByName(
            in_range.select(*POLL_KEY, "source", F.lit(False).alias("is_new")),
            allowMissingColumns=True,
        )
        deduplicated = first_per_key(
            candidates, POLL_KEY, [events.precedence(), "is_new"]
        )
        self.overdue.append_if_any(deduplicated.filter("is_new"), batch_id)

    def corrections(self) -> DataFrame:
        """Compare the published plays with those expected had the late events arrived on time.

        Returns one row for each 'missed' play and each 'spurious' published play.
        """
        late_events = self.overdue.read().select(*POLL_KEY, "source", "track_id")
        processed = self.decided.read().join(late_events, "listener", "left_semi")
        initial_tracks = processed.groupBy("listener").agg(
            F.min_by("previous_track_id", "poll_ts").alias("track_id")
        )
        all_events = events.deduplicate_polls(
            late_events.union(processed.select(*late_events.columns))
        )
        expected, published = (
            df.filter(events.is_new_play()).select(*late_events.columns)
            for df in (
                events.with_previous_track(all_events, initial_tracks),
                processed,
            )
        )
        missed = expected.subtract(published).withColumn("correction", F.lit("missed"))
        return missed.union(
            published.subtract(expected).withColumn("correction", F.lit("spurious"))
        )
