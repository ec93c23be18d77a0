"""Incremental dashboard refresh after every micro-batch, without rereading earlier plays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tunelens.functions.columns import conform_to_schema, all_not_null
from tunelens.functions.scores import finite_or_null
from tunelens.functions.times import period_start, to_local_timestamp
from tunelens.operators.joins import lookup_join
from tunelens.plans.dashboard import panels
from tunelens.plans.dashboard.refresh import Dashboard
from tunelens.plans.dashboard.summary import (
    OVERVIEW,
    DashboardSummary,
    mean_from_partial_aggs,
    sum_and_count_aggs,
)
from tunelens.plans.dashboard.trends import CURVE_BUCKET
from tunelens.plans.messages.codec import decode_messages
from tunelens.schemas import DOUBLE, LONG, TEXT, TIME, TRACKS_SCHEMA, build_schema
from tunelens.session import run_concurrently
from tunelens.sources.inputs import create_empty_df
from tunelens.sources.keyed_table import KeyedTable
from tunelens.streaming.job import StreamJob

CURVE_POINTS = 250

_ARTIST_SUMS_SCHEMA = build_schema(
    artist=TEXT, plays=LONG, valence_sum=DOUBLE, valence_count=LONG
)
_CURVE_SUMS_SCHEMA = build_schema(
    bucket_start=TIME,
    plays=LONG,
    valence_sum=DOUBLE,
    valence_count=LONG,
    energy_sum=DOUBLE,
    energy_count=LONG,
)


class LiveDashboard(StreamJob):
    """Atomically publishes all seven panels after each batch, covering all messages so far.

    Running totals per artist and per 15-minute bucket are stored in keyed tables, so a batch writes
    only the rows it changes. Each version stores a fixed-size :class:`DashboardSummary` alongside
    the panels. The mood curve covers the full history in at most ``CURVE_POINTS`` points. The last
    play and recent plays panels exclude null timestamps, which would otherwise always sort first.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.dashboard = Dashboard(spark, self.home)
        self._artists = KeyedTable(
            spark, f"{self.home}/artists", _ARTIST_SUMS_SCHEMA, ["artist"]
        )
        self._buckets = KeyedTable(
            spark, f"{self.home}/buckets", _CURVE_SUMS_SCHEMA, ["bucket_start"]
        )

    def writers(self, messages_df: DataFrame) -> dict[str, DataStreamWriter]:
        plays_df = decode_messages(messages_df).withColumnRenamed("message_id", "id")
        return {
            "panels": self.each_batch(
                conform_to_schema(plays_df, TRACKS_SCHEMA), self._publish
            )
        }

    def result(self) -> DataFrame:
        """Return the overview panel of the latest dashboard version."""
        if self.dashboard.versions.newest() is None:
            return DashboardSummary.of(
                create_empty_df(self.spark, TRACKS_SCHEMA)
            ).panels(self._curve())[OVERVIEW]
        return self.dashboard.panel(OVERVIEW)

    def _publish(self, plays_df: DataFrame, batch_id: int) -> None:
        bucket_sums_df = (
            plays_df.filter(all_not_null("played_at"))
            .withColumns(
                {
                    "valence": finite_or_null("valence"),
                    "energy": finite_or_null("energy"),
                }
            )
            .groupBy(period_start("played_at", CURVE_BUCKET).alias("bucket_start"))
            .agg(F.count("*").alias("plays"), *sum_and_count_aggs("valence", "energy"))
        )
        with DashboardSummary.of(plays_df, lasting=True).cached() as batch_summary:
            run_concurrently(
                self.spark,
                lambda: self._artists.add_sums(batch_summary.by_artist, batch_id),
                lambda: self._buckets.add_sums(bucket_sums_df, batch_id),
            )
            with self._summary_so_far(batch_summary, batch_id).cached() as summary:
                state = {
                    f"summary/{name}": df for name, df in summary._asdict().items()
                }
                self.dashboard.publish(summary.panels(self._curve()) | state, batch_id)

    def _summary_so_far(
        self, batch_summary: DashboardSummary, batch_id: int
    ) -> DashboardSummary:
        """Merge the batch's summary with the previous cumulative summary.

        Counts never decrease, so the only candidates for the top artists are the previous top
        artists and those in this batch.
        """
        totals_df = self._artists.changes(batch_id)
        new_artists_df = lookup_join(
            totals_df, batch_summary.by_artist, ["artist", "plays"], "left_semi"
        )
        summary = batch_summary._replace(
            by_artist=panels.select_top_artists(totals_df).drop("position"),
            artist_count=new_artists_df.select(F.count("artist").alias("artists")),
        )
        prev_version = self.dashboard.versions.newest(before=batch_id)
        if prev_version is None:
            return summary
        prev_dfs = (
            self.dashboard.panel(f"summary/{name}", prev_version)
            for name in DashboardSummary._fields
        )
        return summary.plus(DashboardSummary(*prev_dfs))

    def _curve(self) -> DataFrame:
        # This unpartitioned window is bounded by the number of time buckets, not of plays.
        position = F.ntile(CURVE_POINTS).over(Window.orderBy("bucket_start"))
        grouped_buckets = (
            self._buckets.read().withColumn("position", position).groupBy("position")
        )
        return grouped_buckets.agg(
            to_local_timestamp(F.min("bucket_start")).alias("local_time"),
            F.sum("plays").alias("plays"),
            *(
                mean_from_partial_aggs(score).alias(score)
                for score in ("valence", "energy")
            ),
        )
