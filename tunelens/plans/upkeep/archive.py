"""Play archive partitioned by UTC date, so that date range queries can prune partitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.columns import zero_if_null
from tunelens.functions.times import utc_date
from tunelens.schemas import TRACKS_SCHEMA
from tunelens.sources.tables import PartitionedTable

UNDATED = "undated"


class DayArchive:
    """Parquet table with daily partitions (``play_date=2026-04-08``) and one for undated plays."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        partition_expr = F.coalesce(
            utc_date("played_at").cast("string"), F.lit(UNDATED)
        )
        self._table = PartitionedTable(
            spark, location, TRACKS_SCHEMA, partition_expr, "play_date"
        )

    def write(self, tracks: DataFrame) -> None:
        """Atomically overwrite the partitions present in ``tracks``, leaving the rest unchanged."""
        self._table.replace(tracks)

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read plays from ``first`` to ``last`` inclusive, or all plays if neither is given."""
        partitions = None
        if first or last:
            dated_partitions = (
                day for day in self._table.partition_versions() if day != UNDATED
            )
            partitions = [
                day
                for day in dated_partitions
                if str(first or date.min) <= day <= str(last or date.max)
            ]
        return self._table.read(partitions).withColumn(
            "play_date", utc_date("played_at")
        )

    def contents(self) -> DataFrame:
        """Return summary statistics for each partition."""
        by_date = self.read().groupBy("play_date")
        return by_date.agg(
            F.count("*").alias("plays"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count_distinct("listener").alias("listeners"),
            zero_if_null(F.sum("duration_ms")).alias("total_duration_ms"),
        )
