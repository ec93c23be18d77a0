"""Backfill scores for plays that were stored with defaults during scorer failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.scores import has_default_scores
from tunelens.plans.scoring.features import with_scores
from tunelens.schemas import BOOLEAN, AUDIO_FEATURES, TRACKS_SCHEMA, build_schema
from tunelens.session import run_concurrently
from tunelens.sources.tables import SnapshotTable

# ``repaired`` flags the rows updated by the latest repair.
REPAIRED_TRACK_SCHEMA = build_schema(TRACKS_SCHEMA, repaired=BOOLEAN)


def with_repaired_scores(tracks: DataFrame, song_features: DataFrame) -> DataFrame:
    """Return all plays, replacing default scores with the song's real scores where available."""
    tracks = tracks.select(*TRACKS_SCHEMA.names)
    real_scores = song_features.filter(
        F.col("valence").isNotNull() & ~has_default_scores()
    )
    rescored = with_scores(
        tracks.filter(has_default_scores()).drop(*AUDIO_FEATURES), real_scores
    )
    unchanged = tracks.filter(~has_default_scores()).withColumn(
        "repaired", F.lit(False)
    )
    return unchanged.unionByName(rescored.withColumnRenamed("matched", "repaired"))


class RepairableTracks:
    """Table of plays that stores rows loaded with default scores in a separate directory.

    These make up a few percent of all plays, and a repair reads and rewrites only those rows.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._scored = SnapshotTable(spark, f"{location}/scored", REPAIRED_TRACK_SCHEMA)
        self._defaulted = SnapshotTable(
            spark, f"{location}/defaulted", REPAIRED_TRACK_SCHEMA
        )

    def load(self, tracks: DataFrame) -> None:
        """Overwrite the table with a copy of ``tracks``."""
        plays = tracks.withColumn("repaired", F.lit(False))
        run_concurrently(
            self._spark,
            lambda: self._scored.replace(plays.filter(~has_default_scores())),
            lambda: self._defaulted.replace(plays.filter(has_default_scores())),
        )

    def repair(self, song_features: DataFrame) -> None:
        """Replace default scores for plays whose song now has real scores."""
        self._defaulted.replace(
            with_repaired_scores(self._defaulted.read(), song_features)
        )

    def read(self) -> DataFrame:
        """Read all plays."""
        return self._scored.read().union(self._defaulted.read())
