"""The song features table and helpers for enriching plays with its scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.columns import is_true, all_not_null
from tunelens.functions.scores import (
    has_null_score,
    mood_point,
    out_of_range,
    scores_or_defaults,
)
from tunelens.operators.joins import lookup_join
from tunelens.operators.ranking import last_per_key
from tunelens.schemas import (
    AUDIO_FEATURES,
    SONG_KEY,
    SONG_FEATURES_SCHEMA,
    TEXT,
    build_schema,
)
from tunelens.sources.tables import SnapshotTable

# ``action`` records the row's outcome in the latest merge: 'inserted', 'updated' or 'kept'.
FEATURE_ROW_SCHEMA = build_schema(SONG_FEATURES_SCHEMA, action=TEXT)


def with_scores(plays: DataFrame, scores: DataFrame) -> DataFrame:
    """Add ``matched`` and the song's scores, or defaults. ``scores`` must be unique per song."""
    lookup = scores.filter(all_not_null(*SONG_KEY)).select(
        *SONG_KEY, F.lit(True).alias("matched"), *AUDIO_FEATURES
    )
    joined = lookup_join(plays, lookup, SONG_KEY).withColumn(
        "matched", is_true("matched")
    )
    return joined.withColumns(scores_or_defaults(F.col("matched")))


def build_mood_vectors(song_features: DataFrame) -> DataFrame:
    """Return the mood vector (``point``) of each song with four non-null, in-range scores."""
    valid_features = song_features.filter(
        ~has_null_score() & ~out_of_range(*AUDIO_FEATURES)
    )
    return valid_features.select(*SONG_KEY, mood_point().alias("point"))


class FeatureTable:
    """Snapshot table of scores, with one row per song."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = SnapshotTable(spark, location, FEATURE_ROW_SCHEMA)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._table.versions.newest() is not None

    def load(self, song_features: DataFrame) -> None:
        """Overwrite the table with a copy of ``song_features``."""
        self._table.replace(song_features.withColumn("action", F.lit("kept")))

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._table.read()

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``updates`` (one row per song). Updating needs a strictly later ``scored_at``."""
        existing = self.read().select(
            *SONG_FEATURES_SCHEMA.names, F.lit(True).alias("stored")
        )
        combined = existing.union(
            updates.select(*SONG_FEATURES_SCHEMA.names, F.lit(False))
        )
        latest = last_per_key(
            combined, SONG_KEY, ["scored_at", "stored"], F.max("stored").alias("known")
        )
        change_type = F.when(F.col("known"), "updated").otherwise("inserted")
        action = F.when(F.col("stored"), "kept").otherwise(change_type)
        self._table.replace(latest.withColumn("action", action))
