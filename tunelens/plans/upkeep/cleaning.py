"""Remove duplicates and consecutive repeats from the stored plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import is_distinct_from
from tunelens.operators.ranking import first_per_key
from tunelens.plans.sessions.listening import listener_timelines
from tunelens.schemas import LONG, PLAY_KEY, TRACKS_SCHEMA, build_schema

DEDUPLICATED_TRACK_SCHEMA = build_schema(TRACKS_SCHEMA, copies=LONG)


def deduplicate_plays(tracks: DataFrame) -> DataFrame:
    """Keep the row with the lowest id per play key, with the original row count in ``copies``.

    Rows with no timestamp cannot be identified as duplicates, so they are all kept.
    """
    undated_id = F.when(F.col("played_at").isNull(), F.col("id")).alias("undated_id")
    keyed = tracks.select(*TRACKS_SCHEMA.names, undated_id)
    row_count = F.count("*").alias("copies")
    deduplicated = first_per_key(keyed, [*PLAY_KEY, "undated_id"], ["id"], row_count)
    return deduplicated.select(*DEDUPLICATED_TRACK_SCHEMA.names)


def remove_consecutive_repeats(tracks: DataFrame) -> DataFrame:
    """Drop plays that repeat the listener's previous track, matching the producer's logic."""
    plays = listener_timelines(tracks).lag(previous_track_id="track_id").rows
    return plays.filter(is_distinct_from("track_id", "previous_track_id")).select(
        *tracks.columns
    )
