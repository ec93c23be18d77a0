"""Find artists that co-occur in listening sessions.

Similarity is the exact Jaccard index of two artists' session sets. Artists are hashed into blocks,
and the co-occurrence matrix is computed in tiles, one per pair of blocks. A session contributes one
artist list per block to a tile, and identical pairs of lists are pre-aggregated. Each tile counts
its pairs locally and emits only each artist's top k. This avoids shuffling the full set of pairs
and spreads skew from long sessions or popular artists across many tasks.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null
from tunelens.operators.joins import lookup_join
from tunelens.operators.ranking import ranking_order, top_k
from tunelens.plans.dashboard.panels import TOP_ARTISTS_LIMIT
from tunelens.plans.sessions.listening import sessionize_listener_plays
from tunelens.session import materialize, get_shuffle_partitions

MIN_SHARED_SESSIONS = 2
# Approximate maximum block size, which bounds the aggregation state of each tile.
ARTISTS_PER_BLOCK = 1_024

_TILE_KEYS = ("row", "column")


def find_cooccurring_artists(
    tracks: DataFrame, limit: int = TOP_ARTISTS_LIMIT
) -> DataFrame:
    """Return each artist's most similar artists among those sharing at least two sessions."""
    plays = sessionize_listener_plays(tracks).filter(all_not_null("artist"))
    session_artists = materialize(
        plays.select("listener", "session_no", "artist").distinct()
    )
    artists = _index_artists(session_artists)
    num_partitions = get_shuffle_partitions(tracks.sparkSession)
    num_blocks = math.ceil(
        max(artists.count() / ARTISTS_PER_BLOCK, math.sqrt(4 * num_partitions))
    )
    tiles = _build_tiles(
        lookup_join(session_artists, artists, ["artist"], "inner"), num_blocks
    )
    pairs = _compute_similarities(tiles.repartition(num_partitions, *_TILE_KEYS))
    top_pairs = top_k(pairs, limit, ranking_order("similarity", "other"), per=["own"])
    names = artists.select("number", "artist")
    named = lookup_join(top_pairs, names.toDF("own", "artist"), ["own"])
    named = lookup_join(named, names.toDF("other", "related_artist"), ["other"])
    return named.select(
        "artist", "position", "related_artist", "shared_sessions", "similarity"
    )


def _index_artists(session_artists: DataFrame) -> DataFrame:
    """Keep artists with enough ``sessions`` and assign each a ``number`` in name order."""
    artists = session_artists.groupBy("artist").agg(F.count("*").alias("sessions"))
    sorted_artists = artists.filter(F.col("sessions") >= MIN_SHARED_SESSIONS).orderBy(
        "artist"
    )
    return materialize(
        sorted_artists.withColumn("number", F.monotonically_increasing_id())
    )


def _build_tiles(session_artists: DataFrame, num_blocks: int) -> DataFrame:
    """Count sessions per tile and pair of artist lists (``firsts`` and ``seconds``)."""
    members = F.sort_array(F.collect_list(F.struct("number", "sessions"))).alias(
        "members"
    )
    blocks = (
        session_artists.withColumn("block", F.pmod(F.hash("number"), F.lit(num_blocks)))
        .groupBy("listener", "session_no", "block")
        .agg(members)
    )
    join_keys = ["listener", "session_no"]
    sides = blocks.toDF(*join_keys, "row", "firsts"), blocks.toDF(
        *join_keys, "column", "seconds"
    )
    block_pairs = lookup_join(*sides, join_keys, "inner")
    row, column = F.col("row"), F.col("column")
    has_pairs = (row < column) | (row == column) & (F.size("firsts") > 1)
    return (
        block_pairs.filter(has_pairs).groupBy(*_TILE_KEYS, "firsts", "seconds").count()
    )


def _compute_similarities(tiles: DataFrame) -> DataFrame:
    """Compute Jaccard similarity for pairs with enough shared sessions, in both directions."""
    first = F.col("first")
    second = F.col("second")
    shared = F.col("shared_sessions")
    return (
        tiles.withColumn("first", F.explode("firsts"))
        .withColumn("second", F.explode("seconds"))
        .filter((F.col("row") < F.col("column")) | (first.number < second.number))
        .groupBy(
            *_TILE_KEYS,
            first.number.alias("first"),
            second.number.alias("second"),
            (first.sessions + second.sessions).alias("both"),
        )
        .agg(F.sum("count").alias("shared_sessions"))
        .filter(shared >= MIN_SHARED_SESSIONS)
        .select(
            F.inline(
                F.array(_directed_pair(first, second), _directed_pair(second, first))
            ),
            shared,
            (shared / (F.col("both") - shared)).alias("similarity"),
        )
    )


def _directed_pair(source: Column, target: Column) -> Column:
    return F.struct(source.alias("own"), target.alias("other"))
