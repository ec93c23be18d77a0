"""Find similar songs by mood and similar listeners by top-artist overlap."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null
from tunelens.operators.joins import lookup_join
from tunelens.operators.neighbours import nearest_neighbours
from tunelens.operators.pairs import blocked_self_join
from tunelens.plans.dashboard.listeners import top_artists_per_listener
from tunelens.plans.dashboard.panels import TOP_ARTISTS_LIMIT
from tunelens.plans.scoring.features import build_mood_vectors
from tunelens.schemas import SONG_KEY
from tunelens.session import materialize

SIMILAR_SONGS_LIMIT = 5
MIN_SHARED_ARTISTS = 6


def find_similar_songs(
    song_features: DataFrame, limit: int = SIMILAR_SONGS_LIMIT
) -> DataFrame:
    """Find each fully scored song's nearest neighbours across the four audio features."""
    vectors = build_mood_vectors(song_features)
    songs = materialize(vectors.withColumn("id", F.monotonically_increasing_id()))
    names = songs.select("id", *SONG_KEY)
    similar = names.toDF("neighbour", "similar_track_name", "similar_artist")
    named = lookup_join(
        nearest_neighbours(songs, limit).join(names, "id"), similar, ["neighbour"]
    )
    return named.select(
        *SONG_KEY, "position", "similar_track_name", "similar_artist", "distance"
    )


def find_similar_listeners(
    tracks: DataFrame,
    panel_size: int = TOP_ARTISTS_LIMIT,
    min_shared: int = MIN_SHARED_ARTISTS,
) -> DataFrame:
    """Find all listener pairs whose full top-artist panels share at least ``min_shared`` artists.

    Every panel subset of that size is a blocking key, giving 28 keys per listener by default. Only
    qualifying pairs share a subset, so a universally popular artist causes no extra work.
    """
    top_artists = top_artists_per_listener(
        tracks.filter(all_not_null("artist")), panel_size
    )
    panel = F.sort_array(F.collect_list("artist")).alias("panel")
    is_full = F.size("panel") == panel_size
    panels = materialize(top_artists.groupBy("listener").agg(panel).filter(is_full))

    candidates = blocked_self_join(
        _generate_blocking_keys(panels, panel_size, min_shared), "subset", "member"
    )
    # Pairs with a larger overlap match on several subsets. Deduplicate by keeping only the first.
    pairs = candidates.filter(
        ~F.arrays_overlap("first.passed", "second.passed")
    ).select(
        F.col("first.listener").alias("first"), F.col("second.listener").alias("second")
    )
    for side in ("first", "second"):
        pairs = lookup_join(pairs, panels.toDF(side, f"{side}_panel"), [side])
    # Comparing the artist names also removes false positives from hash collisions.
    return pairs.select(
        F.col("first").alias("listener_a"),
        F.col("second").alias("listener_b"),
        F.size(F.array_intersect("first_panel", "second_panel")).alias(
            "shared_artists"
        ),
    ).filter(F.col("shared_artists") >= min_shared)


def _generate_blocking_keys(
    panels: DataFrame, panel_size: int, subset_size: int
) -> DataFrame:
    """Hash each ``subset`` of each sorted panel, recording the artists it skips in ``passed``."""
    index_sets = F.lit(
        [list(indices) for indices in combinations(range(panel_size), subset_size)]
    )
    hashed = panels.withColumn(
        "hashes", F.transform("panel", lambda artist: F.xxhash64(artist))
    )
    indices, hashes = F.col("places"), F.col("hashes")
    subset = F.array(*(hashes[indices[index]] for index in range(subset_size)))
    skipped = F.array_except(
        F.slice(hashes, 1, F.array_max(indices) + 1), subset
    ).alias("passed")
    return hashed.withColumn("places", F.explode(index_sets)).select(
        F.xxhash64(subset).alias("subset"),
        F.struct("listener", skipped).alias("member"),
    )
