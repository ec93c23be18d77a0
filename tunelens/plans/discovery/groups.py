"""Group collaborating artists and releases of the same song using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null, zero_if_null
from tunelens.operators.graph import connected_components
from tunelens.operators.joins import lookup_join
from tunelens.operators.pairs import blocked_join
from tunelens.schemas import SONG_KEY
from tunelens.session import materialize


def group_collaborators(polled_tracks: DataFrame) -> DataFrame:
    """Return each credited artist's collaboration group and number of direct collaborators.

    Credits are first deduplicated by line-up. Each member gets an edge to the line-up's first
    artist only, which yields the same connected components as adding an edge for every pair.
    """
    names = F.array_remove(F.array_compact("artists"), "")
    line_ups = polled_tracks.select(
        F.sort_array(F.array_distinct(names)).alias("names")
    ).distinct()
    credits = materialize(
        line_ups.withColumn("line_up", F.monotonically_increasing_id()).select(
            "line_up",
            F.size("names").alias("members"),
            F.get("names", 0).alias("first_name"),
            F.explode("names").alias("artist"),
        )
    )
    edges = credits.select("artist", "first_name")
    artists = materialize(
        _with_root(_count_partners(credits), "artist", edges, "group_name")
    )
    group_sizes = artists.groupBy("group_name").agg(F.count("*").alias("group_size"))
    with_sizes = lookup_join(artists, group_sizes, ["group_name"])
    return with_sizes.select("artist", "group_name", "group_size", "partners")


def _count_partners(credits: DataFrame) -> DataFrame:
    """Count each artist's distinct direct collaborators as ``partners``.

    An artist's largest line-up is counted by its size. Only the other line-ups are expanded into
    pairs, to find collaborators missing from the largest. A blocked join spreads large line-ups
    across many tasks.
    """
    largest_line_up = F.max(F.struct("members", "line_up")).alias("largest")
    artists = credits.groupBy("artist").agg(largest_line_up)
    members = credits.select("line_up", F.col("artist").alias("partner"))
    other_credits = (
        lookup_join(credits, artists, ["artist"])
        .filter(F.col("line_up") != F.col("largest.line_up"))
        .select("line_up", F.struct("artist", "largest.line_up"))
    )
    pairs = blocked_join(other_credits, members)
    other_partners = pairs.select(
        "first.*", F.col("second").alias("partner")
    ).distinct()
    extra_partners = lookup_join(
        other_partners, members, ["line_up", "partner"], "left_anti"
    )
    with_counts = artists.join(
        extra_partners.groupBy("artist").count(), "artist", "left"
    )
    partner_count = F.col("largest.members") - 1 + zero_if_null("count")
    return with_counts.select("artist", partner_count.alias("partners"))


def group_releases(tracks: DataFrame) -> DataFrame:
    """Group the track ids that are linked by a shared title and artist, and count their plays."""
    track_names = tracks.filter(all_not_null("track_id")).groupBy("track_id", *SONG_KEY)
    track_names = materialize(track_names.agg(F.count("*").alias("plays")))
    songs = track_names.filter(all_not_null(*SONG_KEY)).groupBy(*SONG_KEY)
    first_ids = songs.agg(F.min("track_id").alias("first_id"))
    edges = lookup_join(track_names, first_ids, SONG_KEY, "inner").select(
        "track_id", "first_id"
    )

    track_plays = track_names.groupBy("track_id").agg(F.sum("plays").alias("plays"))
    track_plays = _with_root(track_plays, "track_id", edges, "canonical_id")
    group_totals = track_plays.groupBy("canonical_id").agg(
        F.count("*").alias("group_ids"), F.sum("plays").alias("group_plays")
    )
    with_totals = lookup_join(track_plays, group_totals, ["canonical_id"])
    return with_totals.select(
        "track_id", "canonical_id", "group_ids", "plays", "group_plays"
    )


def _with_root(
    nodes: DataFrame, node_col: str, edges: DataFrame, root_col: str
) -> DataFrame:
    """Add ``root_col``, the smallest node in each node's connected component."""
    roots = connected_components(edges).toDF(node_col, root_col)
    return nodes.join(roots, node_col, "left").withColumn(
        root_col, F.coalesce(root_col, node_col)
    )
