"""Partition potentially similar sets into bounded-size tiles and find candidate tile pairs."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.tables import Store, store
from tunelens.operators.joins import lookup_join, salted_lookup_join

# Sets with more shingles than this count as multiple rows toward a tile's capacity.
SHINGLES_PER_ROW = 512


def find_candidate_tiles(
    sets: DataFrame, threshold: Fraction, tile_rows: int, store_scratch: Store = store
) -> DataFrame:
    """Return each set's ``doc_id`` and ``tile``, once per ``other_tile`` that may contain a match.

    Positional filtering: only shingles at or after a probe's position can add to the overlap, which
    bounds the size of a match found through that probe. Sets are checked against per-tile size
    bounds rather than pairwise, so a near-duplicate cluster produces ``members * tiles`` rows.
    """
    size, position = F.col("size"), F.col("places")
    scaled_max_overlap = (size - position) * (
        threshold.numerator + threshold.denominator
    )
    max_match_size = (
        F.call_function("div", scaled_max_overlap, F.lit(threshold.numerator)) - size
    )
    probes = sets.select(
        "doc_id", "size", F.inline(F.arrays_zip("probes", "places"))
    ).select(
        "doc_id",
        "size",
        F.col("probes").alias("probe"),
        max_match_size.alias("largest_partner"),
    )
    tiled_sets = store_scratch(_assign_tiles(probes, tile_rows, store_scratch), "tiles")
    postings = tiled_sets.select("doc_id", "size", "tile", F.inline("probes"))
    tile_bounds = postings.groupBy("probe", F.col("tile").alias("other_tile")).agg(
        F.min("size").alias("least_size"),
        F.max("largest_partner").alias("largest_wanted"),
    )
    size_filter = (F.col("least_size") <= F.col("largest_partner")) & (
        size <= F.col("largest_wanted")
    )
    # Salt explicitly: adaptive query execution only sees input size, but this join fans out per tile.
    candidates = salted_lookup_join(
        postings, tile_bounds, "probe", spread_by="doc_id", how="inner"
    ).filter(size_filter)
    return candidates.select("doc_id", "tile", "other_tile").distinct()


def _assign_tiles(probes: DataFrame, tile_rows: int, store_scratch: Store) -> DataFrame:
    """Group sets by their most frequent probe and hash-partition large groups into multiple tiles."""
    probe_counts = probes.groupBy("probe").count().filter(F.col("count") > 1)
    anchored_sets = store_scratch(
        lookup_join(probes, probe_counts, ["probe"], "inner")
        .groupBy("doc_id", "size")
        .agg(
            F.max(F.struct("count", "probe"))["probe"].alias("anchor"),
            F.collect_list(F.struct("probe", "largest_partner")).alias("probes"),
        ),
        "anchors",
    )
    required_tiles = F.sum(F.greatest("size", F.lit(SHINGLES_PER_ROW))) / (
        tile_rows * SHINGLES_PER_ROW
    )
    tile_counts = anchored_sets.groupBy("anchor").agg(
        F.ceil(required_tiles).alias("tiles")
    )
    tile = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), F.col("tiles"))).alias(
        "tile"
    )
    return lookup_join(anchored_sets, tile_counts, ["anchor"]).select(
        "doc_id", "size", "probes", tile
    )
