"""Detect hand-typed artist name variants from local files, which split an artist in charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null
from tunelens.functions.text import strip
from tunelens.operators.joins import lookup_join

# This collation ignores differences in case and in how accents are encoded.
NAME_COLLATION = "UNICODE_CI"


def find_artist_variants(tracks: DataFrame) -> DataFrame:
    """Map each variant of an artist name to its canonical spelling, ``usual_artist``.

    Variants differ in case, Unicode normalization form or surrounding whitespace. The canonical
    spelling is the one with the most plays, with ties going to the first in code point order.
    """
    play_counts = (
        tracks.filter(all_not_null("artist"))
        .groupBy("artist")
        .agg(F.count("*").alias("plays"))
    )
    normalized = play_counts.withColumn(
        "name", F.collate(strip("artist"), NAME_COLLATION)
    )
    canonical = normalized.groupBy("name").agg(
        F.min_by("artist", F.struct(-F.col("plays"), "artist")).alias("usual_artist"),
        F.max("plays").alias("usual_plays"),
    )
    variants = lookup_join(normalized, canonical, ["name"]).filter(
        F.col("artist") != F.col("usual_artist")
    )
    return variants.drop("name")
