"""Mood labels derived from valence thresholds, and their dashboard styling."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelens.functions.columns import ColumnOrName, as_column

# A play gets the first label whose threshold its valence exceeds, or else the lowest mood.
MOOD_THRESHOLDS = {"Happy": 0.7, "Positive": 0.5, "Neutral": 0.3, "Melancholic": 0.1}
LOWEST_MOOD = "Sad"

# The marker on the last-played card and the chart colour of each label.
MOOD_MARKERS = {
    "Happy": "🟡",
    "Positive": "🟢",
    "Neutral": "🔵",
    "Melancholic": "🟠",
    "Sad": "🔴",
}
UNKNOWN_MARKER = "⚪"
MOOD_COLOURS = {
    "Happy": "#FFD700",
    "Positive": "#1DB954",
    "Neutral": "#4A90D9",
    "Melancholic": "#FF8C00",
    "Sad": "#E74C3C",
}

# Inclusive valence ranges that are shaded on the mood chart.
MOOD_ZONES = {"happy": (0.7, 1.0), "sad": (0.0, 0.3)}


def mood_label(valence: ColumnOrName = "valence") -> Column:
    """Return the mood label for a valence. NaN maps to Happy and null to Sad.

    Values are compared exactly: a 32-bit 0.3 is slightly above 0.3 and therefore Neutral.
    """
    value = as_column(valence).cast("double")
    labels = [
        F.when(value > threshold, label) for label, threshold in MOOD_THRESHOLDS.items()
    ]
    return F.coalesce(*labels, F.lit(LOWEST_MOOD))


def mood_zone(valence: ColumnOrName = "valence") -> Column:
    """Return the shaded chart zone that contains the valence, or null."""
    value = as_column(valence)
    return F.coalesce(
        *(F.when(value.between(*band), zone) for zone, band in MOOD_ZONES.items())
    )


def mood_marker(label: ColumnOrName) -> Column:
    """Return the coloured circle emoji for a mood label."""
    return F.coalesce(_map_lookup(label, MOOD_MARKERS), F.lit(UNKNOWN_MARKER))


def mood_colour(label: ColumnOrName) -> Column:
    """Return the chart colour for a mood label."""
    return _map_lookup(label, MOOD_COLOURS)


def _map_lookup(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    lookup_map = F.create_map(
        *(F.lit(text) for entry in mapping.items() for text in entry)
    )
    return F.try_element_at(lookup_map, as_column(key))
