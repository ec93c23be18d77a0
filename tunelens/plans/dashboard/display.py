"""Format published panels for display with titles, column headings and sort order."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.scores import finite_or_null
from tunelens.functions.times import LOCAL_ZONE_LABEL
from tunelens.plans.dashboard.refresh import Dashboard

# Fits 24 hours plus the null hour. The mood curve is downsampled to the same row limit.
MAX_DISPLAY_ROWS = 25


class PanelLayout(NamedTuple):
    """Display settings for a panel: title, headings of the visible columns, and sort column."""

    title: str
    headings: Mapping[str, str]
    order: str | None = None


_TIME_HEADING = f"Time ({LOCAL_ZONE_LABEL})"

PANEL_LAYOUTS = {
    "refreshed": PanelLayout("Last refreshed", {"local_time": _TIME_HEADING}),
    "latest_play": PanelLayout(
        "Last played",
        {
            "track": "Track",
            "artist": "Artist",
            "mood": "Mood",
            "valence_text": "Valence",
        },
    ),
    "mood_curve": PanelLayout(
        "Mood curve",
        {
            "local_time": _TIME_HEADING,
            "plays": "Plays",
            "valence": "Valence",
            "energy": "Energy",
        },
        "position",
    ),
    "top_artists": PanelLayout(
        "Top artists", {"artist": "Artist", "plays": "Plays"}, "position"
    ),
    "mood_distribution": PanelLayout(
        "Moods", {"mood_label": "Mood", "plays": "Plays", "share": "Share"}, "position"
    ),
    "peak_hours": PanelLayout(
        f"Peak hours ({LOCAL_ZONE_LABEL})",
        {"hour": "Hour", "plays": "Plays", "avg_mood": "Mean valence"},
        "hour",
    ),
    "recent_tracks": PanelLayout(
        "Recent plays",
        {
            "time_ist": _TIME_HEADING,
            "track": "Track",
            "artist": "Artist",
            "album": "Album",
            "mood_label": "Mood",
            "valence": "Valence",
            "energy": "Energy",
            "source": "Source",
        },
        "position",
    ),
    "overall_stats": PanelLayout(
        "Totals",
        {
            "total_tracks": "Plays",
            "unique_artists": "Artists",
            "valence_text": "Mean valence",
            "energy_text": "Mean energy",
        },
    ),
}


def get_display_panels(dashboard: Dashboard) -> dict[str, DataFrame]:
    """Return the latest version's panels, formatted for display and keyed by title."""
    version = dashboard.version()
    published_names = (
        name for name in PANEL_LAYOUTS if dashboard.has_panel(name, version)
    )
    panels = {name: dashboard.panel(name, version) for name in published_names}
    panels["mood_curve"] = condense_curve(panels["mood_curve"])
    return {
        PANEL_LAYOUTS[name].title: _apply_layout(panel, PANEL_LAYOUTS[name])
        for name, panel in panels.items()
    }


def condense_curve(curve: DataFrame, max_rows: int = MAX_DISPLAY_ROWS) -> DataFrame:
    """Downsample to at most ``max_rows`` buckets, each with a start, play count and mean scores.

    Points are weighted by the ``plays`` column if present; otherwise each counts as one play.
    """
    plays = F.col("plays") if "plays" in curve.columns else F.lit(1)
    bucket_index = F.floor((F.col("position") - 1) * max_rows / max(curve.count(), 1))

    def weighted_mean(score: str) -> Column:
        scored_plays = F.when(finite_or_null(score).isNotNull(), plays)
        return F.bround(
            F.sum(finite_or_null(score) * plays) / F.sum(scored_plays), 2
        ).alias(score)

    return curve.groupBy((bucket_index + 1).alias("position")).agg(
        F.min("local_time").alias("local_time"),
        F.sum(plays).alias("plays"),
        weighted_mean("valence"),
        weighted_mean("energy"),
    )


def _apply_layout(panel: DataFrame, layout: PanelLayout) -> DataFrame:
    if layout.order:
        panel = panel.orderBy(F.asc_nulls_last(layout.order))
    return panel.select(*layout.headings).toDF(*layout.headings.values())
