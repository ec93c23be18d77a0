"""Partial aggregates that back the dashboard panels and support incremental updates."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.columns import (
    ColumnOrName,
    as_column,
    all_not_null,
    zero_if_null,
)
from tunelens.functions.mood import mood_label
from tunelens.functions.scores import finite_or_null
from tunelens.functions.times import local_hour
from tunelens.operators.ranking import last_per_key
from tunelens.plans.dashboard import panels
from tunelens.schemas import SONG_KEY
from tunelens.session import cached

# Published alongside the panels, with one row per displayed item and its play count.
OVERVIEW = "overview"


class DashboardSummary(NamedTuple):
    """The latest plays, partial aggregates by artist and by hour and mood, and the artist count.

    ``by_artist`` only needs the top artists. The rows of ``artist_count`` sum to the total.
    """

    newest: DataFrame
    by_artist: DataFrame
    by_hour_and_mood: DataFrame
    artist_count: DataFrame

    @classmethod
    def of(cls, tracks: DataFrame, lasting: bool = False) -> Self:
        """Summarize stored plays.

        A ``lasting`` summary is updated indefinitely, so bad rows must not permanently corrupt it:
        NaN and infinity are excluded from means, and null timestamps from the latest plays.
        """
        df = tracks.withColumns(
            {"hour": local_hour("played_at"), "mood_label": mood_label()}
        )
        if lasting:
            df = df.withColumns(
                {
                    "valence": finite_or_null("valence"),
                    "energy": finite_or_null("energy"),
                }
            )
        plays = F.count("*").alias("plays")
        by_artist = df.groupBy("artist").agg(plays, *sum_and_count_aggs("valence"))
        return cls(
            _newest(tracks.filter(all_not_null("played_at")) if lasting else tracks),
            by_artist,
            df.groupBy("hour", "mood_label").agg(
                plays, *sum_and_count_aggs("valence", "energy")
            ),
            by_artist.select(F.isnotnull("artist").cast("bigint").alias("artists")),
        )

    def plus(self, previous: Self) -> Self:
        """Merge this summary with the summary of earlier plays.

        This summary's ``by_artist`` aggregates must already be cumulative, and its
        ``artist_count`` must exclude previously seen artists.
        """
        by_hour_and_mood = self.by_hour_and_mood.union(previous.by_hour_and_mood)
        by_artist = last_per_key(
            self.by_artist.union(previous.by_artist), ["artist"], ["plays"]
        )
        return type(self)(
            _newest(self.newest.unionByName(previous.newest)),
            panels.select_top_artists(by_artist).drop("position"),
            _merge_partial_aggs(by_hour_and_mood, "hour", "mood_label"),
            _merge_partial_aggs(self.artist_count.union(previous.artist_count)),
        )

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Cache the DataFrames shared by several panels for the duration of a ``with`` block."""
        with cached(self.newest), cached(self.by_artist), cached(self.by_hour_and_mood):
            yield self

    def panels(self, mood_curve: DataFrame) -> dict[str, DataFrame]:
        """Build the panels and overview. ``mood_curve`` is passed in, as it needs every play."""
        plays = F.sum("plays").alias("plays")
        valence = mean_from_partial_aggs("valence")
        top_artists = panels.select_top_artists(self.by_artist)
        by_mood = self.by_hour_and_mood.groupBy("mood_label").agg(plays, valence)
        by_hour = self.by_hour_and_mood.groupBy("hour").agg(
            plays, valence.alias("avg_mood")
        )
        totals = self._totals()
        global_panels = {"overall_stats": totals, "mood_curve": mood_curve}
        return {
            "latest_play": panels.last_played_card(self.newest),
            "top_artists": panels.artist_chart(self.by_artist),
            "mood_distribution": panels.mood_chart(by_mood),
            "peak_hours": by_hour.coalesce(1).orderBy(F.asc_nulls_last("hour")),
            "recent_tracks": panels.recent_plays_table(self.newest),
            **global_panels,
            OVERVIEW: _build_overview(
                self.newest, top_artists, by_mood, by_hour, totals, list(global_panels)
            ),
        }

    def _totals(self) -> DataFrame:
        partial_aggs = self.by_hour_and_mood.unionByName(
            self.artist_count, allowMissingColumns=True
        )
        totals = partial_aggs.agg(
            zero_if_null(F.sum("plays")).alias("total_tracks"),
            zero_if_null(F.sum("artists")).alias("unique_artists"),
            mean_from_partial_aggs("valence"),
            mean_from_partial_aggs("energy"),
        )
        return panels.with_formatted_means(totals)


def _newest(plays: DataFrame) -> DataFrame:
    projected = plays.select(
        "id", "played_at", *SONG_KEY, "album", "source", "valence", "energy"
    )
    return panels.get_latest_plays(projected, panels.RECENT_PLAYS_LIMIT)


def sum_and_count_aggs(*scores: str) -> Iterator[Column]:
    """Yield sum and count aggregates for each score. Unlike means, these can be merged later."""
    for score in scores:
        yield F.sum(score).alias(f"{score}_sum")
        yield F.count(score).alias(f"{score}_count")


def mean_from_partial_aggs(score: str) -> Column:
    """Compute a score's mean from its partial sums and counts."""
    return F.try_divide(F.sum(f"{score}_sum"), F.sum(f"{score}_count")).alias(
        f"avg_{score}"
    )


def _merge_partial_aggs(partial_aggs: DataFrame, *keys: str) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in partial_aggs.columns if name not in keys
    )
    return partial_aggs.groupBy(*keys).agg(*sum_exprs)


def _build_overview(
    recent_plays: DataFrame,
    top_artists: DataFrame,
    by_mood: DataFrame,
    by_hour: DataFrame,
    totals: DataFrame,
    global_panel_names: Sequence[str],
) -> DataFrame:
    one, null_label = F.lit(1), F.lit(None)
    artist_valence = F.try_divide("valence_sum", "valence_count")
    mood_position = panels.mood_position()
    hour_position = F.row_number().over(Window.orderBy(F.asc_nulls_last("hour")))
    latest_play = recent_plays.filter(F.col("position") == 1)
    overview_dfs = [
        _to_overview_rows(
            "latest_play", latest_play, "position", "track_name", one, "valence"
        ),
        _to_overview_rows(
            "top_artists", top_artists, "position", "artist", "plays", artist_valence
        ),
        _to_overview_rows(
            "mood_distribution",
            by_mood,
            mood_position,
            "mood_label",
            "plays",
            "avg_valence",
        ),
        _to_overview_rows(
            "peak_hours", by_hour, hour_position, "hour", "plays", "avg_mood"
        ),
        _to_overview_rows(
            "recent_tracks", recent_plays, "position", "track_name", one, "valence"
        ),
    ]
    for name in global_panel_names:
        overview_dfs.append(
            _to_overview_rows(
                name, totals, one, null_label, "total_tracks", "avg_valence"
            )
        )
    return reduce(DataFrame.unionByName, overview_dfs)


def _to_overview_rows(
    panel_name: str,
    df: DataFrame,
    position: ColumnOrName,
    label: ColumnOrName,
    plays: ColumnOrName,
    avg_valence: ColumnOrName,
) -> DataFrame:
    return df.select(
        F.lit(panel_name).alias("panel"),
        as_column(position).alias("position"),
        as_column(label).cast("string").alias("label"),
        as_column(plays).cast("bigint").alias("plays"),
        as_column(avg_valence).alias("avg_valence"),
    )
