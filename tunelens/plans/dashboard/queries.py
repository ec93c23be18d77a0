"""Entry points that run the dashboard reports on a data directory's ``tracks`` table."""

from pyspark.sql import DataFrame, SparkSession

from tunelens.plans.dashboard import listeners, panels, sketches, trends
from tunelens.plans.dashboard.refresh import Dashboard
from tunelens.plans.dashboard.summary import OVERVIEW
from tunelens.session import make_workspace_path
from tunelens.sources.inputs import read_table
from tunelens.sources.tables import SnapshotTable


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven panels from a single snapshot of the plays and return their overview."""
    dashboard = Dashboard(spark, make_workspace_path(spark, "dashboard"))
    dashboard.refresh(read_table(spark, data_dir, "tracks"))
    return dashboard.panel(OVERVIEW)


def latest_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card for the latest play."""
    return panels.last_played_card(read_table(spark, data_dir, "tracks"))


def mood_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each play's valence and energy to a snapshot table in time order and read it back."""
    points = panels.curve_points(read_table(spark, data_dir, "tracks"))
    table = SnapshotTable(
        spark, make_workspace_path(spark, "mood-curve"), points.schema
    )
    table.replace(points)
    return table.read()


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight artists by play count."""
    return panels.artist_chart(
        panels.plays_by_artist(read_table(spark, data_dir, "tracks"))
    )


def mood_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of plays across the five moods."""
    return panels.mood_chart(
        panels.plays_by_mood(read_table(spark, data_dir, "tracks"))
    )


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play count and mean valence per local hour of day."""
    return panels.plays_by_hour(read_table(spark, data_dir, "tracks"))


def recent_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest twenty plays, formatted for display."""
    return panels.recent_plays_table(read_table(spark, data_dir, "tracks"))


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play count, distinct artist count, and mean valence and energy."""
    return panels.compute_overall_totals(read_table(spark, data_dir, "tracks"))


def listener_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's totals, peak hour and latest play."""
    return listeners.compute_listener_totals(read_table(spark, data_dir, "tracks"))


def listener_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-artists panel for each listener."""
    return listeners.listener_artist_charts(read_table(spark, data_dir, "tracks"))


def listener_recent_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent-plays panel for each listener."""
    return listeners.latest_plays_per_listener(read_table(spark, data_dir, "tracks"))


def listener_mood_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each listener's plays by local hour and mood, with subtotals."""
    return listeners.build_hour_mood_cube(read_table(spark, data_dir, "tracks"))


def mood_curve_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's mood curve as a trailing one-hour moving average."""
    return trends.smooth_curves(read_table(spark, data_dir, "tracks"))


def mood_curve_downsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the overall mood curve to 15-minute buckets for plotting."""
    return trends.downsample_curve(read_table(spark, data_dir, "tracks"))


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top eight artists with their rank in the previous week."""
    return trends.weekly_charts(read_table(spark, data_dir, "tracks"))


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct listeners, artists and tracks."""
    table = SnapshotTable(
        spark,
        make_workspace_path(spark, "day-summaries"),
        sketches.DAILY_SUMMARY_SCHEMA,
    )
    table.replace(sketches.summarize_days(read_table(spark, data_dir, "tracks")))
    return sketches.unique_counts_by_period(table.read())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of the four scores, for monitoring scorer drift."""
    return sketches.daily_score_quantiles(read_table(spark, data_dir, "tracks"))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks estimated to account for at least 0.1% of all plays."""
    return sketches.find_heavy_hitter_tracks(read_table(spark, data_dir, "tracks"))
