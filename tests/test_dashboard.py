"""Dashboard refresh and error bounds for the approximate aggregations."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_dicts,
    assert_same_rows,
    expected_rows,
    make_df,
    make_play,
    read_stored_rows,
    values,
)
from tunelens.plans.dashboard import display, panels, queries, sketches
from tunelens.plans.dashboard.refresh import Dashboard
from tunelens.schemas import AUDIO_FEATURES
from tunelens.sources.inputs import read_table

PANELS = [
    "latest_play",
    "mood_curve",
    "top_artists",
    "mood_distribution",
    "peak_hours",
    "recent_tracks",
    "overall_stats",
]


def test_refresh_fully_replaces_every_panel(spark, rough_dir, empty_dir, tmp_path):
    dashboard = Dashboard(spark, str(tmp_path))
    for data_dir in (rough_dir, empty_dir):
        dashboard.refresh(read_table(spark, data_dir, "tracks"))
        for name in PANELS:
            assert_same_rows(dashboard.panel(name), expected_rows(name, data_dir))


def test_mood_curve_files_are_sorted_by_time(spark, rough_dir, tmp_path, small_slices):
    Dashboard(spark, str(tmp_path)).refresh(read_table(spark, rough_dir, "tracks"))
    files = sorted(tmp_path.glob("version=0/mood_curve/*.parquet"))
    positions = [
        n for path in files for n in pq.ParquetFile(path).read()["position"].to_pylist()
    ]
    assert len(files) > 4
    assert positions == list(range(1, len(read_stored_rows(rough_dir, "tracks")) + 1))


def test_downsampled_curve_covers_all_plays(spark):
    tracks_df = make_df(
        spark, "tracks", [make_play(i, i, valence=float(i)) for i in range(100)]
    )
    downsampled_df = display.condense_curve(panels.curve_points(tracks_df))
    expected = [(bucket + 1, 4, 4 * bucket + 1.5) for bucket in range(25)]
    assert values(downsampled_df, "position", "plays", "valence") == expected


def test_refresh_excludes_concurrently_appended_plays_from_all_panels(spark, tmp_path):
    tracks_path = str(tmp_path / "tracks.parquet")
    make_df(spark, "tracks", [make_play(1)]).write.parquet(tracks_path)
    tracks_df = read_table(spark, str(tmp_path), "tracks")
    make_df(spark, "tracks", [make_play(2, 60)]).write.parquet(
        tracks_path, mode="append"
    )
    dashboard = Dashboard(spark, str(tmp_path / "panels"))
    dashboard.refresh(tracks_df)
    assert values(dashboard.panel("overview"), "plays") == [1] * len(PANELS)


@pytest.mark.parametrize("folder", ["rough_dir", "large_sample_dir"])
def test_approx_unique_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    timestamped_plays = [
        row for row in read_stored_rows(data_dir, "tracks") if row["played_at"]
    ]
    first_day = min(row["played_at"] for row in timestamped_plays).date()
    plays_by_period = defaultdict(list)
    for row in timestamped_plays:
        day = row["played_at"].date()
        for period in [
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ]:
            plays_by_period[period].append(row)

    estimates = as_dicts(queries.approx_unique_counts(spark, data_dir))
    assert values(estimates, "period", "period_start") == sorted(plays_by_period)
    for estimate in estimates:
        plays = plays_by_period[estimate["period"], estimate["period_start"]]
        assert estimate["plays"] == len(plays)
        for name, column in sketches.DISTINCT_COLUMNS.items():
            exact_count = len({row[column] for row in plays} - {None})
            assert abs(estimate[name] - exact_count) <= 0.05 * exact_count


@pytest.mark.parametrize("folder", ["rough_dir", "large_sample_dir"])
def test_approx_quantile_rank_error_is_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    samples = defaultdict(list)
    for row in read_stored_rows(data_dir, "tracks"):
        for feature in AUDIO_FEATURES:
            if (
                row["played_at"]
                and row[feature] is not None
                and math.isfinite(row[feature])
            ):
                samples[row["played_at"].date(), feature].append(row[feature])

    quantiles = values(
        queries.approx_score_quantiles(spark, data_dir),
        "day",
        "score",
        "percent",
        "n",
        "estimate",
    )
    assert [row[:3] for row in quantiles] == [
        (*key, p) for key in sorted(samples) for p in (5, 25, 50, 75, 95)
    ]
    for day, feature, percentile, n, estimate in quantiles:
        sample = samples[day, feature]
        assert n == len(sample) and estimate in sample
        assert (
            sum(value < estimate for value in sample) <= (percentile + 1) / 100 * n + 1
        )
        assert (
            sum(value <= estimate for value in sample) >= (percentile - 1) / 100 * n - 1
        )


def assert_heavy_hitters(actual, track_ids):
    counts = Counter(track_id for track_id in track_ids if track_id is not None)
    threshold = counts.total() / 1000
    estimates = dict(values(actual, "track_id", "estimated_plays"))
    assert set(values(actual, "total_plays")) == {counts.total()}
    assert {
        track_id for track_id, plays in counts.items() if plays >= threshold
    } <= estimates.keys()
    assert all(
        abs(estimate - counts[track_id]) <= threshold / 2 <= counts[track_id]
        for track_id, estimate in estimates.items()
    )


@pytest.mark.parametrize("folder", ["rough_dir", "sample_dir"])
def test_finds_all_heavy_hitter_tracks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    heavy_hitters_df = queries.approx_heavy_tracks(spark, data_dir)
    assert_heavy_hitters(
        heavy_hitters_df, values(read_stored_rows(data_dir, "tracks"), "track_id")
    )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    skewed_track_id = F.floor(F.pow(10.0, 8 * F.rand(seed=0)))
    tracks_df = spark.range(400_000, numPartitions=5).select(
        skewed_track_id.cast("string").alias("track_id")
    )
    assert_heavy_hitters(
        as_dicts(sketches.find_heavy_hitter_tracks(tracks_df)),
        tracks_df.toArrow()["track_id"].to_pylist(),
    )
