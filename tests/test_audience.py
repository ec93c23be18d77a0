"""Audience reports, tested on datasets small enough to verify by hand."""

from datetime import date

import pytest

from tests.support import at, make_df, make_play, values
from tunelens.functions.scores import DEFAULT_SCORES
from tunelens.plans.audience import changes, concurrency, habits

DAY = 86_400
WEEK = 7 * DAY


def make_tracks_df(spark, plays):
    """Build a ``tracks`` DataFrame from (time in seconds, column overrides) pairs."""
    rows = [
        make_play(play_id, seconds, **overrides)
        for play_id, (seconds, overrides) in enumerate(plays)
    ]
    return make_df(spark, "tracks", rows)


def test_returning_listener_stays_in_original_cohort(spark):
    listener_weeks = [(1, 0), (1, 0), (2, 0), (1, 2), (3, 2)]
    tracks_df = make_tracks_df(
        spark,
        [(week * WEEK, {"listener": listener}) for listener, week in listener_weeks],
    )
    retention_df = habits.retention_by_cohort(tracks_df)
    assert values(retention_df, "cohort_week", "weeks_later", "retention") == [
        (date(2026, 4, 6), 0, 1.0),
        (date(2026, 4, 6), 2, 0.5),
        (date(2026, 4, 20), 0, 1.0),
    ]


def test_artist_counts_as_new_throughout_first_week(spark):
    plays = [
        (0, "Old"),
        (WEEK, "Old"),
        (WEEK, "New"),
        (WEEK + DAY, "New"),
        (WEEK + DAY, "New"),
    ]
    tracks_df = make_tracks_df(
        spark, [(seconds, {"artist": artist}) for seconds, artist in plays]
    )
    weekly_stats = values(
        habits.weekly_discovery(tracks_df),
        "plays",
        "artists",
        "new_artists",
        "new_share",
    )
    assert weekly_stats == [(1, 1, 1, 1.0), (4, 2, 1, 0.75)]


def test_trending_artists_rank_by_listener_growth_not_play_count(spark):
    steady_plays = [
        (day * DAY, {"artist": "Steady", "listener": i})
        for day in range(8)
        for i in range(9)
    ]
    repeated_plays = [(7 * DAY, {"artist": "Looped"})] * 20
    rising_plays = [(7 * DAY, {"artist": "Rising", "listener": i}) for i in range(3)]
    trending_df = changes.find_trending_artists(
        make_tracks_df(spark, steady_plays + repeated_plays + rising_plays)
    )
    last_day_df = trending_df.filter("day = '2026-04-15'")
    assert values(last_day_df, "position", "artist", "surge") == [
        (1, "Rising", 3),
        (2, "Looped", 1),
    ]


def test_mood_shifts_detect_valence_drop_and_ignore_default_scores(spark):
    baseline_plays = [(0, {"valence": 0.9})] * 10
    tracks_df = make_tracks_df(
        spark, baseline_plays + [(DAY, DEFAULT_SCORES), (2 * DAY, {"valence": 0.2})] * 3
    )
    shifts_df = changes.detect_mood_shifts(tracks_df)
    assert values(shifts_df, "day", "shift") == [
        (date(2026, 4, 10), pytest.approx(-0.7))
    ]


def test_sessions_sharing_a_boundary_timestamp_are_concurrent(spark):
    play_times = {1: [0, 600], 2: [600, 1200], 3: [1201], 4: [5000], 5: [5000]}
    tracks_df = make_tracks_df(
        spark,
        [
            (time, {"listener": listener})
            for listener in play_times
            for time in play_times[listener]
        ],
    )
    peaks_df = concurrency.compute_daily_peak_concurrency(tracks_df)
    assert values(peaks_df, "sessions_started", "peak_listeners", "peak_at") == [
        (5, 2, at(600))
    ]
