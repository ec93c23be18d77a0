"""Test the sessionization rules on examples small enough to verify by hand."""

from tests.support import at, make_df, make_play, values
from tunelens.plans.sessions import artists, listening

# Two plays with null timestamps, then gaps of 29:59, 30:00, 0:00 and 30:01.
TIMES = [None, None, 0, 1799, 3599, 3599, 5400]


def test_only_gaps_over_thirty_minutes_start_new_session(spark):
    tracks_df = make_df(
        spark, "tracks", [make_play(n, time) for n, time in enumerate(TIMES)]
    )
    assert values(
        artists.flag_session_starts(tracks_df), "id", "new_session", "session_id"
    ) == [
        (0, 1, None),
        (1, 1, None),
        (2, 1, "2026-04-08 00:00:00"),
        (3, 0, None),
        (4, 0, None),
        (5, 0, None),
        (6, 1, "2026-04-08 01:30:00"),
    ]


def test_assigns_session_and_play_numbers_to_timestamped_plays(spark):
    tracks_df = make_df(
        spark, "tracks", [make_play(n, time) for n, time in enumerate(TIMES)]
    )
    numbered_plays = values(
        artists.assign_session_ids(tracks_df), "id", "session_no", "play_no"
    )
    assert numbered_plays[:2] == [(0, None, None), (1, None, None)]
    assert numbered_plays[2:] == [(2, 1, 1), (3, 1, 2), (4, 1, 3), (5, 1, 4), (6, 2, 1)]


def test_dominant_mood_tie_resolves_to_alphabetically_last(spark):
    tracks_df = make_df(
        spark,
        "tracks",
        [make_play(n, valence=v) for n, v in enumerate([0.9, 0.9, 0.6, 0.6, 0.0])],
    )
    assert values(artists.summarize_artist_sessions(tracks_df), "dominant_mood") == [
        "Positive"
    ]


def test_zone_streaks_ignores_time_gaps_and_reports_earliest_longest_streak(spark):
    valences = [0.8, 0.9, None, 1.0, 0.7, 0.3]
    tracks_df = make_df(
        spark,
        "tracks",
        [make_play(n, n * 9000, valence=v) for n, v in enumerate(valences)],
    )
    streaks = values(
        listening.zone_streaks(tracks_df), "zone", "streaks", "longest", "ended_at"
    )
    assert streaks == [("happy", 2, 2, at(9000)), ("sad", 1, 1, at(45_000))]


def test_sessions_can_be_keyed_by_listener_instead_of_artist(spark):
    tracks_df = make_df(
        spark,
        "tracks",
        [make_play(1, 0, artist="One"), make_play(2, 60, artist="Other")],
    )
    assert values(artists.flag_session_starts(tracks_df), "new_session") == [1, 1]
    assert values(
        artists.flag_session_starts(tracks_df, "listener"), "new_session"
    ) == [0, 1]
    assert values(artists.assign_session_ids(tracks_df, "listener"), "play_no") == [
        1,
        2,
    ]
