"""Query tests that compare results on small tables with hand-written expected rows."""

from datetime import date

import pytest

from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_history_poll,
    make_message,
    make_play,
    make_player_poll,
    make_raw_message,
    make_track,
    write_tables,
)
from tunelens.catalog import QUERIES
from tunelens.functions.scores import DEFAULT_SCORES

DAY = 86_400
# The date of ``at(0)`` (a Wednesday) and the following day.
TODAY = date(2026, 4, 8)
TOMORROW = date(2026, 4, 9)
PLAYING = "currently_playing"


@pytest.fixture
def expect(spark, tmp_path):
    """Run a query on the given tables and assert its rows, given as tuples in output column order."""

    def assert_query_result(query_name, expected, **tables):
        result_df = QUERIES[query_name](
            spark, write_tables(tmp_path / query_name, **tables)
        )
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def plays(**columns):
    """Build play rows with sequential ids from 0, given one list of values per column."""
    rows = (dict(zip(columns, row)) for row in zip(*columns.values(), strict=True))
    return [make_play(play_id, **row) for play_id, row in enumerate(rows)]


def make_mood_answer(answer_id, seconds, response):
    """Build a ``mood_answers`` row. The responses in these tests are synthetic."""
    song = {"track_name": "Song", "artist": "Band"}
    return {
        "answer_id": answer_id,
        **song,
        "answered_at": at(seconds),
        "response": response,
    }


def test_latest_play_orders_by_null_timestamp_first_then_highest_id(expect):
    names = {"track_name": "😀" * 31, "artist": " " + "a" * 25}
    tracks = [
        make_play(9, 500),
        make_play(1, None),
        make_play(2, None, valence=0.125, **names),
    ]
    expected_row = (2, None, "😀" * 30, " " + "a" * 24, "🟠 Melancholic", "0.12")
    expect("latest_play", [expected_row], tracks=tracks)


def test_recent_tracks_limits_to_twenty_and_breaks_ties_by_id(expect):
    tracks = [
        make_play(play_id, 59, valence=0.375, energy=0.125) for play_id in range(1, 26)
    ]
    tracks.append(make_play(0, None, valence=None, energy=None))
    names = ("Song", "Band", "Album")
    expected = [(1, 0, None, *names, "Sad", None, None, PLAYING)] + [
        (rank, 27 - rank, "08 Apr 05:30 IST", *names, "Neutral", 0.38, 0.12, PLAYING)
        for rank in range(2, 21)
    ]
    expect("recent_tracks", expected, tracks=tracks)


ARTISTS = [None, None, "z", "z", "a", "A", "a ", "", "b", "c", "d", "é"]
EXPECTED_TOP_ARTISTS = [
    ("z", 2),
    (None, 2),
    ("", 1),
    ("A", 1),
    ("a", 1),
    ("a ", 1),
    ("b", 1),
    ("c", 1),
]


def test_top_artists_limits_to_eight_and_breaks_ties_by_code_point_nulls_last(expect):
    expected = [(rank, *entry) for rank, entry in enumerate(EXPECTED_TOP_ARTISTS, 1)]
    expect("top_artists", expected, tracks=plays(artist=ARTISTS))


def test_listener_share_denominator_includes_artists_outside_top_eight(expect):
    tracks = [
        *plays(artist=ARTISTS),
        make_play(20, None, listener=2),
        make_play(21, listener=None),
    ]
    expected = [
        (1, rank, artist, n, n / 12)
        for rank, (artist, n) in enumerate(EXPECTED_TOP_ARTISTS, 1)
    ]
    expect("listener_top_artists", [*expected, (2, 1, "Band", 1, 1.0)], tracks=tracks)


def test_mood_distribution_uses_exclusive_lower_bounds(expect):
    expected = [
        ("Sad", 1, 3, 0.3, "#E74C3C"),
        ("Happy", 2, 2, 0.2, "#FFD700"),
        ("Neutral", 3, 2, 0.2, "#4A90D9"),
        ("Positive", 4, 2, 0.2, "#1DB954"),
        ("Melancholic", 5, 1, 0.1, "#FF8C00"),
    ]
    valences = [None, -1.0, 0.1, 0.3, 0.30000001, 0.5, 0.51, 0.7, 0.71, NAN]
    expect("mood_distribution", expected, tracks=plays(valence=valences))


def test_peak_hours_wraps_to_local_midnight_at_1830_utc(expect):
    tracks = plays(
        seconds=[66_599, 66_600, 66_600 + DAY, None], valence=[None, 0.0, 3.0, 0.5]
    )
    expect("peak_hours", [(0, 2, 1.5), (23, 1, None), (None, 1, 0.5)], tracks=tracks)


def test_overall_stats_counts_all_rows_but_only_non_null_artists(expect):
    tracks = plays(
        artist=["a", "A", "", None], valence=[0.0, 0.25, None, None], energy=[None] * 4
    )
    expect("overall_stats", [(4, 3, 0.125, None, "0.12", None)], tracks=tracks)


def test_listener_summary_breaks_peak_hour_ties_by_earliest_hour(expect):
    tracks = plays(
        listener=[1, 1, 1, 1, 2, None],
        seconds=[0, 1, 3600, 3600, None, 0],
        track_name=["a", "b", "c", None, "e", "f"],
        artist=["x", "y", "x", None, None, "z"],
        valence=[0.0, 1.0, 0.5, None, None, 1.0],
    )
    expected = [
        (1, 4, 2, 0.5, 0.25, 5, at(3600), None),
        (2, 1, 0, None, 0.25, None, None, None),
    ]
    expect("listener_summary", expected, tracks=tracks)


def test_listener_recent_tracks_excludes_null_timestamps(expect):
    tracks = [
        *plays(seconds=[n // 2 for n in range(22)]),
        make_play(30, None),
        make_play(31, listener=None),
    ]
    song = ("Song", "Band", "Album", PLAYING, "Happy")
    expected = [
        (1, 22 - play_id, play_id, at(play_id // 2), *song) for play_id in range(2, 22)
    ]
    expect("listener_recent_tracks", expected, tracks=tracks)


def test_listener_mood_by_hour_includes_all_subtotals(expect):
    expected = [
        (1, 5, "Happy", 1, 1.0),
        (1, 5, "Sad", 1, None),
        (1, 6, "Sad", 1, 0.0),
        (1, 5, "All", 2, 1.0),
        (1, 6, "All", 1, 0.0),
        (1, -1, "Happy", 1, 1.0),
        (1, -1, "Sad", 2, 0.0),
        (1, -1, "All", 3, 0.5),
    ]
    tracks = plays(seconds=[0, 1799, 1800, None], valence=[1.0, None, 0.0, 1.0])
    expect("listener_mood_by_hour", expected, tracks=tracks)


def test_session_continues_after_gap_of_exactly_thirty_minutes(expect):
    tracks = plays(
        seconds=[0, 1800, 1800, 3601],
        valence=[None, 1.0, 0.5, None],
        artist=["a", "b", "a", None],
    )
    expected = [
        (1, 1, at(0), at(1800), 3, 2, 1.0, 0.5, 0.75),
        (1, 2, at(3601), at(3601), 1, 0, None, None, None),
    ]
    expect("listener_sessions", expected, tracks=tracks)


def test_smoothing_uses_inclusive_one_hour_rolling_window(expect):
    expected = [
        (0, 1, at(0), 1, 1.0, 0.25),
        (1, 1, at(3600), 3, 0.5, 0.25),
        (2, 1, at(3600), 3, 0.5, 0.25),
        (3, 1, at(3601), 3, 2.0, 0.25),
    ]
    tracks = plays(seconds=[0, 3600, 3600, 3601], valence=[1.0, 0.0, None, 4.0])
    expect("mood_curve_smoothed", expected, tracks=tracks)


def test_downsampling_keeps_first_last_min_max_and_counts_empty_buckets(expect):
    tracks = plays(
        seconds=[0, 1, 1, 5, 899, 2700], valence=[NAN, 0.25, 1.0, 0.0, 0.75, None]
    )
    expected = [
        (at(0), 5, 0.25, 0.75, 0.0, 1.0, 0.5, 0.25, None),
        (at(2700), 1, None, None, None, None, None, 0.25, 2),
    ]
    expect("mood_curve_downsampled", expected, tracks=tracks)


def test_previous_rank_uses_full_ranking_of_preceding_week_only(expect):
    seconds = [5 * DAY - 1] * 9 + [5 * DAY] * 2 + [19 * DAY]
    tracks = plays(artist=list("abcdefghiiii"), seconds=seconds)
    expected = [
        (date(2026, 4, 6), rank, artist, 1, None, 0)
        for rank, artist in enumerate("abcdefgh", 1)
    ]
    expected += [
        (date(2026, 4, 13), 1, "i", 2, 9, 1),
        (date(2026, 4, 27), 1, "i", 1, None, 0),
    ]
    expect("weekly_artist_chart", expected, tracks=tracks)


def test_mood_transitions_do_not_cross_session_boundaries(expect):
    tracks = plays(seconds=[0, 0, 1, 1801, 3602], valence=[1.0, 1.0, 1.0, None, 0.5])
    expected = [("Happy", "Happy", 2, 2 / 3), ("Happy", "Sad", 1, 1 / 3)]
    expect("mood_transitions", expected, tracks=tracks)


def test_next_track_probability_denominator_includes_tracks_outside_top_five(expect):
    sequences = [["a", next_id] for next_id in "ggbcdef"] + [
        ["a", "a"],
        ["a", None, "b"],
    ]
    events = [
        (listener, track_id)
        for listener, ids in enumerate(sequences)
        for track_id in ids
    ]
    tracks = [
        make_play(n, listener=listener, track_id=track_id)
        for n, (listener, track_id) in enumerate(events)
    ]
    expected = [("a", 1, "g", 2, 2 / 7)] + [
        ("a", rank, next_id, 1, 1 / 7) for rank, next_id in enumerate("bcde", 2)
    ]
    expect("next_track_suggestions", expected, tracks=tracks)


def test_song_identity_groups_link_transitively_but_not_on_null_names(expect):
    tracks = plays(
        track_id=["c", "b", "b", "a", "a", "d", None],
        track_name=["One", "One", "Two", "Two", None, None, "One"],
    )
    expected = [
        ("a", "a", 3, 2, 5),
        ("b", "a", 3, 2, 5),
        ("c", "a", 3, 1, 5),
        ("d", "d", 1, 1, 1),
    ]
    expect("song_identity_groups", expected, tracks=tracks)


def test_recent_history_limits_to_ten_and_skips_null_names_without_renumbering(expect):
    items = [
        make_track("a", "Lead", "Guest"),
        make_track("b", name=None),
        make_track("c", None),
    ]
    items += [make_track("d", name="")] + [make_track("e")] * 8
    poll = make_history_poll(0, *((None, item) for item in items))
    lines = {1: "Song a - Lead", 4: " - Band"} | dict.fromkeys(
        range(5, 11), "Song e - Band"
    )
    expected = [(1, at(0), *line) for line in lines.items()]
    expect(
        "list_recent_history",
        expected,
        history_polls=[poll, poll, make_history_poll(30)],
    )


def test_artist_credits_distinguishes_lead_and_guest_artists(expect):
    player_polls = [
        make_player_poll(0, make_track("a", "X", "Y"), False),
        make_player_poll(30, make_track(None, "Z")),
    ]
    history_polls = [
        make_history_poll(
            0, (0, make_track("a", None, "X")), (0, make_track("b", "X")), listener=2
        )
    ]
    expected = [("X", 2, 1, 2), ("Y", 0, 1, 1)]
    expect(
        "artist_credits",
        expected,
        player_polls=player_polls * 2,
        history_polls=history_polls,
    )


def test_poll_outage_requires_gap_over_ninety_seconds_in_both_feeds(expect):
    player_polls = [
        make_player_poll(0, None),
        make_player_poll(90, make_track("a")),
        make_player_poll(419, None, False),
    ]
    history_polls = [
        make_history_poll(90),
        make_history_poll(180.000001),
        make_history_poll(270),
    ]
    expected = [(1, at(90), at(180.000001), 2, True), (1, at(270), at(419), 3, False)]
    expect(
        "poll_outages", expected, player_polls=player_polls, history_polls=history_polls
    )


def test_enrichment_preserves_stored_scores_and_uses_defaults_when_unmatched(expect):
    polls = [
        make_player_poll(0, make_track("a")),
        make_player_poll(30, make_track("a", "band")),
        make_player_poll(60, None),
    ]
    features = {"track_name": "Song a", "artist": "Band", "valence": 2.0, "tempo": 90.0}
    expected = [
        (1, at(0), "Song a", "Band", True, 2.0, None, None, 90.0, "Happy"),
        (1, at(30), "Song a", "band", False, 0.5, 0.5, 0.5, 100.0, "Neutral"),
    ]
    expect(
        "enrich_with_song_features",
        expected,
        player_polls=polls * 2,
        song_features=[features],
    )


def test_scorer_health_classifies_every_response(expect):
    valid_json = '{"valence": 1, "energy": 0, "danceability": 1, "tempo": 180}'
    responses = [
        None,
        "Sorry",
        valid_json,
        '{"valence": 1.5, "energy": 0}',
        valid_json.replace("180", "181"),
    ]
    answers = [
        *(make_mood_answer(n, DAY - 1, text) for n, text in enumerate(responses)),
        make_mood_answer(9, DAY, ""),
    ]
    expected = [(TODAY, 5, 1, 1, 3, 1, 2, 0.4), (TOMORROW, 1, 0, 1, 0, 0, 0, 1.0)]
    expect("scorer_health_daily", expected, mood_answers=answers)


def test_score_consistency_excludes_default_scores_and_single_play_songs(expect):
    tracks = plays(valence=[0.0, 0.0, 0.5, 1.0, NAN, None])
    tracks += [make_play(10, **DEFAULT_SCORES), make_play(11, track_name="Once")]
    expect("score_consistency", [("Song", "Band", 4, 0.0, 0.25, 1.0, 3)], tracks=tracks)


def test_as_of_join_uses_latest_accepted_answer_at_or_before_play(expect):
    answers = [
        make_mood_answer(1, 10, '{"valence": 0, "energy": 0}'),
        make_mood_answer(2, 10, '{"valence": 0.5, "energy": 0}'),
        make_mood_answer(3, 15, "Sorry"),
        make_mood_answer(0, 21, '{"valence": 1, "energy": 0}'),
    ]
    expected = [
        (0, at(9), "Song", "Band", 0.75, None, None, None, None),
        (1, at(10), "Song", "Band", 0.75, at(10), 2, 0.5, 0.25),
        (2, at(20), "Song", "Band", 0.75, at(10), 2, 0.5, 0.25),
    ]
    expect(
        "scores_as_of_play",
        expected,
        tracks=plays(seconds=[9, 10, 20]),
        mood_answers=answers,
    )


def test_scoring_demand_counts_model_call_only_on_day_song_is_first_seen(expect):
    tracks = plays(
        seconds=[0, 1, DAY, DAY, DAY, DAY, DAY], track_name=[*"aaabbb", None]
    )
    expected = [(TODAY, 2, 1, 1, 0.5), (TOMORROW, 4, 2, 1, 0.75)]
    expect("scoring_demand_daily", expected, tracks=tracks)


def test_per_trigger_session_starts_can_differ_from_actual_session_starts(expect):
    messages = [
        make_message(1, 0),
        make_message(2, 28),
        make_message(3, 29),
        make_message(4, 1830),
        make_raw_message(5, ""),
    ]
    expected = [
        (1, at(0), "Band", at(0), "2026-04-08 00:00:00", True),
        (2, at(0), "Band", at(28), None, False),
        (3, at(30), "Band", at(29), "2026-04-08 00:00:29", False),
        (4, at(1830), "Band", at(1830), "2026-04-08 00:30:30", True),
    ]
    expect("session_starts_per_trigger", expected, play_messages=messages)


def test_offset_gaps_are_detected_between_consecutive_messages_per_partition(expect):
    messages = [make_raw_message(offset, None) for offset in (3, 4, 8, 10)]
    messages.append(make_raw_message(6, None) | {"log_partition": 1})
    expected = [(0, 5, 7, 3, at(4), at(8)), (0, 9, 9, 1, at(8), at(10))]
    expect("log_offset_gaps", expected, play_messages=messages)


def test_delay_buckets_use_inclusive_upper_bounds(expect):
    delays = [-1, 0, 30, 30.000001, 1800, 3600, DAY, DAY + 1]
    messages = [
        make_message(message_id, 100, delay) for message_id, delay in enumerate(delays)
    ]
    messages += [
        make_message(10, 99),
        make_message(11, 99, listener=2),
        make_raw_message(12, None),
    ]
    today_buckets = [
        ("undated", 1, 0),
        ("early", 1, 0),
        ("batch", 4, 1),
        ("session", 2, 0),
        ("hour", 1, 0),
    ]
    expected = [(TODAY, *bucket) for bucket in today_buckets] + [
        (TOMORROW, "day", 1, 0),
        (TOMORROW, "later", 1, 0),
    ]
    expect("message_delay_profile", expected, play_messages=messages)


def test_reconciliation_compares_log_and_tracks_per_play(expect):
    messages = [
        make_message(message_id, seconds, source=PLAYING)
        for message_id, seconds in enumerate([0, 0.5, 0, 60])
    ]
    tracks = plays(seconds=[0, 0, DAY, None])
    expected = [(TODAY, 1, 1, 0, 2, 1), (TOMORROW, 0, 0, 1, 0, 0)]
    expect("reconcile_log_with_tracks", expected, play_messages=messages, tracks=tracks)


def test_quality_report_has_one_row_per_rule(expect):
    tracks = [
        make_play(1, track_name=" ", valence=1.0, tempo=60.0),
        make_play(2, None, artist="", duration_ms=0, energy=None, tempo=180.5),
        make_play(3, track_id=None, track_name=None, source="Other", valence=NAN),
        make_play(4, **DEFAULT_SCORES),
    ]
    single_violations = {
        "no_track_id": 3,
        "no_time": 2,
        "bad_duration": 2,
        "bad_source": 3,
        "missing_score": 2,
    }
    single_violations |= {"score_range": 3, "tempo_range": 2, "default_scores": 4}
    expected = [
        (rule, 1, 0.25, first_id) for rule, first_id in single_violations.items()
    ]
    expected += [("no_listener", 0, 0.0, None), ("no_name", 2, 0.5, 2)]
    expect("tracks_quality_report", expected, tracks=tracks)


def test_peak_concurrency_counts_multi_day_session_from_each_midnight(expect):
    tracks = plays(seconds=list(range(3600, 2 * DAY + 63_001, 1800)))
    expected = [(TODAY, 1, 1, at(3600)), (TOMORROW, 0, 1, at(DAY))]
    expected.append((date(2026, 4, 10), 0, 1, at(2 * DAY)))
    expect("peak_concurrent_listeners", expected, tracks=tracks)


def test_stream_dashboard_excludes_null_timestamps_from_latest_and_recent_panels(
    expect,
):
    messages = [
        make_message(1, track_name="Real", valence=1),
        make_raw_message(2, "broken"),
    ]
    expected = [
        ("latest_play", 1, "Real", 1, 1.0),
        ("recent_tracks", 1, "Real", 1, 1.0),
        ("top_artists", 1, "Band", 1, 1.0),
        ("top_artists", 2, None, 1, None),
        ("mood_distribution", 1, "Happy", 1, 1.0),
        ("mood_distribution", 2, "Sad", 1, None),
        ("peak_hours", 1, "5", 1, 1.0),
        ("peak_hours", 2, None, 1, None),
        ("overall_stats", 1, None, 2, 1.0),
        ("mood_curve", 1, None, 2, 1.0),
    ]
    expect("stream_dashboard", expected, play_messages=messages)
