"""Test the producer's rules on poll datasets small enough to verify by hand."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    expected_rows,
    make_df,
    make_history_poll,
    make_player_poll,
    make_track,
    values,
    write_tables,
)
from tunelens.plans.polls import activity, events, history, queries
from tunelens.plans.polls.producer import PollerState, Producer, read_published_plays
from tunelens.plans.scoring.asking import OnDemandScores
from tunelens.schemas import PLAY_EVENT_SCHEMA
from tunelens.sources.inputs import read_table
from tunelens.sources.log import FileLog


def get_poll_outcomes(spark, player_polls=(), history=(), saved=None):
    observations_df = events.extract_observations(
        make_df(spark, "player_polls", player_polls),
        make_df(spark, "history_polls", history),
    )
    state_df = make_df(spark, "poller_state", [{"listener": 1, "last_track_id": saved}])
    classified_rows = values(
        events.classify_polls(observations_df, state_df),
        "poll_ts",
        "outcome",
        "track_id",
    )
    return [row[1:] for row in classified_rows]


def test_drops_only_consecutive_duplicates(spark):
    tracks = [
        make_track("A"),
        make_track("A"),
        make_track("B"),
        make_track("A"),
        None,
        make_track("A"),
        make_track(None),
        make_track("A"),
    ]
    outcomes = get_poll_outcomes(
        spark, [make_player_poll(n, track) for n, track in enumerate(tracks)]
    )
    assert [id for outcome, id in outcomes if outcome == "published"] == [
        "A",
        "B",
        "A",
        None,
        "A",
    ]


def test_deduplicates_against_last_track_in_saved_state(spark):
    assert get_poll_outcomes(
        spark, [make_player_poll(0, make_track("A"))], saved=" A\n"
    ) == [("repeat", "A")]


def test_falls_back_to_history_only_when_player_poll_has_no_event(spark):
    player_polls = [
        make_player_poll(0, make_track("X")),
        make_player_poll(30, make_track("X")),
        make_player_poll(60, make_track("X"), playing=False),
        make_player_poll(90, make_track("X", artists=[None, {"name": "Guest"}])),
    ]
    history = [
        make_history_poll(seconds, (0, make_track(f"h{seconds}")))
        for seconds in (0, 30, 60, 90)
    ]
    expected = [
        ("published", "X"),
        ("repeat", "X"),
        ("published", "h60"),
        ("published", "h90"),
    ]
    assert get_poll_outcomes(spark, player_polls, history) == expected


def test_history_is_fresh_for_exactly_ten_minutes(spark):
    history = [
        make_history_poll(600, (0, make_track("a"))),
        make_history_poll(600.000001, (0, make_track("b")), (600, make_track("c"))),
        make_history_poll(700, (9000, make_track("d"))),
        make_history_poll(800, ("2026-04-08T00:13:00Z", make_track("e"))),
    ]
    expected = [
        ("published", "a"),
        ("stale", None),
        ("published", "d"),
        ("nothing", None),
    ]
    assert get_poll_outcomes(spark, history=history) == expected


@pytest.mark.parametrize(
    "table, flatten",
    [
        ("player_polls", events.current_events),
        ("history_polls", events.recent_events),
    ],
)
def test_raw_json_and_table_produce_same_events(
    spark, rough_dir, tmp_path, table, flatten
):
    polls_df = read_table(spark, rough_dir, table)
    json_dir = tmp_path / f"{table}.json"
    polls_df.write.json(
        str(json_dir), timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
    # Add a synthetic truncated JSON record.
    (json_dir / "torn.json").write_text('{"listener": 1, "poll_ts": "2026-04-')
    json_df = read_table(spark, str(tmp_path), table)
    assert_same_rows(flatten(json_df), flatten(polls_df))


def run_producer(spark, base_dir, player_polls, scorer=None):
    """Run a new producer using the state in ``base_dir`` and return its log."""
    log = FileLog(spark, f"{base_dir}/log")
    on_demand_scores = (
        OnDemandScores(spark, f"{base_dir}/scores", scorer) if scorer else None
    )
    Producer(log, PollerState(spark, f"{base_dir}/state"), on_demand_scores).run(
        make_df(spark, "player_polls", player_polls),
        make_df(spark, "history_polls", []),
        make_df(spark, "mood_answers", []),
    )
    return log


def test_producer_resumes_from_previous_run(spark, tmp_path):
    run_producer(spark, tmp_path, [make_player_poll(0, make_track("A"))])
    log = run_producer(
        spark,
        tmp_path,
        [make_player_poll(30, make_track("A")), make_player_poll(60, make_track("B"))],
    )
    published = values(read_published_plays(log), "poll_ts", "track_id", "tempo")
    assert published == [(at(0), "A", 100), (at(60), "B", 100)]
    assert all(
        list(json.loads(value)) == PLAY_EVENT_SCHEMA.names
        for value in values(log.read(), "value")
    )


def test_replayed_polls_are_not_republished(spark, tmp_path):
    polls = [make_player_poll(30 * n, make_track(id)) for n, id in enumerate("ABC")]
    for poll_count in (2, 2, 3):
        log = run_producer(spark, tmp_path, polls[:poll_count])
    assert values(read_published_plays(log), "track_id") == ["A", "B", "C"]


def test_late_arriving_polls_are_recorded_once_and_reconciled(spark, tmp_path):
    polls = [make_player_poll(30 * n, make_track(id)) for n, id in enumerate("ABACC")]
    for batch in (polls[::2], polls, polls):
        log = run_producer(spark, tmp_path, batch)
    assert values(read_published_plays(log), "poll_ts", "track_id") == [
        (at(0), "A"),
        (at(120), "C"),
    ]
    ledger = PollerState(spark, f"{tmp_path}/state").ledger
    assert values(ledger.overdue.read(), "poll_ts") == [at(30), at(90)]
    assert values(ledger.corrections(), "poll_ts", "track_id", "correction") == [
        (at(30), "B", "missed"),
        (at(60), "A", "missed"),
        (at(90), "C", "missed"),
        (at(120), "C", "spurious"),
    ]


def test_inline_scoring_skips_duplicates_and_publishes_despite_failures(
    spark, tmp_path
):
    call_log_path = tmp_path / "calls"
    # Synthetic scorer responses.
    responses = {"Song A": '{"valence": 0.25, "energy": NaN}', None: "Who?"}

    def mock_scorer(track_name, artist):
        with call_log_path.open("a") as call_log:
            call_log.write(f"{track_name}\n")
        return responses[track_name]

    tracks = [
        make_track("A"),
        make_track("A", name="Repeat"),
        make_track("B"),
        make_track("C", name=None),
        make_track("A"),
    ]
    polls = [make_player_poll(n, track) for n, track in enumerate(tracks)]
    data_dir = write_tables(tmp_path, player_polls=polls)
    scored_df = queries.score_while_publishing(spark, data_dir, mock_scorer)
    assert values(
        scored_df, "poll_ts", "reply", "used_default", "valence", "tempo"
    ) == [
        (at(0), responses["Song A"], False, 0.25, None),
        (at(2), None, True, 0.5, 100),
        (at(3), "Who?", True, 0.5, 100),
        (at(4), responses["Song A"], False, 0.25, None),
    ]
    assert sorted(call_log_path.read_text().splitlines()) == [
        "None",
        "Song A",
        "Song B",
    ]


def test_default_scorer_publishes_expected_plays_and_covers_all_outcomes(
    spark, sample_dir
):
    scored_df = queries.score_while_publishing(spark, sample_dir)
    shared_columns = scored_df.columns[:6]
    assert_same_rows(
        scored_df.select(shared_columns),
        expected_rows("ingest_polls", sample_dir).select(shared_columns),
    )
    outcomes = scored_df.select(F.isnull("reply"), "used_default").distinct().collect()
    assert sorted(outcomes) == [(False, False), (False, True), (True, True)]


def test_producer_caches_successful_scores_and_retries_failures(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def mock_scorer(track_name, artist):
        with call_log_path.open("a") as call_log:
            call_log.write(f"{track_name}\n")
        return {"Song A": '{"valence": 1, "energy": 0}'}[track_name]

    polls = [make_player_poll(30 * n, make_track(id)) for n, id in enumerate("ABABA")]
    for batch in (polls[:3], polls[3:]):
        log = run_producer(spark, tmp_path, batch, mock_scorer)
    assert (
        values(read_published_plays(log), "track_id", "valence")
        == [("A", 1)] * 3 + [("B", 0.5)] * 2
    )
    assert sorted(call_log_path.read_text().splitlines()) == [
        "Song A",
        "Song B",
        "Song B",
    ]


def test_poller_state_updates_are_atomic_and_idempotent(spark, tmp_path):
    initial_state_df = make_df(
        spark,
        "poller_state",
        [{"listener": 1, "last_track_id": "A"}, {"listener": 2, "last_track_id": "Z"}],
    )
    state = PollerState(spark, str(tmp_path), initial_state_df)
    events_df = events.current_events(
        make_df(spark, "player_polls", [make_player_poll(0, make_track("B"))])
    )
    state.advance(events_df)
    with pytest.raises(Exception, match="disk full"):
        state.advance(
            events_df.withColumn("track_id", F.raise_error("disk full").cast("string"))
        )
    with pytest.raises(ZeroDivisionError):
        state.advance(
            events_df.withColumn("track_id", F.lit("unsent")), after=[lambda: 1 / 0]
        )
    assert values(state.read(), "listener", "last_track_id") == [(1, "B"), (2, "Z")]
    state.advance(events_df)
    assert values(state.read(), "listener", "last_track_id") == [(1, "B"), (2, "Z")]


def test_seen_live_requires_matching_poll_within_ten_minutes(spark):
    times = [399.999999, 400, 1000, 1600, 1600.000001]
    history_polls_df = make_df(
        spark,
        "history_polls",
        [make_history_poll(2000, *((time, make_track("a")) for time in times))],
    )
    player_polls_df = make_df(
        spark,
        "player_polls",
        [
            make_player_poll(1000, make_track("a")),
            make_player_poll(1601, make_track("b")),
        ],
    )
    plays = values(
        history.reconstruct_play_history(history_polls_df, player_polls_df),
        "played_at",
        "seen_live",
    )
    assert [seen_live for _, seen_live in plays] == [False, True, True, True, False]


def test_pause_or_long_poll_gap_ends_playback_span(spark):
    polls = [
        make_player_poll(time, make_track("a"), playing=time != 120)
        for time in (0, 90, 120, 150, 241)
    ]
    spans_df = activity.compute_playback_spans(
        make_df(spark, "player_polls", polls + polls)
    )
    assert values(spans_df, "started_at", "polls", "completion") == [
        (at(0), 2, 1),
        (at(150), 1, 0.25),
        (at(241), 1, 0.25),
    ]


def test_only_early_track_change_counts_as_skip(spark):
    polls = [
        make_player_poll(0, make_track("A", "Skipped")),
        make_player_poll(30, make_track("B", "Half heard")),
        make_player_poll(60, make_track("B", "Half heard")),
        make_player_poll(90, make_track("C", "Paused")),
        make_player_poll(120, make_track("C", "Paused"), playing=False),
        make_player_poll(150, make_track("D", "Lost from sight")),
        make_player_poll(600, make_track("E", "Still playing")),
    ]
    skip_rates_df = activity.skips_by_artist(make_df(spark, "player_polls", polls))
    assert values(skip_rates_df, "artist", "skip_rate") == [
        ("Half heard", 0),
        ("Paused", 0),
        ("Skipped", 1),
    ]
