"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tunelens.catalog import QUERIES


@pytest.fixture
def plan_of(spark, rough_dir, capsys):
    def explain(query_name):
        QUERIES[query_name](spark, rough_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("top_artists", {"artist"}),
        ("mood_distribution", {"valence"}),
        ("peak_hours", {"played_at", "valence"}),
        ("overall_stats", {"artist", "valence", "energy"}),
        ("session_flags", {"id", "artist", "played_at"}),
        ("poll_outages", {"listener", "poll_ts", "is_playing"}),
        (
            "log_offset_gaps",
            {"message_id", "log_partition", "log_offset", "appended_at"},
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan_of(name)))
    assert set(re.findall(r"(\w+):", schemas)) == columns


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "EqualTo(is_playing,true)" in plan_of("current_poll_events")
    assert "IsNotNull(played_at)" in plan_of("listener_recent_tracks")


@pytest.mark.parametrize("name", ["latest_play", "recent_tracks", "top_artists"])
def test_top_n_queries_avoid_global_sort(plan_of, name):
    assert count_nodes(plan_of(name), "TakeOrderedAndProject") == 1


@pytest.mark.parametrize("name", ["listener_recent_tracks", "listener_top_artists"])
def test_per_listener_top_n_applies_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_filters_on_decoded_fields_do_not_reparse_messages(plan_of):
    assert plan_of("reconcile_log_with_tracks").count("columnNameOfCorruptRecord") == 1


def test_sessionization_without_hot_keys_uses_one_shuffle(plan_of):
    assert count_nodes(plan_of("listener_sessions"), "Exchange") == 1


def test_sessionization_with_hot_keys_uses_one_extra_scan(plan_of, small_slices):
    assert count_nodes(plan_of("listener_sessions"), "Scan") == 2


@pytest.mark.parametrize(
    "name", ["mood_zone_streaks", "listening_spans", "artist_skip_rates"]
)
def test_run_detection_with_hot_keys_uses_one_scan(plan_of, small_slices, name):
    plan = plan_of(name)
    assert "_slice" in plan and count_nodes(plan, "Scan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "parse_play_messages",
        "parse_mood_answers",
        "rebuild_play_history",
        "mood_curve_smoothed",
        "scores_as_of_play",
        "related_artists",
        "similar_listeners",
        "recommend_artists",
    ],
)
def test_plan_has_no_python_udfs_or_keyless_joins(plan_of, name):
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan_of(name))
