"""Discovery jobs, checked against brute-force results, including on heavily skewed data."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    as_dicts,
    assert_same_rows,
    expected_rows,
    mood_points,
    make_play,
    make_player_poll,
    make_track,
    write_tables,
)
from tunelens.plans.discovery import queries


@pytest.mark.parametrize("folder", ["rough_dir", "sample_dir"])
def test_flow_rank_matches_twenty_pagerank_iterations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = [
        tuple(row.values()) for row in as_dicts(expected_rows("artist_steps", data_dir))
    ]
    in_weights, out_weights = Counter(), Counter()
    for src, dst, weight in edges:
        out_weights[src] += weight
        in_weights[dst] += weight
    artists = in_weights.keys() | out_weights.keys()
    scores = dict.fromkeys(artists, 1 / len(artists))
    for _ in range(20):
        dangling_mass = sum(
            scores[artist] for artist in artists if not out_weights[artist]
        )
        next_scores = dict.fromkeys(
            artists, (0.15 + 0.85 * dangling_mass) / len(artists)
        )
        for src, dst, weight in edges:
            next_scores[dst] += 0.85 * scores[src] * weight / out_weights[src]
        scores = next_scores
    expected = [
        {
            "artist": name,
            "score": score,
            "steps_in": in_weights[name],
            "steps_out": out_weights[name],
        }
        for name, score in scores.items()
    ]
    assert_same_rows(queries.artist_flow_rank(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["rough_dir", "large_sample_dir"])
def test_similar_songs_meet_nearest_neighbor_recall_threshold(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = mood_points(data_dir)
    feature_matrix = np.array(list(vectors.values()))
    neighbors_by_song = defaultdict(dict)
    similar_df = queries.similar_mood_songs(spark, data_dir)
    for title, artist, rank, *neighbor, distance in similar_df.collect():
        assert distance == pytest.approx(
            math.dist(vectors[title, artist], vectors[tuple(neighbor)])
        )
        neighbors_by_song[title, artist][tuple(neighbor)] = (distance, rank)

    assert neighbors_by_song.keys() == vectors.keys()
    true_positives = 0
    for song, neighbors in neighbors_by_song.items():
        assert song not in neighbors
        assert [rank for _, rank in sorted(neighbors.values())] == [1, 2, 3, 4, 5]
        kth_distance = np.partition(
            np.linalg.norm(feature_matrix - vectors[song], axis=1), 5
        )[5]
        true_positives += sum(
            distance <= kth_distance + 1e-9 for distance, _ in neighbors.values()
        )
    assert true_positives >= 0.95 * 5 * len(vectors)


def write_listener_sessions(data_dir, artist_lists):
    """Write input tables in which each artist list is one session for a distinct listener."""
    listener_artists = [
        (listener, artist)
        for listener, artists in enumerate(artist_lists)
        for artist in artists
    ]
    plays = [
        make_play(i, listener=listener, artist=f"a{artist}")
        for i, (listener, artist) in enumerate(listener_artists)
    ]
    return write_tables(data_dir, tracks=plays)


@pytest.mark.parametrize("count", [1, 2, 9, 300])
def test_related_artists_fully_counts_long_sessions_without_shuffling_pairs(
    spark, tmp_path, count
):
    rng = random.Random(0)
    session_lengths = [rng.randrange(300, 500) for _ in range(count)] + [4] * 300
    data_dir = write_listener_sessions(
        tmp_path, [rng.sample(range(620), length) for length in session_lengths]
    )
    related_df = queries.related_artists(spark, data_dir)
    actual = [row.asDict() for row in related_df.collect()]
    assert_same_rows(actual, expected_rows("related_artists", data_dir))

    plan = spark._jvm.PythonSQLUtils.explainString(
        related_df._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = [
        float(n) for n in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)
    ]
    assert (
        max(shuffle_row_counts)
        <= max(sum(session_lengths), 620 * 8 * 8)
        < 620 * 619 / 2
    )


def test_similar_listeners_handles_hundreds_of_identical_artist_sets(spark, tmp_path):
    rng = random.Random(0)
    artist_lists = [range(8)] * 300 + [
        rng.sample(range(14), rng.choice([7, 8, 9])) for _ in range(60)
    ]
    data_dir = write_listener_sessions(tmp_path, artist_lists)
    assert_same_rows(
        queries.similar_listeners(spark, data_dir),
        expected_rows("similar_listeners", data_dir),
    )


def test_collaboration_groups_handles_overlapping_cliques_and_long_chains(
    spark, tmp_path
):
    artist_lists = [
        range(150),
        range(100, 220),
        *([i, i + 1] for i in range(219, 260)),
        [300, 300],
        [5, 200],
    ]
    polls = [
        make_player_poll(i, make_track("t", *(f"a{artist}" for artist in artists)))
        for i, artists in enumerate(artist_lists)
    ]
    data_dir = write_tables(tmp_path, player_polls=polls)
    expected = expected_rows("collaboration_groups", data_dir)
    assert_same_rows(queries.collaboration_groups(spark, data_dir), expected)
