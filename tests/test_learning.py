"""Tests that the ML jobs beat their baselines on holdout data without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    as_dicts,
    assert_same_rows,
    at,
    expected_rows,
    make_df,
    mood_points,
    make_play,
    read_stored_rows,
    values,
)
from tunelens.plans.learning import (
    forecast,
    mood_clusters,
    name_scorer,
    queries,
    session_end,
)
from tunelens.schemas import SONG_KEY
from tunelens.sources.inputs import read_table

WEEK = timedelta(days=7)
DAY = 86_400


def make_scored_song(track_name, score, day=0):
    scores = {"valence": score, "energy": score, "danceability": score, "tempo": 100.0}
    return {
        "track_name": track_name,
        "artist": "Band",
        **scores,
        "scored_at": at(day * DAY),
    }


def test_name_scorer_beats_mean_baseline_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    model_path = str(tmp_path / "scorer")
    predictions_df = name_scorer.train_and_predict_holdout(
        read_table(spark, sample_dir, "song_features"), model_path
    )
    songs = pd.DataFrame(read_stored_rows(sample_dir, "song_features"))
    is_train = songs.scored_at <= songs.scored_at.max() - 2 * WEEK
    is_labelled = songs.valence.between(0, 1) & songs.energy.between(0, 1)
    result = pd.DataFrame(as_dicts(predictions_df))
    assert len(result) == sum(is_labelled & ~is_train)
    for target in ("valence", "energy"):
        error = np.linalg.norm(result[f"predicted_{target}"] - result[target])
        assert error <= 0.65 * np.linalg.norm(
            songs[is_labelled & is_train][target].mean() - result[target]
        )
    reloaded = name_scorer.NameScorer.load(spark, model_path)
    assert_same_rows(
        reloaded.predict(predictions_df.select(*SONG_KEY, "valence", "energy")),
        predictions_df,
    )


def test_unscored_song_estimates_beat_default_score_baseline(spark, sample_dir):
    estimates = as_dicts(queries.estimate_unscored_songs(spark, sample_dir))
    unscored = expected_rows("songs_without_features", sample_dir)
    assert values(estimates, *SONG_KEY, "plays") == values(unscored, *SONG_KEY, "plays")
    plays = pd.DataFrame(read_stored_rows(sample_dir, "tracks")).merge(
        pd.DataFrame(estimates)
    )
    plays = plays[plays["valence"].between(0, 1)]
    mae = (plays["valence"] - plays["predicted_valence"]).abs().mean()
    assert mae < 0.75 * (plays["valence"] - 0.5).abs().mean()


def test_name_scorer_handles_single_training_example_and_unseen_tokens(spark, tmp_path):
    songs = [
        make_scored_song("sun", 0.25),
        make_scored_song("ルオベ 😀", 1.0, day=14),
        make_scored_song("", 0.0, day=14),
        make_scored_song("x", 7.0, day=14),
    ]
    predictions_df = name_scorer.train_and_predict_holdout(
        make_df(spark, "song_features", songs), str(tmp_path / "scorer")
    )
    assert values(predictions_df, "predicted_valence") == pytest.approx([0.25, 0.25])


@pytest.mark.parametrize(
    "folder, most_left", [("rough_dir", 1.0), ("sample_dir", 0.35)]
)
def test_mood_clusters_are_compact_and_numbered_by_valence(
    spark, request, folder, most_left
):
    data_dir = request.getfixturevalue(folder)
    points = mood_points(data_dir)
    result = values(
        queries.cluster_songs_by_mood(spark, data_dir), *SONG_KEY, "cluster", "distance"
    )
    assert [row[:2] for row in result] == sorted(points)
    features = np.array([points[row[:2]] for row in result])
    clusters = np.array([row[2] for row in result])
    distances = np.array([row[3] for row in result])
    centroids = np.array(
        [features[clusters == cluster_id].mean(axis=0) for cluster_id in range(1, 6)]
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert distances == pytest.approx(
        np.linalg.norm(features - centroids[clusters - 1], axis=1)
    )
    assert (
        sum(distances**2) <= most_left * ((features - features.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "levels, clusters", [([0.5], [1]), ([0.9, 0.1, 0.9], [2, 1, 2])]
)
def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, levels, clusters):
    songs = [make_scored_song(str(n), score) for n, score in enumerate(levels)]
    result_df = mood_clusters.cluster_songs(make_df(spark, "song_features", songs))
    assert [
        cluster for _, cluster in values(result_df, "track_name", "cluster")
    ] == clusters


@pytest.mark.parametrize("rare_levels", [[], [0.75], [0.51, 0.52, 0.53, 1.0]])
def test_many_duplicate_points_do_not_produce_empty_clusters(spark, rare_levels):
    songs = [
        make_scored_song(str(n), score)
        for n, score in enumerate([0.5] * 200 + rare_levels)
    ]
    result = as_dicts(
        mood_clusters.cluster_songs(make_df(spark, "song_features", songs))
    )
    assert values(result, "cluster") == [1] * 200 + list(range(2, 2 + len(rare_levels)))
    assert max(values(result, "distance")) < 1e-9


@pytest.mark.parametrize("folder", ["rough_dir", "large_sample_dir"])
def test_recommendations_fill_top_k_with_unseen_artists_and_beat_popularity_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    plays = [row for row in read_stored_rows(data_dir, "tracks") if row["played_at"]]
    cutoff = max(row["played_at"] for row in plays) - WEEK
    train_artists = defaultdict(set)
    holdout_artists = defaultdict(set)
    for listener, artist, played_at in values(plays, "listener", "artist", "played_at"):
        if listener is not None and artist is not None:
            (train_artists if played_at <= cutoff else holdout_artists)[listener].add(
                artist
            )
    listener_counts = Counter(
        artist for artists in train_artists.values() for artist in artists
    )

    recommendations = defaultdict(dict)
    result_df = queries.recommend_artists(spark, data_dir)
    for listener, position, artist, score in values(
        result_df, "listener", "position", "artist", "score"
    ):
        assert position == len(recommendations[listener]) + 1
        assert score <= min(
            recommendations[listener].values(), default=math.inf
        ) and math.isfinite(score)
        recommendations[listener][artist] = score
    assert recommendations.keys() <= train_artists.keys()

    hits = baseline_hits = 0
    popularity_ranking = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    for listener, artists in train_artists.items():
        candidates = [artist for artist in popularity_ranking if artist not in artists]
        recommended = recommendations[listener].keys()
        assert len(recommended & candidates) == len(recommended) == len(candidates[:8])
        hits += len(holdout_artists[listener].intersection(recommendations[listener]))
        baseline_hits += len(holdout_artists[listener].intersection(candidates[:8]))
    assert len(train_artists) < 500 or hits > 2 * baseline_hits


def test_session_end_auc_beats_random_baseline(spark, sample_dir):
    plays = pd.DataFrame(read_stored_rows(sample_dir, "tracks"))
    age = plays.played_at.max() - plays.played_at
    plays = plays.dropna(subset=["listener", "played_at"]).sort_values(
        ["played_at", "id"]
    )
    gap_to_next = plays.groupby("listener").played_at.shift(-1) - plays.played_at
    plays["ends"] = ~(gap_to_next <= timedelta(minutes=30))
    holdout = plays.loc[(age < WEEK) & (age >= timedelta(minutes=30))]

    result = pd.DataFrame(as_dicts(queries.predict_session_end(spark, sample_dir)))
    assert sorted(zip(result.id, result.ends_session)) == sorted(
        zip(holdout.id, holdout.ends)
    )
    assert result.probability.between(0, 1).all()
    num_positives = result.ends_session.sum()
    auc = (
        result.probability.rank()[result.ends_session].mean() - (num_positives + 1) / 2
    ) / (len(result) - num_positives)
    assert auc >= 0.62


def test_session_end_prediction_does_not_depend_on_future_plays(spark):
    train = [make_play(n, n * 1000 + n // 3 * 5000) for n in range(40)]
    holdout = [
        make_play(100, 20 * DAY),
        make_play(101, 20 * DAY, listener=2),
        make_play(102, 21 * DAY),
    ]

    def predict(plays):
        predictions_df = session_end.predict_session_ends(
            make_df(spark, "tracks", plays)
        )
        return as_dicts(predictions_df.where("id < 102").orderBy("id"))

    original = predict(train + holdout)
    with_future_play = predict([*train, *holdout, make_play(103, 20 * DAY + 60)])
    assert [row["ends_session"] for row in original + with_future_play] == [
        True,
        True,
        False,
        True,
    ]
    assert values(original, "probability") == pytest.approx(
        values(with_future_play, "probability")
    )


def test_session_end_prediction_handles_single_class_training_data(spark):
    tracks_df = make_df(spark, "tracks", [make_play(n, n * 4 * DAY) for n in range(4)])
    assert values(session_end.predict_session_ends(tracks_df), "id", "probability") == [
        (2, 1.0)
    ]


@pytest.mark.parametrize("replayed_rows", [0, 10_000])
def test_forecast_beats_seasonal_naive_baseline_despite_outliers(
    spark, sample_dir, replayed_rows
):
    plays = read_stored_rows(sample_dir, "tracks") + [
        make_play(-1, -56 * 365 * DAY),
        make_play(-2, -50 * DAY),
    ]
    plays += [make_play(-3 - n, -20 * DAY) for n in range(replayed_rows)]
    hourly_counts = Counter(
        row["played_at"].replace(minute=0, second=0)
        for row in plays
        if row["played_at"]
    )
    hours = [max(hourly_counts) - timedelta(hours=lag) for lag in reversed(range(168))]
    result = as_dicts(forecast.forecast_last_week(make_df(spark, "tracks", plays)))
    expected = [
        (hour, hourly_counts[hour], hourly_counts[hour - WEEK]) for hour in hours
    ]
    assert values(result, "hour_start", "plays", "last_week_plays") == expected
    forecast_error, baseline_error = (
        sum(abs(row[column] - row["plays"]) for row in result)
        for column in ("forecast", "last_week_plays")
    )
    assert forecast_error < 0.85 * baseline_error


def test_forecast_does_not_train_on_holdout_week(spark):
    holdout = [make_play(n, n * 3600) for n in range(168)]
    result_df = forecast.forecast_last_week(make_df(spark, "tracks", holdout))
    assert values(result_df, "forecast") == [0.0] * 168
