"""Test scoring requests and response parsing. The responses and API key are synthetic."""

import json
import urllib.error

import pytest

from tests.support import (
    NAN,
    as_dicts,
    assert_same_rows,
    expected_rows,
    make_df,
    make_play,
    values,
)
from tunelens.plans.scoring import answers, asking, queries
from tunelens.plans.scoring.features import FeatureTable
from tunelens.plans.scoring.scorers import ChatModelScorer
from tunelens.schemas import AUDIO_FEATURES, SONG_KEY, SONG_FEATURES_SCHEMA
from tunelens.sources.inputs import read_table

DEFAULTS = (0.5, 0.5, 0.5, 100.0)
VALID_RESPONSE = '{"valence": 0.25, "energy": 1, "danceability": 0, "tempo": 9e1}'

ACCEPTED_RESPONSES = {
    f" \n{VALID_RESPONSE}\t": (0.25, 1.0, 0.0, 90.0),
    '{"valence": 7, "energy": null}': (7.0, None, None, None),
    '{"valence": "0.5", "energy": NaN, "tempo": "NaN"}': (None, NAN, None, None),
    '{"valence": 0, "valence": 1, "energy": [1], "why": {"tempo": 1, "x": "}\\""}}': (
        1.0,
        None,
        None,
        None,
    ),
}
REJECTED_RESPONSES = [
    None,
    "",
    '{"valence": 1}',
    '{"Valence": 1, "Energy": 1}',
    f'{{"mood": {VALID_RESPONSE}}}',
    f"[{VALID_RESPONSE}]",
    f"```json\n{VALID_RESPONSE}\n```",
    f"Sure! {VALID_RESPONSE}",
    f"{VALID_RESPONSE} I guess",
    f"{VALID_RESPONSE}{VALID_RESPONSE}",
    f"{VALID_RESPONSE},{VALID_RESPONSE}",
    f"{VALID_RESPONSE}]",
    f'{VALID_RESPONSE},{{"end":0}}]',
    VALID_RESPONSE[:-1],
    VALID_RESPONSE[:-1] + ",}",
    VALID_RESPONSE.replace('"', "'"),
]


def test_response_is_accepted_as_is_or_fully_replaced_with_defaults(spark):
    scores_by_response = ACCEPTED_RESPONSES | dict.fromkeys(
        REJECTED_RESPONSES, DEFAULTS
    )
    parsed_df = answers.parse_answers(
        make_df(
            spark, "mood_answers", ({"response": text} for text in scores_by_response)
        )
    )
    expected = [
        {
            "response": text,
            "accepted": text in ACCEPTED_RESPONSES,
            **dict(zip(AUDIO_FEATURES, scores)),
        }
        for text, scores in scores_by_response.items()
    ]
    assert_same_rows(parsed_df.select(*expected[0]), expected)


def test_feature_merge_is_idempotent(spark, rough_dir, tmp_path):
    features = FeatureTable(spark, str(tmp_path))
    features.load(read_table(spark, rough_dir, "song_features"))
    updates_df = answers.get_latest_accepted_scores(
        read_table(spark, rough_dir, "mood_answers")
    )
    features.merge(updates_df)
    first_merge_rows = as_dicts(features.read().select(SONG_FEATURES_SCHEMA.names))
    features.merge(updates_df)
    assert_same_rows(
        features.read().select(SONG_FEATURES_SCHEMA.names), first_merge_rows
    )
    assert set(values(features.read(), "action")) == {"kept"}


def test_scores_each_new_song_once_and_isolates_failures(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def mock_scorer(track_name, artist):
        with call_log_path.open("a") as call_log:
            call_log.write(f"{track_name}\n")
        return {"fine": VALID_RESPONSE, "chatty": "Gladly!", "mute": None}[track_name]

    titles = ["fine", "fine", "chatty", "mute", "crash", "known", None]
    tracks_df = make_df(
        spark,
        "tracks",
        [make_play(n, track_name=title) for n, title in enumerate(titles)],
    )
    features = FeatureTable(spark, str(tmp_path / "features"))
    features.load(
        make_df(spark, "song_features", [{"track_name": "known", "artist": "Band"}])
    )

    scored_df = asking.score_unknown_songs(
        tracks_df, features, mock_scorer, calls_per_task=2
    )
    assert values(
        scored_df, "track_name", "plays", "used_default", *AUDIO_FEATURES
    ) == [
        ("chatty", 1, True, *DEFAULTS),
        ("crash", 1, True, *DEFAULTS),
        ("fine", 2, False, 0.25, 1.0, 0.0, 90.0),
        ("mute", 1, True, *DEFAULTS),
    ]
    assert asking.score_unknown_songs(tracks_df, features, mock_scorer).isEmpty()
    assert sorted(call_log_path.read_text().split()) == [
        "chatty",
        "crash",
        "fine",
        "mute",
    ]
    assert values(features.read(), "track_name") == [
        "chatty",
        "crash",
        "fine",
        "known",
        "mute",
    ]


@pytest.mark.parametrize("folder", ["rough_dir", "sample_dir"])
def test_songs_without_features_are_scored_deterministically(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored_df = queries.score_new_songs(spark, data_dir)
    assert_same_rows(
        scored_df.select(*SONG_KEY, "plays"),
        expected_rows("songs_without_features", data_dir),
    )
    assert_same_rows(scored_df, queries.score_new_songs(spark, data_dir))


@pytest.mark.parametrize("folder", ["rough_dir", "sample_dir"])
def test_prompts_include_title_and_artist_of_each_pending_song(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    prompts_df = queries.build_scoring_prompts(spark, data_dir)
    assert_same_rows(
        prompts_df.drop("prompt"), expected_rows("songs_awaiting_answers", data_dir)
    )
    for title, artist, prompt in values(prompts_df, *SONG_KEY, "prompt"):
        assert f"Song: {title}\nArtist: {artist}\n" in prompt


def mock_chat_model(*statuses):
    """Return a scorer with a mock transport and the list that records its requests.

    The transport fails with each HTTP status in ``statuses`` before returning a valid response.
    """
    sent_requests = []

    def mock_send(url, headers, body, timeout):
        sent_requests.append((headers, json.loads(body)))
        if len(sent_requests) <= len(statuses):
            raise urllib.error.HTTPError(
                url, statuses[len(sent_requests) - 1], "no", None, None
            )
        return json.dumps(
            {"choices": [{"message": {"content": VALID_RESPONSE}}]}
        ).encode()

    url = "https://model.invalid/chat/completions"
    return (
        ChatModelScorer(
            url, "some-model", "not-a-key", first_pause_seconds=0, send=mock_send
        ),
        sent_requests,
    )


def test_scorer_retries_transient_http_errors():
    scorer, sent_requests = mock_chat_model(429, 503)
    assert scorer("100% {sure}", "Band") == VALID_RESPONSE
    headers, payload = sent_requests[2]
    assert headers == {"Authorization": "Bearer not-a-key"}
    assert (payload["model"], payload["temperature"]) == ("some-model", 0.1)
    assert "Song: 100% {sure}\nArtist: Band" in payload["messages"][0]["content"]
    assert "not-a-key" not in repr(scorer)


@pytest.mark.parametrize("statuses, calls", [([401], 1), ([500] * 9, 4)])
def test_scorer_raises_on_non_retryable_error_or_exhausted_retries(statuses, calls):
    scorer, sent_requests = mock_chat_model(*statuses)
    with pytest.raises(urllib.error.HTTPError):
        scorer("Song", "Band")
    assert len(sent_requests) == calls


def test_model_is_configured_from_environment_variables(monkeypatch):
    monkeypatch.setenv("TUNELENS_MODEL_URL", "https://model.invalid")
    with pytest.raises(ValueError, match="TUNELENS_MODEL_NAME"):
        asking.configured_model()
    monkeypatch.setenv("TUNELENS_MODEL_NAME", "some-model")
    assert asking.configured_model() == ChatModelScorer(
        "https://model.invalid", "some-model"
    )
