"""Generate small random tables covering the edge cases that the schemas allow.

The data is skewed: one listener, one artist and one group of duplicates each account for about a
third of the rows. Timestamps fall on and around the jobs' thresholds, and every nullable column is
sometimes null. All text, including the deliberately malformed values, is synthetic.
"""

import json
import random
from itertools import accumulate

import numpy as np

from tests.support import (
    INFINITY,
    NAN,
    at,
    make_history_poll,
    make_player_poll,
    make_track,
)
from tunelens.functions.scores import DEFAULT_SCORES
from tunelens.schemas import AUDIO_FEATURES

LISTENERS = [7_000_000_000 + i for i in range(8)]
ARTISTS = [
    "Hot",
    "hot",
    "Hot ",
    "",
    "é",
    "é",
    "～",
    "😀" * 30,
    'a"b\\c',
    "x\ty\n",
    "Z",
]
TITLES = ["One", "Two", "100% {sure}", "😀" * 500, "long " * 101, "", "Three"]
TRACK_IDS = ["a", "b", "c", "A", "", "d", "e", "f" * 101]
PLAY_GAPS_SECONDS = [
    0,
    0,
    1,
    30,
    200,
    200,
    200,
    900,
    1799,
    1800,
    1801,
    3600,
    3601,
    5400,
    86_400,
]
SCORE_VALUES = [0.0, 0.1, 0.125, 0.2, 0.3, 0.375, 0.5, 0.7, 0.8, 0.9, 1.0]
MALFORMED_JSON = [
    None,
    "",
    " \n",
    "no idea",
    '{"valence": 0.',
    "{'valence': 1, 'energy': 1}",
    "{}",
    "7",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    tracks = generator.tracks()
    player_polls, history_polls = generator.polls()
    tables = {
        "tracks": tracks,
        "play_messages": generator.messages(tracks[::5] + generator.tracks()),
        "player_polls": player_polls,
        "history_polls": history_polls,
        "poller_state": [
            {"listener": listener, "last_track_id": track_id}
            for listener, track_id in zip(
                [*LISTENERS[:5], 5], [" a\n", None, "", "b", "\tc", "d"]
            )
        ],
        "mood_answers": generator.answers(),
        "song_features": [
            {
                "track_name": title,
                "artist": artist,
                **generator.scores(),
                "scored_at": at(generator.randrange(9)),
            }
            for title in TITLES
            for artist in ARTISTS
            if generator.random() < 0.7
        ],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _RandomDataGenerator(random.Random):
    def skewed(self, options: list) -> object:
        """Return a random option, the first about a third of the time, or occasionally null."""
        return self.or_null(options[0] if self.random() < 0.3 else self.choice(options))

    def or_null(self, value: object) -> object:
        return None if self.random() < 0.05 else value

    def numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        row_ids = self.sample(range(1, 3 * len(rows)), len(rows))
        return [row | {id_column: row_id} for row, row_id in zip(rows, row_ids)]

    def scores(self) -> dict:
        if self.random() < 0.1:
            return dict(DEFAULT_SCORES)
        scores = {
            name: float(np.float32(self.choice(SCORE_VALUES)))
            for name in AUDIO_FEATURES
        }
        scores["tempo"] = self.choice([60.0, 100.0, 133.0, 180.0])
        if self.random() < 0.2:
            scores[self.choice(AUDIO_FEATURES)] = self.choice(
                [None, None, -1.0, 1234.5, NAN, INFINITY]
            )
        return scores

    def tracks(self) -> list[dict]:
        rows = [
            {
                "listener": self.skewed(LISTENERS),
                "track_id": self.skewed(TRACK_IDS),
                "track_name": self.skewed(TITLES),
                "artist": self.skewed(ARTISTS),
                "album": self.or_null("Album"),
                "duration_ms": self.skewed([180_000, 0, -5, 2**31 - 1, 2**31]),
                "played_at": self.or_null(at(seconds)),
                "source": self.skewed(
                    ["currently_playing", "recently_played", "Other"]
                ),
                **self.scores(),
            }
            for seconds in accumulate(self.choices(PLAY_GAPS_SECONDS, k=150))
            for _ in range(self.randint(1, 5))
        ]
        duplicated_play = self.choice(
            [row for row in rows if row["played_at"] and row["listener"]]
        )
        return self.numbered(
            rows + [duplicated_play | self.scores() for _ in rows[::2]], "id"
        )

    def messages(self, plays: list[dict]) -> list[dict]:
        rows, offsets = [], [10, 20, 30]
        for play in plays:
            epoch_seconds = (play["played_at"] or at(0)).timestamp()
            event = {name: value for name, value in play.items() if name != "played_at"}
            event["timestamp"] = epoch_seconds + self.choice([0, 0.25, 0.999])
            if self.random() < 0.1:
                event["timestamp"] = self.choice(
                    [None, NAN, "soon", -1.5, epoch_seconds * 1000]
                )
            if self.random() < 0.1:
                event[self.choice(["duration_ms", *AUDIO_FEATURES])] = self.choice(
                    ["0.5", "NaN", 1.5, [1], True]
                )
            partition = self.choice([0, 0, 1, 2])
            offsets[partition] += self.choice([1] * 9 + [2, 7])
            delay = self.choice(
                [1, 1, 1, 30, 30.000001, 1800, 3600, 3600.5, 90_000, -7200]
            )
            rows.append(
                {
                    "log_partition": partition,
                    "log_offset": offsets[partition],
                    "appended_at": at(epoch_seconds - at(0).timestamp() + delay),
                    "listener": play["listener"],
                    "value": self.mangled(json.dumps(event)),
                }
            )
        return self.numbered(rows, "message_id")

    def mangled(self, text: str) -> str | None:
        variants = [
            f" \n{text}\t",
            f"{text} bye",
            f"[{text}]",
            f"```{text}```",
            text[:-1] + ",}",
        ]
        return (
            text if self.random() < 0.8 else self.choice(variants * 2 + MALFORMED_JSON)
        )

    def answers(self) -> list[dict]:
        rows = [
            {
                "track_name": self.skewed(TITLES),
                "artist": self.skewed(ARTISTS),
                "answered_at": at(self.choice([*range(9), -86_400])),
                "response": self.mangled(
                    json.dumps(
                        {k: v for k, v in self.scores().items() if self.random() < 0.9}
                    )
                ),
            }
            for _ in range(150)
        ]
        return self.numbered(rows, "answer_id")

    def item(self) -> dict | None:
        artist_credits = [
            self.or_null({"name": self.skewed(ARTISTS)})
            for _ in range(self.choice([1, 1, 1, 3]))
        ]
        track = make_track(
            self.skewed(TRACK_IDS),
            name=self.skewed(TITLES),
            duration_ms=self.skewed([100_000, 0]),
            album=self.or_null({"name": self.or_null("Album")}),
            artists=self.or_null([] if self.random() < 0.05 else artist_credits),
        )
        return self.or_null(track)

    def polls(self) -> tuple[list[dict], list[dict]]:
        player_polls, history_polls = [], []
        for listener in LISTENERS:
            track = self.item()
            poll_intervals = [30, 30, 30, 30.25, 90, 90.000001, 600]
            num_polls = 120 if listener == LISTENERS[0] else 30
            for seconds in accumulate(self.choices(poll_intervals, k=num_polls)):
                track = self.item() if self.random() < 0.4 else track
                if self.random() < 0.85:
                    is_playing = self.choice([True, True, True, False, None])
                    poll = make_player_poll(seconds, track, is_playing, listener)
                    player_polls += [poll] * self.choice([1, 1, 2])
                if self.random() < 0.5:
                    entries = [
                        self.entry(seconds)
                        for _ in range(self.choice([0, 1, 1, 1, 12]))
                    ]
                    poll = make_history_poll(seconds, *entries, listener=listener)
                    history_polls += [poll] * self.choice([1, 2])
        return player_polls, history_polls

    def entry(self, seconds: float) -> tuple:
        play_times = [seconds - age for age in (5, 5, 600, 600.000001, 4000, -60)] + [
            600,
            1200,
        ]
        malformed_timestamps = [
            None,
            "2026-04-08T00:00:00Z",
            "2026-02-30T00:00:00.0Z",
            "2026-04-08T00:00:00.0+00:00",
        ]
        return self.choice(play_times * 2 + malformed_timestamps), self.item()
