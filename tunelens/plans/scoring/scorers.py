"""Scorers: callables that take a track name and an artist and return a text response.

Scorers run in the executors' Python workers. This module uses only the standard library, so it
can be serialized with the task and the package does not need to be installed on the workers.
"""

import hashlib
import json
import re
import time
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from statistics import fmean
from urllib.error import HTTPError

Scorer = Callable[[str, str], str]

# Prompt for scoring one song. The placeholders are the track name and the artist.
PROMPT_TEMPLATE = """\
You rate how music feels. Rate this recording.
Song: %s
Artist: %s

Reply with only a JSON object, without code fences or comments. It has these four numbers:
"valence", from 0 for very sad to 1 for very happy;
"energy", from 0 for very calm to 1 for very intense;
"danceability", from 0 for unfit for dancing to 1 for made for it;
"tempo", in beats per minute from 60 to 180."""

# HTTP status codes that indicate a transient, retryable failure.
TRANSIENT_STATUSES = frozenset({408, 429, 500, 502, 503, 504})

# Mood keywords, keyed by the (valence, energy) pair they suggest.
MOOD_WORDS = {
    (
        0.85,
        0.80,
    ): "bright carnival dance dancing festival golden happy joy laughing party summer",
    (
        0.75,
        0.25,
    ): "dream garden gentle honey love lullaby meadow morning sweet tender velvet warm",
    (
        0.30,
        0.85,
    ): "avalanche burning engine fire fury rage riot scream storm thunder war wild",
    (
        0.15,
        0.20,
    ): "alone broken cold empty farewell grey hollow lonely lost rain tears winter",
}


def keyword_scorer(track_name: str, artist: str) -> str:
    """Score offline from keywords in the title and artist. Raise ``LookupError`` if none match."""
    words = set(re.findall(r"\w+", f"{track_name} {artist}".casefold()))
    matches = [
        mood
        for mood, keywords in MOOD_WORDS.items()
        for _ in words.intersection(keywords.split())
    ]
    if not matches:
        raise LookupError("no mood word in the names")
    valence, energy = (fmean(values) for values in zip(*matches))
    scores = {
        "valence": valence,
        "energy": energy,
        "danceability": (valence + energy) / 2,
        "tempo": 60 + 120 * energy,
    }
    return json.dumps({name: round(value, 3) for name, value in scores.items()})


def rehearsal_scorer(track_name: str | None, artist: str | None) -> str:
    """Simulate a model for producer dry runs, returning fake scores.

    Scores are derived from a hash of the track name and artist. To mimic a real service, it times
    out for some songs and adds prose before the JSON for others.
    """
    outcome_byte, *score_bytes = hashlib.sha256(
        json.dumps([track_name, artist]).encode()
    ).digest()[:5]
    if outcome_byte < 32:
        raise TimeoutError("rehearsed failure")
    valence, energy, danceability, normalized_tempo = (
        round(byte / 255, 2) for byte in score_bytes
    )
    scores = {"valence": valence, "energy": energy, "danceability": danceability}
    response = json.dumps(scores | {"tempo": round(60 + 120 * normalized_tempo)})
    return f"Here is my rating: {response}" if outcome_byte < 64 else response


def post_json(
    url: str, headers: Mapping[str, str], body: bytes, timeout: float
) -> bytes:
    """Send a JSON POST request and return the response body."""
    request = urllib.request.Request(
        url, body, {"Content-Type": "application/json", **headers}
    )
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class ChatModelScorer:
    """Scorer that calls a chat completions endpoint, retrying transient errors with backoff."""

    url: str
    model: str
    api_key: str | None = field(default=None, repr=False)
    temperature: float = 0.1
    timeout_seconds: float = 30.0
    retries: int = 3
    first_pause_seconds: float = 1.0
    send: Callable[[str, Mapping[str, str], bytes, float], bytes] = post_json

    def __call__(self, track_name: str, artist: str) -> str:
        prompt = PROMPT_TEMPLATE % (track_name, artist)
        for attempt in range(self.retries):
            try:
                return self._ask(prompt)
            except OSError as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code not in TRANSIENT_STATUSES
                ):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._ask(prompt)

    def _ask(self, prompt: str) -> str:
        payload = {
            "model": self.model,
            "temperature": self.temperature,
            "messages": [{"role": "user", "content": prompt}],
        }
        headers = {"Authorization": f"Bearer {self.api_key}"} if self.api_key else {}
        response = self.send(
            self.url, headers, json.dumps(payload).encode(), self.timeout_seconds
        )
        return json.loads(response)["choices"][0]["message"]["content"]
