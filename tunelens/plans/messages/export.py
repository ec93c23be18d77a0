"""Republish stored plays to backfill a log or feed another consumer."""

from pyspark.sql import DataFrame

from tunelens.functions.scores import finite_or_null
from tunelens.plans.messages.codec import encode_play
from tunelens.schemas import AUDIO_FEATURES
from tunelens.sources.log import PlayLog


def export_plays(tracks: DataFrame, log: PlayLog) -> None:
    """Publish all stored plays as standard JSON, replacing NaN and infinity with null."""
    plays = tracks.withColumns({name: finite_or_null(name) for name in AUDIO_FEATURES})
    log.publish(plays, encode_play(), tie_breakers=["id"])
