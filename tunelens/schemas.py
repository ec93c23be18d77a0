"""Explicit schemas for all input tables and the play message. No schema is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def build_schema(*schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate ``schemas`` and append the keyword arguments as nullable fields."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# A song is identified by its title and first credited artist.
SONG_KEY = ("track_name", "artist")
# Deduplication key: rows or messages that match on these columns represent the same play.
PLAY_KEY = ("listener", "track_id", "played_at", "source")

AUDIO_FEATURES = ("valence", "energy", "danceability", "tempo")
FLOAT_FEATURES_SCHEMA = build_schema(**dict.fromkeys(AUDIO_FEATURES, FLOAT))
DOUBLE_FEATURES_SCHEMA = build_schema(**dict.fromkeys(AUDIO_FEATURES, DOUBLE))

# The nested track returned by the music service API, and the flattened form used in plays.
API_TRACK_SCHEMA = build_schema(
    id=TEXT,
    name=TEXT,
    duration_ms=LONG,
    album=build_schema(name=TEXT),
    artists=ArrayType(build_schema(name=TEXT)),
)
FLAT_TRACK_SCHEMA = build_schema(
    track_id=TEXT, track_name=TEXT, artist=TEXT, album=TEXT, duration_ms=LONG
)

# The eleven fields in the JSON payload of a log message.
PLAY_EVENT_SCHEMA = build_schema(
    FLAT_TRACK_SCHEMA,
    build_schema(timestamp=DOUBLE, source=TEXT),
    FLOAT_FEATURES_SCHEMA,
)

# The thirteen columns written by the consumer, without and with the message id and key.
STORED_PLAY_SCHEMA = build_schema(
    FLAT_TRACK_SCHEMA,
    build_schema(played_at=TIME, source=TEXT),
    FLOAT_FEATURES_SCHEMA,
    session_id=TEXT,
    mood_label=TEXT,
)
CONSUMED_PLAY_SCHEMA = build_schema(
    build_schema(message_id=LONG, listener=LONG), STORED_PLAY_SCHEMA
)

LOG_POSITION_SCHEMA = build_schema(log_partition=LONG, log_offset=LONG)

TRACKS_SCHEMA = build_schema(
    build_schema(id=LONG, listener=LONG),
    FLAT_TRACK_SCHEMA,
    build_schema(played_at=TIME, source=TEXT),
    DOUBLE_FEATURES_SCHEMA,
)
PLAY_MESSAGES_SCHEMA = build_schema(
    build_schema(message_id=LONG),
    LOG_POSITION_SCHEMA,
    appended_at=TIME,
    listener=LONG,
    value=TEXT,
)
PLAYER_POLLS_SCHEMA = build_schema(
    listener=LONG, poll_ts=TIME, is_playing=BOOLEAN, item=API_TRACK_SCHEMA
)
HISTORY_POLLS_SCHEMA = build_schema(
    listener=LONG,
    poll_ts=TIME,
    items=ArrayType(build_schema(played_at=TEXT, track=API_TRACK_SCHEMA)),
)
POLLER_STATE_SCHEMA = build_schema(listener=LONG, last_track_id=TEXT)
MOOD_ANSWERS_SCHEMA = build_schema(
    answer_id=LONG, track_name=TEXT, artist=TEXT, answered_at=TIME, response=TEXT
)
SONG_FEATURES_SCHEMA = build_schema(
    build_schema(track_name=TEXT, artist=TEXT), FLOAT_FEATURES_SCHEMA, scored_at=TIME
)

INPUT_SCHEMAS = {
    "tracks": TRACKS_SCHEMA,
    "play_messages": PLAY_MESSAGES_SCHEMA,
    "player_polls": PLAYER_POLLS_SCHEMA,
    "history_polls": HISTORY_POLLS_SCHEMA,
    "poller_state": POLLER_STATE_SCHEMA,
    "mood_answers": MOOD_ANSWERS_SCHEMA,
    "song_features": SONG_FEATURES_SCHEMA,
}
POLL_TABLES = ("player_polls", "history_polls")
