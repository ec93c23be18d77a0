"""Tests for the wire format and message log. The malformed messages are synthetic."""

import json
import math
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import BinaryType

from tests.support import (
    NAN,
    as_dicts,
    assert_same_rows,
    at,
    make_df,
    make_play,
    make_raw_message,
    read_stored_rows,
    values,
)
from tunelens.plans.messages import codec, drift, intake
from tunelens.plans.messages.queries import publish_plays_as_json
from tunelens.schemas import (
    INT,
    LONG,
    PLAY_EVENT_SCHEMA,
    PLAY_MESSAGES_SCHEMA,
    AUDIO_FEATURES,
    TIME,
    build_schema,
)
from tunelens.sources.log import (
    FileLog,
    KafkaLog,
    from_kafka_records,
    open_log,
    to_kafka_records,
)

DECODED_COLUMNS = [
    name if name != "timestamp" else "played_at" for name in PLAY_EVENT_SCHEMA.names
]

# Each case is (payload, expected status, expected non-null fields).
CASES = [
    (None, "empty", {}),
    (" \t\n", "empty", {}),
    ("not json", "unreadable", {}),
    ("null", "unreadable", {}),
    ('[{"track_id": "a"}]', "unreadable", {}),
    ("{'track_id': 'a'}", "unreadable", {}),
    ('{"track_id": "a",}', "unreadable", {}),
    ('{"track_id": "a", "valence": "x", "energy": 0.', "unreadable", {}),
    ('```json\n{"track_id": "a"}\n```', "unreadable", {}),
    ("{}", "no_time", {}),
    ('{"TRACK_ID": "a", "extra": {"track_id": "b"}, "_complaint": "c"}', "no_time", {}),
    ('\n {"track_id": "a"} and {"track_id": "b"}', "no_time", {"track_id": "a"}),
    (
        '{"track_id": 7, "album": {"a": [1]}}',
        "no_time",
        {"track_id": "7", "album": '{"a":[1]}'},
    ),
    ('{"artist": "\\u00e9\\"\\n\\ud83d\\ude00 "}', "no_time", {"artist": 'é"\n😀 '}),
    (
        '{"tempo": 1, "tempo": 2, "album": "a", "album": null}',
        "no_time",
        {"tempo": 2.0},
    ),
    (
        '{"track_name": NaN, "album": 1e400}',
        "no_time",
        {"track_name": "NaN", "album": "1e400"},
    ),
    (
        '{"album": 0.12345678901234567890}',
        "no_time",
        {"album": "0.12345678901234567890"},
    ),
    (
        '{"album": "1.50", "source": "\\"NaN\\""}',
        "no_time",
        {"album": "1.50", "source": '"NaN"'},
    ),
    ('{"tempo": "x", "tempo": 2}', "no_time", {"tempo": 2.0}),
    ('{"timestamp": NaN, "valence": NaN, "energy": null}', "no_time", {"valence": NAN}),
    ('{"timestamp": 1775644200987}', "no_time", {}),
    ('{"tempo": 2, "tempo": "x"}', "wrong_type", {}),
    ('{"valence": "NaN", "energy": 0.5}', "wrong_type", {"energy": 0.5}),
    ('{"valence": "0.5", "source": "s\\\\"}', "wrong_type", {"source": "s\\"}),
    ('{"valence": {"energy": 1}, "tempo": 1e2}', "wrong_type", {"tempo": 100.0}),
    ('{"duration_ms": 1.0}', "wrong_type", {}),
    ('{"duration_ms": ""}', "wrong_type", {}),
    ('{"duration_ms": 9223372036854775808}', "wrong_type", {}),
    (
        '{"timestamp": 1775606400.9, "duration_ms": 2147483648}',
        "too_large",
        {"played_at": at(0), "duration_ms": 2**31},
    ),
    (
        '{"timestamp": -1.5}',
        "accepted",
        {"played_at": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)},
    ),
]


def test_decodes_and_classifies_edge_case_messages(spark):
    messages_df = make_df(
        spark,
        "play_messages",
        (make_raw_message(n, case[0]) for n, case in enumerate(CASES)),
    )
    decoded_df = codec.decode_messages(messages_df).withColumn(
        "status", intake.message_status()
    )
    expected = [
        {
            "value": payload,
            "status": status,
            "readable": status not in ("empty", "unreadable"),
        }
        | {name: fields.get(name) for name in DECODED_COLUMNS}
        for payload, status, fields in CASES
    ]
    assert_same_rows(decoded_df.select(*expected[0]), expected)


def test_decoding_field_subset_matches_full_decode(spark, rough_dir):
    messages_df = make_df(
        spark, "play_messages", read_stored_rows(rough_dir, "play_messages")
    )
    columns = ["message_id", "readable", "played_at", "artist", "valence"]
    subset_df = codec.decode_messages(messages_df, only=["artist", "valence"])
    assert_same_rows(
        subset_df.select(columns), codec.decode_messages(messages_df).select(columns)
    )


def test_decodes_long_string_without_truncation(spark):
    track_name = 'a"\\' * 200_000
    messages_df = make_df(
        spark,
        "play_messages",
        [make_raw_message(1, json.dumps({"track_name": track_name, "tempo": "x"}))],
    )
    assert values(codec.decode_messages(messages_df), "track_name") == [track_name]


def test_encode_play_emits_all_schema_fields_and_keeps_nan_numeric(spark):
    json_like_name = '","valence":"NaN"'
    tracks_df = make_df(
        spark,
        "tracks",
        [make_play(1, 0.000001, valence=NAN, track_name=json_like_name, album=None)],
    )
    event = json.loads(tracks_df.select(codec.encode_play()).first()[0])
    assert list(event) == PLAY_EVENT_SCHEMA.names
    assert math.isnan(event["valence"])
    assert (event["track_name"], event["album"]) == (json_like_name, None)
    assert event["timestamp"] == at(0.000001).timestamp()


@pytest.mark.parametrize("folder", ["rough_dir", "sample_dir"])
def test_published_plays_round_trip_through_json(spark, request, small_slices, folder):
    data_dir = request.getfixturevalue(folder)
    tracks_by_id = {row["id"]: row for row in read_stored_rows(data_dir, "tracks")}
    published = as_dicts(publish_plays_as_json(spark, data_dir))
    assert values(published, "id") == sorted(tracks_by_id)
    for row in published:
        expected = tracks_by_id[row["id"]]
        expected |= {
            name: None
            for name in AUDIO_FEATURES
            if not math.isfinite(expected[name] or 0)
        }
        expected["timestamp"] = (
            expected["played_at"] and expected["played_at"].timestamp()
        )
        payload = row.pop("value")
        assert "\n" not in payload
        assert json.loads(payload) == {
            name: expected[name] for name in PLAY_EVENT_SCHEMA.names
        }
        assert row == {name: expected[name] for name in row}


def test_file_log_preserves_per_listener_order_with_multiple_partitions(
    spark, tmp_path, small_slices
):
    log = FileLog(spark, str(tmp_path))
    batches = [range(99, -1, -1), [], [100], range(101, 130)]
    for batch_id in (0, 1, 2, 3, 3):
        plays = [make_play(n, n, listener=min(n % 9, 5)) for n in batches[batch_id]]
        tracks_df = make_df(spark, "tracks", plays)
        log.publish(
            tracks_df, codec.encode_play(), f"delivery-{batch_id}", tie_breakers=["id"]
        )
    rows_by_partition = defaultdict(list)
    for path in sorted(tmp_path.glob("batch=*/*.parquet")):
        for row in pq.ParquetFile(path).read().to_pylist():
            rows_by_partition[row["log_partition"]].append(row)
    assert len(rows_by_partition) == 6
    assert len(set(values(log.read(), "message_id"))) == log.read().count() == 130
    for rows in rows_by_partition.values():
        assert [row["log_offset"] for row in rows] == list(range(1, len(rows) + 1))
        expected_timestamps = [
            at(n).timestamp()
            for n in range(130)
            if min(n % 9, 5) == rows[0]["listener"]
        ]
        assert [
            json.loads(row["value"])["timestamp"] for row in rows
        ] == expected_timestamps


def reference_schema_drift(messages):
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    groups = defaultdict(list)
    for row in messages:
        try:
            fields = json.JSONDecoder().raw_decode((row["value"] or "").lstrip())[0]
        except json.JSONDecodeError:
            continue
        for name in (
            {*fields, *PLAY_EVENT_SCHEMA.names} if isinstance(fields, dict) else ()
        ):
            value = fields.get(name)
            is_declared = name in PLAY_EVENT_SCHEMA.names
            json_type = (
                json_types.get(type(value), "number") if name in fields else "absent"
            )
            matches_schema = is_declared and (
                json_type == "number" or name not in (*AUDIO_FEATURES, "timestamp")
            )
            if name == "duration_ms":
                matches_schema = type(value) is int and -(2**63) <= value < 2**63
            group_key = (row["appended_at"].date(), name, json_type, is_declared)
            groups[group_key].append(
                (value is not None and not matches_schema, row["message_id"])
            )
    for group_key, rows in groups.items():
        dropped_flags, message_ids = zip(*rows)
        yield *group_key, len(rows), sum(dropped_flags), min(message_ids)


@pytest.mark.parametrize("folder", ["rough_dir", "sample_dir"])
def test_schema_drift_matches_python_reference(spark, request, folder):
    rows = read_stored_rows(request.getfixturevalue(folder), "play_messages")
    rows += [make_raw_message(-n, case[0]) for n, case in enumerate(CASES)]
    rows += [
        make_raw_message(
            -99, '{"": true, "t\\u0065mpo": "true", "s": "[", "album": -Infinity}'
        )
    ]
    drift_df = drift.detect_schema_drift(make_df(spark, "play_messages", rows))
    assert values(drift_df, *drift_df.columns) == sorted(reference_schema_drift(rows))


def test_kafka_log_starts_at_earliest_offset_and_tolerates_data_loss(spark):
    log = open_log(spark, "kafka://one:9092,two:9092/plays")
    assert log == KafkaLog(spark, "one:9092,two:9092", "plays")
    expected = {
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5",
    }
    assert expected.items() <= log.source_options(batch_limit=5).items()
    with pytest.raises(ValueError):
        open_log(spark, "kafka://one:9092")


def test_converts_between_kafka_records_and_messages(spark):
    schema = build_schema(
        key=BinaryType(), value=BinaryType(), partition=INT, offset=LONG, timestamp=TIME
    )
    records = [
        {
            "key": b"7000000001",
            "value": "é".encode(),
            "partition": 0,
            "offset": 5,
            "timestamp": at(2),
        },
        {
            "key": b"7000000001",
            "value": b"first",
            "partition": 1,
            "offset": 5,
            "timestamp": at(1),
        },
        {
            "key": b"nobody",
            "value": None,
            "partition": 1,
            "offset": 6,
            "timestamp": at(3),
        },
    ]
    messages_df = from_kafka_records(make_df(spark, schema, records))
    assert messages_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in PLAY_MESSAGES_SCHEMA
    ]
    assert len(set(values(messages_df, "message_id"))) == 3
    assert values(messages_df, "listener") == [None, 7000000001, 7000000001]
    plays_df = messages_df.dropna().withColumnRenamed("appended_at", "played_at")
    kafka_df = to_kafka_records(plays_df, plays_df["value"])
    assert kafka_df.collect() == [("7000000001", "first"), ("7000000001", "é")]
