"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunelens.schemas import INPUT_SCHEMAS, AUDIO_FEATURES, SONG_KEY
from tunelens.sources.inputs import get_table_path
from tunelens.sql_specs import load_sql_spec

Rows = DataFrame | pa.Table | list[dict]

START = datetime(2026, 4, 8, tzinfo=UTC)
NAN = float("nan")
INFINITY = float("inf")


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START``."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_play(id: int, seconds: float | None = 0, **overrides: object) -> dict:
    """Build a ``tracks`` row."""
    defaults = {
        "listener": 1,
        "track_id": "t",
        "track_name": "Song",
        "artist": "Band",
        "album": "Album",
        "duration_ms": 200_000,
        "source": "currently_playing",
        "valence": 0.75,
        "energy": 0.25,
        "danceability": 0.5,
        "tempo": 120.0,
    }
    return {"id": id, "played_at": at(seconds), **defaults, **overrides}


def make_message(
    id: int, seconds: float = 0, delay: float = 1, listener: int | None = 1, **overrides
) -> dict:
    """Build a ``play_messages`` row for a play at ``seconds``, logged ``delay`` seconds later."""
    event = {
        "track_id": "t",
        "artist": "Band",
        "timestamp": at(seconds).timestamp(),
        **overrides,
    }
    return make_raw_message(id, json.dumps(event)) | {
        "appended_at": at(seconds + delay),
        "listener": listener,
    }


def make_raw_message(id: int, value: str | None) -> dict:
    position = {"log_partition": 0, "log_offset": id}
    return {
        "message_id": id,
        **position,
        "appended_at": at(id),
        "listener": 1,
        "value": value,
    }


def make_track(id: str | None, *artists: str | None, **overrides: object) -> dict:
    """Build a track payload in the music service's format."""
    artist_credits = [{"name": name} for name in artists or ["Band"]]
    defaults = {
        "name": f"Song {id}",
        "duration_ms": 120_000,
        "album": {"name": "Album"},
    }
    return {"id": id, "artists": artist_credits, **defaults, **overrides}


def make_player_poll(
    seconds: float, track: dict | None, playing: bool | None = True, listener: int = 1
) -> dict:
    return {
        "listener": listener,
        "poll_ts": at(seconds),
        "is_playing": playing,
        "item": track,
    }


def make_history_poll(
    seconds: float, *entries: tuple[float | str | None, dict], listener: int = 1
) -> dict:
    """Build a history snapshot. Entry times are seconds after ``START`` or verbatim strings."""

    def format_timestamp(time: float | str | None) -> str | None:
        return (
            f"{at(time):%Y-%m-%dT%H:%M:%S.%fZ}"
            if isinstance(time, int | float)
            else time
        )

    items = [
        {"played_at": format_timestamp(time), "track": track} for time, track in entries
    ]
    return {"listener": listener, "poll_ts": at(seconds), "items": items}


def make_arrow_table(schema: str | StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table for a schema or an input table name. Missing fields are null."""
    spark_schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def mood_points(data_dir: str) -> dict[tuple[str, str], tuple[float, ...]]:
    """Return the normalized feature vector of each song with complete, in-range scores."""
    vectors = {}
    for title, artist, *scores in values(
        read_stored_rows(data_dir, "song_features"), *SONG_KEY, *AUDIO_FEATURES
    ):
        if None not in scores:
            vectors[title, artist] = (*scores[:3], (scores[3] - 60) / 120)
    return {
        song: vector
        for song, vector in vectors.items()
        if all(0 <= x <= 1 for x in vector)
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        return conn.sql(sql).to_arrow_table()


def expected_rows(spec_name: str, data_dir: str) -> pa.Table:
    """Run the named SQL spec and return its result."""
    return run_sql(load_sql_spec(spec_name), data_dir)


def as_dicts(rows: Rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def values(rows: Rows, *columns: str) -> list:
    """Return the given columns as tuples (scalars for a single column), sorted nulls first."""
    selected = sorted(
        (tuple(row[name] for name in columns) for row in as_dicts(rows)),
        key=_row_sort_key,
    )
    return [row[0] for row in selected] if len(columns) == 1 else selected


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""
    actual, expected = as_dicts(actual), as_dicts(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    columns = list(expected[0])
    assert list(actual[0]) == columns
    float_columns = {
        name for row in expected for name in columns if isinstance(row[name], float)
    }
    sort_columns = sorted(columns, key=float_columns.__contains__)

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _row_sort_key(row[name] for name in sort_columns)
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in columns
        ), f"{actual_row} != {expected_row}"


def _row_sort_key(row: Iterable) -> tuple:
    return tuple(
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
