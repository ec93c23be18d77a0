"""Edge case tests for column expressions."""

from datetime import UTC, date, datetime

import pytest

from tests.support import INFINITY, NAN, as_dicts, make_df
from tunelens.functions import mood, text, times
from tunelens.schemas import DOUBLE, FLOAT, TEXT, TIME, build_schema


@pytest.fixture
def check(spark):
    """Assert that a single-column function maps each input to its expected output."""

    def assert_outputs(column_fn, data_type, cases):
        input_df = make_df(
            spark, build_schema(x=data_type), ({"x": value} for value, _ in cases)
        )
        actual = [
            row["y"] for row in as_dicts(input_df.select(column_fn("x").alias("y")))
        ]
        assert actual == [expected for _, expected in cases]

    return assert_outputs


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_mood_label_compares_float32_scores_exactly(check):
    cases = [
        (0.1, "Melancholic"),
        (0.3, "Neutral"),
        (0.5, "Neutral"),
        (0.7, "Positive"),
    ]
    check(mood.mood_label, FLOAT, cases)


def test_mood_label_uses_exclusive_lower_bounds(check):
    boundary_cases = [
        (0.1, "Sad"),
        (0.3, "Melancholic"),
        (0.7, "Positive"),
        (0.71, "Happy"),
    ]
    invalid_cases = [(None, "Sad"), (NAN, "Happy"), (-1.0, "Sad"), (7.0, "Happy")]
    check(mood.mood_label, DOUBLE, boundary_cases + invalid_cases)


def test_mood_zone_uses_inclusive_bounds(check):
    in_range = [(0.0, "sad"), (0.3, "sad"), (0.7, "happy"), (1.0, "happy")]
    out_of_range = [(value, None) for value in (0.30000001, 1.5, -0.1, NAN, None)]
    check(mood.mood_zone, DOUBLE, in_range + out_of_range)


def test_mood_marker_returns_default_for_unknown_mood(check):
    check(mood.mood_marker, TEXT, [("Sad", "🔴"), ("Bored", "⚪"), (None, "⚪")])


def test_two_decimals_rounds_half_to_even(check):
    finite_cases = [
        (0.125, "0.12"),
        (0.375, "0.38"),
        (0.265, "0.27"),
        (1234.5, "1234.50"),
        (-1.0, "-1.00"),
    ]
    check(
        text.two_decimals,
        DOUBLE,
        finite_cases + [(None, None), (NAN, None), (INFINITY, None)],
    )


def test_strip_trims_spaces_tabs_and_newlines(check):
    check(text.strip, TEXT, [(" \ta b\r\n", "a b"), (" ", ""), (None, None)])


def test_local_hour_applies_half_hour_utc_offset(check):
    cases = [
        (utc(2026, 4, 8, 18, 29, 59), 23),
        (utc(2026, 4, 8, 18, 30), 0),
        (utc(1969, 1, 1), 5),
    ]
    check(times.local_hour, TIME, cases + [(None, None)])


def test_timestamp_formatting_ignores_session_timezone_dst_gap(check):
    check(
        times.utc_text,
        TIME,
        [(utc(2026, 3, 8, 2, 30, 0, 999_999), "2026-03-08 02:30:00")],
    )
    check(
        text.clock_text,
        TIME,
        [(utc(2026, 3, 7, 21, 0, 59), "08 Mar 02:30 IST"), (None, None)],
    )


def test_date_and_week_start_use_utc(check):
    check(
        times.utc_date, TIME, [(utc(1969, 12, 31, 23, 59, 59, 5), date(1969, 12, 31))]
    )
    week_cases = [
        (utc(2026, 4, 5, 23, 59, 59), date(2026, 3, 30)),
        (utc(2026, 4, 6), date(2026, 4, 6)),
    ]
    check(lambda x: times.week_start(times.utc_date(x)), TIME, week_cases)


def test_from_epoch_seconds_truncates_toward_zero(check):
    valid_cases = [
        (1775644200.987, utc(2026, 4, 8, 10, 30)),
        (-1.5, utc(1969, 12, 31, 23, 59, 59)),
        (-62135596800.9, utc(1, 1, 1)),
        (253402300799.9, utc(9999, 12, 31, 23, 59, 59)),
    ]
    invalid_cases = [
        (value, None)
        for value in (253402300800.0, 1775644200987.0, 1e300, NAN, -INFINITY)
    ]
    check(times.from_epoch_seconds, DOUBLE, valid_cases + invalid_cases)


def test_parse_service_time_requires_valid_timestamp_in_exact_format(check):
    valid_cases = [("2026-04-12T06:13:18.1Z", utc(2026, 4, 12, 6, 13, 18, 100_000))]
    invalid_inputs = [
        "2026-04-12T06:13:18Z",
        "2026-04-12T06:13:18.1234567Z",
        "2026-04-12T06:13:18.1+00:00",
        "2026-04-12T06:13:18.1Z\n",
        "2026-02-29T06:13:18.1Z",
        "2026-04-12T24:00:00.0Z",
        "0000-01-01T00:00:00.0Z",
        "yesterday",
        None,
    ]
    check(
        times.parse_service_time,
        TEXT,
        valid_cases + [(value, None) for value in invalid_inputs],
    )
