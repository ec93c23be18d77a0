"""Encode and decode plays as JSON objects with the eleven fields of ``PLAY_EVENT_SCHEMA``."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from tunelens.functions.columns import evaluate_once, is_true
from tunelens.functions.json_text import (
    STRICT_JSON,
    has_wrong_type,
    parse_leading_object,
    may_be_reformatted_number,
    get_number_field,
    quote_numbers,
)
from tunelens.functions.times import (
    SECOND,
    from_epoch_seconds,
    micros,
    to_epoch_seconds,
)
from tunelens.schemas import (
    DOUBLE_FEATURES_SCHEMA,
    FLAT_TRACK_SCHEMA,
    PLAY_EVENT_SCHEMA,
    AUDIO_FEATURES,
    TEXT,
    build_schema,
)

# The play event fields, with types wide enough to round-trip any stored play.
LOSSLESS_EVENT_SCHEMA = build_schema(
    FLAT_TRACK_SCHEMA,
    build_schema(timestamp=DecimalType(19, 6), source=TEXT),
    DOUBLE_FEATURES_SCHEMA,
)

_CORRUPT_RECORD_COL = "_complaint"
# Matches a score that Spark serialized as quoted "NaN" or "Infinity". It cannot match inside a
# string value, where the quotes are escaped.
_QUOTED_NON_FINITE = f'("(?:{"|".join(AUDIO_FEATURES)})":)"(NaN|-?Infinity)"'


def encode_play() -> Column:
    """Serialize ``played_at`` and the other ten fields as one line of JSON."""
    fields = [
        to_epoch_seconds("played_at").alias(name) if name == "timestamp" else name
        for name in PLAY_EVENT_SCHEMA.names
    ]
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    unquoted = F.regexp_replace(payload, _QUOTED_NON_FINITE, "$1$2")
    return F.when(_finite_or_null(AUDIO_FEATURES), payload).otherwise(unquoted)


def decode_lossless(
    messages: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Decode valid :func:`encode_play` output without rounding scores or truncating timestamps."""
    event = F.from_json(
        "value", _prune_schema(LOSSLESS_EVENT_SCHEMA, only), STRICT_JSON
    )
    plays = evaluate_once(messages, "_event", event).select(
        *messages.columns, "_event.*"
    )
    played_at = F.timestamp_micros((F.col("timestamp") * micros(SECOND)).cast("bigint"))
    return plays.withColumn("played_at", played_at).drop("timestamp")


def decode_messages(
    messages: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Parse each message's ``value`` into columns, without failing on or dropping any message.

    ``timestamp`` becomes ``played_at``, in whole seconds. ``readable`` indicates whether the value
    starts with a complete JSON object; if not, every field is null. A type mismatch in a numeric
    field nulls only that field and sets ``well_typed`` to false. ``only`` lists the fields to parse
    in addition to ``played_at``, so that the parser can skip the rest.

    Nearly all messages are parsed once, directly into their types. A fallback parse runs only if
    the parser reports a corrupt record, returns a non-finite number that may have been quoted, or
    returns a string that may have been an unquoted number.
    """
    schema = _prune_schema(PLAY_EVENT_SCHEMA, only)
    numeric_fields = [field for field in schema if field.dataType != TEXT]
    options = STRICT_JSON | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COL}
    first_pass = F.from_json(
        "value", build_schema(schema, **{_CORRUPT_RECORD_COL: TEXT}), options
    )
    is_parsed = F.isnotnull("_typed") & F.isnull(f"_typed.{_CORRUPT_RECORD_COL}")
    is_clean = is_parsed & _finite_or_null(
        [f"_typed.{field.name}" for field in numeric_fields]
    )

    use_fast_path = F.col("_plain")
    parsed = evaluate_once(messages, "_typed", first_pass).withColumn(
        "_plain", is_clean
    )
    parsed = evaluate_once(
        parsed, "_literals", F.when(~use_fast_path, parse_leading_object("value"))
    )

    is_readable = use_fast_path | F.isnotnull("_literals")
    values = {}
    for field in schema:
        typed_value = F.col(f"_typed.{field.name}")
        if field in numeric_fields:
            fallback_value = get_number_field("_literals", field.name, field.dataType)
            values[field.name] = F.when(use_fast_path, typed_value).otherwise(
                fallback_value
            )
        else:
            values[field.name] = F.when(
                is_readable, _restore_raw_text(typed_value, field)
            )
    played_at = from_epoch_seconds(values.pop("timestamp"))
    return parsed.select(
        *messages.columns,
        is_readable.alias("readable"),
        is_true(use_fast_path | ~has_wrong_type("_literals", numeric_fields)).alias(
            "well_typed"
        ),
        played_at.alias("played_at"),
        *(value.alias(name) for name, value in values.items()),
    )


def _restore_raw_text(parsed_text: Column, field: StructField) -> Column:
    raw_text = F.from_json(quote_numbers("value"), StructType([field]), STRICT_JSON)[
        field.name
    ]
    return F.when(may_be_reformatted_number(parsed_text), raw_text).otherwise(
        parsed_text
    )


def _prune_schema(schema: StructType, only: Collection[str] | None) -> StructType:
    if only is None:
        return schema
    return StructType([field for field in schema if field.name in (*only, "timestamp")])


def _finite_or_null(columns: Sequence[str]) -> Column:
    """Return whether all values are finite or null. Relies on Spark ordering NaN above infinity."""
    zero = F.lit(0.0)
    return (F.greatest(zero, *columns) < math.inf) & (
        F.least(zero, *columns) > -math.inf
    )
