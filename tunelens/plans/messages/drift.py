"""Detect schema drift in the message log and count the values the declared schema drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import evaluate_once, is_true, all_not_null
from tunelens.functions.json_text import (
    as_number,
    json_type,
    parse_leading_object,
    object_entries,
)
from tunelens.functions.times import utc_date
from tunelens.schemas import PLAY_EVENT_SCHEMA, TEXT


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count readable messages per UTC day, top-level ``field`` and ``json_type``.

    A declared field missing from a message has the type 'absent'. A non-null value is ``lost``
    if its field is undeclared, or is a numeric field whose type cannot represent it.
    """
    declared_names = F.lit(PLAY_EVENT_SCHEMA.names)
    parsed = evaluate_once(messages, "literals", parse_leading_object("value"))
    readable = parsed.filter(all_not_null("literals"))

    def build_null_entry(name: Column) -> Column:
        return F.struct(name.alias("key"), F.lit(None).cast(TEXT).alias("literal"))

    missing_entries = F.transform(
        F.array_except(declared_names, "members.key"), build_null_entry
    )
    fields = evaluate_once(readable, "members", object_entries("literals")).select(
        "message_id",
        utc_date("appended_at").alias("day"),
        F.size("members").alias("present"),
        F.posexplode(F.concat("members", missing_entries)).alias("place", "member"),
    )
    key = F.col("member.key")
    literal = F.col("member.literal")
    value_type = F.when(
        F.col("place") < F.col("present"), json_type(literal)
    ).otherwise("absent")
    type_mismatches = (
        F.when(key == field.name, as_number(literal, field.dataType).isNull())
        for field in PLAY_EVENT_SCHEMA
        if field.dataType != TEXT
    )
    is_declared = key.isin(PLAY_EVENT_SCHEMA.names)
    is_lost = literal.isNotNull() & (
        ~is_declared | is_true(F.coalesce(*type_mismatches))
    )
    groups = fields.groupBy(
        "day",
        key.alias("field"),
        value_type.alias("json_type"),
        is_declared.alias("declared"),
    )
    return groups.agg(
        F.count("*").alias("messages"),
        F.count_if(is_lost).alias("lost"),
        F.min("message_id").alias("first_message_id"),
    )
