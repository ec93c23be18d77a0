"""Message log audits: offset gaps, arrival delays and reconciliation with stored plays."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null
from tunelens.functions.times import DAY, HOUR, micros, micros_between, utc_date
from tunelens.operators.sessions import SESSION_GAP
from tunelens.operators.sliced_window import SlicedWindow
from tunelens.plans.messages.codec import decode_messages
from tunelens.plans.messages.intake import TRIGGER_INTERVAL
from tunelens.schemas import PLAY_KEY

# Inclusive upper bound of each delay band. Anything longer is 'later'.
DELAY_BANDS = {
    "early": -timedelta(microseconds=1),
    "batch": TRIGGER_INTERVAL,
    "session": SESSION_GAP,
    "hour": HOUR,
    "day": DAY,
}


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each log partition."""
    window = SlicedWindow.over(
        messages, ["log_partition"], ["log_offset", "message_id"]
    )
    with_previous = window.lag(before="log_offset", before_at="appended_at").rows
    return with_previous.select(
        "log_partition",
        (F.col("before") + 1).alias("first_missing"),
        (F.col("log_offset") - 1).alias("last_missing"),
        (F.col("log_offset") - F.col("before") - 1).alias("missing"),
        "before_at",
        F.col("appended_at").alias("after_at"),
    ).filter(F.col("missing") > 0)


def delay_band() -> Column:
    """Return the band for the delay between a message's event time and log append time."""
    delay = micros_between("played_at", "appended_at")
    bands = (
        F.when(delay <= micros(limit), band) for band, limit in DELAY_BANDS.items()
    )
    return F.coalesce(F.when(delay.isNull(), "undated"), *bands, F.lit("later"))


def delay_profile(messages: DataFrame) -> DataFrame:
    """Count total and out-of-order messages per arrival day and delay band."""
    partition_keys = ["listener", "log_partition"]
    window = SlicedWindow.over(
        decode_messages(messages, only=()),
        partition_keys,
        ["log_offset", "played_at", "message_id"],
        spread_like=messages.withColumn("played_at", F.col("appended_at")),
    )
    is_out_of_order = F.col("listener").isNotNull() & (
        F.col("latest_so_far") > F.col("played_at")
    )
    return (
        window.running(maxima={"latest_so_far": "played_at"})
        .rows.groupBy(utc_date("appended_at").alias("day"), delay_band().alias("band"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_out_of_order).alias("out_of_order"),
        )
    )


def reconcile(messages: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count plays found in the log, the table or both, and the duplicates in each, per UTC day."""
    logged = decode_messages(messages, only=PLAY_KEY).withColumn(
        "from_log", F.lit(True)
    )
    stored = tracks.withColumn("from_log", F.lit(False))
    plays = (
        logged.select(*PLAY_KEY, "from_log")
        .union(stored.select(*PLAY_KEY, "from_log"))
        .filter(all_not_null("played_at"))
        .groupBy(*PLAY_KEY)
        .agg(
            F.count_if("from_log").alias("messages"),
            F.count_if(~F.col("from_log")).alias("rows"),
        )
    )
    in_log = F.col("messages") > 0
    in_table = F.col("rows") > 0
    return plays.groupBy(utc_date("played_at").alias("day")).agg(
        F.count_if(in_log & in_table).alias("in_both"),
        F.count_if(~in_table).alias("log_only"),
        F.count_if(~in_log).alias("table_only"),
        (F.sum("messages") - F.count_if(in_log)).alias("extra_messages"),
        (F.sum("rows") - F.count_if(in_table)).alias("extra_rows"),
    )
