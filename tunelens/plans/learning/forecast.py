"""Forecast a week of hourly play counts from daily and weekly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.columns import all_not_null, zero_if_null
from tunelens.functions.times import HOUR, SECOND, period_index
from tunelens.session import materialize

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
# Daily weights decay exponentially with this half-life, so the forecast level follows the trend.
HALF_LIFE_DAYS = 42
# An hourly count above this multiple of the recent median for its time of day is a spike.
SPIKE_FACTOR = 3


def forecast_last_week(tracks: DataFrame) -> DataFrame:
    """Forecast the last 168 hours from earlier history and return forecasts with actuals.

    Each forecast is the typical volume for the day of the week times the typical share for the
    hour of the day. Each hourly share is therefore estimated from seven times as many days as an
    hour-of-week model could use.
    """
    timestamped = tracks.filter(all_not_null("played_at"))
    by_hour = timestamped.groupBy(period_index("played_at", HOUR).alias("hour"))
    hourly_counts = materialize(by_hour.agg(F.count("*").alias("plays")))
    last_hour = hourly_counts.agg(F.max("hour")).first()[0]
    first_hour = (last_hour or 0) - HOURS_PER_WEEK + 1

    # A step is the offset in hours from the start of the forecast, so history has negative steps.
    step = F.col("step")
    by_step = hourly_counts.select((F.col("hour") - first_hour).alias("step"), "plays")
    day = F.floor(step / HOURS_PER_DAY)
    calendar = {
        "day": day,
        "weekday": F.pmod(day, 7),
        "time_of_day": F.pmod(step, HOURS_PER_DAY),
    }
    history = _cap_spikes(by_step.filter(step < 0).withColumns(calendar))
    prior_week = by_step.select(
        (step + HOURS_PER_WEEK).alias("step"), F.col("plays").alias("earlier")
    )

    horizon = tracks.sparkSession.range(
        0 if last_hour is None else HOURS_PER_WEEK
    ).toDF("step")
    return (
        horizon.withColumns(calendar)
        .join(by_step, "step", "left")
        .join(prior_week, "step", "left")
        .join(_weekday_volumes(history), "weekday", "left")
        .join(_hour_shares(history), "time_of_day", "left")
        .select(
            F.timestamp_seconds((step + first_hour) * (HOUR // SECOND)).alias(
                "hour_start"
            ),
            zero_if_null("plays").alias("plays"),
            zero_if_null("earlier").alias("last_week_plays"),
            zero_if_null(F.coalesce("volume", _mean_volume()) * F.col("share")).alias(
                "forecast"
            ),
        )
    )


def _cap_spikes(history: DataFrame) -> DataFrame:
    """Cap outliers, such as bursts of replayed rows, so they are not learned as seasonality."""
    recent_plays = F.when(F.col("day") >= -HALF_LIFE_DAYS, F.col("plays"))
    median_plays = F.median(recent_plays).over(Window.partitionBy("time_of_day"))
    return history.withColumn("plays", F.least("plays", SPIKE_FACTOR * median_plays))


def _recency_weight() -> Column:
    return F.pow(2.0, F.col("day") / HALF_LIFE_DAYS)


def _mean_volume() -> Column:
    """Return the mean daily volume, the fallback for a day of the week with no history."""
    return F.avg("volume").over(Window.partitionBy("time_of_day"))


def _weekday_volumes(history: DataFrame) -> DataFrame:
    """Estimate the daily volume for each day of the week.

    Days are weighted by plays as well as recency, so outages and outlier timestamps do not lower
    the estimate.
    """
    daily_counts = history.groupBy("weekday", "day").agg(F.sum("plays").alias("plays"))
    weight = _recency_weight() * F.col("plays")
    volume = F.try_divide(F.sum(weight * F.col("plays")), F.sum(weight))
    return daily_counts.groupBy("weekday").agg(volume.alias("volume"))


def _hour_shares(history: DataFrame) -> DataFrame:
    weighted = F.sum(_recency_weight() * F.col("plays")).alias("weighted")
    share = F.try_divide("weighted", F.sum("weighted").over(Window.partitionBy()))
    return (
        history.groupBy("time_of_day")
        .agg(weighted)
        .select("time_of_day", share.alias("share"))
    )
