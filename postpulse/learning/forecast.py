"""Forecast each topic's hourly post volume for one day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.ratios import zero_fill
from postpulse.functions.times import DAY, HOUR
from postpulse.operators.metrics import drop_null_topic
from postpulse.operators.series import count_by_bucket
from postpulse.session import materialize

_HOURS_PER_DAY = 24

# `percentile` requires integer frequencies, so weights are scaled up for the weighted median.
_WEIGHT_SCALE = 1_000_000


def forecast_day(posts: DataFrame, day: date, half_life_days: float = 14) -> DataFrame:
    """Return the hourly `forecast` and actual `n_posts` on the UTC `day` for each topic with earlier posts.

    A single topic is too sparse to estimate daily seasonality, so all topics share one profile: the
    median volume for each hour of the day, which is robust to one-off outages and spikes. The profile
    is scaled by each topic's historical share of posts. All earlier days contribute, with weights
    that decay exponentially according to `half_life_days`.
    """
    day_start = (day - date(1970, 1, 1)).days * DAY
    posts_until_day_end = drop_null_topic(posts).filter(
        F.col("timestamp") < day_start + DAY
    )
    counts = count_by_bucket(
        posts_until_day_end, HOUR, [F.count("*").alias("n_posts")], by=["topic"]
    )
    # Hours are relative to the start of the forecast day, so training hours are negative.
    hour, n_posts = F.col("hour"), F.col("n_posts")
    hourly_counts = materialize(
        counts.withColumn(
            "hour", F.floor((F.unix_seconds("datetime") - day_start) / HOUR)
        )
    )
    is_training = hour < 0
    age_days = (
        F.lit(hourly_counts.filter(is_training).agg(F.max(hour)).first()[0]) - hour
    ) / _HOURS_PER_DAY
    weight = F.pow(0.5, age_days / half_life_days)
    # Sum as decimals so that the result does not depend on summation order.
    weighted_count = F.sum(
        F.when(is_training, (n_posts * weight).cast("decimal(28, 15)"))
    ).cast("double")

    hourly_totals = (
        hourly_counts.filter(is_training)
        .groupBy("hour")
        .agg(F.sum(n_posts).alias("n_posts"))
    )
    weighted_median = F.percentile(n_posts, 0.5, F.ceil(weight * _WEIGHT_SCALE))
    daily_profile = (
        hourly_totals.groupBy(F.pmod(hour, F.lit(_HOURS_PER_DAY)))
        .agg(weighted_median, weighted_count)
        .collect()
    )
    weighted_total = sum(total for _, _, total in sorted(daily_profile))
    rate_by_hour = {
        hour_of_day: (median or 0.0) / weighted_total
        for hour_of_day, median, _ in daily_profile
    }

    topic_stats = hourly_counts.groupBy("topic").agg(
        F.min(hour).alias("first_hour"),
        weighted_count.alias("n_weighted"),
        F.map_from_entries(
            F.collect_list(F.when(hour >= 0, F.struct(hour, n_posts)))
        ).alias("actual"),
    )
    rates = F.lit(
        [rate_by_hour.get(hour_of_day, 0.0) for hour_of_day in range(_HOURS_PER_DAY)]
    )
    return (
        topic_stats.filter(F.col("first_hour") < 0)
        .select("*", F.posexplode(rates).alias("hour", "rate"))
        .select(
            "topic",
            F.timestamp_seconds(hour.cast("long") * HOUR + day_start).alias("datetime"),
            zero_fill(F.try_element_at("actual", hour.cast("long"))).alias("n_posts"),
            (F.col("n_weighted") * F.col("rate")).alias("forecast"),
        )
    )
