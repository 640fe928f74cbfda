"""Estimate distinct user counts with HyperLogLog sketches, without shuffling user ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.dates import utc_day
from feedmill.plans.movies.feed import RATINGS
from feedmill.sinks.files import write_files

# 2**14 registers give a standard error of 0.8% and use at most 16 KiB per sketch.
_LOG_REGISTERS = 14
_WINDOW_DAYS = 30


def approx_raters_per_movie(spark: SparkSession, path: str) -> DataFrame:
    """Return the exact rating count and approximate distinct user count for each movie."""
    approx_raters = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _LOG_REGISTERS))
    return (
        RATINGS.read(spark, path)
        .groupBy("movie_id")
        .agg(F.count("*").alias("rating_count"), approx_raters.alias("approx_raters"))
    )


def approx_rolling_active_raters(
    spark: SparkSession, path: str, folder: str | None = None
) -> DataFrame:
    """Write one user sketch per day, then estimate daily and 30-day active users from them."""
    daily_sketches = (
        RATINGS.read(spark, path)
        .groupBy(utc_day(F.col("rated_second")).alias("rating_day"))
        .agg(
            F.count("*").alias("rating_count"),
            F.hll_sketch_agg("user_id", _LOG_REGISTERS).alias("users"),
        )
    )
    folder = folder or storage.new_scratch_path(spark, "daily-raters")
    return rolling_active_raters(write_files(daily_sketches, folder, replace=True))


def rolling_active_raters(daily_sketches: DataFrame) -> DataFrame:
    """Estimate active users by merging each daily sketch into every 30-day window containing it."""
    day = F.col("rating_day")
    rolling_users = (
        daily_sketches.withColumn(
            "rating_day", F.explode(F.sequence(day, day + (_WINDOW_DAYS - 1)))
        )
        .groupBy(day)
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias(
                "approx_users_30_days"
            )
        )
    )
    daily_users = F.hll_sketch_estimate("users").alias("approx_users_day")
    return daily_sketches.select(day, "rating_count", daily_users).join(
        rolling_users, "rating_day"
    )
