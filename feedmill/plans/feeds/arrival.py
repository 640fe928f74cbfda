"""Report on duplicate lines and late-arriving data in feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.dates import utc_day
from feedmill.operators.running import quantile_block, with_preceding_aggregates
from feedmill.plans.movies.feed import RATINGS
from feedmill.sources.lines import assign_line_numbers, read_lines


def feed_resent_lines(
    spark: SparkSession, path: str, feed: str = RATINGS.feed
) -> DataFrame:
    """Count each file's non-empty lines and how many duplicate an earlier line in the feed.

    A file containing only duplicates has been delivered twice, which would inflate every count.
    """
    lines = read_lines(spark, path, feed).filter(F.col("line") != "")
    first_occurrences = lines.groupBy("line").agg(
        F.min_by("file_name", "line_no").alias("file_name")
    )
    return (
        lines.select("file_name", F.lit(1).alias("lines"), F.lit(1).alias("resent"))
        .union(first_occurrences.select("file_name", F.lit(0), F.lit(-1)))
        .groupBy("file_name")
        .agg(F.sum("lines").alias("lines"), F.sum("resent").alias("resent_lines"))
    )


def rating_lateness(spark: SparkSession, path: str) -> DataFrame:
    """Count ratings by days late, relative to the latest rating date received before them.

    This shows how long daily metrics keep changing and how much data a watermark would drop.
    """
    lines = assign_line_numbers(RATINGS.lines(spark, path))
    block = quantile_block(lines, "line_no")
    rating_days = RATINGS.records(lines).select(
        "line_no", utc_day(F.col("rated_second")).alias("day")
    )
    arrivals = with_preceding_aggregates(
        rating_days,
        block=block,
        order=F.col("line_no"),
        columns={"newest": "day"},
        fold=F.max,
    )
    days_late = F.greatest(F.datediff("newest", "day"), F.lit(0)).alias("days_late")
    return arrivals.groupBy(days_late).agg(F.count("*").alias("rating_count"))
