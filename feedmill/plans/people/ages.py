"""Member counts and friend count statistics by age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.arithmetic import floor_mean
from feedmill.operators.spread import exact_summary_stats
from feedmill.plans.people.feed import (
    AGE_FRIENDS_LAYOUT,
    MEMBER_COLUMNS,
    MEMBER_LAYOUT,
    read_current_members,
)

TEENAGERS_QUERY = "SELECT * FROM people WHERE age BETWEEN 13 AND 19"


def average_friends_by_age(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the mean friend count by age, rounded down, without deduplicating members."""
    average = floor_mean(F.col("friends")).alias("average_friends")
    return AGE_FRIENDS_LAYOUT.summarize(
        spark, path, quarantine, strict, by="age", measures=[average]
    )


def people_count_by_age(
    spark: SparkSession,
    path: str,
    quarantine: str | None = None,
    strict: bool = False,
    show: bool = True,
) -> DataFrame:
    """Count member records by age, youngest first, and print the first 20 ages if `show` is set."""
    counts = MEMBER_LAYOUT.summarize(
        spark,
        path,
        quarantine,
        strict,
        by="age",
        measures=[F.count("*").alias("count")],
    ).sort("age")
    if show:
        counts.show(20)
    return counts


def friends_spread_by_age(spark: SparkSession, path: str) -> DataFrame:
    """Return the min, max, mean and exact median friend count by age for deduplicated members."""
    return exact_summary_stats(
        read_current_members(spark, path), ["age"], "friends"
    ).select(
        "age",
        F.col("count").alias("people"),
        *(
            F.col(stat).alias(f"{stat}_friends")
            for stat in ("min", "max", "mean", "median")
        ),
    )


def query_people(
    spark: SparkSession, path: str, query: str = TEENAGERS_QUERY
) -> DataFrame:
    """Register member records as the temp view `people` and run `query` (default: teenagers)."""
    MEMBER_LAYOUT.read(spark, path).select(MEMBER_COLUMNS).createOrReplaceTempView(
        "people"
    )
    return spark.sql(query)
