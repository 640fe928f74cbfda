"""Rank movies by rating count. Duplicate lines are counted and ties are broken by lowest id."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.decoding import UTF_8
from feedmill.operators.joins import join_aggregate, join_dimension
from feedmill.operators.ranking import rank_descending, top_k
from feedmill.plans.movies.feed import RATED_MOVIES, RATINGS, TITLES, current_titles
from feedmill.plans.people.feed import read_current_members


def _rating_counts(
    spark: SparkSession, path: str, quarantine: str | None, strict: bool
) -> DataFrame:
    count = F.count("*").alias("rating_count")
    return RATED_MOVIES.summarize(
        spark, path, quarantine, strict, by="movie_id", measures=[count]
    )


def most_rated(counts: DataFrame, k: int, per: tuple[str, ...] = ()) -> DataFrame:
    """Return the top `k` rows by `rating_count`, overall or per group, with their `place`."""
    return top_k(counts, k, [F.desc("rating_count"), "movie_id"], per)


def most_rated_movie(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Find the movie with the most ratings."""
    counts = _rating_counts(spark, path, quarantine, strict)
    return most_rated(counts, 1).select("rating_count", "movie_id")


def top_ten_movies_with_titles(
    spark: SparkSession,
    path: str,
    titles_path: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
    titles_encoding: str = UTF_8,
) -> DataFrame:
    """Return the ten most rated movies with their titles.

    A movie with no matching title is kept with a null title, or fails the job if `strict` is set.
    """
    top_movies = most_rated(_rating_counts(spark, path, quarantine, strict), 10)
    layout = replace(TITLES, encoding=titles_encoding)
    titles = layout.read_screened(spark, titles_path or path, quarantine, strict)
    with_titles = join_dimension(top_movies, current_titles(titles), "movie_id", strict)
    return with_titles.select("place", "title", "rating_count").sort("place")


def movie_popularity_ranking(
    spark: SparkSession,
    path: str,
    titles_path: str | None = None,
    titles_encoding: str = UTF_8,
) -> DataFrame:
    """Rank all rated movies by rating count; movies with no matching title get a null title."""
    ratings = RATED_MOVIES.read(spark, path)
    counts = ratings.groupBy("movie_id").agg(F.count("*").alias("rating_count"))
    layout = replace(TITLES, encoding=titles_encoding)
    titles = current_titles(layout.read(spark, titles_path or path))
    return (
        join_dimension(rank_descending(counts, "rating_count"), titles, "movie_id")
        .select(
            "movie_id", "title", "rating_count", F.col("rank").alias("popularity_rank")
        )
        .sort("popularity_rank", "movie_id")
    )


def top_movies_per_age_group(
    spark: SparkSession, path: str, members_path: str | None = None, k: int = 10
) -> DataFrame:
    """Find the most rated movies per ten-year age group; non-members get a null age group.

    Ratings are pre-aggregated by user and movie to limit join skew: even an account that produces
    a large share of the feed contributes at most one row per movie to the join.
    """
    age = F.col("age")
    age_groups = read_current_members(spark, members_path or path).select(
        F.col("id").alias("user_id"), (age - F.pmod(age, F.lit(10))).alias("age_group")
    )
    user_movie_counts = RATINGS.read(spark, path).groupBy("user_id", "movie_id").count()
    counts = (
        join_aggregate(user_movie_counts, age_groups, ["user_id"], "left")
        .groupBy("age_group", "movie_id")
        .agg(F.sum("count").alias("rating_count"))
    )
    return most_rated(counts, k, per=("age_group",)).select(
        "age_group", "place", "movie_id", "rating_count"
    )
