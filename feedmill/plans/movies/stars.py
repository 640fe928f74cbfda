"""Movie rating statistics, using only the latest rating per user and movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.parsing import comma_fields, trim_white_space
from feedmill.operators.ranking import top_k
from feedmill.plans.movies.feed import (
    STARS,
    TITLES,
    current_titles,
    read_latest_ratings,
)


def movie_rating_summary(spark: SparkSession, path: str) -> DataFrame:
    """Return each movie's rater count, mean rating and rating histogram."""
    min_stars, max_stars = STARS
    return (
        read_latest_ratings(spark, path)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("raters"),
            F.avg("stars").alias("mean_stars"),
            *(
                F.count_if(F.col("stars") == n).alias(f"stars_{n}")
                for n in range(min_stars, max_stars + 1)
            ),
        )
    )


def best_movies_per_genre(
    spark: SparkSession,
    path: str,
    titles_path: str | None = None,
    k: int = 10,
    min_raters: int = 10,
) -> DataFrame:
    """Return the `k` highest-rated movies per genre, breaking ties by most raters, then lowest id."""
    genres = F.array_distinct(
        F.transform(comma_fields(F.col("genres")), trim_white_space)
    )
    candidates = (
        movie_rating_summary(spark, path)
        .filter(F.col("raters") >= min_raters)
        .join(current_titles(TITLES.read(spark, titles_path or path)), "movie_id")
        .withColumn("genre", F.explode(F.array_remove(genres, "")))
    )
    order_by = [F.desc("mean_stars"), F.desc("raters"), "movie_id"]
    return top_k(candidates, k, order_by, per=["genre"]).select(
        "genre", "place", "movie_id", "title", "raters", "mean_stars"
    )
