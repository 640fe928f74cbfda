"""Item-item movie similarity based on user ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.column_products import column_products
from feedmill.operators.ranking import top_k
from feedmill.plans.movies.feed import read_latest_ratings


def similar_movies(
    spark: SparkSession, path: str, k: int = 10, min_shared: int = 5
) -> DataFrame:
    """Find each movie's `k` nearest neighbors by cosine similarity over their shared raters.

    All users are included, however many ratings they have. Similarities are compared to nine
    decimal places, with ties broken by most shared raters and then by lowest id.
    """
    matrix = storage.materialize(
        read_latest_ratings(spark, path).toDF("row", "column", "value")
    )
    cosine = F.col("product") / F.sqrt(F.col("one_squares") * F.col("other_squares"))
    pairs = column_products(matrix, min_shared, nearest=k).select(
        F.col("one").alias("movie_id"),
        F.col("other").alias("similar_movie_id"),
        F.col("shared").alias("shared_raters"),
        cosine.alias("similarity"),
    )
    order_by = [
        F.round("similarity", 9).desc(),
        F.desc("shared_raters"),
        "similar_movie_id",
    ]
    return top_k(pairs, k, order_by, per=["movie_id"]).select(
        "movie_id", "place", "similar_movie_id", "shared_raters", "similarity"
    )
