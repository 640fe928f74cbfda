"""Model ratings as the global mean plus a movie bias and a user bias."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.bipartite import bipartite
from feedmill.operators.joins import join_aggregate
from feedmill.plans.movies.feed import STARS, is_held_out, read_latest_ratings


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model: `movies` has `raters` and `movie_bias`; `users` has `user_bias`."""

    mean: float
    movies: DataFrame
    users: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_stars` to user-movie pairs, using zero bias for unseen users or movies."""
        min_stars, max_stars = (F.lit(float(bound)) for bound in STARS)
        prediction = self.mean + F.zeroifnull("movie_bias") + F.zeroifnull("user_bias")
        with_movie_bias = pairs.join(self.movies, "movie_id", "left")
        return join_aggregate(with_movie_bias, self.users, ["user_id"], "left").select(
            *pairs.columns,
            F.least(F.greatest(prediction, min_stars), max_stars).alias(
                "predicted_stars"
            ),
        )


def fit_biases(ratings: DataFrame, iterations: int, damping: float) -> BiasModel:
    """Fit movie and user biases to materialized ratings by alternating updates, movies first.

    Each bias is the mean residual after subtracting the global mean and the other side's bias. It
    is regularized with `damping` extra zero residuals, which shrinks the biases of movies and users
    with few ratings toward zero.
    """
    if iterations < 1:
        raise ValueError(f"the number of iterations must be positive, not {iterations}")
    with bipartite(ratings, "user_id", "movie_id") as graph:
        mean = graph.edges.agg(F.zeroifnull(F.avg("stars"))).first()[0]

        def compute_bias(other_bias: Column) -> Column:
            return F.sum(F.col("stars") - mean - other_bias) / (F.count("*") + damping)

        movie_aggs = [
            F.count("*").alias("raters"),
            compute_bias(F.col("user_bias")).alias("movie_bias"),
        ]
        user_aggs = [compute_bias(F.col("movie_bias")).alias("user_bias")]
        initial_biases = (
            graph.edges.withColumn("user_bias", F.lit(0.0))
            .groupBy("movie_id")
            .agg(*movie_aggs)
        )
        movie_biases = graph.sweep(
            initial_biases, user_aggs, movie_aggs, iterations - 1
        )
        return BiasModel(mean, movie_biases, graph.to_users(movie_biases, user_aggs))


def movie_bias_adjusted_stars(
    spark: SparkSession, path: str, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Compute each movie's rating, adjusted for user bias."""
    model = fit_biases(
        storage.materialize(read_latest_ratings(spark, path)), iterations, damping
    )
    return model.movies.select(
        "movie_id", "raters", (model.mean + F.col("movie_bias")).alias("adjusted_stars")
    )


def rating_prediction(
    spark: SparkSession, path: str, iterations: int = 3, damping: float = 2.0
) -> DataFrame:
    """Return predicted and actual ratings for the 20% holdout set, training on the rest."""
    ratings = storage.materialize(read_latest_ratings(spark, path))
    model = fit_biases(ratings.filter(~is_held_out()), iterations, damping)
    return model.predict(ratings.filter(is_held_out()))
