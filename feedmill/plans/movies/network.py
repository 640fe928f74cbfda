"""Movie centrality in the bipartite user-movie rating graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.bipartite import bipartite
from feedmill.plans.movies.feed import RATINGS


def movie_pagerank(
    spark: SparkSession, path: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score movies by PageRank on the user-movie graph; user and movie scores together sum to 1.

    PageRank updates all nodes synchronously. Since the graph is bipartite, movie scores depend only
    on the previous iteration's user scores and vice versa, so only one side needs to be computed
    per iteration.
    """
    edges = storage.materialize(
        RATINGS.read(spark, path).select("user_id", "movie_id").distinct()
    )
    with bipartite(edges, "user_id", "movie_id") as graph:
        movie_degrees = graph.edges.groupBy("movie_id").agg(
            F.count("*").alias("raters")
        )
        user_degrees = graph.edges.groupBy("user_id").agg(F.count("*").alias("rated"))
        uniform_score = 1 / max(1, graph.item_count + user_degrees.count())

        def compute_score(contribution: Column) -> Column:
            return (1 - damping) * uniform_score + damping * F.sum(contribution)

        user_aggs = [
            (compute_score(F.col("score") / F.col("raters")) / F.count("*")).alias(
                "share"
            )
        ]
        movie_aggs = [
            F.count("*").alias("raters"),
            compute_score(F.col("share")).alias("score"),
        ]
        if iterations % 2:
            initial_scores = graph.to_items(
                user_degrees.withColumn("share", uniform_score / F.col("rated")),
                movie_aggs,
            )
        else:
            initial_scores = movie_degrees.withColumn("score", F.lit(uniform_score))
        return graph.sweep(initial_scores, user_aggs, movie_aggs, iterations // 2)
