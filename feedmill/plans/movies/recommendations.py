"""Cluster users into audiences with similar preferences and recommend those audiences' top movies.

Movies are scored in blocks, in descending order of peak affinity. A user is scored against the next
block only while a remaining movie could still enter their top k, so the results are exact without
scoring every user-movie pair.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.bipartite import bipartite
from feedmill.operators.mixtures import Mixture, fit_mixture
from feedmill.operators.ranking import row_number_descending
from feedmill.plans.movies.feed import is_held_out, read_latest_ratings

_DAMPING_STARS = 70.0
_FIRST_BLOCK = 512
_BLOCK_GROWTH = 16
_LARGEST_BLOCK = 1 << 16
_MAX_SCORES_PER_BATCH = 1 << 17


def movie_recommendations(
    spark: SparkSession,
    path: str,
    k: int = 10,
    hold_out: bool = True,
    audiences: int = 12,
    iterations: int = 6,
) -> DataFrame:
    """Recommend the `k` unrated movies with the highest predicted score for each user.

    If `hold_out` is set, a deterministic 20% of the ratings is held out for evaluation.
    """
    ratings = read_latest_ratings(spark, path).withColumnRenamed("stars", "weight")
    ratings = storage.materialize(
        ratings.filter(~is_held_out()) if hold_out else ratings
    )
    with bipartite(ratings, "user_id", "movie_id") as graph:
        model = fit_mixture(graph, audiences, iterations, _DAMPING_STARS)
    return recommend(ratings, model, k)


def recommend(ratings: DataFrame, model: Mixture, k: int) -> DataFrame:
    """Return each user's top `k` unrated movies, scored across all mixture components.

    A movie's affinity (`appeal`) for an audience is its share of that audience's stars, smoothed
    toward its global share to stabilize small audiences. The `score` is the sum of its affinities
    weighted by the user's mixture, scaled by the user's total stars. Ties are broken by the lowest
    `movie_id`.
    """
    groups = range(len(model.average_mix))
    affinity = (3 * F.col("share") + F.col("overall_share")) / 4
    by_group = F.sort_array(
        F.collect_list(F.struct("group", affinity.alias("appeal")))
    )["appeal"]
    movies = storage.materialize(
        model.items.groupBy("movie_id").agg(
            by_group.alias("appeals"), F.max(affinity).alias("peak")
        )
    )
    ranking = storage.materialize(row_number_descending(movies, "peak", "movie_id"))
    rated = ratings.groupBy("user_id").agg(F.collect_list("movie_id").alias("rated"))
    users = model.users.join(rated, "user_id").withColumn("best", F.array())

    completed, offset, size = [], 0, _FIRST_BLOCK
    while not completed or not users.isEmpty():
        block = ranking.filter(
            F.col("number").between(offset + 1, offset + size)
        ).toArrow()
        offset = offset + size
        size = min(size * _BLOCK_GROWTH, _LARGEST_BLOCK)
        unscored = ranking.filter(F.col("number") > offset)
        num_unscored, *peaks = unscored.agg(
            F.count("*"), *(F.max(unscored.appeals[n]) for n in groups)
        ).first()
        is_complete = F.lit(True)
        if num_unscored:
            upper_bound = sum(F.col("mix")[n] * peaks[n] for n in groups) * F.col(
                "total_weight"
            )
            is_complete = F.coalesce(
                -F.get("best", k - 1)["negated"] > upper_bound, F.lit(False)
            )
        top_movies = F.slice(
            F.sort_array(F.concat("best", _top_unrated_movies(block, k))), 1, k
        )
        users = storage.materialize(users.withColumn("best", top_movies))
        completed.append(users.filter(is_complete))
        users = users.filter(~is_complete)

    exploded = reduce(DataFrame.union, completed).select(
        "user_id", F.posexplode("best")
    )
    rank = F.col("pos") + 1
    score = -F.col("col.negated")
    return exploded.select(
        "user_id", rank.alias("place"), "col.movie_id", score.alias("score")
    )


def _top_unrated_movies(block: pa.Table, k: int) -> Column:
    """Return a user's top `k` unrated movies in a block, with scores negated to sort best first."""
    block = block.sort_by("movie_id")
    ids = block["movie_id"].to_numpy().astype(np.int64)
    affinities = np.array(block["appeals"].to_pylist()).T.copy()

    def top_k_batch(mix: pa.Array, weight: pa.Array, rated: pa.Array) -> pa.Array:
        mix_weights = mix.flatten().to_numpy().reshape(len(mix), -1).T
        # Sum in audience order, like the upper bound, so that floating-point rounding matches.
        neg_scores = (
            sum(map(np.outer, mix_weights, affinities)) * -weight.to_numpy()[:, None]
        )
        rated_ids = rated.flatten().to_numpy()
        user_idx = np.repeat(
            np.arange(len(mix)), pc.list_value_length(rated).to_numpy()
        )
        movie_idx = np.searchsorted(ids, rated_ids).clip(max=len(ids) - 1)
        in_block = ids[movie_idx] == rated_ids
        neg_scores[user_idx[in_block], movie_idx[in_block]] = np.inf

        order = np.argsort(neg_scores, axis=1, kind="stable")[:, :k]
        top_scores = np.take_along_axis(neg_scores, order, axis=1)
        unrated = np.isfinite(top_scores)
        entries = pa.record_batch(
            {"negated": top_scores[unrated], "movie_id": ids[order[unrated]]}
        )
        offsets = np.append(0, unrated.sum(axis=1).cumsum())
        return pa.ListArray.from_arrays(offsets, entries.to_struct_array())

    @F.arrow_udf("array<struct<negated: double, movie_id: bigint>>")
    def top_k_udf(mix: pa.Array, weight: pa.Array, rated: pa.Array) -> pa.Array:
        batch_size = _MAX_SCORES_PER_BATCH // len(ids)
        slices = (
            slice(start, start + batch_size) for start in range(0, len(mix), batch_size)
        )
        return pa.concat_arrays(
            [top_k_batch(mix[s], weight[s], rated[s]) for s in slices]
        )

    return top_k_udf("mix", "total_weight", "rated")
