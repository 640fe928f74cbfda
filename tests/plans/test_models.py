"""Tests for iterative jobs against plain Python, and for trained models against held-out data."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from feedmill.operators import joins
from feedmill.operators.mixtures import Mixture
from feedmill.plans.movies import biases, network, recommendations
from feedmill.plans.movies.sql import LATEST_RATINGS
from feedmill.plans.videos import prediction, themes
from feedmill.plans.videos.sql import VIDEO_CATEGORIES, VIDEO_LOG_LIKES
from feedmill.plans.weather import climate
from feedmill.plans.weather.sql import STATION_MEAN_TEMPERATURES
from tests.comparing import (
    assert_same_rows,
    query,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.odd_dataset import write_feeds


def get_latest_ratings(dataset: str) -> dict[tuple[int, int], int]:
    rows = query(dataset, f"FROM {LATEST_RATINGS}")
    return {(row["user_id"], row["movie_id"]): row["stars"] for row in rows}


def split_ratings(dataset: str) -> tuple[dict, dict]:
    ratings = get_latest_ratings(dataset)
    held_out = {pair: ratings.pop(pair) for pair in list(ratings) if sum(pair) % 5 == 0}
    return ratings, held_out


def compute_rmse(pairs) -> float:
    return math.sqrt(fmean((actual - predicted) ** 2 for actual, predicted in pairs))


def check_pagerank(spark, dataset: str, iterations: int) -> None:
    adjacency = defaultdict(list)
    for user, movie in get_latest_ratings(dataset):
        adjacency["user", user].append(("movie", movie))
        adjacency["movie", movie].append(("user", user))
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbours)
            for node, neighbours in adjacency.items()
        }
    assert_same_rows(
        collect_dicts(network.movie_pagerank(spark, dataset, iterations)),
        [
            {
                "movie_id": node_id,
                "raters": len(neighbours),
                "score": scores[node_type, node_id],
            }
            for (node_type, node_id), neighbours in adjacency.items()
            if node_type == "movie"
        ],
    )


def test_pagerank(spark, dataset):
    check_pagerank(spark, dataset, 20)


def test_pagerank_with_too_many_movies_to_broadcast(spark, odd, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 3)
    check_pagerank(spark, odd, 3)


def test_bias_adjusted_stars(spark, dataset):
    ratings = get_latest_ratings(dataset)
    mean = fmean(ratings.values() or [0])

    def fit_biases(axis: int, fixed_biases: dict) -> dict:
        residuals = defaultdict(list)
        for pair, stars in ratings.items():
            residuals[pair[axis]].append(
                stars - mean - fixed_biases.get(pair[1 - axis], 0)
            )
        return {
            key: sum(values) / (len(values) + 5) for key, values in residuals.items()
        }

    user_biases = {}
    for _ in range(10):
        movie_biases = fit_biases(1, user_biases)
        user_biases = fit_biases(0, movie_biases)
    assert_same_rows(
        collect_dicts(biases.movie_bias_adjusted_stars(spark, dataset)),
        [
            {
                "movie_id": movie,
                "raters": num_raters,
                "adjusted_stars": mean + movie_biases[movie],
            }
            for movie, num_raters in Counter(movie for _, movie in ratings).items()
        ],
    )


def test_rating_prediction(spark, dataset, sample):
    training, held_out = split_ratings(dataset)
    rows = collect_sorted_tuples(biases.rating_prediction(spark, dataset))
    assert [row[:3] for row in rows] == sorted(
        (*pair, stars) for pair, stars in held_out.items()
    )
    assert all(1 <= row[3] <= 5 for row in rows)
    if dataset == sample:
        mean = fmean(training.values())
        assert compute_rmse(row[2:] for row in rows) <= 0.93 * compute_rmse(
            (row[2], mean) for row in rows
        )


def test_recommendations(spark, dataset, sample):
    training, held_out = split_ratings(dataset)
    movies = {movie for _, movie in training}
    recs_by_user = defaultdict(list)
    for user, *rec in collect_sorted_tuples(
        recommendations.movie_recommendations(spark, dataset)
    ):
        recs_by_user[user].append(rec)

    recommended = {
        (user, movie) for user, recs in recs_by_user.items() for _, movie, _ in recs
    }
    assert len(recommended) == sum(map(len, recs_by_user.values()))
    assert (
        recommended.isdisjoint(training)
        and {movie for _, movie in recommended} <= movies
    )
    for user, num_rated in Counter(user for user, _ in training).items():
        recs = recs_by_user.pop(user, [])
        assert [rank - 1 for rank, *_ in recs] == list(
            range(min(10, len(movies) - num_rated))
        )
        scores = [score for *_, score in recs]
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    assert not recs_by_user
    if dataset == sample:
        assert (
            fmean(pair in recommended for pair, stars in held_out.items() if stars >= 4)
            >= 0.15
        )


def test_recommendations_prioritize_user_preferences_over_popularity(spark, tmp_path):
    preferences = {
        user: range(100, 106) if user < 18 else range(6) for user in range(60)
    }
    held_out = {user: liked[user % 6] for user, liked in preferences.items()}
    lines = [
        f"{u} {m} 5 0"
        for u, liked in preferences.items()
        for m in liked
        if m != held_out[u]
    ]
    dataset = write_feeds(tmp_path, rating_lines=lines)
    recs_df = recommendations.movie_recommendations(
        spark, dataset, k=1, hold_out=False, audiences=2
    )
    assert dict(recs_df.select("user_id", "movie_id").collect()) == held_out


def test_recommends_top_movies_from_both_mixture_components(table):
    probs = {0: [0.5, 0.3, 0.2, 0.0, 0.0, 0.0], 1: [0.0, 0.0, 0.0, 0.1, 0.5, 0.4]}
    items = [
        (movie, g, prob, 1 / 6) for g in probs for movie, prob in enumerate(probs[g])
    ]
    users = [(7, 8, [0.5, 0.5]), (8, 8, [1.0, 0.0])]
    model = Mixture(
        table(users, "user_id bigint, total_weight bigint, mix array<double>"),
        table(items, "movie_id bigint, group int, share double, overall_share double"),
        [0.75, 0.25],
    )
    ratings_df = table(
        [(7, 0), (7, 5), (8, 0), (8, 5)], "user_id bigint, movie_id bigint"
    )
    recs_df = recommendations.recommend(ratings_df, model, k=2).drop("score")
    assert collect_sorted_tuples(recs_df) == [
        (7, 1, 4),
        (7, 2, 1),
        (8, 1, 1),
        (8, 2, 2),
    ]


def recommend_by_shares(table, probs, user_weights, rated_movies, k) -> list[tuple]:
    """Return top-k unrated (user, rank, movie) rows from movie probabilities and user weights."""
    items = [
        (m, g, prob, 0.0) for m, row in enumerate(probs) for g, prob in enumerate(row)
    ]
    users = [(user, 8, weights) for user, weights in enumerate(user_weights)]
    model = Mixture(
        table(users, "user_id bigint, total_weight bigint, mix array<double>"),
        table(items, "movie_id bigint, group int, share double, overall_share double"),
        np.mean(user_weights, axis=0),
    )
    pairs = [
        (user, movie) for user, movies in enumerate(rated_movies) for movie in movies
    ]
    ratings_df = table(pairs, "user_id bigint, movie_id bigint")
    return collect_sorted_tuples(
        recommendations.recommend(ratings_df, model, k).drop("score")
    )


def test_top_recommendation_need_not_rank_first_in_any_component(table):
    probs = [[0.5, 0.0], [0.0, 0.5], [0.4, 0.4], [0.1, 0.1]]
    assert recommend_by_shares(table, probs, [[0.5, 0.5]], [[3]], k=1) == [(0, 1, 2)]


def test_recommendations_match_brute_force_scoring(table):
    rng = np.random.default_rng(1)
    # The last movies tie and rank low in every component, but score highest with uniform weights.
    probs = np.eye(3)[np.arange(900) % 3] * rng.uniform(0.5, 1, (900, 1))
    probs = np.vstack([probs, np.full((9, 3), 0.4)])
    user_weights = np.vstack(
        [np.eye(3), rng.dirichlet([1, 1, 1], 30), np.full(3, 1 / 3)]
    )
    rated_movies = [
        rng.permutation(909)[:count].tolist() for count in [909, 906, 880, *[40] * 31]
    ]
    expected = []
    for user, weights in enumerate(user_weights):
        ranked = np.argsort(-(probs * weights).sum(axis=1), kind="stable").tolist()
        unrated = [movie for movie in ranked if movie not in rated_movies[user]]
        expected += [(user, rank, movie) for rank, movie in enumerate(unrated[:5], 1)]
    assert (
        recommend_by_shares(
            table, probs.tolist(), user_weights.tolist(), rated_movies, k=5
        )
        == expected
    )


def test_category_prediction(spark, dataset, sample):
    videos = query(dataset, VIDEO_CATEGORIES)
    to_predict = {
        v["video_id"]: v for v in videos if v["is_held_out"] or v["category_id"] is None
    }
    label_counts = Counter(
        v["category_id"] for v in videos if v["video_id"] not in to_predict
    )
    rows = collect_sorted_tuples(prediction.video_category_prediction(spark, dataset))

    assert [row[:2] for row in rows] == [
        (v, to_predict[v]["category_id"]) for v in sorted(to_predict)
    ]
    assert all(pred in label_counts for *_, pred in rows)
    if dataset == sample:
        majority_class = max(label_counts, key=label_counts.get)
        scored = [(label, pred) for _, label, pred in rows if label is not None]
        assert (
            fmean((label == pred) - (label == majority_class) for label, pred in scored)
            >= 0.25
        )


def test_likes_prediction(spark, dataset, sample):
    videos = query(dataset, VIDEO_LOG_LIKES)
    held_out = {
        video["video_id"]: video["log_likes"]
        for video in videos
        if video["is_held_out"]
    }
    rows = collect_sorted_tuples(prediction.video_likes_prediction(spark, dataset))

    assert len(rows) == len(held_out)
    assert dict(row[:2] for row in rows) == pytest.approx(held_out)
    assert all(math.isfinite(row[2]) for row in rows)
    if dataset == sample:
        mean = fmean(video["log_likes"] for video in videos if not video["is_held_out"])
        assert compute_rmse(row[1:] for row in rows) <= 0.6 * compute_rmse(
            (row[1], mean) for row in rows
        )


def test_climate_clusters(spark, dataset, sample):
    rows = collect_dicts(climate.station_climate_clusters(spark, dataset))
    clusters = np.array([row.pop("cluster_no") for row in rows])
    assert_same_rows(rows, query(dataset, STATION_MEAN_TEMPERATURES))
    if not rows:
        return

    points = np.array([(row["mean_low"], row["mean_high"]) for row in rows])
    assert set(clusters) == set(range(min(4, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[clusters == label].mean(0) for label in sorted(set(clusters))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == clusters).all()
    if dataset == sample:
        assert distances.min(1).sum() <= ((points - points.mean(0)) ** 2).sum() / 4


def test_topics(spark, dataset, sample):
    topic_weights = defaultdict(dict)
    for video, topic, weight, words in themes.video_description_topics(
        spark, dataset
    ).collect():
        topic_weights[video][topic] = weight
        assert words
    assert all(
        sum(weights.values()) == pytest.approx(1) for weights in topic_weights.values()
    )

    categories = {
        v["video_id"]: v["category_id"] for v in query(dataset, VIDEO_CATEGORIES)
    }
    assert topic_weights.keys() == categories.keys()
    if dataset == sample:
        # Categories are not used in training, but the dominant topic should still predict them.
        by_topic = defaultdict(Counter)
        for video, weights in topic_weights.items():
            by_topic[max(weights, key=weights.get)][categories[video]] += 1
        num_correct = sum(max(counts.values()) for counts in by_topic.values())
        assert num_correct >= 2 * max(Counter(categories.values()).values())
