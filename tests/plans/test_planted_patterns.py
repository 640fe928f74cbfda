"""Models recover known patterns from synthetic data despite contradictory holdout labels."""

import hashlib
import math
import random

import pyarrow as pa
import pytest

from feedmill.plans.movies import biases
from feedmill.plans.videos import prediction, themes
from feedmill.plans.weather import climate
from tests.comparing import collect_sorted_tuples
from tests.odd_dataset import write, write_feeds

WORDS_BY_TOPIC = {1: "goal match team coach ball", 2: "oven flour salt dough crème"}
VIDEO_TOPICS = {f"v{n}": 1 + n % 2 for n in range(80)}


def is_held_out(video_id: str) -> bool:
    return hashlib.md5(video_id.encode()).hexdigest() < "3"


def write_chart(dataset_dir, rows: list[dict]) -> str:
    return write(dataset_dir, {"trending_videos": pa.Table.from_pylist(rows)})


def generate_titled_videos() -> list[dict]:
    rng = random.Random(6)
    return [
        {
            "video_id": video_id,
            "title": " ".join(rng.sample(WORDS_BY_TOPIC[topic].split(), 3)),
            "tags": rng.choice([None, "", "new"]),
            "description": rng.choice([None, ""]),
            "category_id": 3 - topic if is_held_out(video_id) else topic,
        }
        for video_id, topic in VIDEO_TOPICS.items()
    ] + [{"video_id": "wordless"}, {"title": "no id"}]


def test_category_prediction_learns_from_text_and_ignores_holdout_labels(
    spark, tmp_path
):
    result_df = prediction.video_category_prediction(
        spark, write_chart(tmp_path, generate_titled_videos())
    )
    predicted = {video_id: category for video_id, _, category in result_df.collect()}
    assert predicted.pop("wordless") in WORDS_BY_TOPIC
    assert predicted == {
        video_id: topic
        for video_id, topic in VIDEO_TOPICS.items()
        if is_held_out(video_id)
    }


def test_topic_model_separates_two_vocabularies(spark, tmp_path):
    dataset = write_chart(tmp_path, generate_titled_videos())
    rows = collect_sorted_tuples(themes.video_description_topics(spark, dataset, 2, 3))
    top_words = {
        video_id: set(words.split()[:5])
        for video_id, _, weight, words in rows
        if weight > 0.9
    }
    assert top_words == {
        video_id: set(WORDS_BY_TOPIC[topic].split())
        for video_id, topic in VIDEO_TOPICS.items()
    }
    assert [row[2] for row in rows if row[0] == "wordless"] == pytest.approx([0.5, 0.5])


def test_likes_prediction_learns_from_views_and_ignores_holdout_labels(spark, tmp_path):
    views = {video_id: 1000 * 2 ** (n % 12) for n, video_id in enumerate(VIDEO_TOPICS)}
    rows = [
        {
            "video_id": video_id,
            "category_id": VIDEO_TOPICS[video_id],
            "views": view_count,
            "likes": 0 if is_held_out(video_id) else view_count // 10,
            "dislikes": 0,
            "comment_count": None if VIDEO_TOPICS[video_id] == 1 else 7,
            "ratings_disabled": False,
        }
        for video_id, view_count in views.items()
    ]
    result_df = prediction.video_likes_prediction(spark, write_chart(tmp_path, rows))
    expected = {
        video_id: math.log1p(views[video_id] // 10)
        for video_id in filter(is_held_out, views)
    }
    assert dict(result_df.drop("log_likes").collect()) == pytest.approx(
        expected, abs=0.1
    )


def test_rating_prediction_learns_movie_and_user_biases_and_ignores_holdout_labels(
    spark, tmp_path
):
    ratings = {
        (user, movie): 2 + user % 2 + movie % 3
        for user in range(30)
        for movie in range(30)
    }
    lines = [
        f"{u} {m} {rating if (u + m) % 5 else 1} 0"
        for (u, m), rating in ratings.items()
    ]
    dataset = write_feeds(tmp_path, rating_lines=[*lines, "500 500 1 0"])

    result_df = biases.rating_prediction(spark, dataset)
    predicted = {
        (user, movie): estimate for user, movie, _, estimate in result_df.collect()
    }
    expected = {pair: rating for pair, rating in ratings.items() if sum(pair) % 5 == 0}
    assert predicted == pytest.approx(expected | {(500, 500): 3.5}, abs=0.15)


def test_clustering_separates_four_distinct_climates(spark, tmp_path):
    lines = [
        f"zone {zone} no {n},20240101,{reading_type},{100 * zone + n + offset}"
        for zone in range(4)
        for n in range(1 + 3 * zone)
        for reading_type, offset in (("TMIN", 0), ("TMAX", 80))
    ]
    dataset = write_feeds(tmp_path, weather_lines=[*lines, "lows only,20240101,TMIN,0"])
    result_df = climate.station_climate_clusters(spark, dataset)
    zone_clusters = {(row.station[:6], row.cluster_no) for row in result_df.collect()}
    assert sorted(cluster_no for _, cluster_no in zone_clusters) == [0, 1, 2, 3]
