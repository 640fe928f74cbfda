"""Keyword extraction and topic modelling for video titles and descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.text import words
from feedmill.operators.bipartite import bipartite
from feedmill.operators.joins import join_aggregate
from feedmill.operators.mixtures import Mixture, fit_mixture
from feedmill.operators.ranking import top_k
from feedmill.plans.videos.feed import read_chart, extract_video_terms

_WORDS_PER_TOPIC = 8
_DAMPING_WEIGHT = 80.0


def top_title_words_per_category(
    spark: SparkSession, path: str, k: int = 10, min_videos: int = 3
) -> DataFrame:
    """Return the top `k` title words per category, ranked by `typicality`.

    Typicality is the fraction of videos with the word in their title that belong to the category.
    """
    counts = (
        read_chart(spark, path)
        .filter(F.col("category_id").isNotNull())
        .select(
            "category_id", "video_id", F.explode(words(F.col("title"))).alias("word")
        )
        .groupBy("category_id", F.lower("word").alias("word"))
        .agg(F.count_distinct("video_id").alias("videos"))
    )
    totals = counts.groupBy("word").agg(F.sum("videos").alias("all_videos"))
    word_scores = (
        counts.filter(F.col("videos") >= min_videos)
        .join(totals, "word")
        .withColumn("typicality", F.col("videos") / F.col("all_videos"))
    )
    order_by = [F.desc("typicality"), F.desc("videos"), "word"]
    return top_k(word_scores, k, order_by, per=["category_id"]).select(
        "category_id", "place", "word", "videos", "typicality"
    )


def video_description_topics(
    spark: SparkSession, path: str, topics: int = 12, iterations: int = 10
) -> DataFrame:
    """Fit a topic model to titles and descriptions and return each video's topic distribution.

    The result has one row per video and topic, with a `weight` that sums to 1 per video and the
    topic's top words. No terms are filtered out. Each is weighted by IDF times log document
    frequency, so neither very common nor very rare terms dominate a topic. Videos without terms
    get the average distribution.
    """
    chart = read_chart(spark, path)
    videos = chart.select("video_id").distinct()
    documents = extract_video_terms(chart, "title", "description")
    terms = documents.select("video_id", F.explode("terms").alias("term")).distinct()
    weight = (F.log1p(videos.count() / F.count("*")) * F.log1p(F.count("*"))).alias(
        "weight"
    )
    edges = storage.materialize(
        join_aggregate(terms, terms.groupBy("term").agg(weight), ["term"])
    )

    with bipartite(edges, "video_id", "term") as graph:
        model = fit_mixture(graph, topics, iterations, _DAMPING_WEIGHT)
    topic_weights = F.coalesce("mix", F.lit(model.average_mix))
    return (
        videos.join(model.users, "video_id", "left")
        .select("video_id", F.posexplode(topic_weights).alias("topic_no", "weight"))
        .join(storage.materialize(_get_top_topic_words(model)), "topic_no", "left")
        .select("video_id", "topic_no", "weight", "topic_words")
    )


def _get_top_topic_words(model: Mixture) -> DataFrame:
    """Return each topic's top words, ranked by in-topic share minus overall share."""
    order_by = [F.col("overall_share") - F.col("share"), "term"]
    ranked_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return (
        top_k(model.items, _WORDS_PER_TOPIC, order_by, per=["group"])
        .groupBy(F.col("group").alias("topic_no"))
        .agg(F.array_join(ranked_terms, " ").alias("topic_words"))
    )
