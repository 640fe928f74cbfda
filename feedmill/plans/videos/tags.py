"""Tag frequency and co-occurrence analysis."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.components import connected_components
from feedmill.operators.joins import join_aggregate
from feedmill.operators.set_overlap import spanning_overlaps
from feedmill.plans.videos.feed import read_chart, extract_video_tags

_MIN_LINK_OVERLAP = Fraction(1, 4)


def video_tag_counts(spark: SparkSession, path: str) -> DataFrame:
    """Count the videos per tag and sum their maximum view counts."""
    chart = read_chart(spark, path)
    views = chart.groupBy("video_id").agg(F.zeroifnull(F.max("views")).alias("views"))
    return (
        join_aggregate(extract_video_tags(chart), views, ["video_id"])
        .groupBy("tag")
        .agg(F.count("*").alias("videos"), F.sum("views").alias("total_views"))
    )


def tag_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Cluster tags into connected components, each labelled with its first tag in sort order.

    Two tags share an edge if they co-occur in at least two videos and their video sets have a
    Jaccard similarity of at least 0.25.
    """
    video_tags = storage.materialize(extract_video_tags(read_chart(spark, path)))
    memberships = video_tags.select("tag", "video_id").toDF("set", "element")
    edges = spanning_overlaps(memberships, _MIN_LINK_OVERLAP)
    components = connected_components(edges).toDF("tag", "cluster_tag")
    tags = (
        video_tags.select("tag", F.col("tag").alias("cluster_tag"))
        .unionByName(components)
        .groupBy("tag")
        .agg(F.min("cluster_tag").alias("cluster_tag"))
    )
    sizes = tags.groupBy("cluster_tag").agg(F.count("*").alias("cluster_size"))
    return join_aggregate(tags, sizes, ["cluster_tag"]).select(
        "tag", "cluster_tag", "cluster_size"
    )


def frequent_tag_sets(
    spark: SparkSession, path: str, min_videos: int = 3, one_in: int = 500
) -> DataFrame:
    """Find frequent itemsets of two or more tags with FP-growth.

    An itemset must occur in at least `min_videos` videos and at least `1 / one_in` of all videos.
    Infrequent tags are filtered out before baskets are collected. At most `one_in` times the mean
    number of tags per video remain, which bounds basket size however many rows a video has.
    """
    chart = read_chart(spark, path)
    min_count = max(
        min_videos, math.ceil(chart.select("video_id").distinct().count() / one_in)
    )
    video_tags = extract_video_tags(chart)
    frequent_tags = (
        video_tags.groupBy("tag").count().filter(F.col("count") >= min_count)
    )
    baskets = storage.materialize(
        join_aggregate(video_tags, frequent_tags, ["tag"])
        .groupBy("video_id")
        .agg(F.collect_list("tag").alias("items"))
        .filter(F.size("items") > 1)
        .select("items")
    )
    # FP-growth takes a fraction and rounds the count up; subtract 0.5 to keep the threshold exact.
    min_support = (min_count - 0.5) / max(min_count, baskets.count())
    return (
        FPGrowth(
            minSupport=min_support, numPartitions=spark.sparkContext.defaultParallelism
        )
        .fit(baskets)
        .freqItemsets.filter((F.size("items") > 1) & (F.col("freq") >= min_count))
        .select(
            F.array_join(F.sort_array("items"), "|").alias("tag_set"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("videos"),
        )
    )
