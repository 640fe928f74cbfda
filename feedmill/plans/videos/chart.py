"""Video and channel performance metrics for the trending chart.

Each job first aggregates to one row per video, or per video and day, to avoid counting duplicates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.functions.parsing import real_date
from feedmill.operators.ranking import top_k
from feedmill.plans.videos.feed import with_chart_day, read_chart


def _read_daily_views(
    spark: SparkSession, path: str, *extra_group_cols: str
) -> DataFrame:
    return (
        with_chart_day(read_chart(spark, path))
        .filter(F.col("views").isNotNull())
        .groupBy("video_id", "chart_day", *extra_group_cols)
        .agg(F.max("views").alias("views"))
    )


def video_view_gains(spark: SparkSession, path: str) -> DataFrame:
    """Compute the change in each video's cumulative views since its previous chart day."""
    video_window = Window.partitionBy("video_id").orderBy("chart_day")
    return _read_daily_views(spark, path).withColumns(
        {
            "days_since_previous": F.datediff(
                "chart_day", F.lag("chart_day").over(video_window)
            ),
            "view_gain": F.col("views") - F.lag("views").over(video_window),
        }
    )


def top_videos_per_category_day(
    spark: SparkSession, path: str, k: int = 3
) -> DataFrame:
    """Return the top `k` videos by views per chart day and category, including null categories."""
    views = _read_daily_views(spark, path, "category_id")
    return top_k(
        views, k, [F.desc("views"), "video_id"], per=["chart_day", "category_id"]
    ).select("chart_day", "category_id", "place", "video_id", "views")


def channel_engagement(spark: SparkSession, path: str) -> DataFrame:
    """Sum views, likes and comments per channel, using each video's maximum counts."""
    metrics = {
        "total_views": "views",
        "total_likes": "likes",
        "total_comments": "comment_count",
    }
    return (
        read_chart(spark, path)
        .groupBy("channel_title", "video_id")
        .agg(
            *(
                F.zeroifnull(F.max(col_name)).alias(col_name)
                for col_name in metrics.values()
            )
        )
        .groupBy("channel_title")
        .agg(
            F.count("*").alias("videos"),
            *(
                F.sum(col_name).alias(total_col)
                for total_col, col_name in metrics.items()
            ),
        )
        .withColumn("likes_per_view", F.try_divide("total_likes", "total_views"))
    )


def video_time_to_trend(spark: SparkSession, path: str) -> DataFrame:
    """Compute each video's days from publication to first trending, and its days on the chart."""
    published_on = real_date(F.substring("publish_time", 1, 10), "yyyy-MM-dd")
    return (
        with_chart_day(read_chart(spark, path))
        .groupBy("video_id")
        .agg(
            F.min("chart_day").alias("first_day"),
            F.count_distinct("chart_day").alias("days_on_chart"),
            F.min(published_on).alias("published_on"),
        )
        .withColumn("days_to_trend", F.datediff("first_day", "published_on"))
    )
