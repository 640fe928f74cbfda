"""Schema and helpers for the chart table: one row per video and day, with cumulative counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.parsing import real_date
from feedmill.functions.text import terms
from feedmill.sources.tables import read_table

CHART_TABLE = "trending_videos"
VIDEO_JSON_FEED = "video_json_lines"

# Source chart columns used by the jobs, mapped to their data types.
CHART_COLUMNS = {
    "video_id": "string",
    "trending_date": "string",
    "title": "string",
    "channel_title": "string",
    "category_id": "long",
    "publish_time": "string",
    "tags": "string",
    "views": "long",
    "likes": "long",
    "dislikes": "long",
    "comment_count": "long",
    "comments_disabled": "boolean",
    "ratings_disabled": "boolean",
    "description": "string",
}
CHART_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CHART_COLUMNS.items()
)


def read_chart(spark: SparkSession, path: str) -> DataFrame:
    """Read the chart table, dropping rows with a null `video_id`."""
    return read_table(spark, path, CHART_TABLE).filter(F.col("video_id").isNotNull())


def with_chart_day(chart: DataFrame) -> DataFrame:
    """Parse `trending_date` into `chart_day` and drop rows with a null video ID or invalid date.

    Also supports streaming DataFrames.
    """
    return chart.withColumn(
        "chart_day", real_date(F.col("trending_date"), "yy.dd.MM")
    ).filter(F.col("video_id").isNotNull() & F.col("chart_day").isNotNull())


def extract_video_tags(chart: DataFrame) -> DataFrame:
    """Return each video's distinct tags across all its rows, unquoted, trimmed and lowercased."""
    return (
        chart.select("video_id", F.explode(F.split("tags", r"\|")).alias("tag"))
        .withColumn("tag", F.btrim("tag", F.lit(' "')))
        .filter(F.col("tag") != "")
        .withColumn("tag", F.lower("tag"))
        .distinct()
    )


def extract_video_terms(chart: DataFrame, *text_cols: str) -> DataFrame:
    """Concatenate `text_cols`, deduplicate the text per video and tokenize it into `terms`."""
    texts = chart.select(
        "video_id", F.concat_ws(" ", *text_cols).alias("text")
    ).distinct()
    return texts.select("video_id", terms(F.col("text")).alias("terms"))
