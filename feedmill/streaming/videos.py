"""Streaming tables built from incoming Parquet files of video chart data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators.mapping import FieldMapping, apply_mapping
from feedmill.plans.videos.curated import CURATED_MAPPING
from feedmill.plans.videos.feed import CHART_SCHEMA, with_chart_day
from feedmill.sources.tables import stream_table
from feedmill.streaming.runner import MAX_BATCH_BYTES, append_stream, upsert_stream


def videos_resumable_load(
    spark: SparkSession,
    landing: str,
    folder: str,
    job_name: str,
    load_run: int,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    schema: str = CHART_SCHEMA,
    mapping: Sequence[FieldMapping] = CURATED_MAPPING,
) -> DataFrame:
    """Incrementally load files that `job_name` has not yet processed into its curated table.

    Pass `schema` and `mapping` to load any other Parquet source the same way.
    """
    stream = stream_table(spark, landing, schema, max_batch_bytes)
    return append_curated(stream, folder, job_name, load_run, mapping)


def append_curated(
    stream: DataFrame,
    folder: str,
    job_name: str,
    load_run: int,
    mapping: Sequence[FieldMapping] = CURATED_MAPPING,
) -> DataFrame:
    """Apply `mapping` to a stream, add a `load_run` column and append to `folder/job_name`."""
    curated = apply_mapping(stream, mapping).withColumn("load_run", F.lit(load_run))
    return append_stream(curated, f"{folder}/{job_name}")


def stream_video_latest_state(
    spark: SparkSession,
    landing: str,
    folder: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain each video's first chart day and latest record, regardless of arrival order.

    Ties on chart day are broken by the highest views, then likes, then title.
    """
    chart_record = F.struct(
        F.col("chart_day").alias("last_day"), "views", "likes", "title"
    )
    latest_states = (
        with_chart_day(stream_table(spark, landing, CHART_SCHEMA, max_batch_bytes))
        .groupBy("video_id")
        .agg(
            F.min("chart_day").alias("first_day"), F.max(chart_record).alias("current")
        )
        .select("*", "current.*")
        .select("video_id", "first_day", "last_day", "title", "views", "likes")
    )
    return upsert_stream(latest_states, folder, ["video_id"])
