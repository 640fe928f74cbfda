"""Profile the schema of JSON feeds by scanning all records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.functions.json_values import json_type, get_member, member_names
from feedmill.plans.people.feed import PEOPLE_JSON_FEED
from feedmill.plans.videos.feed import VIDEO_JSON_FEED
from feedmill.sources.json_lines import read_json_records

_FEEDS = {"people": PEOPLE_JSON_FEED, "videos": VIDEO_JSON_FEED}


def json_schema_census(spark: SparkSession, path: str) -> DataFrame:
    """Count records by key and value type for each JSON feed in a dataset folder."""
    feed_profiles = (
        type_census(read_json_records(spark, path, feed)).select(
            F.lit(label).alias("feed"), "*"
        )
        for label, feed in _FEEDS.items()
    )
    return reduce(DataFrame.unionByName, feed_profiles)


def type_census(records: DataFrame) -> DataFrame:
    """Count records by top-level key and type; `is_mixed` flags keys with several non-null types."""
    members = F.col("members")
    non_null_type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("field_name")
    )
    return (
        records.select(members, F.explode(member_names(members)).alias("field_name"))
        .select("field_name", get_member(members, F.col("field_name")).alias("value"))
        .groupBy("field_name", json_type(F.col("value")).alias("json_type"))
        .agg(F.count("*").alias("record_count"))
        .withColumn("is_mixed", non_null_type_count > 1)
    )
