"""Lenient JSON Lines reader that tolerates indentation, trailing commas and truncated lines.

Records have a `members` column; use `feedmill.functions.json_values` to extract its values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions import json_values
from feedmill.functions.json_values import JsonColumn
from feedmill.sources import rejects
from feedmill.sources.lines import read_lines

NOT_AN_OBJECT = "not one JSON object"


def parse_json_lines(lines_df: DataFrame) -> DataFrame:
    """Add `members` and a rejection `reason` (null if valid). Empty lines are marked as skipped."""
    members = json_values.record_members(F.col("_parsed"))
    parse_error = F.when(F.col("line") == "", rejects.SKIPPED).otherwise(NOT_AN_OBJECT)
    reason = F.coalesce(
        rejects.get_decoding_error(lines_df), F.when(F.isnull("members"), parse_error)
    )
    return (
        lines_df.withColumn("_parsed", json_values.parse_line(F.col("line")))
        # `explode` blocks predicate pushdown, so downstream filters never reparse a line.
        .select(
            *lines_df.columns, F.explode(F.array(members)).alias("members")
        ).withColumn("reason", reason)
    )


def filter_json_records(lines_df: DataFrame) -> DataFrame:
    """Parse lines and return only the valid JSON records."""
    return rejects.get_accepted_records(parse_json_lines(lines_df))


def read_json_records(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a feed's JSON records, skipping empty and invalid lines."""
    return filter_json_records(read_lines(spark, path, feed))


def load_json_records(
    spark: SparkSession,
    path: str,
    feed: str,
    columns: Sequence[JsonColumn],
    quarantine_path: str | None,
    strict: bool,
) -> DataFrame:
    """Materialize a feed's records as typed columns, parsing each line once.

    Invalid non-empty lines are quarantined, or fail the job if `strict` is set.
    """
    parsed_df = parse_json_lines(read_lines(spark, path, feed))
    return rejects.RejectHandler(feed, quarantine_path, strict).select(
        *with_json_columns(parsed_df, columns)
    )


def with_json_columns(
    parsed_df: DataFrame, columns: Sequence[JsonColumn]
) -> tuple[DataFrame, list[Column]]:
    """Extract each key once into a temporary column; return the DataFrame and typed expressions."""
    temp_cols = {f"_value_{index}": column for index, column in enumerate(columns)}
    value_exprs = {
        name: column.value(F.col("line"), F.col("members"))
        for name, column in temp_cols.items()
    }
    typed_exprs = [
        column.read(F.col(name)).alias(column.name)
        for name, column in temp_cols.items()
    ]
    return parsed_df.withColumns(value_exprs), typed_exprs


def select_members(
    df: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, followed by one column of tagged values per JSON key."""
    members = F.col("members")
    return df.select(
        *keep, *(json_values.get_member(members, key).alias(key) for key in keys)
    )
