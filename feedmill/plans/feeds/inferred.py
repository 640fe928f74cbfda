"""Load JSON feeds that have no declared schema, using schema inference."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.json_values import (
    JsonColumn,
    as_choice,
    get_member,
    member_names,
)
from feedmill.operators.choices import resolve_choices
from feedmill.operators.null_fields import drop_null_fields
from feedmill.plans.people.feed import PEOPLE_JSON_FEED
from feedmill.plans.videos.feed import VIDEO_JSON_FEED
from feedmill.sources.json_lines import parse_json_lines, with_json_columns
from feedmill.sources.lines import read_lines
from feedmill.sources.rejects import RejectHandler

OTHER_MEMBERS = "other_members"


def json_inferred_load(
    spark: SparkSession,
    path: str,
    feed: str,
    quarantine: str | None = None,
    strict: bool = False,
    max_columns: int = 100,
) -> DataFrame:
    """Load a JSON feed with one column per key, sorted by key, inferring types from all records.

    A key with a single type becomes a plain column, a key with mixed types becomes a struct with
    one field per type, and an all-null key is dropped. Keys beyond the `max_columns` most frequent
    are likely data rather than schema; they are kept, with their types, in the `other_members` map.
    """
    members = F.col("members")
    parsed = parse_json_lines(read_lines(spark, path, feed))
    records = RejectHandler(feed, quarantine, strict).select(parsed, [members])
    key_counts = (
        records.select(F.explode(member_names(members)).alias("key"))
        .groupBy("key")
        .count()
    )
    keys = sorted(
        row.key for row in key_counts.sort(F.desc("count"), "key").take(max_columns)
    )

    def build_map_entry(key: Column) -> Column:
        return F.struct(key, as_choice(get_member(members, key)))

    extra_keys = F.array_except(
        member_names(members), F.lit(keys).cast("array<string>")
    )
    other_members = F.when(
        F.size(extra_keys) > 0,
        F.map_from_entries(F.transform(extra_keys, build_map_entry)),
    )
    extracted, typed_cols = with_json_columns(records, _choice_columns(keys))
    choices = storage.materialize(
        extracted.select(*typed_cols, other_members.alias(OTHER_MEMBERS))
    )
    return drop_null_fields(resolve_choices(choices))


def people_inferred_load(spark: SparkSession, path: str) -> DataFrame:
    """Load the people JSON feed with an inferred schema, preserving all keys."""
    return json_inferred_load(spark, path, PEOPLE_JSON_FEED)


def video_records_inferred_load(spark: SparkSession, path: str) -> DataFrame:
    """Load the video JSON feed with an inferred schema, preserving all keys and their types."""
    return json_inferred_load(spark, path, VIDEO_JSON_FEED)


def _choice_columns(keys: Iterable[str]) -> list[JsonColumn]:
    """Build one column per key, appending underscores on case-insensitive name collisions."""
    columns, used_names = [], {"", OTHER_MEMBERS}
    for key in keys:
        name = key
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(JsonColumn(name, key, as_choice))
    return columns
