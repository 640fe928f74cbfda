"""Load the people JSON feed and merge it into the member table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.json_values import JsonColumn, as_string, as_text
from feedmill.functions.parsing import integer
from feedmill.operators.latest import latest_per_key
from feedmill.plans.people.feed import MEMBER_COLUMNS, MEMBER_LAYOUT, PEOPLE_JSON_FEED
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.sources.deliveries import assign_ingestion_order
from feedmill.sources.json_lines import (
    filter_json_records,
    load_json_records,
    select_members,
)
from feedmill.sources.lines import read_lines

_JSON_KEYS = ("age", "id", "name")


def people_json_load(
    spark: SparkSession,
    path: str,
    quarantine: str | None = None,
    strict: bool = False,
    show: bool = True,
) -> DataFrame:
    """Read each JSON record's age, id and name as strings, and print 20 rows if `show` is set."""
    columns = [JsonColumn(key, key, as_text, as_written=True) for key in _JSON_KEYS]
    people = load_json_records(
        spark, path, PEOPLE_JSON_FEED, columns, quarantine, strict
    )
    if show:
        people.show(20)
    return people


def people_merge(
    spark: SparkSession,
    path: str,
    updates_path: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Persist the member table, then merge the JSON feed into it.

    `origin` indicates whether an id came from the member files (`csv`), the feed (`json`) or
    `both`. A valid name or age in an id's latest JSON record overrides the member's value. The two
    sources are stored separately and merged on read, so a later run never reverts earlier merges.
    """
    folder = folder or storage.new_scratch_path(spark, "members")
    members = _merge(
        MEMBER_LAYOUT.lines(spark, path), _parse_members, f"{folder}/members"
    )
    lines = read_lines(spark, updates_path or path, PEOPLE_JSON_FEED)
    updates = _merge(lines, _parse_updates, f"{folder}/updates").withColumnRenamed(
        "line_no", "update_no"
    )
    origin = F.when(F.isnull("update_no"), "csv").when(F.isnull("line_no"), "json")
    return members.join(updates, "id", "full").select(
        "id",
        F.coalesce("new_name", "name").alias("name"),
        F.coalesce("new_age", "age").alias("age"),
        "friends",
        origin.otherwise("both").alias("origin"),
    )


def _merge(
    lines: DataFrame, parse: Callable[[DataFrame], DataFrame], folder: str
) -> DataFrame:
    """Upsert the latest record for each id and return the full table."""
    records = parse(assign_ingestion_order(lines, folder))
    table = KeyedTable(lines.sparkSession, folder, records.schema, ["id"], "line_no")
    table.upsert(latest_per_key(records, ["id"], ["line_no"]))
    return table.read()


def _parse_members(lines: DataFrame) -> DataFrame:
    return MEMBER_LAYOUT.records(lines).select("line_no", *MEMBER_COLUMNS)


def _parse_updates(lines: DataFrame) -> DataFrame:
    parsed = select_members(
        filter_json_records(lines), _JSON_KEYS, keep=["line_no"]
    ).select(
        "line_no",
        integer(as_text(F.col("id"))).alias("id"),
        as_string(F.col("name")).alias("new_name"),
        integer(as_text(F.col("age"))).alias("new_age"),
    )
    return parsed.dropna(subset="id")
