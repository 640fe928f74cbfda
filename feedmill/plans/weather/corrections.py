"""Maintain the persisted table of current weather readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.operators.batches import consecutive_batches
from feedmill.operators.latest import latest_per_key
from feedmill.plans.weather.feed import READING_KEY, READING_LAYOUT
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.sources.deliveries import assign_ingestion_order

_SCHEMA = "station string, reading_date date, kind string, reading_value double, line_no bigint"


def weather_corrections_upsert(
    spark: SparkSession,
    path: str,
    folder: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
    batches: int = 2,
) -> DataFrame:
    """Upsert late-arriving and corrected records into the current readings table in batches.

    The record with the highest `line_no` is kept per key, so an interrupted run is safe to retry.
    Text files are ordered by when they were first ingested.
    """
    folder = folder or storage.new_scratch_path(spark, "readings")
    table = KeyedTable(
        spark, folder, StructType.fromDDL(_SCHEMA), READING_KEY, "line_no"
    )
    lines = assign_ingestion_order(READING_LAYOUT.lines(spark, path), folder)
    READING_LAYOUT.screen(lines, quarantine, strict)
    for batch in consecutive_batches(lines, "line_no", batches):
        readings = READING_LAYOUT.records(batch).select(table.schema.names)
        table.upsert(latest_per_key(readings, READING_KEY, ["line_no"]))
    return table.read()
