"""Streaming alerts for record high and low temperatures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators.running import quantile_block, with_preceding_aggregates
from feedmill.plans.weather.feed import HIGH, LOW, UNDATED_READING_LAYOUT
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.sources.lines import stream_lines
from feedmill.streaming.runner import DELETE, MAX_BATCH_BYTES, merge_stream

_SERIES_KEY = ["station", "kind"]
_ALERT_SCHEMA = "line_no bigint, station string, kind string, reading_value double, previous_record double"


def stream_station_records(
    spark: SparkSession,
    landing: str,
    folder: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Write an alert for each reading that sets a record high or low for its station.

    Readings are ordered by `line_no`, so `landing` must be a line table, such as one written by
    `archive_deliveries`. Alerts are append-only while lines arrive in order; an out-of-order line
    triggers corrections to later alerts.
    """
    lines = stream_lines(spark, landing, max_batch_bytes)
    if "line_no" not in lines.columns:
        raise ValueError(
            f"{landing} receives text files, which do not say in what order they came"
        )
    readings = (
        UNDATED_READING_LAYOUT.records(lines)
        .filter(F.col("kind").isin(LOW, HIGH))
        .select("line_no", *_SERIES_KEY, "reading_value")
    )
    return merge_stream(
        readings, folder, _ALERT_SCHEMA, ["line_no"], _compute_alert_updates
    )


def _compute_alert_updates(readings: DataFrame, alerts: KeyedTable) -> DataFrame:
    """Compute a batch's alert changes, using existing alerts in place of the full history."""
    series_keys = readings.select(_SERIES_KEY).distinct()
    existing = alerts.read(lambda df: df.join(series_keys, _SERIES_KEY, "left_semi"))
    # Negate lows so that a running maximum detects both record highs and record lows.
    sign = F.when(F.col("kind") == HIGH, 1.0).otherwise(-1.0)
    candidates = with_preceding_aggregates(
        readings.withColumn("is_stored", F.lit(False))
        .unionByName(
            existing.withColumn("is_stored", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("level", sign * F.col("reading_value")),
        keys=_SERIES_KEY,
        block=quantile_block(readings, "line_no"),
        order=F.col("line_no"),
        columns={"to_beat": "level"},
        fold=F.max,
    )
    previous_record = sign * F.col("to_beat")
    is_record = previous_record.isNull() | (F.col("level") > F.col("to_beat"))
    is_stale = ~previous_record.eqNullSafe(F.col("previous_record"))
    return candidates.filter(
        F.when(F.col("is_stored"), is_stale).otherwise(is_record)
    ).withColumns({"previous_record": previous_record, DELETE: ~is_record})
