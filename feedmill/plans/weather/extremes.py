"""Per-station temperature extremes and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.functions.parsing import number
from feedmill.plans.weather.feed import (
    HIGH,
    LOW,
    TEXT_VALUE_LAYOUT,
    UNDATED_READING_LAYOUT,
    read_daily_readings,
)


def min_temperature_by_station(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Find each station's lowest daily minimum, both numerically and lexicographically.

    Legacy reports use lexicographic order (`10` before `5`); that value is included so they can be
    reconciled with the numeric minimum.
    """
    raw_value = F.col("value_text")
    min_aggs = [
        F.min(raw_value).alias("min_text"),
        F.min(number(raw_value)).alias("min_value"),
    ]
    return TEXT_VALUE_LAYOUT.summarize(
        spark,
        path,
        quarantine,
        strict,
        by="station",
        measures=min_aggs,
        where=F.col("kind") == LOW,
    )


def max_temperature_by_station(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Find each station's highest daily maximum, including `TMAX` variants such as estimates."""
    max_agg = F.max("reading_value").alias("max_value")
    is_tmax = F.col("kind").contains(HIGH)
    return UNDATED_READING_LAYOUT.summarize(
        spark, path, quarantine, strict, by="station", measures=[max_agg], where=is_tmax
    )


def temperature_anomalies(
    spark: SparkSession,
    path: str,
    days_back: int = 30,
    min_readings: int = 10,
    tolerance: float = 150.0,
) -> DataFrame:
    """Return temperatures more than `tolerance` from the station's rolling mean of prior days."""
    station_window = Window.partitionBy("station").orderBy(F.unix_date("reading_date"))
    lookback_window = station_window.rangeBetween(-days_back, -1)
    kinds = (LOW, HIGH)
    baselines = {
        f"{kind}_baseline": F.when(
            F.count(kind).over(lookback_window) >= min_readings,
            F.avg(kind).over(lookback_window),
        )
        for kind in kinds
    }
    unpivot_expr = F.stack(
        F.lit(len(kinds)),
        *(arg for k in kinds for arg in (F.lit(k), k, f"{k}_baseline")),
    )
    return (
        read_daily_readings(spark, path, *kinds)
        .withColumns(baselines)
        .select(
            "station",
            "reading_date",
            unpivot_expr.alias("kind", "reading_value", "baseline"),
        )
        .filter(F.abs(F.col("reading_value") - F.col("baseline")) > tolerance)
    )
