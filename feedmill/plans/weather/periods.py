"""Gaps-and-islands analysis of station readings: frost spells and reporting gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.operators.runs import with_run_start
from feedmill.plans.weather.feed import LOW, READING_LAYOUT, read_daily_readings


def station_frost_spells(
    spark: SparkSession, path: str, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days with a minimum below zero. A missing reading ends a run."""
    frost_days = read_daily_readings(spark, path, LOW).filter(F.col(LOW) < 0)
    epoch_day = F.unix_date("reading_date")
    return (
        with_run_start(frost_days, "station", epoch_day, epoch_day, max_gap=1)
        .groupBy("station", "run_start")
        .agg(
            F.min("reading_date").alias("first_day"),
            F.max("reading_date").alias("last_day"),
            F.count("*").cast("int").alias("spell_days"),
            F.min(LOW).alias("lowest"),
        )
        .filter(F.col("spell_days") >= min_days)
        .drop("run_start")
    )


def station_reporting_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Find date ranges with no readings between each station's first and last report."""
    station_dates = (
        READING_LAYOUT.read(spark, path).select("station", "reading_date").distinct()
    )
    reading_date = F.col("reading_date")
    previous_date = F.lag(reading_date).over(
        Window.partitionBy("station").orderBy(reading_date)
    )
    return station_dates.select(
        "station",
        F.date_add(previous_date, 1).alias("first_missing"),
        F.date_sub(reading_date, 1).alias("last_missing"),
        (F.datediff(reading_date, previous_date) - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)
