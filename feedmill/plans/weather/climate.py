"""Per-station climate statistics, computed from corrected readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.dates import month_label
from feedmill.operators.clustering import k_means
from feedmill.plans.weather.feed import HIGH, LOW, PRECIPITATION, read_daily_readings


def station_monthly_climate(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate mean low and high, maximum daily range and precipitation by station and month."""
    return (
        read_daily_readings(spark, path, LOW, HIGH, PRECIPITATION)
        .groupBy("station", month_label(F.col("reading_date")).alias("reading_month"))
        .agg(
            F.count("*").alias("days_reported"),
            F.avg(LOW).alias("mean_low"),
            F.avg(HIGH).alias("mean_high"),
            F.max(F.col(HIGH) - F.col(LOW)).alias("widest_range"),
            F.sum(PRECIPITATION).alias("precipitation"),
        )
    )


def station_climate_clusters(
    spark: SparkSession, path: str, climates: int = 4
) -> DataFrame:
    """Cluster stations by mean low and mean high with k-means, excluding those missing either."""
    stations = (
        read_daily_readings(spark, path, LOW, HIGH)
        .groupBy("station")
        .agg(F.avg(LOW).alias("mean_low"), F.avg(HIGH).alias("mean_high"))
        .dropna()
    )
    return k_means(stations, ["mean_low", "mean_high"], climates)
