"""Weather record layouts. Stations and kinds are not normalised, and values keep source units."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.parsing import comma_fields, number, real_date
from feedmill.sources.records import Field, RecordLayout

# Reading kinds: daily minimum temperature, maximum temperature and precipitation.
LOW, HIGH, PRECIPITATION = "TMIN", "TMAX", "PRCP"

_STATION = Field("station", 0)
_KIND = Field("kind", 2)
_DATE_FIELD = Field("reading_date", 1, partial(real_date, layout="yyyyMMdd"))
_VALUE_FIELD = Field("reading_value", 3, number)

TEXT_VALUE_LAYOUT = RecordLayout(
    "weather_lines", comma_fields, (_STATION, _KIND, Field("value_text", 3))
)
UNDATED_READING_LAYOUT = RecordLayout(
    "weather_lines", comma_fields, (_STATION, _KIND, _VALUE_FIELD)
)
READING_LAYOUT = RecordLayout(
    "weather_lines", comma_fields, (_STATION, _DATE_FIELD, _KIND, _VALUE_FIELD)
)
READING_KEY = ["station", "reading_date", "kind"]


def read_daily_readings(spark: SparkSession, path: str, *kinds: str) -> DataFrame:
    """Read the feed and pivot it to one row per station and day, with each kind's latest value.

    This bounds per-station window partitions by the number of days, regardless of input row count.
    """
    latest_values = [
        F.max_by(
            "reading_value", F.when(F.col("kind") == kind, F.col("line_no"))
        ).alias(kind)
        for kind in kinds
    ]
    return (
        READING_LAYOUT.read(spark, path)
        .filter(F.col("kind").isin(*kinds))
        .groupBy("station", "reading_date")
        .agg(*latest_values)
    )
