"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_day(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / _SECONDS_PER_DAY).cast("int"))


def utc_timestamp_ntz(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp without time zone."""
    return F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def month_label(date: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return date.cast("string").substr(1, 7)


def monday_of(date: Column) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return F.trunc(date, "week")
