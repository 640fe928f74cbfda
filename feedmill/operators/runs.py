"""Group adjacent time intervals into runs (gaps and islands)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_run_start(
    intervals: DataFrame, key: str, start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Add `run_start`, the start of each interval's run. A gap over `max_gap` starts a new run.

    Each key's intervals are sorted in a single task. Pre-aggregate them to one per day or time
    slot, so that their count is bounded by the time range rather than the number of events.
    """
    window = Window.partitionBy(key).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_run_start = F.when(
        prev_max_end.isNull() | (start - prev_max_end > max_gap), start
    )
    return intervals.withColumn("run_start", new_run_start).withColumn(
        "run_start", F.max("run_start").over(window)
    )
