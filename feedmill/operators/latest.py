"""Deduplicate rows by key, keeping the latest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_cols` per key; these must be unique within a key.

    Uses an aggregate instead of a window so that each task pre-aggregates before the shuffle. Even
    a key with a billion rows shuffles only one row per task.
    """
    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    aggregates = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates).select(df.columns)
