"""Find a column's most frequent values (heavy hitters) in memory independent of cardinality."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TASKS_PER_MERGE = 512


def frequent_items(df: DataFrame, item_col: str, min_share: float) -> DataFrame:
    """Return a count `estimate` for every value in at least `min_share` of the `total` rows.

    Values below half that share are never returned, and the estimation error is under a quarter of
    it. Each task builds one fixed-size sketch, which overcounts by at most 3.5 / `max_tracked` of
    its rows. Sketches are merged in two stages, so no single task receives them all.
    """
    max_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = df.groupBy(F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col(item_col), F.lit(max_tracked)
        ).alias("sketch"),
        F.count(item_col).alias("total"),
    )
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    candidates = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return merged.select(
        F.inline(candidates).alias(item_col, "estimate"), "total"
    ).filter(F.col("estimate") >= 0.9 * min_share * F.col("total"))
