"""Exact descriptive statistics per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.arithmetic import magnitude_band, decimal_sum
from feedmill.operators.joins import join_aggregate
from feedmill.operators.running import with_preceding_aggregates


def exact_summary_stats(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Compute the `count`, `min`, `max`, `mean` and `median` of an integer column per group.

    Inputs must be non-null. Spark's built-in `median` holds a group's values in memory. This finds
    the middle positions in a histogram of the distinct values instead, so groups can be any size.
    """
    value, weight = F.col(measure), F.col("weight")
    histogram = df.groupBy(*keys, measure).agg(F.count("*").alias("weight"))
    group_sizes = histogram.groupBy(*keys).agg(F.sum(weight).alias("count"))
    cumulative_counts = with_preceding_aggregates(
        histogram,
        keys=keys,
        block=magnitude_band(value),
        order=value,
        columns={"below": "weight"},
    )

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.zeroifnull("below") <= index, value)).cast("double")

    size = F.col("count")
    return (
        join_aggregate(cumulative_counts, group_sizes, keys)
        .groupBy(*keys, "count")
        .agg(
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            (
                decimal_sum(value.cast("decimal(19,0)") * weight).cast("double") / size
            ).alias("mean"),
            ((value_at((size - 1) / 2) + value_at(size / 2)) / 2).alias("median"),
        )
    )
