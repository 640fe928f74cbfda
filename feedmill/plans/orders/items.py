"""Order amount statistics per item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.arithmetic import money_sum
from feedmill.plans.orders.feed import ORDERS

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def item_amount_summary(spark: SparkSession, path: str) -> DataFrame:
    """Return the order count and the total, minimum, maximum and mean amount per item."""
    return (
        ORDERS.read(spark, path)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("order_count"),
            money_sum(F.col("amount")).alias("total_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .withColumn("mean_amount", F.col("total_amount") / F.col("order_count"))
    )


def approx_amount_quantiles(
    spark: SparkSession, path: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate the median and upper quantiles of each item's amounts in bounded memory.

    Each estimate is an observed amount with a relative rank error of at most 1 / `accuracy`.
    """
    quantiles = F.percentile_approx("amount", list(_QUANTILES.values()), accuracy)
    return (
        ORDERS.read(spark, path)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
