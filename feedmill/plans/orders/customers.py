"""Customer spending aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.arithmetic import (
    MONEY_SCALE,
    money_sum_parts,
    money_sum,
    merge_money_parts,
    scaled_money_sum,
)
from feedmill.functions.parsing import integer
from feedmill.operators.custom import reduce_by_key
from feedmill.operators.ranking import rank_descending, top_k
from feedmill.plans.orders.feed import ORDERS
from feedmill.plans.people.feed import read_current_members


def customer_spend_totals(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Compute total spend per customer."""
    total = money_sum(F.col("amount")).alias("total_spent")
    return ORDERS.summarize(
        spark, path, quarantine, strict, by="customer_id", measures=[total]
    )


def customer_spend_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Rank all customers by descending spend and compute the running total.

    Customers with equal totals share both their rank and their running total.
    """
    orders = ORDERS.read(spark, path)
    totals = orders.groupBy("customer_id").agg(
        scaled_money_sum(F.col("amount")).alias("scaled")
    )
    return rank_descending(totals, "scaled").select(
        "customer_id",
        (F.col("scaled") / MONEY_SCALE).alias("total_spent"),
        F.col("rank").alias("spend_rank"),
        (F.col("running_sum") / MONEY_SCALE).alias("running_total"),
    )


def top_items_per_customer(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    """Return each customer's top `k` items by spend, breaking ties lexicographically by item id."""
    spending = (
        ORDERS.read(spark, path)
        .groupBy("customer_id", "item_id")
        .agg(
            money_sum(F.col("amount")).alias("spent"), F.count("*").alias("order_count")
        )
    )
    return top_k(spending, k, [F.desc("spent"), "item_id"], per=["customer_id"]).select(
        "customer_id", "place", "item_id", "spent", "order_count"
    )


def largest_amounts_per_customer(spark: SparkSession, path: str) -> DataFrame:
    """Return each customer's three largest amounts, using a Python reducer to merge lists."""
    orders = ORDERS.read(spark, path).withColumn("amounts", F.array("amount"))
    return reduce_by_key(orders, "customer_id", "amounts", _merge_top_three).select(
        "customer_id",
        F.get("amounts", 0).alias("largest"),
        F.get("amounts", 1).alias("second_largest"),
        F.get("amounts", 2).alias("third_largest"),
    )


def _merge_top_three(some: list[float], others: list[float]) -> list[float]:
    return sorted(some + others, reverse=True)[:3]


def spend_by_age(
    spark: SparkSession, path: str, members_path: str | None = None
) -> DataFrame:
    """Compute total spend by age; orders from non-members are grouped under a null age.

    Orders are pre-aggregated to one row per customer so that the shared guest account does not
    become a hot key and skew the join.
    """
    customers = (
        ORDERS.read(spark, path)
        .groupBy(integer(F.col("customer_id")).alias("id"))
        .agg(
            F.count("*").alias("orders"),
            money_sum_parts(F.col("amount")).alias("spent"),
        )
    )
    return (
        customers.join(read_current_members(spark, members_path or path), "id", "left")
        .groupBy("age")
        .agg(
            F.sum("orders").alias("order_count"),
            merge_money_parts(F.col("spent")).alias("total_spent"),
            F.count("age").alias("buyers"),
        )
    )
