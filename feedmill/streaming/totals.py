"""Streaming word counts and customer order totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.arithmetic import money_sum
from feedmill.plans.orders.feed import ORDERS
from feedmill.plans.words.counts import count_words
from feedmill.sources.lines import stream_lines
from feedmill.streaming.runner import MAX_BATCH_BYTES, upsert_stream


def stream_word_count(
    spark: SparkSession,
    landing: str,
    folder: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain running word counts as text files arrive."""
    counts = count_words(stream_lines(spark, landing, max_batch_bytes))
    return upsert_stream(counts, folder, ["word"])


def stream_customer_spend(
    spark: SparkSession,
    landing: str,
    folder: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain each customer's order count and total spend. The running sum is never rounded."""
    totals = (
        ORDERS.records(stream_lines(spark, landing, max_batch_bytes))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            money_sum(F.col("amount")).alias("total_spent"),
        )
    )
    return upsert_stream(totals, folder, ["customer_id"])
