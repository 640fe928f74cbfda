"""Export sharded orders for independent downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.hashing import md5_shard
from feedmill.plans.orders.feed import ORDERS
from feedmill.sinks.files import write_files


def orders_sharded_export(
    spark: SparkSession, path: str, folder: str | None = None, shards: int = 7
) -> DataFrame:
    """Write orders partitioned by shard; a customer's orders always hash to the same shard."""
    sharded = ORDERS.read(spark, path).select(
        md5_shard(F.col("customer_id"), shards).alias("shard"),
        "customer_id",
        "item_id",
        "amount",
    )
    folder = folder or storage.new_scratch_path(spark, "order-shards")
    return write_files(sharded, folder, partition_by=["shard"], replace=True)
