"""Write streams to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from feedmill import storage
from feedmill.operators.joins import fits_broadcast
from feedmill.session import defaulting_to
from feedmill.sinks.files import add_partition, read_files
from feedmill.sinks.keyed_table import KeyedTable

MAX_BATCH_BYTES = 256 * 2**30
DELETE = "delete"

_DAY_SECONDS = 86_400
# Maximum number of gaps between a batch's days that a scan skips, largest first.
_MAX_GAPS = 32

# Late data is never dropped, so state is unbounded and must be kept on disk, not on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, Spark's default rename spawns several processes per checkpoint file.
# A plain rename is also atomic there, and Hadoop already stores a checksum for each file.
_MOUNTED_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def append_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Append a stream to a Parquet table. Readers see only fully committed batches."""
    spark = stream.sparkSession
    table_path = f"{folder}/table"
    _run_available_now(
        spark, stream.writeStream.format("parquet").option("path", table_path), folder
    )
    return spark.read.schema(stream.schema).parquet(table_path)


def append_batches(
    stream: DataFrame, folder: str, transform: Callable[[DataFrame, int], DataFrame]
) -> str:
    """Append `transform(batch, batch_id)` exactly once per batch and return the table path."""
    spark = stream.sparkSession
    table_path = f"{folder}/table"
    storage.make_folder(spark, table_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partition_path = f"{table_path}/batch_no={batch_id}"
        if not storage.exists(spark, partition_path):
            with storage.cached(batch):
                add_partition(transform(batch, batch_id), partition_path)

    _run_available_now(spark, stream.writeStream.foreachBatch(write_batch), folder)
    return table_path


def append_deduplicated(stream: DataFrame, folder: str, time_col: str) -> DataFrame:
    """Append distinct rows that are not already in the Parquet table. Values must be non-null.

    Deduplicating against the table itself avoids keeping a second copy in a state store.
    """

    def read_existing() -> DataFrame:
        return read_files(stream.sparkSession, f"{folder}/table", stream.schema)

    def deduplicate_batch(batch: DataFrame, _: int) -> DataFrame:
        return _subtract_distinct(
            batch, find_duplicate_candidates(read_existing(), batch, time_col)
        ).sortWithinPartitions(time_col)

    append_batches(stream, folder, deduplicate_batch)
    return read_existing()


def find_duplicate_candidates(
    existing: DataFrame, batch: DataFrame, time_col: str
) -> DataFrame:
    """Filter existing rows, without shuffling them, to a superset of those the batch duplicates.

    Files are sorted by `time_col` (in seconds), so only row groups covering the batch's days are
    read. If the batch is small enough to broadcast, a semi-join then keeps only exact matches.
    """
    day = F.floor(F.col(time_col) / _DAY_SECONDS)
    counts_by_day = dict(batch.groupBy(day).count().collect())
    days = sorted(counts_by_day)
    gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[:_MAX_GAPS]
    start_days = sorted(
        days[:1] + [after for before, after in gaps if after > before + 1]
    )
    end_days = sorted(
        days[-1:] + [before for before, after in gaps if after > before + 1]
    )
    range_filters = (
        F.col(time_col).between(
            start_day * _DAY_SECONDS, (end_day + 1) * _DAY_SECONDS - 1
        )
        for start_day, end_day in zip(start_days, end_days)
    )
    candidates = existing.filter(reduce(or_, range_filters, F.lit(False)))
    row_count = sum(counts_by_day.values())
    if fits_broadcast(batch.schema, row_count):
        return candidates.join(F.broadcast(batch), batch.columns, "left_semi")
    return candidates


def upsert_stream(aggregate: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation after each batch."""
    table = KeyedTable(
        aggregate.sparkSession, f"{folder}/table", aggregate.schema, keys
    )
    return _write_batches(aggregate, folder, table, table.upsert)


def merge_stream(
    stream: DataFrame,
    folder: str,
    schema: str,
    keys: Sequence[str],
    compute_changes: Callable[[DataFrame, KeyedTable], DataFrame],
) -> DataFrame:
    """Upsert the result of `compute_changes(batch, table)` for each batch.

    If the result has a `DELETE` column, keys for which it is true are deleted instead.
    """
    table = KeyedTable(
        stream.sparkSession, f"{folder}/table", StructType.fromDDL(schema), keys
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with storage.cached(batch):
            changes = compute_changes(batch, table)
            table.upsert(
                changes, batch_id, DELETE if DELETE in changes.columns else None
            )

    return _write_batches(stream, folder, table, write_batch)


def _subtract_distinct(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing`.

    Spark would run an anti-join before the `distinct`, sending all duplicates of a row to one task.
    """
    combined = df.withColumn("_seen", F.lit(False)).union(
        existing.withColumn("_seen", F.lit(True))
    )
    grouped = combined.groupBy(df.columns).agg(F.bool_or("_seen").alias("_seen"))
    return grouped.filter(~F.col("_seen")).drop("_seen")


def _write_batches(
    stream: DataFrame,
    folder: str,
    table: KeyedTable,
    write_batch: Callable[[DataFrame, int], None],
) -> DataFrame:
    def write_batch_once(batch: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # The previous run stopped after writing this batch; replay it to update Spark's state.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, batch_id)

    _run_available_now(
        table.spark,
        stream.writeStream.outputMode("update").foreachBatch(write_batch_once),
        folder,
    )
    return table.read()


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    is_mounted = storage.qualify_path(spark, folder).startswith("file:")
    with defaulting_to(
        spark,
        _ROCKSDB_STATE_CONFIG | (_MOUNTED_CHECKPOINT_CONFIG if is_mounted else {}),
    ):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{folder}/progress"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
