"""Assign documents to size-balanced shards using range partitioning with sampled splitters."""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.llm.frames import (
    row_key,
    alias_passthrough_columns,
    materialize,
    text_or_empty,
)
from feedmill.llm.ranges import array_literal, choose_range_count, split_ranges
from feedmill.sinks.files import write_files


def assign_shards(
    docs: DataFrame, shards: int, ranges_per_shard: int = 128
) -> DataFrame:
    """Add `size` (UTF-8 bytes plus 1), `shard` and `slot` (zero-based position within the shard).

    Rows are ordered by text hash, then by `doc_id`, which shuffles the corpus deterministically
    regardless of input partitioning. The key space is split into `ranges_per_shard` ranges per
    shard, and whole ranges are assigned by exact size, so a shard deviates from the mean size by
    about one range or one document, whichever is larger. Slots are numbered per range, so no task
    sorts a whole shard.

    Identical texts stay in one shard unless their range is oversized. Null or empty text has
    size 1. Rows with the same ID and text get adjacent slots in the same shard.
    """
    if shards < 1:
        raise ValueError(f"the number of shards must be positive, not {shards}")
    key_columns = {
        "major": row_key().text_hash,
        "minor": row_key().doc_id,
        "weight": F.octet_length(text_or_empty()).cast("long") + 1,
    }
    df, passthrough_columns = alias_passthrough_columns(
        docs.drop("size", "shard", "slot")
    )
    df = df.withColumns(key_columns)
    n_ranges = max(shards * ranges_per_shard, choose_range_count(docs))
    ranges = split_ranges(materialize(df.select(*key_columns)), n_ranges)

    total_weight = sum(ranges.weights)
    shard_row_counts = Counter()
    range_to_shard = []
    slot_offsets = []
    for weight_before, weight, n_rows in zip(
        ranges.weights_before(), ranges.weights, ranges.rows
    ):
        shard = (2 * weight_before + weight) * shards // (2 * total_weight + 1)
        range_to_shard.append(shard)
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows

    range_index = F.col("range")
    row_number = F.row_number().over(
        Window.partitionBy(range_index).orderBy("major", "minor")
    )
    return df.withColumn("range", ranges.index(F.col("major"), F.col("minor"))).select(
        *passthrough_columns,
        F.col("weight").alias("size"),
        array_literal(range_to_shard, "int")[range_index].alias("shard"),
        (array_literal(slot_offsets, "bigint")[range_index] + row_number - 1).alias(
            "slot"
        ),
    )


def write_shards(
    docs: DataFrame, output_dir: str, shards: int, file_format: str = "parquet"
) -> None:
    """Write the documents, with their sizes and slots, under `output_dir/shard=N`."""
    write_files(
        assign_shards(docs, shards), output_dir, file_format, partition_by=["shard"]
    )
