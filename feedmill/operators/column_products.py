"""Compute pairwise column dot products of a tall sparse matrix over shared rows.

A self-join on row would emit every pair of cells in each row. Instead, each column uses one of two
strategies, chosen by its *co-occurrence count*: the total number of cells in the rows it occurs in.

- Short columns are hash-partitioned into blocks. A block receives the short-column cells of every
  row that contains one of its columns. Sums for a pair of short columns are therefore complete
  within the block and are filtered before the shuffle.
- Long columns co-occur with the same columns repeatedly, so their sums are smaller than their rows.
  Each row is sent to a single shard for all its long columns, and the partial sums are then merged.
  A pair with a long column is computed only in the shards, in one direction, and then mirrored.

As rows are added, more columns become long, so row replication to blocks has a bound that depends
only on the number of columns. So does row size, since a row has at most one cell per column.
"""

import math
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.joins import join_aggregate

_SUM_COLUMNS = ("shared", "product", "one_squares", "other_squares")
_PACKED_SCHEMA = (
    "one bigint, part bigint, is_long boolean, other array<bigint>, shared array<bigint>,"
    " product array<double>, one_squares array<double>, other_squares array<double>"
)
# A column is long if its average number of co-occurrences per column exceeds this threshold.
_MEETINGS = 32
# Sentinel block id for long columns, which are not assigned to a block.
_NO_BLOCK = -1
# Cosine similarities within this tolerance of the cutoff may be ties, so all of them are kept.
_TIE_TOLERANCE = 1e-8
# Odd constant for multiplicative hashing; spreads ids of any pattern across the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Exclusive upper bound of each Spark integer type.
_INTEGER_TYPE_LIMITS = {
    "tinyint": 2**7,
    "smallint": 2**15,
    "int": 2**31,
    "bigint": 2**63,
}


def column_products(
    cells: DataFrame,
    min_shared: int,
    nearest: int | None = None,
    block_cells: int = 4_000_000,
) -> DataFrame:
    """Return the column pairs (`one`, `other`) that share at least `min_shared` rows.

    `cells` has a unique bigint key (`row`, `column`) and a positive `value`; it is checkpointed to
    working storage. The result has the `shared` row count and, over those rows, the dot `product`
    and each side's sum of squares (`one_squares`, `other_squares`). If `nearest` is set, a pair may
    be pruned when `one` has that many neighbours with a higher cosine similarity.
    """
    pair = F.struct("one", "other", *_SUM_COLUMNS)
    mirrored = F.struct(
        F.col("other").alias("one"),
        F.col("one").alias("other"),
        "shared",
        "product",
        F.col("other_squares").alias("one_squares"),
        F.col("one_squares").alias("other_squares"),
    )
    output_pairs = F.when(F.col("is_long"), F.array(pair, mirrored)).otherwise(
        F.array(pair)
    )
    return (
        block_products(cells, min_shared, nearest, block_cells)
        .groupBy("one", "part", "is_long", "other")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .filter(F.col("shared") >= min_shared)
        .select(F.inline(output_pairs))
    )


def block_products(
    cells: DataFrame, min_shared: int, nearest: int | None, block_cells: int
) -> DataFrame:
    """Compute per-task sums for `column_products`: final for short columns, partial for long ones.

    The sums are packed into arrays for the shuffle and partitioned by `one` and `part`. `part` is
    a salt derived from `other` that splits a column with too many sums for one task. Pairs flagged
    `is_long` are emitted in one direction only.
    """
    cells = storage.checkpoint_by(cells.select("row", "column", "value"), "row")
    row_lengths = cells.groupBy("row").agg(F.count("*").alias("length"))
    column_stats = storage.materialize(
        join_aggregate(cells, row_lengths, ["row"])
        .groupBy("column")
        .agg(F.count("*").alias("cells"), F.sum("length").alias("met"))
        .filter(F.col("cells") >= min_shared)
    )
    num_columns = column_stats.count()
    cooccurrences = F.col("met")
    is_short = cooccurrences <= min(block_cells, _MEETINGS * num_columns)
    cells_in_blocks, cells_in_shards, max_cooccurrences = column_stats.agg(
        F.sum(F.when(is_short, cooccurrences)),
        F.least(F.sum("cells"), F.sum(F.when(is_short, 0).otherwise(cooccurrences))),
        F.zeroifnull(F.max(cooccurrences)),
    ).first()
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    num_blocks, num_shards = (
        max(math.ceil((n or 0) / block_cells), parallelism)
        for n in (cells_in_blocks, cells_in_shards)
    )
    num_parts = min(max_cooccurrences, num_shards * num_columns) // block_cells + 1

    # Spark only streams a group's batches if the function is annotated with these `typing` generics.
    def compute_products(
        key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        is_long = key[0].as_py() < num_shards
        products = (
            _multiply_columns(table, once=True)
            if is_long
            else _multiply_columns(table, min_shared, nearest)
        )
        return (
            _pack_sums(column_id, is_long, other_ids, sums, num_parts)
            for column_id, other_ids, sums in products
        )

    block = F.when(is_short, F.pmod(F.hash("column"), F.lit(num_blocks))).otherwise(
        _NO_BLOCK
    )
    assigned_cells = cells.join(
        column_stats.select("column", block.alias("_block")), "column"
    ).select(
        "row",
        _downcast_column(column_stats, "column"),
        _downcast_column(cells, "value"),
        "_block",
    )
    return (
        _replicate_rows_to_tasks(assigned_cells, num_shards)
        .repartitionById(num_shards + num_blocks, "task")
        .groupBy("task")
        .applyInArrow(compute_products, _PACKED_SCHEMA)
        .repartition("one", "part")
        .select(
            "one", "part", "is_long", F.inline(F.arrays_zip("other", *_SUM_COLUMNS))
        )
    )


def _downcast_column(df: DataFrame, name: str) -> Column:
    """Cast integers to the narrowest type that fits, to keep arrays small, and others to double."""
    if dict(df.dtypes)[name] not in _INTEGER_TYPE_LIMITS:
        return F.col(name).cast("double")
    low, high = (bound or 0 for bound in df.agg(F.min(name), F.max(name)).first())
    valid_types = (
        dtype
        for dtype, limit in _INTEGER_TYPE_LIMITS.items()
        if -limit <= low and high < limit
    )
    return F.col(name).cast(next(valid_types))


def _replicate_rows_to_tasks(cells: DataFrame, shards: int) -> DataFrame:
    """Copy each row to every `task` that owns one of its cells; shard ids precede block ids."""
    block = F.col("block")
    shard = F.pmod(F.xxhash64("row"), F.lit(shards))
    return (
        cells.groupBy("row")
        .agg(F.collect_list(F.struct("column", "value", "_block")).alias("cells"))
        .withColumn(
            "short", F.filter("cells", lambda cell: cell["_block"] != _NO_BLOCK)
        )
        .withColumn("block", F.explode(F.array_distinct("cells._block")))
        .withColumn(
            "cells",
            F.when(block == _NO_BLOCK, F.col("cells")).otherwise(F.col("short")),
        )
        .filter(F.size("cells") > 1)
        .select(
            F.when(block == _NO_BLOCK, shard)
            .otherwise(shards + block)
            .cast("int")
            .alias("task"),
            "cells.column",
            "cells.value",
            F.transform("cells._block", lambda cell_block: cell_block == block).alias(
                "is_own"
            ),
        )
    )


def _multiply_columns(
    table: pa.Table, min_shared: int = 1, nearest: int | None = None, once: bool = False
) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Yield pairwise sums one owned column at a time, keeping memory linear in the task's input.

    With `once`, a pair of columns both owned by the task is emitted only for the lower column id.
    """
    list_arrays = [
        table[name].combine_chunks() for name in ("column", "value", "is_own")
    ]
    column_ids, values, is_owned = (
        array.flatten().to_numpy(False) for array in list_arrays
    )
    values = values.astype(np.float64, copy=False)
    row_lengths = list_arrays[0].value_lengths().to_numpy()
    owned_indices = np.flatnonzero(is_owned)
    owned_indices = owned_indices[np.argsort(column_ids[owned_indices], kind="stable")]
    row_indices = np.searchsorted(row_lengths.cumsum(), owned_indices, "right")
    lengths = row_lengths[row_indices]
    ends = row_lengths.cumsum()[row_indices]
    unique_ids, inverse_indices = np.unique(column_ids, return_inverse=True)
    owned_ids, starts = np.unique(column_ids[owned_indices], return_index=True)

    for column_id, group in zip(
        owned_ids, np.split(np.arange(len(owned_indices)), starts[1:])
    ):
        spans = lengths[group]
        cell_indices = np.repeat(ends[group] - spans.cumsum(), spans) + np.arange(
            spans.sum()
        )
        if len(cell_indices) < len(unique_ids):
            other_ids, bins = np.unique(column_ids[cell_indices], return_inverse=True)
        else:
            other_ids, bins = unique_ids, inverse_indices[cell_indices]
        a, b = np.repeat(values[owned_indices[group]], spans), values[cell_indices]
        sums = [
            np.bincount(bins, terms, len(other_ids))
            for terms in (None, a * b, a * a, b * b)
        ]
        selected = np.flatnonzero(
            (sums[0] >= max(1, min_shared)) & (other_ids != column_id)
        )
        if once:
            is_other_owned = (
                owned_ids.take(np.searchsorted(owned_ids, other_ids), mode="clip")
                == other_ids
            )
            selected = selected[(~is_other_owned | (other_ids > column_id))[selected]]
        if nearest and len(selected) > nearest:
            cosines = sums[1][selected] / np.sqrt(sums[2][selected] * sums[3][selected])
            selected = selected[
                cosines >= np.partition(cosines, -nearest)[-nearest] - _TIE_TOLERANCE
            ]
        if len(selected):
            yield column_id, other_ids[selected].astype(np.int64), [
                array[selected] for array in sums
            ]


def _pack_sums(
    column_id: int,
    is_long: bool,
    other_ids: np.ndarray,
    sums: list[np.ndarray],
    num_parts: int,
) -> pa.RecordBatch:
    """Pack a column's sums into one row of arrays per part."""
    part_ids = (other_ids.astype(np.uint64) * _HASH_MULTIPLIER >> 32).astype(
        np.int64
    ) % num_parts
    order = np.argsort(part_ids, kind="stable")
    unique_parts, starts = np.unique(part_ids[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    list_arrays = [
        pa.ListArray.from_arrays(offsets, array[order]) for array in (other_ids, *sums)
    ]
    packed = [
        np.full_like(unique_parts, column_id),
        unique_parts,
        np.full(len(unique_parts), is_long),
        *list_arrays,
    ]
    return pa.record_batch(
        packed, names=["one", "part", "is_long", "other", *_SUM_COLUMNS]
    )
