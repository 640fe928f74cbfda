"""Apply user-defined Python functions to rows, for logic that Spark built-ins cannot express.

Rows are transferred as Arrow batches. Prefer built-in expressions, which are several times faster.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_ROWS_PER_BATCH = 10_000
_NUMPY_COMPATIBLE_TYPES = (pa.int32(), pa.int64(), pa.float64(), pa.string())


def map_row_stream(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through `transform` as tuples, buffering one batch at a time."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*map(_fast_to_pylist, batch.columns))
        )
        for chunk in batched(transform(rows), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def _fast_to_pylist(column: pa.Array) -> list:
    """Convert to a list like `to_pylist`, but ten times as fast for common types without nulls."""
    if column.null_count == 0:
        if pa.types.is_list(column.type):
            items = _fast_to_pylist(column.values)
            return [
                items[start:end]
                for start, end in pairwise(_fast_to_pylist(column.offsets))
            ]
        if column.type in _NUMPY_COMPATIBLE_TYPES:
            return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: StructType | str
) -> DataFrame:
    """Call `func` with each row's values to produce zero or more tuples matching `schema`."""
    return map_row_stream(
        df, lambda rows: (result for row in rows for result in func(*row)), schema
    )


def reduce_by_key(
    df: DataFrame,
    key_col: str,
    value_col: str,
    merge: Callable[[Any, Any], Any],
    keys_in_memory: int = 200_000,
) -> DataFrame:
    """Reduce the values for each key with an associative and commutative `merge` function.

    Each task first runs a map-side combine, buffering at most `keys_in_memory` keys, so work on a
    hot key is spread across tasks. Partial results are then sorted by key and merged as a stream.
    """

    def merge_locally(pairs: Iterator[tuple]) -> Iterator[tuple]:
        merged = {}
        for key, value in pairs:
            merged[key] = merge(merged[key], value) if key in merged else value
            if len(merged) >= keys_in_memory:
                yield from merged.items()
                merged = {}
        yield from merged.items()

    def merge_sorted(pairs: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(pairs, key=itemgetter(0)):
            yield key, reduce(merge, map(itemgetter(1), group))

    pairs = df.select(key_col, value_col)
    schema = pairs.schema.toNullable()
    partial = map_row_stream(pairs, merge_locally, schema)
    return map_row_stream(
        partial.repartition(key_col).sortWithinPartitions(key_col), merge_sorted, schema
    )
