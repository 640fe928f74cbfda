"""Dimension table lookups and joins that are robust to key skew."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

BROADCAST_BYTES = 64 * 2**20

_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, VariantType)


class MissingKeyError(LookupError):
    """Raised by a strict lookup when a key is missing from the dimension table."""


def broadcast_if_small(
    df: DataFrame, max_rows: int, text_bytes: int | None = None
) -> DataFrame:
    """Add a broadcast hint if `df` is known to fit in `BROADCAST_BYTES`; else let Spark choose.

    With variable-length columns such as strings, arrays or maps, the size is known only if
    `text_bytes` gives an upper bound on their total size.
    """
    return F.broadcast(df) if fits_broadcast(df.schema, max_rows, text_bytes) else df


def fits_broadcast(
    schema: StructType, max_rows: int, text_bytes: int | None = None
) -> bool:
    """Return whether `max_rows` rows of `schema` are known to fit in `BROADCAST_BYTES`."""
    _, *types = _field_types(schema)
    if text_bytes is None and any(
        isinstance(dtype, _VARIABLE_LENGTH_TYPES) for dtype in types
    ):
        return False
    words_per_row = 1 + sum(
        3 if isinstance(dtype, StructType | DecimalType) else 1 for dtype in types
    )
    return 8 * words_per_row * max_rows + (text_bytes or 0) <= BROADCAST_BYTES


def _field_types(data_type: DataType) -> Iterator[DataType]:
    yield data_type
    for field in data_type if isinstance(data_type, StructType) else ():
        yield from _field_types(field.dataType)


def join_dimension(
    df: DataFrame, dimension: DataFrame, key: str, strict: bool = False
) -> DataFrame:
    """Left join a dimension table that is unique on `key`; unmatched rows get nulls.

    In strict mode, a missing key raises `MissingKeyError` eagerly. Spark broadcasts the dimension
    if its measured size allows and shuffles it otherwise.
    """
    if strict and (unmatched_row := df.join(dimension, key, "left_anti").first()):
        raise MissingKeyError(f"no entry for {key} {unmatched_row[key]}")
    return df.join(dimension, key, "left")


def join_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    on: Column | None = None,
) -> DataFrame:
    """Join `df` to an aggregate grouped by the same `keys`, splitting hot keys across tasks.

    A plain join would reuse the aggregate's partitions, which adaptive query execution (AQE) can
    neither measure nor split. After repartitioning, the aggregate is broadcast if it is small at
    runtime. Otherwise the join shuffles it, and AQE splits the skewed partitions.

    Pass a join condition as `on` if the keys can be derived from `df` but are not columns of it.
    """
    return df.join(
        agg_df.repartition(F.xxhash64(*keys)), list(keys) if on is None else on, how
    )
