"""Find and drop the fields that are null in every row, at any nesting depth.

A *leaf* is a field with no nested fields, identified by its path. Structs and arrays of structs
are traversed recursively; a map is a leaf, since its keys are data.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from feedmill.functions.quoting import quote_name

LeafPath = tuple[str, ...]

_HEAD_ROWS = 1_000


def list_leaves(data_type: DataType, path: LeafPath = ()) -> list[LeafPath]:
    """Return the paths of all leaf fields in schema order."""
    if isinstance(data_type, ArrayType):
        return list_leaves(data_type.elementType, path)
    if isinstance(data_type, StructType):
        return [
            leaf for f in data_type for leaf in list_leaves(f.dataType, (*path, f.name))
        ]
    return [path]


def count_non_null(
    df: DataFrame, leaves: Sequence[LeafPath]
) -> tuple[int, dict[LeafPath, int]]:
    """Compute the total row count and the non-null row count of each given leaf in one pass."""
    total, *counts = df.agg(
        F.count("*"), *map(F.count_if, _non_null_conditions(df, leaves))
    ).first()
    return total, dict(zip(leaves, counts, strict=True))


def find_null_leaves(df: DataFrame) -> list[LeafPath]:
    """Return the leaves that are null in every row, or an empty list if there are no rows.

    Most fields have a non-null value within the first few rows. Only the remaining fields need a
    full scan, so a columnar source reads little more than its all-null columns.
    """
    leaves = list_leaves(df.schema)
    head = df.select(_non_null_conditions(df, leaves)).take(_HEAD_ROWS)
    candidates = [
        leaf for leaf, non_null in zip(leaves, zip(*head)) if not any(non_null)
    ]
    if not candidates or len(head) < _HEAD_ROWS:
        return candidates
    _, counts = count_non_null(df, candidates)
    return [leaf for leaf in candidates if not counts[leaf]]


def drop_leaves(
    df: DataFrame, to_drop: Collection[LeafPath], ignored_cols: Collection[str] = ()
) -> DataFrame:
    """Drop the given leaves and any structs left empty as a result.

    A file needs at least one field, so if every leaf outside `ignored_cols` would be dropped, the
    first of them is kept.
    """
    to_drop = set(to_drop)
    candidates = [
        leaf for leaf in list_leaves(df.schema) if leaf[0] not in ignored_cols
    ]
    if candidates and to_drop.issuperset(candidates):
        to_drop.remove(candidates[0])
    columns = {name: F.col(quote_name(name)) for name in df.columns}
    return df.select(_prune_struct_fields(columns, df.schema, (), to_drop))


def drop_null_fields(df: DataFrame) -> DataFrame:
    """Drop every field that is null in all rows. Empty strings, 0 and false count as values."""
    return drop_leaves(df, find_null_leaves(df))


def _non_null_conditions(df: DataFrame, leaves: Sequence[LeafPath]) -> list[Column]:
    return [
        _has_value(F.col(quote_name(name)), df.schema[name].dataType, subpath)
        for name, *subpath in leaves
    ]


def _has_value(column: Column, data_type: DataType, subpath: Sequence[str]) -> Column:
    if not subpath:
        return column.isNotNull()
    if isinstance(data_type, ArrayType):
        return F.exists(
            column, lambda item: _has_value(item, data_type.elementType, subpath)
        )
    return _has_value(column[subpath[0]], data_type[subpath[0]].dataType, subpath[1:])


def _prune_struct_fields(
    parent, struct: StructType, path: LeafPath, to_drop: set[LeafPath]
) -> list[Column]:
    return [
        _prune_column(parent[f.name], f.dataType, (*path, f.name), to_drop).alias(
            f.name
        )
        for f in struct
        if not to_drop.issuperset(list_leaves(f.dataType, (*path, f.name)))
    ]


def _prune_column(
    column: Column, data_type: DataType, path: LeafPath, to_drop: set[LeafPath]
) -> Column:
    if to_drop.isdisjoint(list_leaves(data_type, path)):
        return column
    if isinstance(data_type, ArrayType):
        item_type = data_type.elementType
        return F.transform(
            column, lambda item: _prune_column(item, item_type, path, to_drop)
        )
    return F.when(
        column.isNotNull(),
        F.struct(*_prune_struct_fields(column, data_type, path, to_drop)),
    )
