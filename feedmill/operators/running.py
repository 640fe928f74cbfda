"""Running sums, minima and maxima over groups too large for a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.quoting import quote_name, range_index_sql

_MAX_BLOCKS = 4096


def with_preceding_aggregates(
    df: DataFrame,
    *,
    block: Column,
    order: Column,
    columns: Mapping[str, str],
    keys: Sequence[str] = (),
    fold: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """For each `target: source` in `columns`, add the aggregate of `source` over preceding rows.

    Rows within a key are ordered by `block`, then `order`; the first row gets null. `fold` must be
    an aggregate function that can merge its own partial results, such as sum, min or max.

    A plain window would sort each key in a single task. Instead, each block is pre-aggregated to
    one row, only those rows are accumulated per key, and the result is prepended to the next block
    as a seed row, so the blocks of a key can be processed in parallel.
    """
    source_cols = list(dict.fromkeys(columns.values()))
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_is_row", order)
    preceding_rows = block_window.rowsBetween(*preceding_frame)

    blocked_df = df.withColumns({"_block": block, "_is_row": F.lit(True)})
    seed_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*(fold(name).alias(name) for name in source_cols))
        .withColumns({name: fold(name).over(preceding_blocks) for name in source_cols})
        .withColumn("_is_row", F.lit(False))
    )
    return (
        blocked_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            {
                target: fold(source).over(preceding_rows)
                for target, source in columns.items()
            }
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def quantile_block(df: DataFrame, column: str) -> Column:
    """Return a block index that splits an integer column into approximate quantile ranges.

    Blocks have similar row counts even if the values have gaps. The number of blocks is the
    session's shuffle partition count, capped at `_MAX_BLOCKS`.
    """
    num_blocks = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_BLOCKS
    )
    quantiles = F.expr(
        f"array({', '.join(f'{i / num_blocks}D' for i in range(num_blocks))})"
    )
    lower_bounds = (
        df.agg(F.percentile_approx(column, quantiles, 10 * num_blocks)).first()[0] or []
    )
    return F.expr(range_index_sql(quote_name(column), sorted(set(lower_bounds))[1:]))
