"""Reconcile two tables using column checksums, without shuffling either table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.arithmetic import decimal_sum
from feedmill.functions.quoting import quote_name


def reconcile(source_df: DataFrame, copy_df: DataFrame, key: str) -> DataFrame:
    """Return, per `column_name`, each side's non-null count and whether the two sides match.

    A column's checksum is the sum of its value hashes, each including the row's `key`. It is
    independent of row order but detects values that are missing, duplicated, modified or moved to
    another key. The count is null on a side that lacks the column.
    """
    source_checksums = _checksums(source_df, key, "source")
    copy_checksums = _checksums(copy_df, key, "copy")
    return source_checksums.join(copy_checksums, "column_name", "full").select(
        "column_name",
        F.col("source.values").alias("source_values"),
        F.col("copy.values").alias("copy_values"),
        F.col("source").eqNullSafe(F.col("copy")).alias("is_equal"),
    )


def _checksums(df: DataFrame, key: str, side: str) -> DataFrame:
    summaries = []
    for name in df.columns:
        value = F.col(quote_name(name))
        checksum = decimal_sum(
            F.when(value.isNotNull(), F.xxhash64(quote_name(key), value))
        )
        summary = F.struct(F.count(value).alias("values"), checksum.alias("checksum"))
        summaries.append(
            F.struct(F.lit(name).alias("column_name"), summary.alias(side))
        )
    return df.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))
