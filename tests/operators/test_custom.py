"""Tests for operators that run Python code in Spark tasks."""

import operator

from pyspark.sql import functions as F

from feedmill.operators.custom import flat_map_rows, reduce_by_key
from tests.comparing import collect_sorted_tuples


def test_flat_map_rows_emits_zero_or_more_rows_and_preserves_values(table):
    data = [(0, "a", [1.5], 1), (1, "é", [], None), (2, "", [None, 2.0], 2**63 - 1)]
    df = table(data, "n int, text string, items array<double>, big bigint").coalesce(1)
    repeated_df = flat_map_rows(df, lambda *row: [row] * row[0], df.schema)
    assert collect_sorted_tuples(repeated_df) == [data[1], data[2], data[2]]


def test_reduce_by_key_with_hot_key_and_limited_memory(spark):
    df = spark.range(900).select(
        F.expr("if(id % 3 = 0, NULL, id % 50)").alias("key"), "id"
    )
    reduced_df = reduce_by_key(df, "key", "id", operator.add, keys_in_memory=4)
    assert collect_sorted_tuples(reduced_df) == collect_sorted_tuples(
        df.groupBy("key").sum("id")
    )
