"""Tests for dimension lookups, broadcast joins and skewed joins."""

import pytest
from pyspark.sql import functions as F

from feedmill.operators import joins
from tests.comparing import get_executed_plan, collect_sorted_tuples


def test_missing_join_key_returns_null_or_raises_in_strict_mode(table):
    fact_df = table([(1,), (3,)], "id int")
    dim_df = table([(1, "a"), (2, "b")], "id int, name string")
    assert collect_sorted_tuples(joins.join_dimension(fact_df, dim_df, "id")) == [
        (1, "a"),
        (3, None),
    ]
    with pytest.raises(joins.MissingKeyError, match="id 3"):
        joins.join_dimension(fact_df, dim_df, "id", strict=True)


@pytest.mark.parametrize(
    ("excess", "join"), [(0, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcasts_only_within_size_threshold(spark, configure, excess, join):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    right_df = joins.broadcast_if_small(
        spark.range(5), joins.BROADCAST_BYTES // 16 + excess
    )
    assert join in get_executed_plan(spark.range(9).join(right_df, "id"))


def test_string_columns_fit_broadcast_only_with_bounded_size(table):
    schema = table([], "word string, uses bigint").schema
    assert joins.fits_broadcast(schema, 10, text_bytes=1000)
    assert not joins.fits_broadcast(schema, 10)
    assert not joins.fits_broadcast(schema, 10, text_bytes=joins.BROADCAST_BYTES)


def test_join_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(20_000).withColumn("key", F.expr("if(id % 10 = 0, id, 1)"))
    counts_df = df.groupBy("key").count()

    joined_df = joins.join_aggregate(df, counts_df, ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert "skew=true" not in get_executed_plan(df.join(counts_df, "key"))
    assert collect_sorted_tuples(joined_df.groupBy("count").count()) == [
        (1, 2_000),
        (18_000, 18_000),
    ]
