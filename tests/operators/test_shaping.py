"""Tests for dropping all-null fields and reconciling tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from feedmill.operators.null_fields import drop_null_fields
from feedmill.operators.reconcile import reconcile
from tests.comparing import collect_dicts, collect_sorted_tuples


@pytest.fixture
def texts(table):
    return table(
        [("7", "true", "x"), ("many", None, "y")], "n string, `a.b` string, rest string"
    )


def test_drops_null_fields_at_any_depth(table):
    df = table(
        [
            (
                "",
                None,
                {"kept": 0, "inner": {"gone": None}},
                [{"kept": False, "gone": None}, None],
            ),
            (None, None, None, None),
        ],
        "text string, gone int, s struct<kept: int, inner: struct<gone: int>>,"
        " a array<struct<kept: boolean, gone: int>>",
    )
    assert collect_dicts(drop_null_fields(df.withColumn("void", F.lit(None)))) == [
        {"text": "", "s": {"kept": 0}, "a": [{"kept": False}, None]},
        {"text": None, "s": None, "a": None},
    ]


def test_keeps_field_populated_only_in_last_row(spark):
    df = spark.range(5_000).selectExpr(
        "id", "if(id = 4999, 1, NULL) AS late", "NULL AS never"
    )
    assert drop_null_fields(df).columns == ["id", "late"]


def test_empty_table_keeps_schema_and_all_null_table_keeps_rows(table):
    assert drop_null_fields(table([], "a int, b int")).columns == ["a", "b"]
    assert collect_dicts(drop_null_fields(table([(None, None)], "a int, b int"))) == [
        {"a": None}
    ]


def test_reconcile_detects_missing_modified_and_swapped_values(table):
    schema = "id int, same string, lost int, altered string, swapped int"
    source_df = table(
        [(1, None, 1, "a", 1, 0), (2, "", 2, "b", 2, 0)], f"{schema}, dropped int"
    )
    target_df = table([(2, "", None, "b ", 1), (1, None, 1, "a", 2)], schema)
    assert collect_sorted_tuples(reconcile(source_df, target_df, "id")) == [
        ("altered", 2, 2, False),
        ("dropped", 2, None, False),
        ("id", 2, 2, True),
        ("lost", 2, 1, False),
        ("same", 1, 1, True),
        ("swapped", 2, 2, False),
    ]
