"""Helpers for inspecting job results and query plans, and comparing results against DuckDB."""

import math
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from feedmill import storage
from feedmill.sources.tables import literal_table


def connect(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the dataset."""
    connection = duckdb.connect()
    for table_path in Path(dataset_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def query(dataset_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against a dataset and return the rows as dictionaries."""
    with connect(dataset_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as plain dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: list[str]
) -> list:
    """Apply a column function to each string and return the results in input order."""
    df = literal_table(spark, [(text,) for text in texts], "text string")
    return [
        row["result"]
        for row in collect_dicts(df.select(column_fn(df.text).alias("result")))
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute a DataFrame and return its total uncompressed shuffle size in bytes."""
    return sum(
        node.metrics().apply("dataSize").value() for node in _find_shuffle_exchanges(df)
    )


def get_shuffled_columns(df: DataFrame) -> list[str]:
    """Execute a DataFrame and list each column name once per shuffle that includes it."""
    return [
        name
        for node in _find_shuffle_exchanges(df)
        for name in node.schema().fieldNames()
    ]


def _find_shuffle_exchanges(df: DataFrame) -> list:
    def visit(node) -> list:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return visit(node.plan())
        exchanges = [node] if node_type == "ShuffleExchangeExec" else []
        return exchanges + [
            exchange
            for i in range(children.size())
            for exchange in visit(children.apply(i))
        ]

    df.collect()
    return visit(df._jdf.queryExecution().executedPlan())


def capture_checkpoint_plans(monkeypatch) -> list[str]:
    """Patch `storage.materialize` and return a list that collects each later call's final plan."""
    plans = []
    original_materialize = storage.materialize

    def capture_and_materialize(df: DataFrame, **options: str) -> DataFrame:
        plans.append(get_executed_plan(df))
        return original_materialize(df, **options)

    monkeypatch.setattr(storage, "materialize", capture_and_materialize)
    return plans


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows are equal, ignoring order and small floating-point differences."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, dataset_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    with connect(dataset_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def _row_sort_key(row: dict) -> list[str]:
    return [f"{v + 0.0:.6e}" if isinstance(v, float) else repr(v) for v in row.values()]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-15)
    return actual == expected
