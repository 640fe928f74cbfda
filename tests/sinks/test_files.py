"""Tests for the Parquet, CSV and JSON file sink."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, PySparkException

from feedmill import storage
from feedmill.sinks.files import write_files
from tests.comparing import collect_sorted_tuples
from tests.odd_dataset import EDGE_CASE_STRINGS


@pytest.mark.parametrize("file_format", ["Parquet", "CSV", "json"])
def test_values_round_trip(table, tmp_path, file_format):
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 678_901)
    rows = [(n, text, timestamp) for n, text in enumerate(EDGE_CASE_STRINGS)]
    source_df = table(rows, "n int, text string, at timestamp_ntz")
    if file_format == "CSV":
        rows = [(n, text or None, ts) for n, text, ts in rows]
    assert (
        collect_sorted_tuples(write_files(source_df, f"{tmp_path}/out", file_format))
        == rows
    )


def test_every_csv_file_starts_with_one_header_line(spark, tmp_path):
    write_files(
        spark.range(0, 2, 1, 2).selectExpr("id", "'x' AS b"), f"{tmp_path}/out", "csv"
    )
    contents = sorted(file.read_text() for file in tmp_path.glob("out/part-*"))
    assert contents == ["id,b\n0,x\n", "id,b\n1,x\n"]


@pytest.mark.parametrize(("kind", "value"), [("int", 1), ("string", " ")])
def test_single_column_csv_preserves_null_rows(table, tmp_path, kind, value):
    rows = [(None,), (None,), (value,)]
    assert (
        collect_sorted_tuples(
            write_files(table(rows, f"alone {kind}"), f"{tmp_path}/out", "csv")
        )
        == rows
    )


def test_unsupported_format_raises_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="orc"):
        write_files(spark.range(1), f"{tmp_path}/out", "orc")
    assert not list(tmp_path.iterdir())


def test_overwrite_requires_replace_flag_and_backs_up_previous_output(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    write_files(spark.range(1), output_dir)
    original_files = {file.name for file in tmp_path.glob("out/part-*")}
    with pytest.raises(AnalysisException, match="already exists"):
        write_files(spark.range(2), output_dir)

    assert collect_sorted_tuples(
        write_files(spark.range(5, 6), output_dir, replace=True)
    ) == [(5,)]
    assert {file.name for file in tmp_path.glob("_replaced/*/part-*")} == original_files


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    write_files(spark.range(1), output_dir)
    failing_df = spark.range(9).filter(
        "assert_true(id < 8, 'stopped by the test') IS NULL"
    )
    with pytest.raises(PySparkException, match="stopped by the test"):
        write_files(failing_df, output_dir, replace=True)
    assert collect_sorted_tuples(spark.read.parquet(output_dir)) == [(0,)]


def test_overwrite_rolls_back_if_move_from_staging_fails(spark, tmp_path, monkeypatch):
    def fail_staging_move(spark, source: str, target: str) -> None:
        if "_incoming" in source:
            raise OSError("stopped by the test")
        original_move(spark, source, target)

    output_dir = str(tmp_path / "out")
    original_move = storage.move
    write_files(spark.range(1), output_dir)
    monkeypatch.setattr(storage, "move", fail_staging_move)
    with pytest.raises(OSError, match="stopped"):
        write_files(spark.range(5), output_dir, replace=True)
    assert spark.read.parquet(output_dir).count() == 1
