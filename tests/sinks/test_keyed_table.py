"""Tests for KeyedTable upserts."""

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from feedmill.sinks.keyed_table import KeyedTable
from tests.comparing import collect_sorted_tuples

SCHEMA = "id int, name string, line_no bigint"


@pytest.fixture
def stored(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["id"])


def test_upsert_applies_latest_batch_and_ignores_replayed_batch(stored, table):
    assert collect_sorted_tuples(stored.read()) == []
    stored.upsert(table([(1, "a", 9), (None, "b", 9)], SCHEMA), batch_no=0)
    stored.upsert(table([(1, None, 1), (2, "c", 1)], SCHEMA), batch_no=1)
    stored.upsert(table([(1, "again", 1)], SCHEMA), batch_no=1)
    assert collect_sorted_tuples(stored.read()) == [
        (None, "b", 9),
        (1, None, 1),
        (2, "c", 1),
    ]


def test_precedence_column_overrides_batch_order(stored, table):
    stored = replace(stored, precedence="line_no")
    assert stored.highest_precedence() == 0
    for row in [(1, "new", 9), (1, "old", 2), (1, "new", 9)]:
        stored.upsert(table([row], SCHEMA))
    assert collect_sorted_tuples(stored.read()) == [(1, "new", 9)]
    assert stored.highest_precedence() == 9


def test_compaction_preserves_current_rows_and_reads_skip_older_batches(stored, table):
    stored = replace(stored, compact_every=2)
    for row in [
        (1, "a", 1, False),
        (2, "b", 2, False),
        (1, None, 3, True),
        (3, "c", 4, False),
    ]:
        stored.upsert(table([row], f"{SCHEMA}, gone boolean"), delete_if="gone")
    assert collect_sorted_tuples(stored.read()) == [(2, "b", 2), (3, "c", 4)]
    scanned_dirs = {file.split("/")[-2] for file in stored.read().inputFiles()}
    assert scanned_dirs == {"0000000002_full", "0000000003_changes"}


def test_uncommitted_write_is_ignored_and_can_be_retried(stored, table, tmp_path):
    stored.upsert(table([(1, "partial", 1)], SCHEMA))
    (tmp_path / "0000000000_changes" / "_SUCCESS").unlink()
    assert not stored.holds(0) and collect_sorted_tuples(stored.read()) == []

    stored.upsert(table([(2, "whole", 2)], SCHEMA), batch_no=0)
    assert collect_sorted_tuples(stored.read()) == [(2, "whole", 2)]
