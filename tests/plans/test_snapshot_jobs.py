"""Tests for multi-table snapshot runs and the metadata recorded on their target tables."""

from datetime import datetime

import pytest
from feedmill.plans.snapshots import drills, history, incremental, listing, sql
from feedmill.sinks.keyed_table import KeyedTable
from tests.comparing import (
    assert_matches_sql,
    query,
    collect_dicts,
    collect_sorted_tuples,
)


def create_views(spark, database: str, **queries: str) -> None:
    for view_name, view_sql in queries.items():
        spark.sql(f"CREATE VIEW {database}.{view_name} AS {view_sql}")


def test_snapshot_records_table_properties_after_each_run(spark, odd):
    oldest_count, latest_count = (
        len(query(odd, sql_text))
        for sql_text in (sql.OLDEST_EXTRACT, sql.LATEST_EXTRACT)
    )
    records = sorted(
        collect_dicts(drills.snapshot_run_properties(spark, odd)),
        key=lambda r: r["run_id"],
    )
    assert all(
        record.pop("transform_time") and record.pop("completed_on")
        for record in records
    )

    static_properties = ("CSV", "JDBC", "accounts", "conn_main", "1", "nightly", "r1")
    assert [tuple(record.values()) for record in records] == [
        ("r1", *static_properties, "0", "nightly", "r1", oldest_count),
        ("r2", *static_properties, "1", "nightly", "r2", latest_count),
        ("r3", *static_properties, "1", "audit", "r3", latest_count),
    ]


def test_row_history_merge_is_idempotent(spark, odd, tmp_path):
    history.snapshot_row_history(spark, odd, str(tmp_path))
    rerun_df = history.snapshot_row_history(spark, odd, str(tmp_path))
    assert_matches_sql(rerun_df, sql.ROW_HISTORY, odd)


@pytest.mark.parametrize("runs", [[[0, 2, 3], [0, 1, 2, 3]], [[3], [0], [2], [1]]])
def test_row_history_is_independent_of_extract_arrival_order(
    spark, table, tmp_path, runs
):
    # Each account has a unique sequence across extracts: absent, or in one of two states.
    rows = [
        (n, extract_no, n // 3**extract_no % 3, "plan", None, True)
        for n in range(81)
        for extract_no in range(4)
    ]
    schema = "account_id bigint, extract_no int, org_id bigint, plan_name string, "
    extracts_df = table(
        [r for r in rows if r[2]], schema + "balance decimal(14,2), is_active boolean"
    )
    extracts_df.write.parquet(f"{tmp_path}/all/account_extracts.parquet")
    for run_no, extract_numbers in enumerate(runs):
        extracts_df.filter(extracts_df.extract_no.isin(extract_numbers)).write.parquet(
            f"{tmp_path}/{run_no}"
        )
        merged_df = history.snapshot_row_history(
            spark, f"{tmp_path}/{run_no}", f"{tmp_path}/table"
        )
    assert_matches_sql(merged_df, sql.ROW_HISTORY, f"{tmp_path}/all")


def test_incremental_load_upserts_newer_and_null_timestamp_rows_after_failure(
    table, tmp_path, monkeypatch
):
    def load(*rows: tuple) -> list[tuple]:
        timestamped_rows = [
            (*row, micros and datetime(2024, 1, 1, 0, 0, 0, micros))
            for *row, micros in rows
        ]
        source_df = table(
            timestamped_rows, "id int, name string, changed timestamp_ntz"
        )
        target_df = incremental.load_increment(
            source_df, "id", "changed", str(tmp_path)
        )
        return collect_sorted_tuples(target_df.drop("changed"))

    load((1, "a", 5), (2, "b", 4), (3, "c", None), (4, "vanishes", 1))
    second_batch = (
        (1, "same stamp", 5),
        (2, None, 6),
        (3, "unstamped", None),
        (5, "too old", 2),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        load(*second_batch)
    expected = [(1, "a"), (2, None), (3, "unstamped"), (4, "vanishes")]
    assert load(*second_batch) == load(*second_batch) == expected


def test_incremental_load_is_idempotent(spark, odd, tmp_path):
    incremental.accounts_incremental_load(spark, odd, str(tmp_path))
    rerun_df = incremental.accounts_incremental_load(spark, odd, str(tmp_path))
    assert_matches_sql(rerun_df, sql.INCREMENTAL_COPY, odd)


def test_catalog_validation_reports_each_snapshot_issue(spark, table, tmp_path):
    entries = [(f"src_{name}", None, None, None) for name in "abcd"] + [
        ("lake_a", "CSV", "/lake_a/version_1/", "1"),
        ("lake_b", "orc", "/lake_b/", "0"),
        ("lake_c", "json", "/lake_c/version_2/", "two"),
        ("lake_d", "json", "/lake_d/version_2/", "2"),
        ("temp_lake_d", "json", "/lake_d/version_3/", "3"),
        ("lake_e", "json", "/lake_e/version_0/", "0"),
    ]
    schema = "table_name string, classification string, storage_path string, table_version string"
    table(entries, schema).write.parquet(f"{tmp_path}/listing")
    assert collect_sorted_tuples(
        listing.catalog_copy_faults(spark, f"{tmp_path}/listing")
    ) == [
        ("lake_b", "unknown format"),
        ("lake_b", "wrong folder"),
        ("lake_c", "unreadable version"),
        ("lake_d", "unfinished load"),
        ("lake_e", "no source"),
    ]
