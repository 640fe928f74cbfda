"""Smoke tests that use real extracts to show how snapshots behave on a given catalog and storage.

They publish to a new database in the scratch area, so live snapshots are never affected.
"""

from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators.reconcile import reconcile
from feedmill.plans.snapshots.extracts import ACCOUNTS, accounts_copy, read_extracts
from feedmill.plans.snapshots.loads import published_rows
from feedmill.sinks.snapshot import Run, Snapshot

_IDENTITY_PROPERTIES = (
    "classification",
    "source_type",
    "source_table_name",
    "source_connection",
    "skip_header_lines",
    "created_by_job",
    "created_by_run",
    "table_version",
    "last_updated_by_job",
    "last_updated_by_run",
)
_TIMING_PROPERTIES = ("transform_time", "completed_on")


def snapshot_restart_after_failure(spark: SparkSession, path: str) -> DataFrame:
    """Simulate an initial load and a refresh failing between write and publish, and retry each.

    Returns the rows visible to readers of the snapshot table after each of the four attempts.
    """
    snapshot = accounts_copy(spark, None, None)
    extracts = read_extracts(spark, path)
    oldest = extracts[min(extracts)]
    latest = extracts[max(extracts)]
    attempts = [
        (action, df)
        for df in (oldest, latest)
        for action in (snapshot.write, snapshot.load)
    ]

    results = []
    for attempt, (action, df) in enumerate(attempts, start=1):
        action(df, ACCOUNTS, Run("restart_drill", f"attempt-{attempt}"))
        if snapshot.published_version() is not None:
            results.append(
                published_rows(snapshot).withColumn("attempt", F.lit(attempt))
            )
    return reduce(DataFrame.unionByName, results).select(
        "attempt", "table_version", "account_id", "holder", "balance"
    )


def snapshot_run_properties(
    spark: SparkSession,
    path: str,
    loading_job: str = "nightly",
    auditing_job: str = "audit",
) -> DataFrame:
    """Create a CSV snapshot, refresh it and update its run metadata; return a summary per step."""
    snapshot = replace(accounts_copy(spark, None, None), file_format="CSV")
    extracts = read_extracts(spark, path)

    summaries = []
    for run_id, extract_no in (("r1", min(extracts)), ("r2", max(extracts))):
        snapshot.load(extracts[extract_no], ACCOUNTS, Run(loading_job, run_id))
        summaries.append(_build_run_summary(snapshot, run_id))
    snapshot.record_run(Run(auditing_job, "r3"), started_at=datetime.now(UTC))
    summaries.append(_build_run_summary(snapshot, "r3"))
    return reduce(DataFrame.unionByName, summaries)


def snapshot_reconciliation(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Publish the latest extract as `file_format` and report which columns round-trip unchanged."""
    snapshot = replace(accounts_copy(spark, None, None), file_format=file_format)
    extracts = read_extracts(spark, path)
    source = extracts[max(extracts)]
    snapshot.load(source, ACCOUNTS, Run("format_drill", file_format))
    return reconcile(source, snapshot.read(), "account_id")


def _build_run_summary(snapshot: Snapshot, run_id: str) -> DataFrame:
    properties = snapshot.properties()
    return snapshot.read().agg(
        F.lit(run_id).alias("run_id"),
        *(F.lit(properties[name]).alias(name) for name in _IDENTITY_PROPERTIES),
        F.count("*").alias("row_count"),
        *(F.lit(properties[name]).alias(name) for name in _TIMING_PROPERTIES),
    )
