"""Track account changes between consecutive extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.changes import history_changes, version_diff
from feedmill.plans.snapshots.extracts import EXTRACT_TABLE, extract_numbers
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.sources.tables import read_table

_KEY = "account_id"
_COMMON_COLUMNS = (
    "org_id",
    "holder",
    "plan_name",
    "balance",
    "is_active",
    "opened_on",
    "updated_at",
    "remark",
    "fax",
)
_TRACKED_COLUMNS = ("org_id", "plan_name", "balance", "is_active")


def snapshot_version_diff(spark: SparkSession, path: str) -> DataFrame:
    """List the accounts inserted, updated and deleted between consecutive extracts."""
    extracts = read_table(spark, path, EXTRACT_TABLE)
    return version_diff(
        extracts, _KEY, "extract_no", extract_numbers(extracts), _COMMON_COLUMNS
    )


def snapshot_row_history(
    spark: SparkSession, path: str, folder: str | None = None
) -> DataFrame:
    """Merge extracts one at a time into an SCD Type 2 account history table.

    `valid_from` is inclusive; `valid_to` is exclusive, and null for current rows. Only changes are
    written, and previously merged extracts are skipped. A late-arriving extract is backfilled
    between the adjacent extracts, which do not need to be redelivered.
    """
    extracts = read_table(spark, path, EXTRACT_TABLE)
    validity_cols = [
        F.lit(None).cast("int").alias(name) for name in ("valid_from", "valid_to")
    ]
    history = KeyedTable(
        spark,
        folder or storage.new_scratch_path(spark, "account-history"),
        extracts.select(_KEY, *validity_cols, *_TRACKED_COLUMNS).schema,
        [_KEY, "valid_from"],
    )
    merged = set(map(int, storage.children(spark, f"{history.folder}/_merged")))
    # A previous run may have failed after merging an extract but before writing its marker.
    bounds = history.read().select(
        F.explode(F.array("valid_from", "valid_to")).alias("extract_no")
    )
    merged.update(extract_numbers(bounds.dropna()))
    for extract_no in sorted(set(extract_numbers(extracts)) - merged):
        extract = extracts.filter(F.col("extract_no") == extract_no)
        next_no = min((n for n in merged if n > extract_no), default=None)
        changes = history_changes(
            history.read(), extract, extract_no, next_no, _KEY, _TRACKED_COLUMNS
        )
        history.upsert(changes, delete_if="obsolete")
        storage.make_folder(spark, f"{history.folder}/_merged/{extract_no}")
    return history.read()
