"""Report snapshot status and plan the next run using only a catalog listing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.parsing import integer
from feedmill.plans.snapshots.naming import (
    SOURCE_PREFIX,
    TARGET_PREFIX,
    sources,
    with_job_index,
)
from feedmill.sinks.files import FORMATS
from feedmill.sinks.snapshot import TEMP_PREFIX
from feedmill.sources.tables import read_table

_CATALOG_TABLE = "catalog_entries"


def snapshot_run_plan(
    spark: SparkSession,
    path: str,
    job_count: int = 7,
    folder: str = "lake",
    source_prefix: str = SOURCE_PREFIX,
    target_prefix: str = TARGET_PREFIX,
    temp_prefix: str = TEMP_PREFIX,
) -> DataFrame:
    """Return the assigned job, target table, next version and output path for each source table.

    `next_action` is `create`, `refresh`, or `error` if the snapshot's version cannot be parsed.
    """
    listing = read_table(spark, path, _CATALOG_TABLE)
    targets = listing.select(
        F.col("table_name").alias("target_table"),
        F.lit(True).alias("exists"),
        (integer(F.col("table_version")) + 1).cast("string").alias("following"),
    )
    is_new = F.col("exists").isNull()
    target = F.col("target_table")
    next_version = F.when(is_new, "0").otherwise(F.col("following"))
    next_action = (
        F.when(is_new, "create")
        .when(next_version.isNull(), "error")
        .otherwise("refresh")
    )
    next_path = F.concat(
        F.lit(f"{folder}/"), target, F.lit("/version_"), next_version, F.lit("/")
    )
    return (
        with_job_index(sources(listing, source_prefix, target_prefix), job_count)
        .join(targets, "target_table", "left")
        .select(
            "source_table",
            "job_index",
            target,
            F.concat(F.lit(temp_prefix), target).alias("temp_table"),
            next_action.alias("next_action"),
            next_version.alias("next_version"),
            next_path.alias("next_path"),
        )
    )


def catalog_schema_drift(
    spark: SparkSession,
    path: str,
    source_prefix: str = SOURCE_PREFIX,
    target_prefix: str = TARGET_PREFIX,
) -> DataFrame:
    """List the columns that the next refresh will add, remove or retype in each snapshot.

    Types are compared case-insensitively. For duplicate column names, the last entry is used.
    """
    listing = read_table(spark, path, _CATALOG_TABLE)
    targets = listing.select("table_name", "column_list").toDF(
        "target_table", "copied_list"
    )
    source_cols = F.coalesce("column_list", F.array())
    target_cols = F.coalesce("copied_list", F.array())
    entries = (
        sources(listing, source_prefix, target_prefix)
        .join(targets, "target_table")
        .filter(source_cols != target_cols)
        .select(
            "target_table",
            "source_table",
            F.size(source_cols).alias("source_entries"),
            F.posexplode(F.concat(source_cols, target_cols)).alias("position", "entry"),
        )
        .filter(F.col("entry.col_name").isNotNull())
    )

    def last_entry(condition: Column) -> Column:
        return F.max_by("entry", F.when(condition, F.col("position")))

    is_source = F.col("position") < F.col("source_entries")
    source_type = F.col("source.col_type")
    target_type = F.col("copy.col_type")
    is_same_type = source_type.eqNullSafe(target_type) | F.lower(
        source_type
    ).eqNullSafe(F.lower(target_type))
    change_kind = (
        F.when(F.col("copy").isNull(), "added")
        .when(F.col("source").isNull(), "removed")
        .when(~is_same_type, "retyped")
    )
    return (
        entries.groupBy(
            "target_table", "source_table", F.col("entry.col_name").alias("col_name")
        )
        .agg(
            last_entry(is_source).alias("source"), last_entry(~is_source).alias("copy")
        )
        .select(
            "source_table",
            "col_name",
            change_kind.alias("change_kind"),
            source_type.alias("source_type"),
            target_type.alias("target_type"),
        )
        .filter(F.col("change_kind").isNotNull())
    )


def catalog_copy_faults(
    spark: SparkSession,
    path: str,
    source_prefix: str = SOURCE_PREFIX,
    target_prefix: str = TARGET_PREFIX,
    temp_prefix: str = TEMP_PREFIX,
) -> DataFrame:
    """List the snapshots that fail health checks, with one row per `fault`.

    `no source` means the snapshot is orphaned and will never be refreshed. `wrong folder` means its
    storage path does not match its recorded version. `unfinished load` means a later version was
    staged but not published.
    """
    listing = read_table(spark, path, _CATALOG_TABLE)
    name = F.col("table_name")
    version = integer(F.col("table_version"))
    mapping = sources(listing, source_prefix, target_prefix).select(
        "source_table", "target_table"
    )
    staged = listing.select(name.alias("temp_table"), version.alias("opened_version"))
    checks = {
        "no source": F.isnull("source_table"),
        "unknown format": ~F.lower(F.coalesce("classification", F.lit(""))).isin(
            *FORMATS
        ),
        "unreadable version": version.isNull(),
        "wrong folder": ~F.coalesce("storage_path", F.lit("")).endswith(
            F.concat(F.lit("/version_"), version.cast("string"), F.lit("/"))
        ),
        "unfinished load": F.col("opened_version") > version,
    }
    faults = F.array_compact(
        F.array(*(F.when(failed, fault) for fault, failed in checks.items()))
    )
    return (
        listing.filter(name.startswith(target_prefix))
        .join(mapping, name == F.col("target_table"), "left")
        .join(staged, F.concat(F.lit(temp_prefix), name) == F.col("temp_table"), "left")
        .select(name.alias("target_table"), F.explode(faults).alias("fault"))
    )
