"""Watermark-based incremental loads that keep a table current between full snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.plans.snapshots.extracts import read_extracts
from feedmill.sinks.keyed_table import KeyedTable


def load_increment(df: DataFrame, key: str, stamp: str, folder: str) -> DataFrame:
    """Upsert the rows whose `stamp` is null or after the bookmark, and return the full table.

    The bookmark is the high-water mark of `stamp`. It advances only after the rows are written, so
    a failed run is safe to retry. Deletes and updates that do not advance `stamp` are not detected.
    """
    spark = df.sparkSession
    bookmark = F.col("bookmark")
    target = KeyedTable(spark, f"{folder}/table", df.schema, [key])
    bookmark_schema = df.select(
        F.lit(stamp).alias("column"), F.col(stamp).alias("bookmark")
    ).schema
    bookmarks = KeyedTable(
        spark, f"{folder}/bookmark", bookmark_schema, ["column"], "bookmark"
    )

    # Collect the bookmark as a string to avoid time zone conversion in Python.
    if previous := bookmarks.read().select(bookmark.cast("string")).first():
        is_newer = F.col(stamp) > F.lit(previous[0]).cast(
            bookmark_schema["bookmark"].dataType
        )
        df = df.filter(is_newer | F.isnull(stamp))
    if not df.inputFiles():
        # A live database could receive newer rows between the upsert and computing the bookmark.
        df = storage.materialize(df)
    target.upsert(df)
    bookmarks.upsert(
        df.agg(F.lit(stamp).alias("column"), F.max(stamp).alias("bookmark")).dropna()
    )
    return target.read()


def incremental_table_load(
    spark: SparkSession, source_table: str, key: str, stamp: str, folder: str
) -> DataFrame:
    """Incrementally load the rows of a catalog table that were updated since the last run.

    The predicate on `stamp` is pushed down, so a source database returns only the matching rows.
    """
    return load_increment(spark.table(source_table), key, stamp, folder)


def accounts_incremental_load(
    spark: SparkSession, path: str, folder: str | None = None
) -> DataFrame:
    """Incrementally load each new accounts extract, recording its number in `loaded_from`."""
    folder = folder or storage.new_scratch_path(spark, "accounts")
    extracts = read_extracts(spark, path)
    for extract_no, extract in extracts.items():
        df = extract.withColumn("loaded_from", F.lit(extract_no))
        processed = map(int, storage.children(spark, f"{folder}/extracts"))
        is_current = all(n <= extract_no for n in processed)
        accounts = load_increment(
            df.filter(F.lit(is_current)), "account_id", "updated_at", folder
        )
        storage.make_folder(spark, f"{folder}/extracts/{extract_no}")
    return accounts
