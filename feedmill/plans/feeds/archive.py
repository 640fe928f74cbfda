"""Archive delivered text files in a line table that preserves their arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.decoding import UTF_8
from feedmill.session import defaulting_to
from feedmill.sinks.files import add_partition, write_files
from feedmill.sources import lines, rejects

_RUN_PREFIX = "first_line_no="
_FILE_SCHEMA = "file_name string, last_line_no bigint"


def archive_deliveries(
    spark: SparkSession, path: str, line_table: str, files_at_once: int = 10_000
) -> DataFrame:
    """Append new files under `path` to the line table, continuing from its last line number.

    Each batch of up to `files_at_once` files is committed atomically, so an interrupted run can be
    restarted. Files are identified by name and must be complete when they land under `path`.
    """
    _validate_table_name(line_table)
    delivered = spark.read.load(path, "binaryFile").filter("length > 0")
    delivered = delivered.select(
        F.col("_metadata.file_path").alias("file_name"), "path"
    )
    while True:
        archived = _archived_files(spark, line_table)
        batch = (
            delivered.join(archived, "file_name", "left_anti")
            .sort("file_name")
            .take(files_at_once)
        )
        if batch:
            last_line_no = archived.agg(F.zeroifnull(F.max("last_line_no"))).first()[0]
            _append_files(
                spark,
                [storage.escape_glob(file.path) for file in batch],
                line_table,
                last_line_no,
            )
        if len(batch) < files_at_once:
            return lines.read_line_table(spark, line_table)


def transcode_feed(
    spark: SparkSession,
    path: str,
    line_table: str,
    encoding: str = UTF_8,
    feed: str = "text_lines",
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Store text files of a declared encoding as a line table, which every job can read.

    A line that is not valid in the encoding is quarantined with its bytes or, if strict, fails the
    job before anything is stored. No character is replaced or dropped.
    """
    _validate_table_name(line_table)
    raw_lines = lines.strip_trailing_cr(lines.read_text_files(spark, [path], encoding))
    parsed = raw_lines.withColumn("reason", rejects.get_decoding_error(raw_lines))
    reject_handler = rejects.RejectHandler(feed, quarantine, strict, encoding)
    decoded = reject_handler.select(parsed, ["line_no", "file_name", "line"])
    return write_files(decoded, line_table, replace=True)


def _validate_table_name(line_table: str) -> None:
    if not lines.is_line_table(line_table):
        raise ValueError(
            f"the name of a line table must end in .parquet, unlike {line_table}"
        )


def _append_files(
    spark: SparkSession, files: list[str], line_table: str, last_line_no: int
) -> None:
    """Count the lines in each input split, then append them with their line numbers."""
    # Both passes must use the same file splits, even if executors are added or removed in between.
    split_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with defaulting_to(spark, split_conf):
        raw_lines = lines.read_text_files(spark, files).drop(lines.UNDECODABLE)
        new_lines = lines.positions_to_line_numbers(
            raw_lines, lines.compute_split_stats(raw_lines)
        )
        new_lines = new_lines.withColumn("line_no", F.col("line_no") + last_line_no)
        add_partition(new_lines, f"{line_table}/{_RUN_PREFIX}{last_line_no + 1}")


def _archived_files(spark: SparkSession, line_table: str) -> DataFrame:
    """Update and return the archive's file manifest, scanning only partitions not yet listed."""
    manifest_path = f"{line_table}/_files/list"
    storage.make_folder(spark, manifest_path)
    partitions = {
        name
        for name in storage.children(spark, line_table)
        if name.startswith(_RUN_PREFIX)
    }
    for partition in partitions.difference(storage.children(spark, manifest_path)):
        by_file = lines.read_line_table(spark, f"{line_table}/{partition}").groupBy(
            "file_name"
        )
        add_partition(
            by_file.agg(F.max("line_no").alias("last_line_no")),
            f"{manifest_path}/{partition}",
        )
    return spark.read.schema(_FILE_SCHEMA).parquet(manifest_path)
