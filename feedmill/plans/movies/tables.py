"""Persisted rating and title tables for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.functions.dates import month_label, utc_timestamp_ntz, utc_day
from feedmill.functions.decoding import UTF_8
from feedmill.plans.movies.feed import RATINGS, TITLES, current_titles
from feedmill.sinks.files import write_files
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.sources import rejects
from feedmill.sources.deliveries import assign_ingestion_order
from feedmill.sources.lines import read_lines

_TITLE_SCHEMA = "movie_id bigint, title string, line_no bigint"


def ratings_typed_table(
    spark: SparkSession,
    path: str,
    folder: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert rating files into a typed table partitioned by rating month.

    Each run overwrites the whole table, so the job is idempotent.
    """
    epoch_seconds = F.col("rated_second")
    ratings = RATINGS.read_screened(spark, path, quarantine, strict).select(
        "user_id",
        "movie_id",
        "stars",
        utc_timestamp_ntz(epoch_seconds).alias("rated_at"),
        month_label(utc_day(epoch_seconds)).alias("rating_month"),
    )
    folder = folder or storage.new_scratch_path(spark, "ratings")
    return write_files(ratings, folder, partition_by=["rating_month"], replace=True)


def movie_title_upsert(
    spark: SparkSession,
    path: str,
    folder: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
    max_batches: int = 16,
    encoding: str = UTF_8,
) -> DataFrame:
    """Upsert title files into the current titles table in batches.

    The row with the highest `line_no` is kept, so files can be merged in any order, replayed or
    combined. Files are hashed into at most `max_batches` batches to bound the number of merges for
    a large backlog. Text files are ordered by when they were first ingested.
    """
    folder = folder or storage.new_scratch_path(spark, "titles")
    table = KeyedTable(
        spark, folder, StructType.fromDDL(_TITLE_SCHEMA), ["movie_id"], "line_no"
    )
    lines = assign_ingestion_order(
        read_lines(spark, path, TITLES.feed, encoding), folder
    )
    batch_col = F.pmod(F.hash("file_name"), F.lit(max_batches)).alias("batch")
    reject_handler = rejects.RejectHandler(TITLES.feed, quarantine, strict)
    titles = reject_handler.select(
        TITLES.parse(lines), [*table.schema.names, batch_col]
    )
    for (batch_id,) in titles.select("batch").distinct().take(max_batches):
        table.upsert(current_titles(titles.filter(F.col("batch") == batch_id)))
    return table.read()
