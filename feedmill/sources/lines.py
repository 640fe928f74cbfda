"""Read feeds as ordered lines: `line_no` (arrival order), `file_name` and `line`.

A feed is either a set of text files or a *line table*, a Parquet table with these three columns.

Large text files are read in parallel splits, so line numbers are unknown at read time. Instead,
`line_no` holds a *file position*: a struct of file, split and row ID that sorts in line order.
That is enough for last-write-wins jobs; `assign_line_numbers` converts positions to line numbers.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.decoding import UTF_8, try_decode
from feedmill.functions.parsing import without_suffix
from feedmill.operators.joins import broadcast_if_small
from feedmill.sources.tables import build_file_stream_reader, resolve_table_path

LINE_SCHEMA = "line_no bigint, file_name string, line string"
# Extra column for lines read from text files. When true, `line` holds the raw, undecoded bytes.
UNDECODABLE = "is_undecodable"


def is_line_table(path: str) -> bool:
    """Return whether a path has the `.parquet` suffix required of line tables."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, path: str, feed: str, encoding: str = UTF_8
) -> DataFrame:
    """Read a feed from text files, a `.parquet` line table or a dataset directory."""
    feed_path = resolve_table_path(spark, path, feed)
    if is_line_table(feed_path):
        return strip_trailing_cr(read_line_table(spark, feed_path))
    return strip_trailing_cr(read_text_files(spark, [feed_path], encoding))


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table as is; lines may still have a trailing CR from CRLF line endings."""
    return (
        spark.read.schema(LINE_SCHEMA)
        .parquet(path)
        .select("line_no", "file_name", "line")
    )


def read_text_files(
    spark: SparkSession, paths: list[str], encoding: str = UTF_8
) -> DataFrame:
    """Read LF-delimited text files, recording each line's file position in `line_no`."""
    text_df = spark.read.text(paths, lineSep="\n")
    files = text_df.inputFiles()
    if not files or any(map(is_line_table, files)):
        raise FileNotFoundError(f"{paths[0]} is not a feed of text files")

    file_name = F.col("_metadata.file_path").alias("file_name")
    split = F.struct(
        file_name, F.col("_metadata.file_block_start").alias("start")
    ).alias("split")
    decoded = try_decode(F.col("value"), encoding)
    return text_df.select(
        F.struct(split, F.monotonically_increasing_id().alias("position")).alias(
            "line_no"
        ),
        file_name,
        F.coalesce(decoded, "value").alias("line"),
        decoded.isNull().alias(UNDECODABLE),
    )


def stream_lines(
    spark: SparkSession, landing_path: str, max_batch_bytes: int
) -> DataFrame:
    """Stream lines from the files arriving in a landing directory.

    A directory named `*.parquet` is read as line tables. Any other directory is read as text
    files, in which case the stream has no `line_no` column.
    """
    reader = build_file_stream_reader(spark, max_batch_bytes)
    if is_line_table(landing_path):
        return strip_trailing_cr(reader.schema(LINE_SCHEMA).parquet(landing_path))
    text_df = reader.text(landing_path, lineSep="\n")
    lines_df = text_df.select("_metadata.file_path", "value", ~F.is_valid_utf8("value"))
    return strip_trailing_cr(lines_df.toDF("file_name", "line", UNDECODABLE))


def strip_trailing_cr(lines_df: DataFrame) -> DataFrame:
    """Strip the trailing CR left by CRLF line endings."""
    return lines_df.withColumn("line", without_suffix(F.col("line"), "\r"))


def has_file_positions(df: DataFrame) -> bool:
    """Return whether `line_no` holds file positions rather than line numbers."""
    return dict(df.dtypes).get("line_no", "").startswith("struct<split:")


def assign_line_numbers(lines_df: DataFrame, per_file: bool = False) -> DataFrame:
    """Assign 1-based line numbers, across files in name order or per file, if not yet numbered.

    Text files are scanned once and materialized in the scratch directory.
    """
    if not has_file_positions(lines_df):
        return lines_df
    materialized_df = storage.materialize(lines_df)
    return positions_to_line_numbers(
        materialized_df, compute_split_stats(materialized_df), per_file
    )


def build_split_aggregates(file_pos: Column) -> list[Column]:
    """Build the per-split aggregates needed to number lines: first position and line count."""
    return [
        F.min(file_pos["position"]).alias("first_position"),
        F.count(file_pos).alias("lines"),
    ]


def compute_split_stats(lines_df: DataFrame) -> DataFrame:
    """Compute the first position and line count of each input split."""
    file_pos = F.col("line_no")
    return lines_df.groupBy(file_pos["split"].alias("split")).agg(
        *build_split_aggregates(file_pos)
    )


def positions_to_line_numbers(
    df: DataFrame, splits_df: DataFrame, per_file: bool = False
) -> DataFrame:
    """Convert file positions to line numbers, given the stats for all splits."""
    # This window stays small: it has one row per split, regardless of the line count.
    window = Window.partitionBy(*["split.file_name"] * per_file).orderBy("split")
    offset = F.sum("lines").over(window) - F.col("lines") - F.col("first_position") + 1
    offsets_df = storage.materialize(
        splits_df.select(
            _split_id("split", "first_position").alias("_split"), offset.alias("_shift")
        )
    )
    return (
        df.withColumn("_split", _split_id("line_no.split", "line_no.position"))
        .join(broadcast_if_small(offsets_df, offsets_df.count()), "_split")
        .withColumn("line_no", F.col("line_no.position") + F.col("_shift"))
        .drop("_split", "_shift")
    )


def _split_id(split_col: str, position_col: str) -> Column:
    """Build a 16-byte join key: the partition ID and a hash to distinguish splits within it."""
    return F.struct(
        F.shiftright(position_col, 33).alias("task"),
        F.xxhash64(split_col).alias("hash"),
    )
