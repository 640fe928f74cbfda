"""Write DataFrames as Parquet, CSV or JSON, using options that let values round-trip."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.functions.quoting import quote_name

# Spark's text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Per-format options shared by the reader and the writer.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "sep": ",",
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_TIMESTAMP_OPTIONS,
    },
    "json": _TIMESTAMP_OPTIONS,
}
FORMATS = tuple(_FORMAT_OPTIONS)

# Readers ignore directories whose names start with an underscore.
_STAGING_DIR = "_incoming"


def get_format_options(file_format: str) -> dict[str, str]:
    """Return read/write options for a format (case-insensitive), or raise if it is unsupported.

    CSV has one header line per file and cannot distinguish empty strings from nulls.
    """
    if file_format.lower() not in FORMATS:
        raise ValueError(
            f"format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )
    return dict(_FORMAT_OPTIONS[file_format.lower()])


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read an output directory. Fields missing from Parquet or JSON files are read as null."""
    reader = spark.read.schema(schema).options(**get_format_options(file_format))
    return reader.load(path, file_format.lower()).select(*map(quote_name, schema.names))


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> DataFrame:
    """Write a DataFrame to `path`, partitioned by `partition_by`, and read it back.

    Fails if the directory exists, unless `replace` is set. In that case the existing output stays
    in place until the new files are complete, and is then backed up rather than deleted.

    Partitioned output is rebalanced first, so a small partition gets one file and a skewed one is
    split across many tasks.
    """
    spark = df.sparkSession
    options = get_format_options(file_format)
    if file_format.lower() == "csv" and len(df.columns) - len(partition_by) == 1:
        # An unquoted null would be a blank line, which Spark skips on both write and read.
        options["quoteAll"] = "true"
    if partition_by:
        df = df.hint("rebalance", *(F.col(quote_name(name)) for name in partition_by))
    writer = (
        df.write.format(file_format.lower())
        .options(**options)
        .partitionBy(*partition_by)
    )

    if replace and storage.exists(spark, path):
        staging_path = storage.new_sibling_path(spark, path, _STAGING_DIR)
        writer.save(staging_path)
        storage.replace(spark, path, staging_path)
    else:
        writer.save(path)
    return read_files(spark, path, df.schema, file_format)


def add_partition(df: DataFrame, path: str) -> None:
    """Add a partition to a Parquet table, staging it so readers never see a partial write."""
    staging_path = storage.new_sibling_path(df.sparkSession, path, _STAGING_DIR)
    df.write.parquet(staging_path)
    storage.move(df.sparkSession, staging_path, path)
