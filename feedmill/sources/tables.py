"""Read Parquet tables from a path or dataset directory, or as a file stream."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from feedmill import storage


def resolve_table_path(spark: SparkSession, path: str, name: str) -> str:
    """Return `path/name.parquet` or `path/name` if either exists, otherwise `path`."""
    for candidate in (f"{path}/{name}.parquet", f"{path}/{name}"):
        if storage.exists(spark, candidate):
            return candidate
    return path


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table from its own path or from a dataset directory."""
    return spark.read.parquet(resolve_table_path(spark, path, name))


def build_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int
) -> DataStreamReader:
    """Build a recursive file stream reader with a bounded micro-batch size.

    `maxFileAge` is raised because by default Spark ignores files over a week older than the newest.
    """
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_batch_bytes,
        maxFileAge="36500d",
    )


def stream_table(
    spark: SparkSession, landing_path: str, schema: str, max_batch_bytes: int
) -> DataFrame:
    """Stream Parquet files from a landing directory using an explicit schema."""
    return (
        build_file_stream_reader(spark, max_batch_bytes)
        .schema(schema)
        .parquet(landing_path)
    )


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame, such as a metadata report, without launching a Spark task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
