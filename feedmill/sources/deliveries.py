"""Line numbers that are stable across runs, for last-write-wins tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.sources.lines import has_file_positions, assign_line_numbers

_DELIVERY_KEY = ["file_name", "checksum"]
_LEDGER_SCHEMA = "file_name string, checksum bigint, last_line_no bigint"


def assign_ingestion_order(df: DataFrame, table_path: str) -> DataFrame:
    """Assign stable line numbers to the lines being merged into the table at `table_path`.

    Line tables keep their existing numbers. Text files are identified by name and checksum, and
    each new file continues the numbering of earlier ones. The ranges are recorded in a ledger under
    `table_path`, so reprocessing a file cannot overwrite newer data.
    """
    if not has_file_positions(df):
        return df
    df = assign_line_numbers(df, per_file=True)
    schema = StructType.fromDDL(_LEDGER_SCHEMA)
    ledger = KeyedTable(
        df.sparkSession, f"{table_path}/_files", schema, _DELIVERY_KEY, "last_line_no"
    )
    checksum = F.bit_xor(F.xxhash64("line_no", "line")).alias("checksum")
    line_count = F.count("*").alias("size")
    files_df = storage.materialize(df.groupBy("file_name").agg(checksum, line_count))

    last_line_no = ledger.highest_precedence() + F.sum("size").over(
        Window.orderBy("file_name")
    )
    new_files_df = files_df.join(ledger.read(), _DELIVERY_KEY, "left_anti")
    ledger.upsert(new_files_df.withColumn("last_line_no", last_line_no))

    offset = (F.col("last_line_no") - F.col("size")).alias("shift")
    offsets_df = storage.materialize(
        files_df.join(ledger.read(), _DELIVERY_KEY).select("file_name", offset)
    )
    numbered_df = df.join(offsets_df, "file_name").withColumn(
        "line_no", F.expr("line_no + shift")
    )
    return numbered_df.select(df.columns)
