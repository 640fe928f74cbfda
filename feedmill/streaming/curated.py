"""Resumable end-to-end curated load: map new JSON records, drop all-null fields and append."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators.mapping import FieldMapping, json_column
from feedmill.operators.null_fields import list_leaves, find_null_leaves, drop_leaves
from feedmill.sinks.files import read_files
from feedmill.sources import rejects
from feedmill.sources.json_lines import parse_json_lines, with_json_columns
from feedmill.sources.lines import stream_lines
from feedmill.streaming.runner import append_batches

# All-null fields are dropped per run, so each run must be one micro-batch regardless of input size.
_UNBOUNDED_BATCH_BYTES = 2**62


def curated_resumable_load(
    spark: SparkSession,
    landing: str,
    folder: str,
    job_name: str,
    mapping: Sequence[FieldMapping],
    strict: bool = False,
) -> DataFrame:
    """Incrementally append new JSON records to the named job's curated table.

    A key mapped to the `choice` type becomes a struct that preserves each source type. Fields that
    are null throughout a run are omitted from its files, and `stored_fields` lists the rest. Runs
    with new data are numbered from 1 in `load_run`. Each run commits atomically, so an interrupted
    run can safely be restarted.

    Rejected lines are written to `quarantine` next to the table, or fail the run if `strict`.
    """
    lines_df = stream_lines(spark, landing, _UNBOUNDED_BATCH_BYTES)
    return append_curated_records(lines_df, f"{folder}/{job_name}", mapping, strict)


def append_curated_records(
    lines_df: DataFrame,
    folder: str,
    mapping: Sequence[FieldMapping],
    strict: bool = False,
) -> DataFrame:
    """Load a stream of lines as in `curated_resumable_load`, with state and output in `folder`."""
    columns = [json_column(field) for field in mapping]
    if "line_no" not in lines_df.columns:
        lines_df = lines_df.withColumn("line_no", F.lit(None).cast("long"))

    def build_projection(df: DataFrame, load_run: int) -> tuple[DataFrame, list]:
        parsed_df, typed_exprs = with_json_columns(parse_json_lines(df), columns)
        return parsed_df, ["line_no", F.lit(load_run).alias("load_run"), *typed_exprs]

    def curate_batch(batch_df: DataFrame, batch_no: int) -> DataFrame:
        handler = rejects.RejectHandler(
            "records", f"{folder}/quarantine/load_run={batch_no + 1}", strict
        )
        mapped_df = handler.select(*build_projection(batch_df, batch_no + 1))
        data_df = mapped_df.drop("line_no", "load_run")
        null_leaves = find_null_leaves(data_df)
        stored_fields = sorted(
            ".".join(leaf)
            for leaf in list_leaves(data_df.schema)
            if leaf not in null_leaves
        )
        return drop_leaves(mapped_df, null_leaves).withColumn(
            "stored_fields", F.lit(",".join(stored_fields))
        )

    parsed_df, projection = build_projection(lines_df, 0)
    schema = parsed_df.select(*projection, F.lit("").alias("stored_fields")).schema
    return read_files(
        lines_df.sparkSession, append_batches(lines_df, folder, curate_batch), schema
    )
