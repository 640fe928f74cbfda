"""Load chart data into curated Parquet: map columns, resolve types and drop all-null fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.functions.json_values import as_choice
from feedmill.operators.mapping import FieldMapping, apply_mapping, json_column
from feedmill.operators.null_fields import (
    count_non_null,
    drop_null_fields,
    list_leaves,
    drop_leaves,
)
from feedmill.plans.videos.feed import CHART_COLUMNS, CHART_TABLE, VIDEO_JSON_FEED
from feedmill.session import described_as
from feedmill.sinks.files import read_files, write_files
from feedmill.sources.json_lines import (
    filter_json_records,
    load_json_records,
    select_members,
)
from feedmill.sources.lines import assign_line_numbers, read_lines
from feedmill.sources.tables import literal_table, read_table

_COLUMN_RENAMES = {"description": "custom_column"}
CURATED_MAPPING = tuple(
    FieldMapping(name, data_type, _COLUMN_RENAMES.get(name, name), data_type)
    for name, data_type in CHART_COLUMNS.items()
)

_MIXED_TYPE_KEYS = ("category_id", "views", "likes", "comments_disabled")


def load_curated(
    spark: SparkSession,
    job_name: str,
    source_table: str,
    folder: str,
    mapping: Sequence[FieldMapping] = CURATED_MAPPING,
) -> DataFrame:
    """Load a catalog table into a curated folder, overwriting the previous load.

    Return the data read back from the folder, with dropped all-null columns restored as nulls.
    """
    with described_as(spark, job_name):
        return _write_curated(apply_mapping(spark.table(source_table), mapping), folder)


def videos_curated_load(
    spark: SparkSession, path: str, folder: str | None = None
) -> DataFrame:
    """Register a Parquet chart table as a temporary view and load it into a curated folder."""
    view_name = f"{CHART_TABLE}_source"
    read_table(spark, path, CHART_TABLE).createOrReplaceTempView(view_name)
    folder = folder or storage.new_scratch_path(spark, "curated")
    return load_curated(spark, "videos_curated_load", view_name, folder)


def video_records_curated_load(
    spark: SparkSession,
    path: str,
    folder: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
    mapping: Sequence[FieldMapping] = CURATED_MAPPING,
) -> DataFrame:
    """Load mixed-type JSON video records into a curated folder, casting to the mapped types."""
    columns = [json_column(field) for field in mapping]
    mapped_df = load_json_records(
        spark, path, VIDEO_JSON_FEED, columns, quarantine, strict
    )
    return _write_curated(
        mapped_df, folder or storage.new_scratch_path(spark, "curated")
    )


def _write_curated(df: DataFrame, folder: str) -> DataFrame:
    written_df = write_files(drop_null_fields(df), folder, replace=True)
    written_fields = {field.name: field for field in written_df.schema}
    schema = StructType([written_fields.get(field.name, field) for field in df.schema])
    return read_files(df.sparkSession, folder, schema)


def mixed_types_to_struct(
    spark: SparkSession, path: str, keys: Sequence[str] = _MIXED_TYPE_KEYS
) -> DataFrame:
    """Convert mixed-type JSON values losslessly to structs with one field per type."""
    records = filter_json_records(
        assign_line_numbers(read_lines(spark, path, VIDEO_JSON_FEED))
    )
    values = select_members(records, keys, keep=["line_no"])
    return values.withColumns({key: as_choice(F.col(key)) for key in keys})


def drop_null_fields_nested(
    spark: SparkSession, path: str, folder: str | None = None
) -> DataFrame:
    """Copy any Parquet table without its all-null fields and return a per-field report.

    If `path` is a dataset folder, the chart table is copied.
    """
    df = read_table(spark, path, CHART_TABLE)
    row_count, non_null_counts = count_non_null(df, list_leaves(df.schema))
    pruned_df = drop_leaves(
        df, [leaf for leaf, n in non_null_counts.items() if row_count and not n]
    )
    written_df = write_files(
        pruned_df, folder or storage.new_scratch_path(spark, "narrowed"), replace=True
    )
    retained_leaves = set(list_leaves(written_df.schema))
    return literal_table(
        spark,
        [
            (".".join(leaf), n, leaf in retained_leaves)
            for leaf, n in non_null_counts.items()
        ],
        "field_path string, filled_rows bigint, kept boolean",
    )
