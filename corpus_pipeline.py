"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output and the dataset directory.
Every stage except the last preserves its input columns, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.decontamination import find_contamination
from feedmill.llm.frames import apply_preserving_columns, materialize
from feedmill.llm.line_dedup import dedup_lines
from feedmill.llm.near_dedup import drop_near_duplicates
from feedmill.llm.packing import pack_documents
from feedmill.llm.quality_rules import apply_rules
from feedmill.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule, including null and empty documents."""
    return apply_preserving_columns(docs, lambda df: apply_rules(df).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute `n_chars`. All rows are kept, even if left empty."""
    cleaned_df = apply_preserving_columns(docs, dedup_lines)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain half, 13 words or a full line of a `benchmark` item.

    Line deduplication reduces a repeated item to the lines it shares with a document's own text.
    These can cover less of the item than a coincidental match, so whole lines are matched too.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    is_clean = ~F.col("contaminated")
    return apply_preserving_columns(
        docs,
        lambda df: find_contamination(df, benchmark_df, whole_lines=True).filter(
            is_clean
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the chunks with their token ids."""
    return pack_documents(docs)


PIPELINE_STAGES: list[
    tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediates as Parquet in the work directory.

    The result is empty if the input is empty or every document is filtered out.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = PIPELINE_STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
