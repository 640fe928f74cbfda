"""Jobs that run each operator on a dataset's tables and return a compact, auditable result."""

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.decontamination import find_contamination
from feedmill.llm.frames import text_or_empty
from feedmill.llm.language_id import fit_languages, identify_languages
from feedmill.llm.line_dedup import dedup_lines
from feedmill.llm.near_dedup import find_near_copies
from feedmill.llm.packing import pack_documents
from feedmill.llm.quality_classifier import fit_quality_model, score_quality
from feedmill.llm.quality_rules import apply_rules
from feedmill.llm.sharding import assign_shards
from feedmill.llm.substring_dedup import remove_repeats
from feedmill.llm.tool_calls import format_conversations
from feedmill.sources.tables import read_table


def formatted_chats(
    spark: SparkSession, path: str, tools_file: str | None = None
) -> DataFrame:
    """Format each row of `conversations` as canonical JSON, linking and validating tool calls.

    `tools_file` is a JSON file on the submitting machine that maps tool names to argument schemas.
    """
    tools = json.loads(Path(tools_file).read_text("utf-8")) if tools_file else {}
    return format_conversations(read_table(spark, path, "conversations"), tools)


def quality_scores(spark: SparkSession, path: str, min_score: float = 0.3) -> DataFrame:
    """Score every document for quality, training on `labels` with 20% of documents held out."""
    docs = read_table(spark, path, "documents")
    held_out = _is_in_fold(0, of=5)
    model = fit_quality_model(docs, read_table(spark, path, "labels").filter(~held_out))
    predicted = (F.col("score") >= min_score).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Apply the quality rules to every document and return the results with the main counts.

    `base_failed` flags text with fewer than 50 words or over half its words in duplicate trigrams.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < 50) | (2 * F.col("n_repeat_words") > n_words)
    return apply_rules(read_table(spark, path, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Count the boilerplate lines removed from each document and hash the remaining text."""
    return dedup_lines(read_table(spark, path, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, path: str) -> DataFrame:
    """Predict each document's language, training on `lang` with 25% of documents held out."""
    docs = read_table(spark, path, "documents")
    held_out = _is_in_fold(2, of=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Check each document for `benchmark` contamination, reporting the item and its coverage."""
    docs, benchmark = (
        read_table(spark, path, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        "coverage",
        "item_id",
        F.size("tiles").alias("n_tiles"),
    )


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Measure the spans each document duplicates from earlier ones and hash the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeats(read_table(spark, path, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, path: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each piece with a checksum."""
    docs = read_table(spark, path, "documents")
    return pack_documents(docs, tokenizer_file=tokenizer_file).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def shard_manifest(spark: SparkSession, path: str, shards: int = 16) -> DataFrame:
    """Return each document's shard, slot within the shard, and text checksum.

    The sharding guarantee (`law`) is `bytes`: shards are roughly equal in size. Assignments are not
    guaranteed to be stable when a shard is added, so `grown_shard` is null.
    """
    checksum = F.crc32(text_or_empty().cast("binary"))
    docs = read_table(spark, path, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copy_classes(spark: SparkSession, path: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest `doc_id`."""
    docs = read_table(spark, path, "documents")
    return find_near_copies(docs).select("doc_id", "class_id", "is_copy")


def _is_in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of `doc_id`, reproducible in any tool. Null IDs never match."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


JOBS = (
    formatted_chats,
    quality_scores,
    quality_verdicts,
    repeated_lines,
    languages,
    benchmark_leaks,
    repeated_passages,
    packed_pieces,
    shard_manifest,
    near_copy_classes,
)
