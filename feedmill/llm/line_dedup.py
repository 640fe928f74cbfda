"""Remove boilerplate lines duplicated across documents, using sorted runs of line hashes.

Texts are split on line feeds. Each line is normalized by trimming ASCII whitespace and lowercasing
A to Z. A normalized line of at least `min_chars` code points that occurs in at least `min_docs`
documents is removed from all of them except the one with the largest `doc_id`.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.llm.frames import (
    join_by_row_key,
    digest,
    let,
    row_key,
    materialize,
    text_or_empty,
)
from feedmill.llm.sorted_runs import LineRuns
from feedmill.operators.batches import consecutive_batches
from feedmill.operators.joins import join_aggregate


def dedup_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4
) -> DataFrame:
    """Deduplicate lines in `text`; add `n_lines` (original count), `n_dropped` and `dropped_lines`.

    The corpus is added to new sorted runs in `batches` id ranges, largest ids first. The document
    that retains a line is therefore seen first, and later occurrences add nothing to the runs. The
    result does not depend on `batches`.

    A null or empty text counts as one empty line and is unchanged. Rows that share a `doc_id` count
    as one document. Rows with a null `doc_id` do not count towards `min_docs`, but still have their
    duplicate lines removed.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark, storage.new_scratch_path(spark, "line-runs"), min_docs)
    lines = materialize(_hashed_lines(docs, min_chars))
    for batch_id, batch in enumerate(
        reversed(consecutive_batches(lines, "doc_id", batches))
    ):
        runs.add(batch, batch_id)
    return _remove_duplicate_lines(docs, lines, runs)


def dedup_new_lines(
    docs: DataFrame, runs: LineRuns, batch_id: int, min_chars: int = 20
) -> DataFrame:
    """Add a new batch to the stored runs and deduplicate its lines against all batches so far.

    For these documents, the result matches running `dedup_lines` on the whole corpus so far.
    """
    lines = materialize(_hashed_lines(docs, min_chars))
    runs.add(lines, batch_id)
    return _remove_duplicate_lines(docs, lines, runs)


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(
        row_key(), F.col("doc_id").cast("long"), F.split(text_or_empty(), "\n")
    )
    trimmed = F.btrim("line", F.lit(string.whitespace))
    normalized = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return (
        lines.toDF("key", "doc_id", "lines")
        .select("key", "doc_id", F.posexplode("lines").alias("line_no", "line"))
        .filter(F.length(trimmed) >= min_chars)
        .select("key", "doc_id", "line_no", digest(normalized).alias("line_hash"))
    )


def _remove_duplicate_lines(
    docs: DataFrame, lines: DataFrame, runs: LineRuns
) -> DataFrame:
    lines_to_drop = (
        join_aggregate(lines, runs.repeated(), ["line_hash"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("line_no")).alias("dropped_lines"))
    )
    dropped = F.col("dropped_lines")
    all_lines = F.split(text_or_empty(), "\n")

    def rebuild_text(text_lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), dropped
        )
        return F.array_join(
            F.transform(keep_indices, lambda line_no: text_lines[line_no]), "\n"
        )

    dropped_or_empty = F.coalesce(dropped, F.array())
    return join_by_row_key(docs, materialize(lines_to_drop)).withColumns(
        {
            "text": F.when(dropped.isNull(), F.col("text")).otherwise(
                let(all_lines, rebuild_text)
            ),
            "dropped_lines": dropped_or_empty,
            "n_lines": F.size(all_lines).cast("long"),
            "n_dropped": F.size(dropped_or_empty).cast("long"),
        }
    )
