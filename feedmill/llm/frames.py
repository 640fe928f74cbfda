"""DataFrame helpers shared by the document operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.llm import arrays, texts
from feedmill.operators.ranking import top_k
from feedmill.session import defaulting_to

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# Replaces a null `doc_id` in row keys, so null ids sort last.
NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids and sorts by id."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return F.struct(doc_id, F.xxhash64(text_or_empty())).cast(KEY_TYPE)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `key` and `text` to avoid name collisions with other columns."""
    return docs.select(row_key().alias("key"), text_or_empty().alias("text"))


def digest(value: Column | str) -> Column:
    """Return SHA-256 truncated to 128 bits. Collisions are negligible at any realistic scale."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def first_per_group(rows: DataFrame, group_col: str) -> DataFrame:
    """Keep the row with the smallest `key` per group. Tasks shuffle at most one row per group."""
    return top_k(rows, 1, ["key"], per=[group_col]).drop("place")


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write an intermediate result to shared scratch storage and clean up its shuffle files."""
    with defaulting_to(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return storage.materialize(rows, **options)


def materialize_by_key(docs: DataFrame) -> DataFrame:
    """Checkpoint documents partitioned by `row_key`, so joins on that key do not reshuffle them."""
    with defaulting_to(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return storage.checkpoint_by(docs, row_key())


def join_by_row_key(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join `annotations`, which must be unique on `key`. Unmatched rows get nulls.

    Uses a shuffle hash join to avoid sorting the texts. Annotations grow with the corpus, so they
    are never broadcast.
    """
    new_cols = [name for name in annotations.columns if name != "key"]
    rows, original_cols = alias_passthrough_columns(docs.drop(*new_cols))
    joined = rows.withColumn("key", row_key()).join(
        hint_shuffle_hash(annotations), "key", "left"
    )
    return joined.select(*original_cols, *new_cols)


def alias_passthrough_columns(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Alias all columns except `doc_id` and `text` to avoid name collisions.

    Returns the renamed DataFrame and the select expressions that restore the original names.
    """
    names = [
        name if name.lower() in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return docs.toDF(*names), [
        F.col(new).alias(old) for new, old in zip(names, docs.columns)
    ]


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that filters rows or modifies text, returning only the input columns."""
    rows, original_cols = alias_passthrough_columns(docs)
    return operator(rows).select(*original_cols)


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], dict],
    schema: str,
    slice_bytes: int = texts.SLICE_BYTES,
) -> DataFrame:
    """Add the columns `compute` returns for each slice of texts. Only `text` is sent to Python."""
    fields = StructType.fromDDL(schema)

    @F.arrow_udf(fields)
    def compute_udf(batch: pa.Array) -> pa.Array:
        chunks = texts.slice_batches([pa.record_batch({"text": batch})], slice_bytes)
        results = [pa.record_batch(compute(chunk["text"])) for chunk in chunks]
        return pa.concat_batches(results).to_struct_array()

    return docs.drop(*fields.names).select(
        "*", F.inline(F.array(compute_udf(text_or_empty())))
    )


def hint_shuffle_hash(build_side: DataFrame) -> DataFrame:
    """Mark the build side of a shuffle hash join, so that the wider side is streamed."""
    return build_side.hint("shuffle_hash")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`, which may use it many times or inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    tasks_per_partition: int = 1,
) -> DataFrame:
    """Group by integer `keys` and apply `work` to each group. The caller must bound group sizes.

    Unlike `applyInArrow`, this sends many small groups to Python in one batch and preserves
    parallelism when the input is small but expensive to process.
    """

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            is_start = np.logical_or.reduce(
                [arrays.run_start_mask(column) for column in columns]
            )
            for start, count in zip(*arrays.runs(is_start)):
                yield [column[start] for column in columns], batch.slice(start, count)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            result = work(pa.concat_batches([chunk for _, chunk in group]))
            if result.num_rows:
                yield result

    # Assign consecutive keys to consecutive partitions, which causes less skew than hashing.
    num_tasks = tasks_per_partition * shuffle_partitions(rows)
    partition_id = F.pmod(sum(F.pmod(key, num_tasks) for key in keys), num_tasks).cast(
        "int"
    )
    partitioned = rows.repartitionById(num_tasks, partition_id)
    return partitioned.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)
