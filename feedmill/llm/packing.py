"""Pack documents into training sequences so that similar documents share a context window.

Each document's word tokens are feature-hashed into a vector and randomly projected to a few
dimensions. Documents are range-partitioned and sorted by Hilbert key, then split into sequences.
"""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.llm import arrays, texts
from feedmill.llm.frames import row_key, materialize, text_or_empty
from feedmill.llm.hilbert import hilbert_keys
from feedmill.llm.ranges import array_literal, choose_range_count, split_ranges
from feedmill.llm.tokenizing import Encoder

_ID_BYTES = 4
_FEATURES, _DIMENSIONS, _AXIS_BITS = 256, 9, 7
_RANGES_PER_PARTITION = 8
# Large enough that most words in a slice are duplicates, which are looked up only once.
_SLICE_BYTES = 1 << 22


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 1024,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece in each sequence.

    Output columns: `doc_id`; `curve_key`; `doc_tokens`, the document's token count including the
    trailing `end_id`; the piece's `start` and `length` within the document; `sequence_id`,
    consecutive from 0; `offset` within the sequence; and `ids`, the token IDs as little-endian
    uint32. Other columns are dropped. Every sequence except the last is full, minimizing padding.

    `tokenizer_file` is a `tokenizers` JSON file on the submitting machine. It defaults to
    `byte_bpe_50k.json` in the directory set by the TOKENIZER_DIR environment variable.

    Null or empty text produces only `end_id`, and long text spans multiple sequences. Documents
    with the same curve key are ordered by `doc_id`, nulls last. Rows are not deduplicated.
    """
    if sequence_length < 1:
        raise ValueError(f"the sequence length must be positive, not {sequence_length}")
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenized = materialize(
        _tokenize_documents(docs, path.read_text("utf-8"), end_id), compression="zstd"
    )

    sort_keys = F.col("curve_key"), F.col("tie_break")
    keys = tokenized.select(*sort_keys, "doc_tokens").toDF("major", "minor", "weight")
    ranges = split_ranges(keys, choose_range_count(docs, _RANGES_PER_PARTITION))
    range_window = Window.partitionBy("range").orderBy(*sort_keys, "ids")
    cumulative_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    range_offset = array_literal(ranges.weights_before(), "bigint")[F.col("range")]
    positioned = tokenized.withColumn("range", ranges.index(*sort_keys)).withColumn(
        "doc_end", range_offset + F.sum("doc_tokens").over(cumulative_window)
    )
    return _split_at_sequence_boundaries(positioned, sequence_length)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and `ids`.

    Each sequence is padded to `sequence_length` with `pad_id`, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.array_repeat(
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")), pad_length.cast("int")
    )
    parts = F.concat("pieces.ids", padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part)).alias(
            "ids"
        ),
    )


def curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, is_word: np.ndarray
) -> np.ndarray:
    """Compute each document's Hilbert curve key using only its own word tokens."""
    n_docs, width = len(offsets) - 1, _FEATURES + 1
    hash_buckets = arrays.mix64(np.arange(len(is_word), dtype=np.uint64)) % _FEATURES
    bins = np.repeat(np.arange(n_docs) * width, np.diff(offsets))
    bins += np.where(is_word, hash_buckets, _FEATURES).astype(np.uint16).take(token_ids)
    vectors = np.sqrt(
        np.bincount(bins, minlength=n_docs * width).reshape(-1, width)[:, :-1]
    )
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    random_bits = (
        arrays.mix64(np.arange(1, _FEATURES * _DIMENSIONS + 1, dtype=np.uint64)) >> 63
    )
    projection = np.where(random_bits, 1.0, -1.0).reshape(_DIMENSIONS, _FEATURES)
    points = np.stack([(vectors * axis).sum(axis=1) for axis in projection], axis=1)
    # The coordinates are roughly standard normal; this logistic function makes them near-uniform.
    grid_coords = 2**_AXIS_BITS / (1 + np.exp(-1.7 * points))
    return hilbert_keys(grid_coords, _AXIS_BITS)


def _tokenize_documents(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in texts.slice_batches(batches, _SLICE_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            terminated_ids = np.insert(
                token_ids.astype("<u4", copy=False), offsets[1:], end_id
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "tie_break": batch["tie_break"],
                    "curve_key": curve_keys(token_ids, offsets, encoder.is_word),
                    "doc_tokens": token_counts,
                    "ids": texts.binary_array(
                        terminated_ids, arrays.counts_to_offsets(token_counts)
                    ),
                }
            )

    input_df = docs.select(
        F.col("doc_id").cast("long"), row_key().doc_id, text_or_empty()
    )
    return input_df.toDF("doc_id", "tie_break", "text").mapInArrow(
        tokenize_batches,
        "doc_id bigint, tie_break bigint, curve_key bigint, doc_tokens bigint, ids binary",
    )


def _split_at_sequence_boundaries(docs: DataFrame, sequence_length: int) -> DataFrame:
    """Split documents at sequence boundaries, using `doc_end` as the global end token offset."""
    doc_end = F.col("doc_end")
    doc_start = doc_end - F.col("doc_tokens")
    first_seq, last_seq = (
        F.call_function("div", pos, F.lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    )
    seq_start = F.col("sequence_id") * sequence_length
    piece_start = F.greatest(doc_start, seq_start)
    piece_end = F.least(doc_end, seq_start + sequence_length)
    start = piece_start - doc_start
    length = piece_end - piece_start
    return docs.withColumn(
        "sequence_id", F.explode(F.sequence(first_seq, last_seq))
    ).select(
        "doc_id",
        "curve_key",
        "doc_tokens",
        start.alias("start"),
        length.alias("length"),
        "sequence_id",
        (piece_start - seq_start).alias("offset"),
        F.substring("ids", start * _ID_BYTES + 1, length * _ID_BYTES).alias("ids"),
    )
