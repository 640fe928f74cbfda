"""Deduplicate substrings across documents using a suffix array partitioned into buckets.

A *window* is `min_bytes` consecutive bytes of a text. Its *minimiser* is the minimum hash of its
k-grams, so equal windows have equal minimisers. Suffixes are bucketed by the minimiser of their
first window; consecutive windows with the same minimiser are shuffled together as a *passage*.

1. Drop passages with a unique minimiser, since they cannot contain a duplicate.
2. Sort the suffixes of each bucket's distinct passages with the difference-cover algorithm.
3. Group adjacent suffixes that start with the same window and find each group's minimum `doc_id`.
4. Remove from each document the windows that first occur in an earlier document.

Identical texts are deduplicated first. Minimisers are only used for partitioning; windows are
compared byte by byte. Texts are shuffled once, and derived results are joined to their partitions.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.llm import arrays, texts
from feedmill.llm.frames import (
    NULL_ID_SENTINEL,
    join_by_row_key,
    digest,
    first_per_group,
    hint_shuffle_hash,
    keyed_texts,
    let,
    map_groups,
    shuffle_partitions,
    materialize,
    materialize_by_key,
    text_or_empty,
)
from feedmill.llm.suffix_array import build_suffix_array

_SPAN_TYPE = "struct<start: int, end: int>"
_PASSAGE_DTYPE = np.dtype(
    [("minimiser", "<i4"), ("text_no", "<i8"), ("start", "<i4"), ("windows", "u1")]
)
_MAX_WINDOWS = np.iinfo(_PASSAGE_DTYPE["windows"]).max
# Bytes of text whose minimisers are sorted at once on the map side and reduce side, respectively.
_SENT_BYTES, _RECEIVED_BYTES = 1 << 23, 1 << 22
# Buckets larger than this multiple of the target size are pre-aggregated or repartitioned.
_SKEW_THRESHOLD = 8


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, bucket_bytes: int = 1 << 18
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur under a smaller `doc_id`.

    Adds `removed_spans`, the maximal duplicate ranges as `start` and `end` byte offsets into the
    UTF-8 text, and `kept_bytes`, the remaining bytes. A span boundary may split a character. Each
    task sorts about `bucket_bytes` at a time. All columns of `docs` are materialized to the work
    area, so drop any wide columns that are not needed.

    Null or empty texts produce no bytes and no spans. Duplicates within a document, or among rows
    that share a `doc_id`, are retained. A null `doc_id` sorts last.
    """
    if min_bytes < 1:
        raise ValueError(f"a repeat must have a positive length, not {min_bytes}")
    docs = materialize_by_key(docs)
    eligible_texts = keyed_texts(docs).filter(F.octet_length("text") >= min_bytes)
    size = F.octet_length("text").alias("size")
    text_digests = materialize(
        eligible_texts.select("key", digest("text").alias("digest"), size)
    )
    numbered = first_per_group(text_digests, "digest").withColumn(
        "text_no", F.monotonically_increasing_id()
    )
    unique_texts = materialize(numbered)

    text_bytes = unique_texts.agg(F.sum("size")).first()[0] or 0
    positions = materialize(
        _find_candidate_positions(eligible_texts, unique_texts, min_bytes, text_bytes),
        compression="zstd",
    )
    window_counts = positions.select(F.explode("windows").alias("windows"))
    passage_bytes = (
        window_counts.agg(F.sum(F.col("windows") + min_bytes - 1)).first()[0] or 0
    )
    num_buckets = passage_bytes // bucket_bytes + 1
    passages = _deal(
        _extract_passages(eligible_texts, positions, min_bytes),
        positions,
        min_bytes,
        num_buckets,
    )
    # Passages overlap and can exceed the input size, so scale the task count to bound task size.
    tasks_per_partition = passage_bytes // max(text_bytes, 1) + 1
    spans = _merge_spans(_repeated_ranges(passages, min_bytes, tasks_per_partition))
    spans_by_key = materialize(
        _find_removed_spans(text_digests, unique_texts.join(spans, "text_no", "left"))
    )
    removed_spans = F.coalesce("removed_spans", F.array())
    return join_by_row_key(docs, spans_by_key).withColumns(
        {
            "removed_spans": removed_spans,
            "kept_bytes": _remove_spans(text_or_empty().cast("binary"), removed_spans),
        }
    )


def _find_candidate_positions(
    eligible_texts: DataFrame, unique_texts: DataFrame, width: int, text_bytes: int
) -> DataFrame:
    """Return per-text arrays describing the passages whose minimiser may occur elsewhere.

    There is about one passage per ten bytes of corpus, so they are packed into blobs to shuffle.
    """
    slots = max(text_bytes // _RECEIVED_BYTES, shuffle_partitions(eligible_texts))
    numbered = eligible_texts.join(hint_shuffle_hash(unique_texts), "key").select(
        "text_no", "text"
    )
    pack_fn = partial(_pack_passages, width=width, slots=slots)
    # Sort so that a task retried after executor loss produces identical packs.
    packs = numbered.sortWithinPartitions("text_no").mapInArrow(
        pack_fn, "slot bigint, pack binary"
    )
    schema = "minimiser int, text_no bigint, start int, windows int"
    candidates = map_groups(
        packs, ["slot"], _filter_shared_passages, schema
    ).repartition("text_no")
    positions = F.sort_array(F.collect_list(F.struct("start", "windows", "minimiser")))
    return (
        candidates.groupBy("text_no")
        .agg(positions.alias("places"))
        .join(hint_shuffle_hash(unique_texts), "text_no")
        .select("key", "text_no", "places.start", "places.windows", "places.minimiser")
    )


def _find_passages(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return passages and their 64-bit minimiser hashes. Texts must be at least `width` bytes."""
    data, offsets = texts.utf8_buffers(batch["text"])
    kgram_size = max(width * 3 // 5, 1)
    hashes = arrays.rolling_hashes(
        data.astype(np.uint64), kgram_size
    ) * arrays.base_power(1)
    minima = arrays.rolling_minima(hashes, width - kgram_size + 1)
    ends = offsets[1:] - width + 1
    is_start = arrays.run_start_mask(minima)
    is_start[offsets[:-1]] = is_start[ends[:-1]] = True
    starts, window_counts = arrays.runs(is_start)
    for run_idx in np.flatnonzero(window_counts > _MAX_WINDOWS):
        is_start[
            starts[run_idx] : starts[run_idx] + window_counts[run_idx] : _MAX_WINDOWS
        ] = True
    starts, window_counts = arrays.runs(is_start)

    text_idx = arrays.segment_ids(np.diff(np.searchsorted(starts, offsets)))
    in_bounds = starts < ends[text_idx]
    text_idx = text_idx[in_bounds]
    starts = starts[in_bounds]
    minimisers = arrays.mix64(minima[starts])
    text_nos = batch["text_no"].to_numpy()[text_idx]
    fields = (
        minimisers.astype(np.int32),
        text_nos,
        starts - offsets[text_idx],
        window_counts[in_bounds],
    )
    return np.rec.fromarrays(fields, _PASSAGE_DTYPE), minimisers


def _pack_passages(
    batches: Iterable[pa.RecordBatch], width: int, slots: int
) -> Iterator[pa.RecordBatch]:
    """Pack passages by slot, routing one representative per batch to each minimiser's slot.

    Passages whose minimiser repeats within the batch are already known candidates. They are routed
    together to a salted slot, so that a passage common to most texts does not cause skew.
    """
    for batch in texts.slice_batches(batches, _SENT_BYTES):
        chunk_results = [
            _find_passages(chunk, width)
            for chunk in texts.slice_batches([batch], 1 << 16)
        ]
        passages, minimisers = map(np.concatenate, zip(*chunk_results))
        order = np.argsort(minimisers)
        run_starts, counts = arrays.runs(arrays.run_start_mask(minimisers[order]))
        representatives = order[run_starts]
        duplicates = order[np.repeat(counts > 1, counts)]
        salted_hashes = arrays.derive_hashes(
            minimisers[duplicates], passages["text_no"][:1]
        )
        slot_ids = (
            np.concatenate((minimisers[representatives], salted_hashes)) >> 32
        ) % slots

        routing_keys = np.sort(
            slot_ids.astype(np.int64) << 32
            | np.concatenate((representatives, duplicates))
        )
        # Transpose into byte planes so that slowly increasing values compress well.
        row_bytes = passages.view(np.uint8).reshape(-1, _PASSAGE_DTYPE.itemsize)[
            routing_keys & (2**32 - 1)
        ]
        slot_starts, _ = arrays.runs(arrays.run_start_mask(routing_keys >> 32))
        packs = [chunk.T.tobytes() for chunk in np.split(row_bytes, slot_starts[1:])]
        yield pa.record_batch({"slot": routing_keys[slot_starts] >> 32, "pack": packs})


def _filter_shared_passages(packs: pa.RecordBatch) -> pa.RecordBatch:
    """Unpack one slot and return the passages whose minimiser occurs in it more than once."""
    buffers = [np.frombuffer(pack, np.uint8) for pack in packs["pack"].to_pylist()]
    byte_planes = np.concatenate(
        [buffer.reshape(_PASSAGE_DTYPE.itemsize, -1) for buffer in buffers], axis=1
    )
    passages = np.ascontiguousarray(byte_planes.T).view(_PASSAGE_DTYPE).ravel()
    order = np.argsort(passages["minimiser"])
    _, counts = arrays.runs(arrays.run_start_mask(passages["minimiser"][order]))
    shared = passages[np.sort(order[np.repeat(counts > 1, counts)])]
    columns = {name: shared[name] for name in _PASSAGE_DTYPE.names}
    return pa.record_batch(columns | {"windows": shared["windows"].astype(np.int32)})


def _extract_passages(
    eligible_texts: DataFrame, places: DataFrame, width: int
) -> DataFrame:
    position = F.inline(F.arrays_zip("start", "windows", "minimiser"))
    passage = F.substring("bytes", F.col("start") + 1, F.col("windows") + width - 1)
    return (
        eligible_texts.join(hint_shuffle_hash(places), "key")
        .withColumns(
            {"doc_id": F.col("key.doc_id"), "bytes": F.col("text").cast("binary")}
        )
        .select("doc_id", "text_no", "bytes", position)
        .select("doc_id", "text_no", "start", "minimiser", passage.alias("passage"))
    )


def _deal(
    passages: DataFrame, places: DataFrame, width: int, buckets: int
) -> DataFrame:
    """Assign each passage a `bucket` so that all occurrences of a window are co-located.

    `is_crowded` flags skewed buckets with too many rows for one task, based on counts in `places`.
    """
    bucket = F.pmod(F.col("minimiser").cast("long"), F.lit(buckets))
    minimisers = places.select(F.explode("minimiser").alias("minimiser"))
    bucket_counts = materialize(
        minimisers.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("load"))
    )
    max_rows = (
        _SKEW_THRESHOLD * (bucket_counts.agg(F.sum("load")).first()[0] or 0) / buckets
    )
    skewed_buckets = materialize(bucket_counts.filter(F.col("load") > max_rows))
    bucketed = passages.withColumns({"bucket": bucket, "is_crowded": F.lit(False)})
    if skewed_buckets.isEmpty():
        return bucketed
    rebalanced = _rebalance_skewed_buckets(
        materialize(bucketed.join(skewed_buckets, "bucket", "left_semi")),
        width,
        buckets,
        max_rows,
    )
    non_skewed = bucketed.join(skewed_buckets, "bucket", "left_anti")
    return non_skewed.unionByName(rebalanced.withColumn("is_crowded", F.lit(True)))


def _rebalance_skewed_buckets(
    passages: DataFrame, width: int, buckets: int, most: float
) -> DataFrame:
    """Repartition buckets that have more than `most` distinct passages.

    A phrase that appears in many different contexts skews its minimiser's bucket. Passages in such
    a bucket are exploded into individual windows, which are bucketed by a hash of their content.
    """
    distinct_counts = passages.groupBy("bucket").agg(
        F.approx_count_distinct("passage", 0.2).alias("load")
    )
    oversized_buckets = materialize(distinct_counts.filter(F.col("load") > most))
    if oversized_buckets.isEmpty():
        return passages
    shift = F.explode(F.sequence(F.lit(0), F.length("passage") - width))
    window = F.substring("passage", F.col("shift") + 1, width)
    windows = (
        passages.join(oversized_buckets, "bucket", "left_semi")
        .withColumn("shift", shift)
        .withColumns({"start": F.col("start") + F.col("shift"), "passage": window})
        .withColumn(
            "bucket",
            F.pmod(F.xxhash64("passage"), F.lit(buckets * _SKEW_THRESHOLD)) + buckets,
        )
    )
    return passages.join(oversized_buckets, "bucket", "left_anti").unionByName(
        windows.drop("shift")
    )


def _repeated_ranges(
    passages: DataFrame, width: int, tasks_per_partition: int
) -> DataFrame:
    """Return the `start` and `end` of each run of windows that occur in an earlier document.

    Passages carry their position columns, so they are shuffled only once. In skewed buckets a
    passage may have any number of duplicates, so it is processed once and the result joined back.
    """
    split_fn = partial(_split_by_first_occurrence, width=width)
    range_schema = "low int, high int, holder bigint"
    position_cols = ("doc_id", "text_no", "start")
    non_skewed_ranges = map_groups(
        passages.filter(~F.col("is_crowded")).select(
            "bucket", "passage", *position_cols
        ),
        ["bucket"],
        split_fn,
        f"doc_id bigint, text_no bigint, start int, {range_schema}",
        tasks_per_partition,
    )

    skewed_passages = passages.filter("is_crowded")
    distinct_passages = skewed_passages.groupBy("bucket", "passage").agg(
        F.min("doc_id").alias("doc_id")
    )
    first_occurrences = map_groups(
        distinct_passages.withColumn("passage_id", digest("passage")),
        ["bucket"],
        split_fn,
        f"doc_id bigint, passage_id binary, {range_schema}",
    )
    occurrences = skewed_passages.select(
        *position_cols, digest("passage").alias("passage_id")
    )
    skewed_ranges = occurrences.join(
        hint_shuffle_hash(materialize(first_occurrences.drop("doc_id"))), "passage_id"
    )
    return (
        non_skewed_ranges.unionByName(skewed_ranges.drop("passage_id"))
        .filter(F.col("holder") < F.col("doc_id"))
        .selectExpr("text_no", "start + low AS start", "start + high AS end")
    )


def _split_by_first_occurrence(bucket: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Split each passage into byte ranges whose windows first occur in the same document.

    `holder` is that document's id. Input columns other than `bucket` and `passage` are preserved.
    """
    encoded = bucket["passage"].dictionary_encode()
    row_to_passage = encoded.indices.to_numpy()
    data, offsets = texts.utf8_buffers(encoded.dictionary)
    window_counts = np.diff(offsets) - width + 1
    window_to_passage = arrays.segment_ids(window_counts)
    starts = arrays.concat_ranges(offsets[:-1], window_counts)
    passage_min_ids = np.full(len(window_counts), NULL_ID_SENTINEL)
    np.minimum.at(passage_min_ids, row_to_passage, bucket["doc_id"].to_numpy())

    # Terminate each passage with a unique separator so matches cannot cross passage boundaries.
    separators = 257 + np.arange(len(window_counts))
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], separators)
    position_to_window = np.full(len(symbols), -1)
    position_to_window[starts + window_to_passage] = np.arange(len(starts))
    window_order = position_to_window[build_suffix_array(symbols)]
    window_order = window_order[window_order >= 0]

    prefixes = (
        sliding_window_view(data, width)[starts[window_order]].view(f"S{width}").ravel()
    )
    run_starts, counts = arrays.runs(arrays.run_start_mask(prefixes))
    first_doc_ids = passage_min_ids[window_to_passage]
    first_doc_ids[window_order] = np.repeat(
        np.minimum.reduceat(first_doc_ids[window_order], run_starts), counts
    )

    run_starts, counts = arrays.runs(
        arrays.run_start_mask(window_to_passage) | arrays.run_start_mask(first_doc_ids)
    )
    low = starts[run_starts] - offsets[window_to_passage[run_starts]]
    high = low + counts + width - 1
    range_counts = np.bincount(window_to_passage[run_starts])
    range_idx = arrays.concat_ranges(
        arrays.counts_to_offsets(range_counts)[row_to_passage],
        range_counts[row_to_passage],
    )
    return (
        bucket.drop_columns(["bucket", "passage"])
        .take(arrays.segment_ids(range_counts[row_to_passage]))
        .append_column("low", pa.array(low[range_idx], pa.int32()))
        .append_column("high", pa.array(high[range_idx], pa.int32()))
        .append_column("holder", pa.array(first_doc_ids[run_starts[range_idx]]))
    )


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges into a sorted `spans` array."""
    text_window = Window.partitionBy("text_no").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = text_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranges.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span_no", F.count_if("after_gap").over(cumulative_window))
        .groupBy("text_no", "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("text_no")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _find_removed_spans(text_digests: DataFrame, unique_texts: DataFrame) -> DataFrame:
    """Return `removed_spans` per affected `key`. Later exact duplicates are removed in full."""
    full_span = F.array(F.struct(F.lit(0), "size").cast(_SPAN_TYPE))
    removed_spans = F.when(F.col("key.doc_id") > F.col("doc_id"), full_span).otherwise(
        F.col("spans")
    )
    return (
        text_digests.distinct()
        .join(unique_texts.select("digest", "key.doc_id", "spans"), "digest")
        .select("key", removed_spans.alias("removed_spans"))
        .dropna()
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return `data` with the given byte spans removed. The spans must be sorted."""

    def concat_gaps(content: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(content)))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start),
        )
        return F.concat_ws("", parts.cast("array<string>")).cast("binary")

    return let(data, concat_gaps)
