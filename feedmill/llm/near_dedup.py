"""Cluster near-duplicates using weighted MinHash LSH, exact verification and connected components.

Two texts share an *edge* if the weighted Jaccard similarity of their word shingles, weighted by
count, meets the threshold. Words are split on whitespace, ignoring case and punctuation.

1. Exact duplicates are collapsed, and each distinct text is assigned to one bucket per band of its
   DartMinHash signature.
2. A bucket's *anchor* is its member with the lowest hash. Buckets with the same anchor are merged
   into a *neighbourhood*, so a text is compared once no matter how many bands it shares.
3. Each neighbourhood is compared exactly, in bounded-size blocks that all include the anchor. A
   block emits a spanning forest of its edges rather than every matching pair.
4. This fully resolves single-block neighbourhoods and connects most of any large duplicate
   cluster. An exact prefix filter finds the remaining edges between blocks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.llm import arrays, darts, texts
from feedmill.llm.frames import (
    KEY_TYPE,
    NULL_ID_SENTINEL,
    join_by_row_key,
    digest,
    first_per_group,
    hint_shuffle_hash,
    keyed_texts,
    map_groups,
    row_key,
    alias_passthrough_columns,
    materialize,
)
from feedmill.operators.components import connected_components
from feedmill.operators.joins import join_aggregate

# Fixed overhead added to each text's shingle count, which caps the number of texts per block.
_TEXT_COST = 1000
_MATRIX_CELLS = 1 << 22
# Floating-point tolerance so that a similarity exactly at the threshold still matches.
_EPSILON = 1e-9


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    There are no false positives. A pair with similarity s is missed with probability
    (1 - s**band_size)**bands: by default 1 in 20,000 at 0.8, and below 1 in 10**9 at 0.9. A task
    compares texts totalling about `block_shingles` shingles at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    block_shingles: int = 500_000


def find_near_copies(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Add `class_id`, the smallest `doc_id` in the document's duplicate cluster, and `is_copy`.

    `is_copy` is false for the canonical document, whose id identifies the cluster.

    A text shorter than one shingle is treated as a single shingle. A text without words matches
    only identical texts, with null treated as empty. Duplicate rows get the same result. A null
    `doc_id` sorts last.
    """
    class_id = F.nullif(
        F.coalesce("class_id", F.col("doc_id").cast("long")), F.lit(NULL_ID_SENTINEL)
    )
    return join_by_row_key(
        docs, _find_duplicates(keyed_texts(docs), search)
    ).withColumns({"class_id": class_id, "is_copy": F.col("class_id").isNotNull()})


def drop_near_duplicates(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row per `find_near_copies` cluster, preserving the input columns."""
    rows, original_cols = alias_passthrough_columns(docs)
    duplicates = hint_shuffle_hash(_find_duplicates(keyed_texts(docs), search))
    unique_rows = first_per_group(rows.withColumn("key", row_key()), "key")
    return (
        unique_rows.join(duplicates, "key", "left")
        .filter(F.isnull("class_id"))
        .select(*original_cols)
    )


def _find_duplicates(rows: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Return the `class_id` of every `key` except the smallest in each cluster."""
    signatures = materialize(_sign(rows, search))
    unique_signatures = materialize(first_per_group(signatures, "digest"))
    components = _find_components(rows, unique_signatures, search)
    clusters = _with_component(
        unique_signatures.select("key", "digest"), components
    ).drop("key")
    duplicates = (
        signatures.select("key", "digest")
        .join(clusters, "digest")
        .filter("key != component")
    )
    return materialize(
        duplicates.select("key", F.col("component.doc_id").alias("class_id")).distinct()
    )


def _find_components(
    rows: DataFrame, signatures: DataFrame, search: NearDedupConfig
) -> DataFrame:
    """Return the connected component of each distinct text that has a near-duplicate."""
    banded = signatures.filter("size > 0").select(
        "key", "size", F.explode("buckets").alias("bucket")
    )
    members = _buckets_to_neighbourhoods(banded)
    candidates = materialize(
        first_per_group(
            rows.join(hint_shuffle_hash(members), "key", "left_semi"), "key"
        )
    )
    num_blocks = _required_block_count(F.lit(True), search).alias("blocks")
    oversized = materialize(
        members.groupBy("anchor").agg(num_blocks).filter("blocks > 1")
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        compare = partial(_spanning_links, search=search)
        schema = f"node {KEY_TYPE}, component {KEY_TYPE}"
        return map_groups(
            tiles.join(candidates, "key"), ["anchor", "tile"], compare, schema
        )

    components = connected_components(find_edges(_anchored_blocks(members, oversized)))
    if oversized.isEmpty():
        return components
    oversized_members = members.join(oversized, "anchor", "left_semi")
    unresolved = _with_component(
        candidates.join(oversized_members, "key", "left_semi"), components
    )
    tiles = _stray_tiles(
        _buckets_to_neighbourhoods(_prefix_buckets(unresolved, search)), search
    )
    return connected_components(components.union(find_edges(tiles)))


def _weighted_shingles(
    batch: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, hash and count of each distinct shingle in each text."""
    return texts.count_hashes(
        *texts.hash_shingles(*texts.whitespace_word_hashes(batch), width, pad=True)
    )


def _sign(rows: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Compute the text `digest`, shingle count (`size`) and LSH `buckets` for each `key`."""
    bands, band_size = search.bands, search.band_size

    def compute_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_batches(batches):
            doc_idx, shingle, weight = _weighted_shingles(
                batch["text"], search.shingle_words
            )
            signatures = darts.compute_signatures(
                doc_idx, shingle, weight, len(batch), bands * band_size
            )
            buckets = signatures.reshape(-1, band_size).sum(axis=1).view(np.int64)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": batch["digest"],
                    "size": np.bincount(doc_idx, weight, len(batch)).astype(np.int64),
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(len(batch) + 1) * bands, buckets
                    ),
                }
            )

    schema = f"key {KEY_TYPE}, digest binary, size bigint, buckets array<bigint>"
    return rows.withColumn("digest", digest("text")).mapInArrow(compute_buckets, schema)


def _required_block_count(condition: Column, search: NearDedupConfig) -> Column:
    """Return the number of blocks needed for the texts in a group that satisfy `condition`."""
    cost = F.least(F.col("size") + _TEXT_COST, F.lit(search.block_shingles))
    return F.ceil(F.sum(F.when(condition, cost).otherwise(0)) / search.block_shingles)


def _buckets_to_neighbourhoods(bucket_members: DataFrame) -> DataFrame:
    """Drop singleton buckets, replace each remaining `bucket` with its `anchor` and deduplicate."""
    anchors = (
        bucket_members.groupBy("bucket")
        .agg(F.min(F.xxhash64("key")).alias("anchor"), F.count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    anchored = join_aggregate(bucket_members, hint_shuffle_hash(anchors), ["bucket"])
    return materialize(anchored.drop("bucket").distinct())


def _anchored_blocks(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Hash each member to one block of its neighbourhood and replicate the anchor to all blocks."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_block = F.array(F.pmod(F.xxhash64("key", "anchor"), "blocks"))
    blocks = F.when(F.xxhash64("key") == F.col("anchor"), all_blocks).otherwise(
        assigned_block
    )
    with_block_counts = members.join(oversized, "anchor", "left").fillna({"blocks": 1})
    return with_block_counts.select("anchor", "key", F.explode(blocks).alias("tile"))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("key", "component"), "key", "left")
    return joined.withColumn("component", F.coalesce("component", "key"))


def _prefix_buckets(crowd: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Assign a text to a `bucket` for each shingle that could be the rarest it shares with a match.

    That shingle and the text's more frequent ones give an upper bound on the overlap, which must
    meet the threshold against the bucket's shortest text (prefix filtering; Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", 2008). This avoids comparing texts again when
    they share only boilerplate or a common template. Buckets within one component are dropped.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_batches(batches):
            doc_idx, shingle, weight = _weighted_shingles(
                batch["text"], search.shingle_words
            )
            doc_cols = {
                name: batch[name].take(doc_idx) for name in ("key", "component")
            }
            yield pa.record_batch(
                doc_cols | {"shingle": shingle.view(np.int64), "weight": weight}
            )

    schema = f"key {KEY_TYPE}, component {KEY_TYPE}, shingle bigint, weight bigint"
    shingles = materialize(crowd.mapInArrow(explode_shingles, schema))
    frequency_window = Window.partitionBy("key").orderBy(F.desc("count"), "shingle")
    threshold = search.threshold - _EPSILON
    size = F.col("size")
    max_overlap = F.col("reach")
    prefixes = materialize(
        join_aggregate(shingles, shingles.groupBy("shingle").count(), ["shingle"])
        .withColumn("reach", F.sum("weight").over(frequency_window))
        .withColumn("size", F.sum("weight").over(Window.partitionBy("key")))
        .filter((F.col("count") > 1) & (max_overlap >= threshold * size))
    )
    component_hash = F.xxhash64("component")
    min_size = F.when(F.min(component_hash) < F.max(component_hash), F.min(size)).alias(
        "shortest"
    )
    return (
        prefixes.join(
            materialize(prefixes.groupBy("shingle").agg(min_size).dropna()), "shingle"
        )
        .filter(max_overlap * (1 + threshold) >= threshold * (size + F.col("shortest")))
        .select("key", "size", "component", F.col("shingle").alias("bucket"))
    )


def _stray_tiles(crowd: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Pair each block of outliers with every block in its neighbourhood, one tile per pair.

    Outliers are members outside the neighbourhood's largest component. That component's blocks are
    not paired with each other, so a large cluster costs its size times the outlier block count.
    """
    counts = crowd.groupBy("anchor", "component").count()
    largest = counts.groupBy("anchor").agg(
        F.max(F.struct("count", "component")).alias("main")
    )
    is_outlier = F.col("component") != F.col("main.component")
    members = materialize(join_aggregate(crowd, largest, ["anchor"]))
    block_counts = members.groupBy("anchor").agg(
        _required_block_count(is_outlier, search).alias("strays"),
        _required_block_count(~is_outlier, search).alias("mains"),
    )
    outlier_blocks = F.col("strays")
    main_blocks = F.col("mains")
    row_hash = F.xxhash64("anchor", "key")
    block_id = F.when(is_outlier, F.pmod(row_hash, outlier_blocks)).otherwise(
        outlier_blocks + F.pmod(row_hash, main_blocks)
    )
    num_pairs = F.when(is_outlier, outlier_blocks + main_blocks).otherwise(
        outlier_blocks
    )
    tile = F.greatest(block_id, "other") * outlier_blocks + F.least(block_id, "other")
    return (
        join_aggregate(members, block_counts.filter(outlier_blocks > 0), ["anchor"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_pairs - 1)))
        .select("anchor", "key", tile.alias("tile"))
    )


def _spanning_links(tile: pa.RecordBatch, search: NearDedupConfig) -> pa.RecordBatch:
    """Return edges from each text to the smallest key in its connected component within a tile."""
    tile = tile.take(
        np.lexsort([field.to_numpy() for field in tile["key"].flatten()[::-1]])
    )
    overlap, sizes = _pairwise_overlaps(tile["text"], search.shingle_words)
    adjacency = overlap >= (search.threshold - _EPSILON) * (
        sizes[:, None] + sizes - overlap
    )
    indices = labels = np.arange(len(tile))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            break
        labels = min_labels[min_labels]
    non_roots = np.flatnonzero(labels != indices)
    keys = tile["key"]
    return pa.record_batch(
        {"node": keys.take(non_roots), "component": keys.take(labels[non_roots])}
    )


def _pairwise_overlaps(batch: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted overlap of each pair of different texts, and each text's total weight."""
    doc_idx, shingle, weight = _weighted_shingles(batch, width)
    # Treat each occurrence as a distinct element, so the minimum of two counts is an intersection.
    elements = arrays.derive_hashes(
        np.repeat(shingle, weight), arrays.concat_ranges(0, weight)
    )
    element_docs = np.repeat(doc_idx, weight)
    order = np.argsort(elements)
    _, counts = arrays.runs(arrays.run_start_mask(elements[order]))
    rows = element_docs[order[np.repeat(counts > 1, counts)]]
    columns = arrays.segment_ids(counts[counts > 1])

    overlap = np.zeros((len(batch), len(batch)))
    chunk_size = _MATRIX_CELLS // len(batch)
    for start, count in zip(*arrays.runs(arrays.run_start_mask(columns // chunk_size))):
        chunk_cols = columns[start : start + count] % chunk_size
        incidence = np.zeros((len(batch), chunk_cols[-1] + 1), np.float32)
        incidence[rows[start : start + count], chunk_cols] = 1
        overlap += incidence @ incidence.T
    return overlap, np.bincount(element_docs, minlength=len(batch))
