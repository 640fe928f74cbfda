"""Detect documents that contain benchmark test items, even if their passages are reordered.

A *seed* is an n-gram of `min_match` words, ignoring case and punctuation. Documents are joined to
items on their seeds. Pairs whose shared seeds could reach the threshold are verified with greedy
string tiling. An item's *coverage* is the fraction of its words that fall within tiles.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.llm import arrays, texts
from feedmill.llm.frames import (
    KEY_TYPE,
    join_by_row_key,
    hint_shuffle_hash,
    keyed_texts,
    materialize,
    text_or_empty,
)
from feedmill.llm.tiling import greedy_tiles
from feedmill.operators.joins import join_aggregate
from feedmill.operators.ranking import top_k

_TILE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)
_TILES = "array<struct<item_start: int, doc_start: int, length: int>>"
# Size of the seed bitmap: bits per index row, capped at 32 MB in total.
_BITS_PER_ROW, _MOST_BITS = 256, 1 << 28
_ITEMS_PER_ROW = 256
# Floating-point tolerance so that coverage exactly at the threshold still matches.
_EPSILON = 1e-9


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_match: int = 4,
    word_threshold: int = 13,
    whole_lines: bool = False,
) -> DataFrame:
    """Flag documents that match at least `min_coverage` or `word_threshold` words of an item.

    `benchmark` has `item_id` and `text` columns and can be any size. Adds `contaminated`, plus the
    `item_id`, `coverage` and `tiles` (as word positions) of the matching item with the highest
    coverage. Ties go to the smallest id. Clean documents get null, 0 and an empty array.

    Use `whole_lines` when lines have been removed from the documents, so that any fraction of an
    item may remain. A complete line that is unique to one item then also counts as a match. If that
    is the only match, `coverage` and `tiles` are relative to the line.

    Null and empty texts are clean, and items shorter than `min_match` words never match.
    Duplicate rows get the same result, and duplicate items count once.
    """
    if not 0 < min_coverage <= 1 or min(min_match, word_threshold) < 1:
        raise ValueError(
            "coverage must lie above 0 and up to 1, and a match have a word or more"
        )
    rows = keyed_texts(docs)
    items = (
        benchmark.groupBy(text_or_empty().alias("text"))
        .agg(F.min(F.col("item_id").cast("long")).alias("item_id"))
        .withColumn("is_line", F.lit(False))
    )
    if whole_lines:
        items = items.unionByName(_unique_line_items(items, min_match))
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    index = materialize(
        _build_seed_index(items, min_coverage, word_threshold, min_match)
    )
    candidates = (
        _prefilter_seeds(rows, _build_seed_bitmap(index), min_match)
        .join(index, "seed")
        .groupBy("key", "item", "needed", "missing")
        .agg(F.count_distinct("word").alias("reached"))
        .filter("reached >= missing")
    )
    matches = _tile(rows, candidates.join(items, "item"), min_match).filter("is_leak")
    order_by = ["is_line", F.desc("coverage"), F.asc_nulls_last("item_id"), "tiles"]
    best_matches = top_k(matches, 1, order_by, per=["key"])
    return join_by_row_key(
        docs, materialize(best_matches.drop("place", "is_line", "is_leak"))
    ).withColumns(
        {
            "coverage": F.zeroifnull("coverage"),
            "tiles": F.coalesce("tiles", F.array()),
            "contaminated": F.col("coverage").isNotNull(),
        }
    )


def _unique_line_items(items: DataFrame, width: int) -> DataFrame:
    """Return each line that is unique to one benchmark item as a separate item.

    Shared lines, such as prompts, are excluded because they do not identify an item. A line shorter
    than `width` words is extended with the following lines until it reaches that length.
    """

    def extract_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_batches(batches):
            records = []
            for row_idx, text in enumerate(batch["text"].to_pylist()):
                lines = text.split("\n")
                hashes, offsets = texts.word_hashes(pa.array(lines))
                source_hash = hash(tuple(hashes.tolist()))
                ends = np.searchsorted(offsets, offsets[:-1] + width)
                for start, end in enumerate(ends[ends <= len(lines)]):
                    words = hashes[offsets[start] : offsets[end]].tobytes()
                    records.append(
                        (row_idx, source_hash, words, "\n".join(lines[start:end]))
                    )
            if records:
                row_indices, *columns = map(pa.array, zip(*records))
                names = ["item_id", "source", "words", "text"]
                yield pa.record_batch(
                    [batch["item_id"].take(row_indices), *columns], names
                )

    return (
        items.mapInArrow(
            extract_lines, "item_id long, source long, words binary, text string"
        )
        .groupBy("words")
        .agg(
            F.min("text").alias("text"),
            F.min("item_id").alias("item_id"),
            (F.min("source") == F.max("source")).alias("is_own"),
        )
        .filter("is_own")
        .select("text", "item_id", F.lit(True).alias("is_line"))
    )


def _build_seed_index(
    items: DataFrame, min_coverage: float, word_threshold: int, width: int
) -> DataFrame:
    """Build an inverted index from each `seed` to its `item` and the `word` positions it covers.

    An item's most frequent words, those in seeds shared with other items, are assumed to match as
    long as they cannot reach the threshold on their own. This keeps common templates out of the
    join without missing any pair that could reach the threshold. `needed` is the threshold in
    words, and `missing` is what remains of it after subtracting the assumed matches.
    """

    def extract_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_batches(batches):
            seeds, counts = texts.hash_shingles(
                *texts.word_hashes(batch["text"]), width
            )
            item_idx = arrays.segment_ids(counts)
            threshold = np.where(
                batch["is_line"].to_numpy(zero_copy_only=False), 1, min_coverage
            )
            needed = np.ceil((counts + width - 1) * (threshold - _EPSILON)).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "item": batch["item"].take(item_idx),
                    "is_line": batch["is_line"].take(item_idx),
                    "needed": np.minimum(needed, word_threshold)[item_idx],
                    "seed": (seeds >> 16).view(np.int64),
                    "start": arrays.concat_ranges(0, counts),
                }
            )

    schema = "item long, is_line boolean, needed long, seed long, start long"
    seeds = materialize(items.mapInArrow(extract_seeds, schema))
    seed_counts = seeds.groupBy("seed").agg(F.count_if(~F.col("is_line")).alias("uses"))
    frequency_window = Window.partitionBy("item").orderBy(F.desc("word_uses"), "word")
    is_assumed = (F.col("place") < F.col("needed")) & (F.col("word_uses") > 1)
    num_assumed = F.max(F.when(is_assumed, F.col("place"))).over(
        Window.partitionBy("item")
    )
    return (
        join_aggregate(seeds, seed_counts, ["seed"])
        .repartition("item")
        .withColumn("word", F.explode(F.sequence("start", F.col("start") + width - 1)))
        .withColumn("word_uses", F.max("uses").over(Window.partitionBy("item", "word")))
        .withColumn("place", F.dense_rank().over(frequency_window))
        .withColumn("missing", F.col("needed") - F.zeroifnull(num_assumed))
        .filter(~is_assumed)
        .select("seed", "item", "word", "needed", "missing")
    )


def _build_seed_bitmap(index: DataFrame) -> np.ndarray:
    """Build a size-capped bitmap with a bit set for every indexed seed."""
    num_bits = min(1 << (_BITS_PER_ROW * (index.count() + 1)).bit_length(), _MOST_BITS)
    bit_idx = F.col("seed") % num_bits
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_idx % 64).cast("int")
    )
    bitmap_words = index.groupBy(F.shiftright(bit_idx, 6)).agg(F.bit_or(mask)).toArrow()
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return bitmap.view(np.uint8)


def _prefilter_seeds(rows: DataFrame, bitmap: np.ndarray, width: int) -> DataFrame:
    """Return each text's distinct seeds that pass the bitmap filter, including false positives."""
    bitmap_bc = rows.sparkSession.sparkContext.broadcast(bitmap)

    def filter_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_batches(batches):
            seeds, counts = texts.hash_shingles(
                *texts.word_hashes(batch["text"]), width
            )
            bit_idx = (seeds >> 16).view(np.int64) & (8 * len(bitmap_bc.value) - 1)
            is_hit = bitmap_bc.value[bit_idx >> 3] >> (bit_idx & 7) & 1 == 1
            hit_counts = arrays.segment_sums(is_hit, arrays.counts_to_offsets(counts))
            doc_idx, seed, _ = texts.count_hashes(seeds[is_hit], hit_counts)
            yield pa.record_batch(
                {"key": batch["key"].take(doc_idx), "seed": seed.view(np.int64)}
            )

    return rows.mapInArrow(filter_seeds, f"key {KEY_TYPE}, seed bigint")


def _tile(rows: DataFrame, suspects: DataFrame, min_match: int) -> DataFrame:
    """Run greedy tiling on each candidate pair, tokenizing a document once per chunk of items."""

    def tile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_batches(batches):
            for doc_idx, words in enumerate(_word_hashes_per_text(batch["text"])):
                items = batch["items"][doc_idx].values
                patterns = _word_hashes_per_text(items.field("text"))
                tilings = [
                    greedy_tiles(pattern, words, min_match) for pattern in patterns
                ]
                covered_counts = [
                    sum(tile.length for tile in tiles) for tiles in tilings
                ]
                yield pa.record_batch(
                    {
                        "key": batch["key"].take([doc_idx] * len(items)),
                        "item_id": items.field("item_id"),
                        "coverage": np.divide(covered_counts, list(map(len, patterns))),
                        "tiles": pa.array(tilings, pa.list_(_TILE)),
                        "is_line": items.field("is_line"),
                        "is_leak": items.field("needed").to_numpy() <= covered_counts,
                    }
                )

    row_num = F.row_number().over(Window.partitionBy("key").orderBy("item"))
    item_chunks = (
        suspects.withColumn("pack", F.floor(row_num / _ITEMS_PER_ROW))
        .groupBy("key", "pack")
        .agg(
            F.collect_list(F.struct("item_id", "text", "is_line", "needed")).alias(
                "items"
            )
        )
    )
    schema = (
        f"key {KEY_TYPE}, item_id bigint, coverage double, tiles {_TILES},"
        " is_line boolean, is_leak boolean"
    )
    return rows.join(hint_shuffle_hash(materialize(item_chunks)), "key").mapInArrow(
        tile_batches, schema
    )


def _word_hashes_per_text(batch: pa.Array) -> list[np.ndarray]:
    hashes, offsets = texts.word_hashes(batch)
    return [hashes[start:end] for start, end in pairwise(offsets)]
