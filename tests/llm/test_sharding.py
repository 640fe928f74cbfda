"""Tests for weighted range partitioning and shard assignment."""

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from feedmill.llm.queries import shard_manifest
from feedmill.llm.ranges import split_ranges
from feedmill.llm.sharding import assign_shards, write_shards
from tests.comparing import get_executed_plan
from tests.llm.corpus import collect_multiset, generate_text, read_documents


def measure_shard_skew(sharded_df, shards: int) -> float:
    sizes = [row[1] for row in sharded_df.groupBy("shard").sum("size").collect()]
    assert len(sizes) == shards
    return max(abs(size * shards / sum(sizes) - 1) for size in sizes)


def test_manifest_assigns_each_row_a_unique_slot(spark, corpus):
    manifest_df = shard_manifest(spark, corpus)
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in read_documents(corpus)
    ]
    assert collect_multiset(manifest_df.drop("shard", "slot")) == Counter(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_docs
    )
    slots_by_shard = defaultdict(list)
    for row in manifest_df.collect():
        slots_by_shard[row.shard].append(row.slot)
    assert slots_by_shard.keys() <= set(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_manifest_balances_shards_without_shuffling_text(spark, sample):
    manifest_df = shard_manifest(spark, sample)
    max_size, total_size = manifest_df.agg(F.max("size"), F.sum("size")).first()
    assert measure_shard_skew(manifest_df, 16) <= max_size * 16 / total_size
    plan = get_executed_plan(manifest_df)
    assert "Python" not in plan and "text#" not in plan.partition("Exchange")[0]


def test_splits_only_hot_keys_across_shards(documents):
    rows = [(i, "hot" * 20 if i % 2 else generate_text(i // 6, 8)) for i in range(6000)]
    sharded_df = assign_shards(documents(rows), 8, ranges_per_shard=32)
    assert measure_shard_skew(sharded_df, 8) < 0.06
    shard_counts_df = sharded_df.groupBy("text").agg(
        F.count_distinct("shard").alias("shards")
    )
    assert [row.text for row in shard_counts_df.filter("shards > 1").collect()] == [
        "hot" * 20
    ]
    assert collect_multiset(
        assign_shards(documents(rows).repartition(5), 8, 32)
    ) == collect_multiset(sharded_df)


def test_ranges_are_balanced_by_weight_not_row_count(table):
    rows = [(i % 1000 - 500, i, 100 if i % 1000 < 100 else 1) for i in range(5000)]
    keys_df = table(rows, "major bigint, minor bigint, weight bigint")
    ranges = split_ranges(keys_df, 20)
    assert max(ranges.weights) <= 2 * sum(ranges.weights) / 20 and sum(
        ranges.rows
    ) == len(rows)
    assignments = keys_df.select(
        "major", "minor", ranges.index(keys_df.major, keys_df.minor)
    ).collect()
    assert all(
        index == bisect_right(ranges.splitters, (major, minor))
        for major, minor, index in assignments
    )


def test_write_shards_preserves_all_rows(spark, documents, tmp_path):
    docs_df = documents([(i, generate_text(i, 5)) for i in range(50)])
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(docs_df.columns)
    ) == collect_multiset(docs_df)
