"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill import storage
from feedmill.llm import substring_dedup
from feedmill.llm.queries import repeated_passages
from feedmill.llm.substring_dedup import remove_repeats
from feedmill.llm.suffix_array import build_suffix_array
from tests.comparing import get_executed_plan, get_shuffled_columns
from tests.llm.corpus import collect_multiset, generate_text, rank, read_documents


def brute_force_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Check every window and return (doc_id, byte size, removed spans, kept bytes) for each row."""
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_rank_by_window = {}
    for doc_id, data in sorted(docs, key=lambda doc: rank(doc[0])):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank(doc_id))
    results = []
    for doc_id, data in docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank(doc_id):
                removal_mask[start : start + width] = b"\1" * width
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                tuple((run[0], run[-1] + 1) for run in removed_runs),
                kept_bytes,
            )
        )
    return results


def assert_matches_brute_force(
    docs_df, rows: list[tuple], width: int, **options
) -> None:
    result_rows = remove_repeats(docs_df, width, **options).collect()
    actual = Counter(
        (r.doc_id, tuple(map(tuple, r.removed_spans)), r.kept_bytes)
        for r in result_rows
    )
    assert actual == Counter(
        (doc_id, *rest) for doc_id, _, *rest in brute_force_substring_dedup(rows, width)
    )


@settings(max_examples=300)
@given(st.lists(st.sampled_from([1, 2, 2, 3, 2**30]), max_size=60))
def test_suffix_array_is_in_lexicographic_order(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


def test_repeated_passages_matches_brute_force(spark, corpus):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_substring_dedup(
            read_documents(corpus), 50
        )
    )
    assert collect_multiset(repeated_passages(spark, corpus)) == expected


@pytest.mark.parametrize("width", [1, 9, 16])
def test_small_alphabet_texts_match_brute_force(documents, width):
    rng = random.Random(width)
    rows = [
        (i // 2, "".join(rng.choices("aaé", k=rng.randrange(90)))) for i in range(80)
    ]
    assert_matches_brute_force(documents(rows), rows, width, bucket_bytes=2000)


def test_minimum_duplicate_length_is_50_bytes(documents):
    text = "".join(map(chr, range(35, 125)))
    rows = [
        (1, text),
        (2, f" {text[:49]} "),
        (3, f"!{text[20:70]}!"),
        (4, text[49:] + text[:9]),
    ]
    result_rows = remove_repeats(documents(rows)).orderBy("doc_id").collect()
    assert [list(map(tuple, row.removed_spans)) for row in result_rows] == [
        [],
        [],
        [(1, 51)],
        [],
    ]
    assert result_rows[2].kept_bytes == b"!!"


def test_common_phrase_in_different_contexts_is_distributed_across_buckets(
    documents, monkeypatch
):
    bucketed_dfs = []
    assign_buckets = substring_dedup._deal
    monkeypatch.setattr(
        substring_dedup,
        "_deal",
        lambda *args: bucketed_dfs.append(assign_buckets(*args)) or bucketed_dfs[0],
    )
    phrase = "a phrase that every single text has in its middle"
    rows = [
        (i, generate_text(i, 6) + phrase + generate_text(-i - 1000, 6))
        for i in range(400)
    ]
    assert_matches_brute_force(documents(rows), rows, 50, bucket_bytes=500)
    bucket_sizes_df = (
        bucketed_dfs[0].select("bucket", "passage").distinct().groupBy("bucket").count()
    )
    assert max(row["count"] for row in bucket_sizes_df.collect()) < 100


def test_self_repeating_text_is_deduplicated_across_arrow_batches(documents, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    line = generate_text(1, 12)
    rows = [
        (1, line),
        (2, f"{line} {generate_text(2, 12)} {line}"),
        (3, "a" * 60),
        (4, "a" * 2000),
    ]
    assert_matches_brute_force(documents(rows), rows, 50)


@pytest.mark.parametrize("session", [{}, {"spark.sql.adaptive.enabled": "true"}])
def test_texts_and_passages_are_shuffled_once(
    documents, configure, monkeypatch, session
):
    configure(session)
    shuffled_columns = []

    def track_shuffles(persist_fn):
        return lambda df, **options: shuffled_columns.extend(
            get_shuffled_columns(df)
        ) or persist_fn(df, **options)

    for name in ("materialize", "checkpoint"):
        monkeypatch.setattr(storage, name, track_shuffles(getattr(storage, name)))
    result_df = remove_repeats(
        documents(
            [(i, generate_text(i, 20) + generate_text(-1, 20)) for i in range(20)]
        )
    )
    shuffled_columns.extend(get_shuffled_columns(result_df))
    assert [
        shuffled_columns.count(name) for name in ("text", "passage", "passage_id")
    ] == [1, 1, 0]
    assert "AdaptiveSparkPlan" in get_executed_plan(
        result_df
    ) and "Broadcast" not in get_executed_plan(result_df)


@pytest.mark.parametrize("bucket_bytes", [200, 1 << 18])
def test_handles_edge_case_rows_with_common_passage(documents, bucket_bytes):
    common_passage = generate_text(-1, 12)
    doc_ids = [*range(-5, 25), *[-9] * 10, *[None] * 10]
    rows = [
        (doc_id, f"{common_passage} {generate_text(i // 2, 40)} {i}")
        for i, doc_id in enumerate(doc_ids)
    ]
    rows += [
        *rows[::7],
        (30, rows[0][1]),
        (31, None),
        (None, None),
        (32, ""),
        (33, common_passage[:49]),
    ]
    assert_matches_brute_force(documents(rows), rows, 50, bucket_bytes=bucket_bytes)


def test_common_passage_does_not_cause_bucket_skew(documents, monkeypatch):
    bucket_sizes = []
    original_map_groups = substring_dedup.map_groups

    def record_bucket_sizes(df, keys, *args):
        if keys == ["bucket"]:
            bucket_sizes.extend(
                row["count"] for row in df.groupBy(keys).count().collect()
            )
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(substring_dedup, "map_groups", record_bucket_sizes)
    common_passage = generate_text(-1, 16)
    rows = [
        (i % 2 or None, f"{common_passage} {generate_text(i // 2, 12)} {i}")
        for i in range(400)
    ]
    assert_matches_brute_force(documents(rows), rows, 50, bucket_bytes=500)
    assert max(bucket_sizes) < 100
