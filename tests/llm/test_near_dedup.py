"""Tests for weighted MinHash signatures, and for near-duplicate clustering against brute force."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill.llm import arrays, near_dedup
from feedmill.llm.darts import compute_signatures
from feedmill.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_copies,
)
from feedmill.llm.queries import near_copy_classes
from tests.comparing import get_executed_plan
from tests.llm.corpus import (
    collect_multiset,
    replace_words,
    generate_text,
    rank,
    read_documents,
)


def brute_force_near_dedup(rows: list[tuple]) -> Counter:
    """Cluster rows by exact weighted Jaccard similarity and count the (doc_id, class_id) pairs."""
    shingles, texts_by_shingle = {}, defaultdict(list)
    for text in {text or "" for _, text in rows}:
        words = [re.sub(r"[\W_]", "", word) for word in text.lower().split()]
        starts = range(max(len(words) - 4, bool(words)))
        shingles[text] = Counter(tuple(words[start : start + 5]) for start in starts)
        for shingle in shingles[text]:
            texts_by_shingle[shingle].append(text)
    clusters = {text: {text} for text in shingles}
    for a, b in {
        pair for texts in texts_by_shingle.values() for pair in combinations(texts, 2)
    }:
        if (
            5 * (shingles[a] & shingles[b]).total()
            >= 4 * (shingles[a] | shingles[b]).total()
        ):
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return Counter(
        (
            doc_id,
            min(
                (
                    member_id
                    for member in clusters[text or ""]
                    for member_id in ids_by_text[member]
                ),
                key=rank,
            ),
        )
        for doc_id, text in rows
    )


def sign(*weighted_sets: list[float], size: int) -> np.ndarray:
    weights = np.array(weighted_sets, float)
    set_indices, element_indices = np.nonzero(weights)
    element_hashes = arrays.mix64(element_indices.astype(np.uint64) + 1)
    return compute_signatures(
        set_indices,
        element_hashes,
        weights[set_indices, element_indices],
        len(weights),
        size,
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([100, 1, 1], [20, 1, 1]),
        ([0.3, 2.5, 0], [0.9, 1.5, 0.6]),
        ([1] * 50_000, [1] * 10_000 + [0] * 40_000),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(one, other):
    signature_a, signature_b = sign(one, other, size=4000)
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.025)


def test_signature_is_independent_of_other_sets_in_batch():
    weighted_sets = np.random.default_rng(1).integers(0, 4, (60, 30)).tolist()
    assert (
        sign(*weighted_sets, size=16)
        == [sign(weights, size=16)[0] for weights in weighted_sets]
    ).all()


def test_near_copy_classes_matches_brute_force(spark, corpus):
    clusters_df = near_copy_classes(spark, corpus).select("doc_id", "class_id")
    assert collect_multiset(clusters_df) == brute_force_near_dedup(
        read_documents(corpus)
    )


def test_threshold_is_exact_and_clustering_is_transitive(documents):
    words = generate_text(1, 200).split()
    rows = [(i, " ".join(words[:size])) for i, size in enumerate([104, 84, 68, 55])]
    clusters_df = find_near_copies(
        documents([*rows, (4, "!! ".join(words[:55]).upper())])
    )
    assert collect_multiset(
        clusters_df.select("doc_id", "class_id", "is_copy")
    ) == Counter(
        [(0, 0, False), (1, 0, True), (2, 0, True), (3, 3, False), (4, 3, True)]
    )


@pytest.mark.parametrize("seed", [2, 3])
def test_finds_duplicates_across_blocks_of_oversized_bucket(documents, seed):
    rng = random.Random(seed)
    base_text = generate_text(seed, 150)
    texts = [replace_words(base_text, rng.randrange(150)) for _ in range(40)]
    for _ in range(15):
        outlier = replace_words(base_text, *rng.sample(range(150), 4))
        texts += [outlier, replace_words(outlier, rng.randrange(150))]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    clusters_df = find_near_copies(
        documents(rows), NearDedupConfig(block_shingles=4000)
    )
    assert collect_multiset(
        clusters_df.select("doc_id", "class_id")
    ) == brute_force_near_dedup(rows)


@pytest.mark.parametrize("own_words", [15, 40])
def test_texts_that_share_only_boilerplate_are_not_compared_across_blocks(
    documents, monkeypatch, own_words
):
    tile_dfs = []
    build_tiles = near_dedup._stray_tiles
    monkeypatch.setattr(
        near_dedup,
        "_stray_tiles",
        lambda *args: tile_dfs.append(build_tiles(*args)) or tile_dfs[0],
    )
    rows = [
        (i, f"{generate_text(-1, 100)} {generate_text(i + 10, own_words)}")
        for i in range(100)
    ]
    clusters_df = find_near_copies(
        documents(rows), NearDedupConfig(block_shingles=4000)
    )
    assert clusters_df.filter("is_copy").isEmpty() and tile_dfs[0].isEmpty()


def test_prefix_filter_finds_all_duplicates_in_single_bucket(documents, monkeypatch):
    def sign_with_single_bucket(*args):
        return original_sign(*args).withColumn("buckets", F.array(F.lit(0)))

    original_sign = near_dedup._sign
    rng = random.Random(4)
    monkeypatch.setattr(near_dedup, "_sign", sign_with_single_bucket)
    base_texts = [
        f"{generate_text(seed, 40)} {generate_text(seed, 40)} {generate_text(9, 30)}"
        for seed in range(8)
    ]
    texts = [
        replace_words(rng.choice(base_texts), *rng.sample(range(110), i % 4))
        for i in range(90)
    ]
    rows = [(i, text[: rng.randrange(500, 800)]) for i, text in enumerate(texts)]
    clusters_df = find_near_copies(
        documents(rows), NearDedupConfig(block_shingles=3000)
    )
    assert collect_multiset(
        clusters_df.select("doc_id", "class_id")
    ) == brute_force_near_dedup(rows)


def test_keeps_one_row_per_cluster_with_one_shuffle_per_join_side(documents, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = generate_text(3, 100)
    other_text = generate_text(4, 100)
    rows = [
        (2, text),
        (2, text),
        (3, replace_words(text, 9)),
        (None, text),
        (2, other_text),
    ]
    rows += [(5, None), (6, "")]
    deduplicated_df = drop_near_duplicates(documents(rows))
    assert collect_multiset(deduplicated_df) == Counter(
        [(2, text), (2, other_text), (5, None)]
    )
    assert get_executed_plan(deduplicated_df).count("Exchange") == 2
