"""Tests for greedy string tiling and contamination detection against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm import decontamination
from feedmill.llm.decontamination import find_contamination
from feedmill.llm.queries import benchmark_leaks
from feedmill.llm.tiling import greedy_tiles
from tests.llm.corpus import collect_multiset, generate_text, rank, read_documents

ITEM_SCHEMA = "item_id bigint, text string"
TOKEN_RUNS = st.lists(st.sampled_from([[1], [2], [3], [1, 2] * 9]), max_size=14)
TOKENS = TOKEN_RUNS.map(lambda runs: sum(runs, []))


def naive_greedy_tiling(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        lengths = {}
        for p in reversed(range(len(pattern))):
            for t in (t for t, token in enumerate(text) if token == pattern[p]):
                lengths[p, t] = lengths.get((p + 1, t + 1), 0) + 1
        neg_length, p, t = min(
            ((-length, *pos) for pos, length in lengths.items()), default=(0, 0, 0)
        )
        if -neg_length < min_length:
            return tiles
        tiles.append((p, t, -neg_length))
        pattern[p : p - neg_length], text[t : t - neg_length] = [-1] * -neg_length, [
            -2
        ] * -neg_length


def brute_force_decontaminate(rows: list[tuple], items: list[tuple]) -> Counter:
    """Return the expected (doc_id, contaminated, coverage, item_id) tuples as a multiset."""

    def tokenize(text: str | None) -> tuple[list, set]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return words, set(zip(words, words[1:], words[2:], words[3:]))

    patterns = [(item_id, *tokenize(text)) for item_id, text in items]
    results = Counter()
    for doc_id, text in rows:
        words, doc_ngrams = tokenize(text)
        matches = [
            (
                sum(tile[2] for tile in naive_greedy_tiling(pattern, words, 4))
                / len(pattern),
                item_id,
            )
            for item_id, pattern, item_ngrams in patterns
            if item_ngrams & doc_ngrams
        ]
        best = min(
            matches, key=lambda match: (-match[0], rank(match[1])), default=(0, None)
        )
        results[
            (doc_id, True, *best) if best[0] >= 0.5 else (doc_id, False, 0, None)
        ] += 1
    return results


@settings(max_examples=400)
@given(TOKENS, TOKENS, st.integers(1, 5))
def test_greedy_tiles_matches_naive_implementation(pattern, text, min_length):
    actual = greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_length
    )
    assert actual == naive_greedy_tiling(pattern, text, min_length)


def test_benchmark_leaks_matches_brute_force(spark, corpus):
    items = spark.read.parquet(f"{corpus}/benchmark.parquet").collect()
    result = benchmark_leaks(spark, corpus).drop("n_tiles")
    assert collect_multiset(result) == brute_force_decontaminate(
        read_documents(corpus), items
    )


def test_coverage_includes_reordered_spans_and_counts_duplicates_once(table, documents):
    words = generate_text(1, 20).split()
    first, second, third = (
        " ".join(span) for span in (words[:6], words[6:10], words[10:])
    )
    rows = [
        (1, f"{third.upper()}! Filler. {first}, more filler: {second}"),
        (2, f"{first} {first} {first}"),
        (3, third),
        (4, " ".join(reversed(words))),
    ]
    result = find_contamination(
        documents(rows), table([(7, " ".join(words))], ITEM_SCHEMA)
    )
    result = result.orderBy("doc_id").collect()
    assert [(r.item_id, r.coverage) for r in result] == [
        (7, 1),
        (None, 0),
        (7, 0.5),
        (None, 0),
    ]
    assert list(map(tuple, result[0].tiles)) == [(10, 0, 10), (0, 11, 6), (6, 19, 4)]


def test_shared_template_yields_no_candidates_but_counts_toward_coverage(
    table, documents, monkeypatch
):
    candidate_dfs = []
    original_tile = decontamination._tile
    monkeypatch.setattr(
        decontamination,
        "_tile",
        lambda *args: candidate_dfs.append(args[1]) or original_tile(*args),
    )
    template = generate_text(-1, 10)
    items = [(i, f"{template} {generate_text(i + 10, 20)}") for i in range(50)]
    rows = [(i, f"{template} {generate_text(i + 100, 30)}") for i in range(50)]
    rows.append((50, f"{generate_text(10 + 7, 5)} apart from {template}"))
    result = find_contamination(documents(rows), table(items, ITEM_SCHEMA)).filter(
        "contaminated"
    )
    assert collect_multiset(result.select("doc_id", "item_id", "coverage")) == {
        (50, 7, 0.5): 1
    }
    assert candidate_dfs[0].count() == 1


def test_flags_thirteen_word_overlap_regardless_of_item_length(table, documents):
    words = generate_text(1, 200).split()
    excerpts = [
        words[50:63],
        words[50:62],
        [*words[90:97], "filler", *words[20:26]],
        words[:90],
    ]
    docs = documents([(i, " ".join(excerpt)) for i, excerpt in enumerate(excerpts)])
    result = find_contamination(
        docs, table([(7, " ".join(words))], ITEM_SCHEMA)
    ).filter("contaminated")
    assert dict(result.select("doc_id", "coverage").collect()) == {
        0: 0.065,
        2: 0.065,
        3: 0.45,
    }


def test_flags_whole_line_match_unless_line_is_shared_across_items(table, documents):
    # The benchmark items and documents are synthetic test data.
    prompt = "Pick the right answer below"
    item_text = f"{prompt}\na b c d e\n{generate_text(1, 30)}\nf g\n\nh i j"
    items = [
        (1, item_text),
        (2, item_text.upper()),
        (3, f"{prompt}\n{generate_text(2, 30)}"),
        (4, None),
    ]
    doc_texts = [
        "x A, b c d e y",
        "x a b c d y",
        "x f g\nh i j",
        "h i j",
        prompt,
        items[2][1],
    ]
    docs = documents(list(enumerate(doc_texts)))
    result = find_contamination(
        docs, table(items, ITEM_SCHEMA), whole_lines=True
    ).filter("contaminated")
    matches = {
        row.doc_id: (row.item_id, row.tiles[0].length) for row in result.collect()
    }
    assert matches == {0: (1, 5), 2: (1, 5), 5: (3, 35)}


def test_matches_brute_force_on_short_texts_with_small_vocabulary(table, documents):
    rng = random.Random(1)
    rows, items = (
        [
            (i, " ".join(rng.choices("abcd", k=rng.randrange(word_limit))))
            for i in range(40)
        ]
        for word_limit in (40, 25)
    )
    result = find_contamination(documents(rows), table(items, ITEM_SCHEMA))
    actual = result.select("doc_id", "contaminated", "coverage", "item_id")
    assert collect_multiset(actual) == brute_force_decontaminate(rows, items)
