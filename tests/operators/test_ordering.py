"""Tests for ranking, running aggregates, medians and sessionization against plain Python."""

import random
import statistics
from itertools import count, islice

import pytest
from pyspark.sql import functions as F

from feedmill.operators.batches import consecutive_batches
from feedmill.operators.latest import latest_per_key
from feedmill.operators.ranking import (
    lowest_unused_numbers,
    row_number_descending,
    rank_descending,
    top_k,
)
from feedmill.operators.running import quantile_block, with_preceding_aggregates
from feedmill.operators.runs import with_run_start
from feedmill.operators.spread import exact_summary_stats
from tests.comparing import collect_sorted_tuples

_rng = random.Random(2)
ROWS = [
    (
        n,
        _rng.choice("aaabc"),
        _rng.choice([5, 5, 0, -(10**12), _rng.randrange(-9000, 9000)]),
    )
    for n in range(300)
] + [(300, "alone", 1)]


@pytest.fixture
def rows(table):
    return table(ROWS, "id int, team string, points bigint")


def get_team_points(team: str) -> list[int]:
    return [points for _, name, points in ROWS if name == team]


def test_top_k_overall_and_per_group(table):
    df = table(
        [("x", None, 2), ("y", None, 2), ("z", "g", 1)], "key string, g string, n int"
    )
    order_by = [F.desc("n"), "key"]
    assert collect_sorted_tuples(top_k(df, 1, order_by)) == [("x", None, 2, 1)]
    assert collect_sorted_tuples(
        top_k(df, 1, order_by, ["g"]).select("key", "place")
    ) == [("x", 1), ("z", 1)]


def test_ties_share_rank_and_running_sum(rows):
    all_points = [points for *_, points in ROWS]
    expected = [
        (
            n,
            1 + sum(p > points for p in all_points),
            sum(p for p in all_points if p >= points),
        )
        for n, _, points in ROWS
    ]
    ranked_df = rank_descending(rows, "points")
    assert (
        collect_sorted_tuples(ranked_df.select("id", "rank", "running_sum")) == expected
    )


def test_row_numbers_are_consecutive_in_descending_value_order(rows):
    numbered_df = row_number_descending(rows, "points", "id", per=["team"])
    assert collect_sorted_tuples(numbered_df.select("team", "number", "points")) == [
        (team, number, points)
        for team in ("a", "alone", "b", "c")
        for number, points in enumerate(
            sorted(get_team_points(team), reverse=True), start=1
        )
    ]


def test_lowest_unused_numbers(table):
    used = {
        "dense": {1, 2, 3, 4},
        "far": {90},
        "mixed": {2, 3, 5, 7},
        "edge": {3, 4},
        "one": {1},
    }
    data = [(key, number) for key, numbers in used.items() for number in numbers]
    expected = [
        (key, rank, number)
        for key in sorted(used)
        for rank, number in enumerate(
            islice((n for n in count(1) if n not in used[key]), 3), 1
        )
    ]
    assert (
        collect_sorted_tuples(
            lowest_unused_numbers(table(data, "key string, number bigint"), ["key"], 3)
        )
        == expected
    )


@pytest.mark.parametrize(("fold", "python_fold"), [(F.sum, sum), (F.max, max)])
def test_running_aggregates_span_block_boundaries(rows, fold, python_fold):
    result_df = with_preceding_aggregates(
        rows,
        keys=["team"],
        block=F.floor(F.col("id") / 7),
        order=F.col("id"),
        columns={"before": "points"},
        fold=fold,
    )
    preceding = {
        n: [p for m, name, p in ROWS if name == team and m < n] for n, team, _ in ROWS
    }
    assert dict(result_df.select("id", "before").collect()) == {
        n: python_fold(points) if points else None for n, points in preceding.items()
    }


def test_exact_summary_stats(rows):
    summaries = collect_sorted_tuples(exact_summary_stats(rows, ["team"], "points"))
    assert len(summaries) == 4
    for team, *stats in summaries:
        agg_funcs = (len, min, max, statistics.mean, statistics.median)
        assert stats == pytest.approx(
            [func(get_team_points(team)) for func in agg_funcs]
        )


def test_run_ends_only_when_gap_from_latest_end_exceeds_max_gap(table):
    intervals = [("k", 0, 100), ("k", 5, 6), ("k", 110, 110), ("k", 121, 130)]
    df = table(intervals, "key string, start int, end int")
    runs_df = with_run_start(df, "key", F.col("start"), F.col("end"), max_gap=10)
    assert [row[-1] for row in collect_sorted_tuples(runs_df)] == [0, 0, 0, 121]


def test_latest_per_key_preserves_nulls(table):
    versions = [(1, 1, 9, "old"), (1, 2, 1, "tied"), (1, 2, 2, None)]
    df = table(versions, "k int, a int, b int, v string")
    assert collect_sorted_tuples(latest_per_key(df, ["k"], ["a", "b"])) == [
        (1, 2, 2, None)
    ]


def test_batches_cover_every_row_once_and_in_order(table):
    numbers = [(-(2**63),), (-1,), (0,), (2**63 - 1,)]
    batches = consecutive_batches(table(numbers, "n bigint"), "n", 3)
    assert [row for batch in batches for row in collect_sorted_tuples(batch)] == numbers


def test_quantile_blocks_are_bounded_and_balanced_for_sparse_values(spark):
    df = spark.range(4000).select(
        (F.col("id") * F.col("id") * 10**6 - 10**9).alias("line_no")
    )
    block_stats_df = df.groupBy(quantile_block(df, "line_no")).agg(
        F.min("line_no"), F.count("*")
    )
    blocks, starts, counts = zip(*collect_sorted_tuples(block_stats_df))
    assert (
        blocks == tuple(range(8))
        and list(starts) == sorted(starts)
        and max(counts) < 650
    )
