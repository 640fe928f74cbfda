"""Tests for pairwise and connected-component operators against brute-force results."""

import random
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import pytest

from feedmill.operators.column_products import block_products, column_products
from feedmill.operators.components import connected_components
from feedmill.operators.set_overlap import overlapping_sets, spanning_overlaps
from tests.comparing import (
    get_executed_plan,
    measure_shuffle_bytes,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("block_cells", [10**6, 150])
def test_column_products(table, block_cells):
    rng = random.Random(3)
    columns = {
        column: {row: rng.randint(1, 5) for row in [-1, *rng.sample(range(60), size)]}
        for column, size in enumerate(
            [60, 0, *(rng.randrange(20) for _ in range(30))], start=-5
        )
    }
    expected = []
    for (left_id, left), (right_id, right) in permutations(columns.items(), 2):
        pairs = [(left[row], right[row]) for row in left.keys() & right.keys()]
        if len(pairs) >= 3:
            terms = [(1, a * b, a * a, b * b) for a, b in pairs]
            expected.append((left_id, right_id, *map(sum, zip(*terms))))

    cells = [
        (row, column, v)
        for column, values in columns.items()
        for row, v in values.items()
    ]
    cells = table(cells, "row bigint, column bigint, value int")
    assert (
        collect_sorted_tuples(column_products(cells, 3, block_cells=block_cells))
        == expected
    )


def test_small_blocks_emit_only_nearest_neighbours(table):
    rng = random.Random(7)
    cells = [
        (row, c, 1 + rng.random())
        for row in range(200)
        for c in rng.sample(range(40), 10)
    ]
    cells = table(cells, "row bigint, column bigint, value double")
    all_pairs = sorted(
        collect_sorted_tuples(column_products(cells, 5)),
        key=lambda r: r[4] * r[5] / r[3] ** 2,
    )
    nearest = [
        row[:2]
        for col in range(40)
        for row in [r for r in all_pairs if r[0] == col][:3]
    ]
    partials_df = block_products(cells, min_shared=5, nearest=3, block_cells=800)
    assert collect_sorted_tuples(partials_df.select("one", "other")) == sorted(nearest)


def test_column_products_shuffle_grows_at_most_linearly(table):
    def get_shuffle_bytes(num_rows: int) -> int:
        rng = random.Random(8)
        cells = [
            (row, c, 1) for row in range(num_rows) for c in rng.sample(range(60), 30)
        ]
        cells = table(cells, "row bigint, column bigint, value int")
        return measure_shuffle_bytes(column_products(cells, 5, block_cells=20_000))

    assert 0 < get_shuffle_bytes(2000) <= 10 * get_shuffle_bytes(200)


def test_dense_column_sums_are_partitioned_and_complete(table):
    sparse_cols = range(-50 * 2**40, 50 * 2**40, 2**40)
    cells = [
        cell
        for row in range(500)
        for cell in [(row, 1, 2), (row, sparse_cols[row // 5], 3)]
    ]
    cells = table(cells, "row bigint, column bigint, value int")
    expected = [(1, c, 5, 30, 20, 45) for c in sparse_cols] + [
        (c, 1, 5, 30, 45, 20) for c in sparse_cols
    ]
    assert collect_sorted_tuples(
        column_products(cells, 5, nearest=3, block_cells=100)
    ) == sorted(expected)

    partials_df = block_products(cells, min_shared=5, nearest=3, block_cells=100)
    assert (
        max(
            size
            for *_, size in collect_sorted_tuples(
                partials_df.groupBy("one", "part").count()
            )
        )
        <= 100
    )


def test_column_products_avoids_repartitioning_by_row_and_bounds_shuffle_size(
    spark, table
):
    rng = random.Random(9)
    cells = [
        (row, c, 1 + c % 5) for row in range(150) for c in rng.sample(range(1000), 100)
    ]
    products_df = column_products(
        table(cells, "row bigint, column bigint, value int"), 10
    )
    assert "Exchange hashpartitioning(row" not in get_executed_plan(products_df)
    assert (
        measure_shuffle_bytes(products_df)
        < 8 * len(cells) * spark.sparkContext.defaultParallelism
    )


def test_pair_with_dense_column_is_aggregated_once(table):
    cells = [(row, c, 1) for row in range(100) for c in (-1, 99, row % 10)]
    cells = table(cells, "row bigint, column bigint, value int")
    partials_df = block_products(cells, min_shared=5, nearest=None, block_cells=100)
    expected = [
        (-1, 99),
        *((left_id, right_id) for left_id in (-1, 99) for right_id in range(10)),
    ]
    assert collect_sorted_tuples(
        partials_df.select("one", "other").distinct()
    ) == sorted(expected)


@pytest.mark.parametrize("edge", [127, 128, -129, 2**15, 2**31, -(2**63)])
def test_column_products_handles_integer_boundaries_null_ids_and_single_cell_rows(
    table, edge
):
    value = min(abs(edge), 2**31)
    cells = [cell for row in (None, 1, 2) for cell in [(row, edge, 1), (row, 0, value)]]
    cells += [(1, None, 1), (2, None, 1), (3, 0, 1), (4, 5, 1)]
    cells = table(cells, "row bigint, column bigint, value bigint")
    expected = [
        (edge, 0, 3, 3 * value, 3, 3 * value**2),
        (0, edge, 3, 3 * value, 3 * value**2, 3),
    ]
    assert collect_sorted_tuples(column_products(cells, 2, block_cells=6)) == sorted(
        expected
    )


def test_identical_sets_produce_linear_number_of_edges(table):
    members = [(n, video) for n in range(5000) for video in "ab"] + [
        (-1, v) for v in "abc"
    ]
    edges_df = spanning_overlaps(
        table(members, "set int, element string"), Fraction(1, 4)
    )
    assert collect_sorted_tuples(edges_df) == [
        (-1, 0),
        *((0, n) for n in range(1, 5000)),
    ]


@pytest.mark.parametrize("sets_per_block", [3, 1000])
@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(2, 3)])
def test_overlapping_sets(table, threshold, sets_per_block):
    rng = random.Random(4)
    sets = {n: {*rng.sample(range(14), rng.randrange(1, 6)), n % 2} for n in range(60)}
    expected = [
        (left_id, right_id, len(a & b))
        for (left_id, a), (right_id, b) in combinations(sets.items(), 2)
        if len(a & b) >= max(2, threshold * len(a | b))
    ]
    members = [(n, item) for n, items in sets.items() for item in items]
    members = table(members, "set int, element int")
    assert (
        collect_sorted_tuples(overlapping_sets(members, threshold, sets_per_block))
        == expected
    )


def test_connected_components_of_path_and_star_graphs(table):
    path_nodes = random.Random(5).sample(range(100), 100)
    star_edges = [(999, leaf) for leaf in range(200, 260)]
    edges_df = table(
        [*pairwise(path_nodes), *star_edges, *star_edges[:5], (200, 200)],
        "a int, b int",
    )
    assert dict(connected_components(edges_df).collect()) == (
        dict.fromkeys(path_nodes, 0) | dict.fromkeys([999, *range(200, 260)], 200)
    )
