"""Tests that approximate aggregates stay within their error bounds."""

from collections import defaultdict

from feedmill.plans.movies import audience
from feedmill.plans.movies import sql as movie_sql
from feedmill.plans.orders import items
from feedmill.plans.orders import sql as order_sql
from feedmill.plans.words import counts
from feedmill.plans.words import sql as word_sql
from tests.comparing import query, collect_dicts
from tests.odd_dataset import write_feeds


def pair_estimates_with_exact(
    result_df, dataset: str, sql: str, key: str
) -> list[tuple[dict, dict]]:
    estimated = {row[key]: row for row in collect_dicts(result_df)}
    exact = {row[key]: row for row in query(dataset, sql)}
    assert estimated.keys() == exact.keys()
    return [(estimated[key_value], exact[key_value]) for key_value in exact]


def test_raters_per_movie(spark, dataset):
    result_df = audience.approx_raters_per_movie(spark, dataset)
    for estimate, exact in pair_estimates_with_exact(
        result_df, dataset, movie_sql.RATERS_PER_MOVIE, "movie_id"
    ):
        assert estimate["rating_count"] == exact["rating_count"]
        assert (
            abs(estimate["approx_raters"] - exact["raters"]) <= 0.03 * exact["raters"]
        )


def test_rolling_active_raters(spark, dataset):
    result_df = audience.approx_rolling_active_raters(spark, dataset)
    for estimate, exact in pair_estimates_with_exact(
        result_df, dataset, movie_sql.ROLLING_ACTIVE_RATERS, "rating_day"
    ):
        assert estimate["rating_count"] == exact["rating_count"]
        for metric in ("users_day", "users_30_days"):
            assert (
                abs(estimate[f"approx_{metric}"] - exact[metric])
                <= 0.03 * exact[metric]
            )


def test_amount_quantiles(spark, dataset):
    amounts_by_item = defaultdict(list)
    for order in query(dataset, f"FROM {order_sql.ORDERS}"):
        amounts_by_item[order["item_id"]].append(order["amount"])

    for row in collect_dicts(items.approx_amount_quantiles(spark, dataset)):
        amounts = amounts_by_item.pop(row["item_id"])
        assert row["order_count"] == len(amounts)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in amounts
            assert sum(amount < row[name] for amount in amounts) <= (
                quantile + 0.01
            ) * len(amounts)
            assert sum(amount <= row[name] for amount in amounts) >= (
                quantile - 0.01
            ) * len(amounts)
    assert not amounts_by_item


def check_frequent_words(spark, dataset: str) -> None:
    exact = {
        row["word"]: row["occurrences"] for row in query(dataset, word_sql.WORD_COUNT)
    }
    exact.pop("", None)
    total = sum(exact.values())
    estimated = {
        row["word"]: row
        for row in collect_dicts(counts.approx_frequent_words(spark, dataset))
    }

    assert estimated.keys() >= {
        word for word, count in exact.items() if count >= 0.001 * total
    }
    for word, row in estimated.items():
        assert row["total_words"] == total
        assert exact[word] >= 0.0005 * total
        assert abs(row["approx_occurrences"] - exact[word]) <= 0.00025 * total


def test_frequent_words(spark, dataset):
    check_frequent_words(spark, dataset)


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    rare_word_lines = [
        " ".join(f"w{line}x{n}" for n in range(100)) for line in range(1_500)
    ]
    lines = ["early " * 151, *rare_word_lines, "late " * 151, "almost " * 70]
    check_frequent_words(spark, write_feeds(tmp_path, text_lines=lines))
