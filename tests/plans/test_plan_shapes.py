"""Tests that physical plans include the optimizations the jobs need to scale."""

import re

import pytest

from feedmill.plans.movies import popularity, stars
from feedmill.plans.orders import customers, items
from feedmill.plans.people import ages
from feedmill.plans.videos import chart
from feedmill.plans.weather import extremes
from feedmill.plans.words import counts
from tests.comparing import get_executed_plan


@pytest.mark.parametrize(
    "job",
    [
        customers.customer_spend_ranking,
        items.item_amount_summary,
        ages.friends_spread_by_age,
        counts.word_count,
        counts.word_pair_counts,
        extremes.temperature_anomalies,
        stars.movie_rating_summary,
    ],
)
def test_feed_is_scanned_once_in_jvm_and_partially_aggregated_before_shuffle(
    spark, odd, job
):
    plan = get_executed_plan(job(spark, odd))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)
    first_stage = plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert "partial_" in first_stage


def test_lines_are_parsed_once_and_unused_columns_are_pruned(spark, odd, configure):
    configure({"spark.sql.debug.maxToStringFields": "100"})
    plan = get_executed_plan(items.item_amount_summary(spark, odd))
    assert plan.count("split(") == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_filters_are_pushed_down_to_chart_scan(spark, odd):
    plan = get_executed_plan(chart.video_view_gains(spark, odd))
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(views\)", plan)
    assert "description" not in plan


def test_top_k_limit_is_applied_before_shuffle(spark, sample):
    assert "TakeOrderedAndProject" in get_executed_plan(
        popularity.most_rated_movie(spark, sample)
    )
    per_group_plan = get_executed_plan(chart.top_videos_per_category_day(spark, sample))
    assert re.search("WindowGroupLimit .* Partial", per_group_plan)
