"""Tests for the arithmetic, sharding, date and quoting functions."""

import hashlib
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from feedmill.functions import dates
from feedmill.functions.arithmetic import (
    MONEY_SCALE,
    floor_mean,
    magnitude_band,
    money_sum,
    scaled_money_sum,
)
from feedmill.functions.hashing import md5_shard
from feedmill.functions.quoting import quote_name, quote_string_literal
from tests.comparing import evaluate, collect_sorted_tuples


def test_floor_mean_rounds_down_and_does_not_overflow(table):
    rows = [("a", 1), ("a", 2), ("b", -3), ("b", -4), *[("c", 2**63 - 1)] * 3]
    means = (
        table(rows, "key string, value bigint")
        .groupBy("key")
        .agg(floor_mean(F.col("value")))
    )
    assert collect_sorted_tuples(means) == [("a", 1), ("b", -4), ("c", 2**63 - 1)]


def test_money_sum_matches_decimal_sum(table):
    rng = random.Random(1)
    amounts_by_key = {
        key: [
            Decimal(rng.randrange(-4000, 4000)) * Decimal("0.005")
            for _ in range(1 + key % 5)
        ]
        for key in range(400)
    }
    rows = [
        (key, float(amount))
        for key, amounts in amounts_by_key.items()
        for amount in amounts
    ]
    totals = (
        table(rows, "key int, amount double")
        .groupBy("key")
        .agg(money_sum(F.col("amount")))
    )
    assert dict(totals.collect()) == {
        key: float(sum(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for key, amounts in amounts_by_key.items()
    }


def test_money_sums_do_not_overflow_on_large_amounts(table):
    amounts = table([(1e307,), (0.25,)], "amount double")
    amount = F.col("amount")
    sums = amounts.agg(
        money_sum(amount), scaled_money_sum(amount) / MONEY_SCALE
    ).first()
    assert list(sums) == pytest.approx([1e307, 1e307])


def test_magnitude_band_preserves_order(table):
    values = [-1e300, -1e18, -1.0, -1e-9, 0.0, 1e-9, 2e-9, 1.0, 1.01, 1e18, 1e300]
    banded = table([(v,) for v in values], "v double").select(
        "v", magnitude_band(F.col("v"))
    )
    bands = [band for _, band in collect_sorted_tuples(banded)]
    assert bands == sorted(set(bands))


@pytest.mark.parametrize("shards", [1, 7, 2**31 - 1])
def test_md5_shard_equals_full_digest_modulo_shard_count(spark, shards):
    keys = ["", "zz", "src_a", "é🌽", *map(str, range(50))]
    expected = [int(hashlib.md5(key.encode()).hexdigest(), 16) % shards for key in keys]
    assert evaluate(spark, partial(md5_shard, shards=shards), keys) == expected


def test_md5_shard_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="number of shards"):
        md5_shard(F.lit("a"), 0)


def test_date_functions_use_utc(table):
    epoch_seconds = F.col("second")
    day = dates.utc_day(epoch_seconds)
    result = table([(1_709_251_199,)], "second bigint").select(
        dates.utc_timestamp_ntz(epoch_seconds),
        day,
        dates.month_label(day),
        dates.monday_of(day),
    )
    assert collect_sorted_tuples(result) == [
        (
            datetime(2024, 2, 29, 23, 59, 59),
            date(2024, 2, 29),
            "2024-02",
            date(2024, 2, 26),
        )
    ]


def test_quoting_escapes_special_characters_in_identifiers_and_literals(spark):
    name, text = "a.`b` c", "it's \\ ${env:HOME}"
    result = spark.sql(f"SELECT {quote_string_literal(text)} AS {quote_name(name)}")
    assert result.first().asDict() == {name: text}
