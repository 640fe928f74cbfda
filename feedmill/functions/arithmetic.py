"""Deterministic aggregates that are independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scales one cent to 1/128, which is exact as a double, without increasing any magnitude.
MONEY_SCALE = 100 / 128

_MILLION = 1e6
_BANDS_PER_LOG_UNIT = 1024


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding toward negative infinity; Spark's `div` truncates toward zero."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def decimal_sum(value: Column) -> Column:
    """Sum integers as `decimal(38,0)` so that 64-bit inputs cannot overflow."""
    return F.sum(value.cast("decimal(38,0)"))


def floor_mean(value: Column) -> Column:
    """Return the mean of an integer column, rounded toward negative infinity."""
    return floor_divide(decimal_sum(value), F.count(value))


def money_sum_parts(amount: Column) -> Column:
    """Sum amounts without rounding, as a struct of whole `cents` and `millionths` of a cent.

    Floating-point addition is order-dependent, but is exact for integers up to 2**53, so this is
    as deterministic as a decimal sum and as fast as a double sum. Amounts too large to have a
    fractional part are summed separately in `vast`, since converting them to cents could overflow.
    """
    is_large = F.abs(amount) >= 2.0**53
    raw_cents = F.when(is_large, 0.0).otherwise(amount * 100)
    millionths = F.rint((raw_cents - F.rint(raw_cents)) * _MILLION)
    return F.struct(
        F.sum(F.rint(raw_cents)).alias("cents"),
        F.sum(millionths).alias("millionths"),
        F.sum(F.when(is_large, amount).otherwise(0.0)).alias("vast"),
    )


def scaled_money_sum(amount: Column) -> Column:
    """Return `money_sum` times `MONEY_SCALE`, which can be summed again without rounding error."""
    parts = money_sum_parts(amount)
    return (
        _round_to_cents(parts["cents"], parts["millionths"]) / 128
        + parts["vast"] * MONEY_SCALE
    )


def money_sum(amount: Column) -> Column:
    """Sum amounts and round only the total to two decimals, with ties away from zero."""
    parts = money_sum_parts(amount)
    return _round_to_cents(parts["cents"], parts["millionths"]) / 100 + parts["vast"]


def merge_money_parts(parts: Column) -> Column:
    """Merge partial sums from `money_sum_parts` and round only the total to two decimals."""
    cents = _round_to_cents(F.sum(parts["cents"]), F.sum(parts["millionths"]))
    return cents / 100 + F.sum(parts["vast"])


def _round_to_cents(cents: Column, millionths: Column) -> Column:
    # Half a millionth breaks ties away from zero. `round` would allocate a BigDecimal per row.
    tie_breaker = F.signum(cents + millionths / _MILLION) / 2
    return cents + F.rint((millionths + tie_breaker) / _MILLION)


def magnitude_band(value: Column) -> Column:
    """Return a value's log-scale bucket index. Buckets have a relative width of about 0.1%.

    The index is monotonic in the value, which allows range partitioning without sampling the data.
    Magnitudes from 1e-12 to 2**63, of either sign, span fewer than 150,000 buckets.
    """
    return F.floor(F.signum(value) * F.log1p(F.abs(value) * 1e12) * _BANDS_PER_LOG_UNIT)
