"""Top-k selection and global ranking without sorting all rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.arithmetic import magnitude_band
from feedmill.operators.running import with_preceding_aggregates

_TIE_BLOCKS = 1024


def top_k(
    df: DataFrame, k: int, order: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows, overall or per group, with a 1-based row number in `place`.

    Spark limits each task's output to `k` rows per group before the shuffle.
    """
    candidates = df if per else df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return candidates.withColumn("place", row_number).filter(F.col("place") <= k)


def rank_descending(df: DataFrame, measure: str, per: Sequence[str] = ()) -> DataFrame:
    """Rank all rows, overall or per group, by a non-null measure in descending order.

    Adds `rank` (1 plus the number of rows with a higher measure) and `running_sum` (the sum of
    the measure over rows with an equal or higher value). Both are computed once per distinct
    value, so any number of tied rows is ranked as a single row.
    """
    value = F.col(measure)
    group_keys = [*per, measure]
    histogram = df.groupBy(group_keys).agg(
        F.count("*").alias("ties"), F.sum(value).alias("subtotal")
    )
    ranks = with_preceding_aggregates(
        histogram,
        keys=per,
        block=magnitude_band(-value),
        order=-value,
        columns={"rows_above": "ties", "sum_above": "subtotal"},
    ).select(
        *group_keys,
        (F.zeroifnull("rows_above") + 1).alias("rank"),
        (F.zeroifnull("sum_above") + F.col("subtotal")).alias("running_sum"),
    )
    return df.join(ranks, group_keys)


def row_number_descending(
    df: DataFrame, measure: str, key: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive 1-based row `number`, overall or per group, by descending measure.

    Ties are broken by a hash of the unique `key`, which distributes tied rows across many tasks.
    """
    ranked = rank_descending(df, measure, per).withColumn("_one", F.lit(1))
    return with_preceding_aggregates(
        ranked,
        keys=[*per, "rank"],
        block=F.pmod(F.hash(key), F.lit(_TIE_BLOCKS)),
        order=F.col(key),
        columns={"_ties_before": "_one"},
    ).select(
        *df.columns, (F.col("rank") + F.zeroifnull("_ties_before")).alias("number")
    )


def lowest_unused_numbers(
    used_numbers: DataFrame, per: Sequence[str], k: int
) -> DataFrame:
    """Return the `k` lowest unused positive values of `number` per group, with their `place`.

    Numbers must be unique within a group. The result is derived from the gaps between them.
    """
    window = Window.partitionBy(*per).orderBy("number")
    number = F.col("number")
    position = F.col("_nth")
    next_number = F.col("_following")

    def build_gap(first: Column, last: Column, used_below: Column) -> Column:
        last = F.least(last, used_below + k)
        return F.struct(
            first.alias("first"), last.alias("last"), used_below.alias("used_below")
        )

    leading_gap = F.when(position == 1, build_gap(F.lit(1), number - 1, F.lit(0)))
    return (
        used_numbers.select(
            *per,
            number,
            F.row_number().over(window).alias("_nth"),
            F.lead(number).over(window).alias("_following"),
        )
        .select(
            *per,
            F.inline(
                F.array(leading_gap, build_gap(number + 1, next_number - 1, position))
            ),
        )
        .filter(F.col("first") <= F.col("last"))
        .withColumn("number", F.explode(F.sequence("first", "last")))
        .select(*per, (number - F.col("used_below")).cast("int").alias("place"), number)
    )
