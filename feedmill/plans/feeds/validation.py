"""Find the delivered files that would fail a job in strict mode."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.concurrency import map_concurrently
from feedmill.plans.movies.feed import RATED_MOVIES, TITLES
from feedmill.plans.orders.feed import ORDERS
from feedmill.plans.people.feed import MEMBER_LAYOUT
from feedmill.plans.weather.feed import UNDATED_READING_LAYOUT
from feedmill.sources.lines import assign_line_numbers
from feedmill.sources.records import SHORT_LINE, RecordLayout
from feedmill.sources.rejects import get_rejected_lines, write_quarantine

_VALIDATED_LAYOUTS = (
    ORDERS,
    MEMBER_LAYOUT,
    UNDATED_READING_LAYOUT,
    RATED_MOVIES,
    TITLES,
)


def feed_validation_report(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Count valid lines, short lines and lines with invalid numbers per record file in a dataset."""
    quarantine = quarantine or storage.new_scratch_path(spark, "quarantine")

    def validate_feed(layout: RecordLayout) -> DataFrame:
        return validate(
            assign_line_numbers(layout.lines(spark, path), per_file=True),
            layout,
            quarantine,
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(
            spark, validate_feed, _VALIDATED_LAYOUTS, len(_VALIDATED_LAYOUTS)
        ),
    )


def validate(lines: DataFrame, layout: RecordLayout, quarantine: str) -> DataFrame:
    """Quarantine lines that do not match the layout and return a per-file validation report.

    Lines are parsed only once: the report needs just the quarantine and each file's line count.
    """
    is_short = F.col("reason") == SHORT_LINE
    reject_stats = (
        write_quarantine(
            get_rejected_lines(layout.parse(lines)), layout.feed, quarantine
        )
        .groupBy("file_name")
        .agg(
            F.count_if(is_short).alias("short_lines"),
            F.count_if(~is_short).alias("bad_number_lines"),
            F.min("line_no").alias("first_bad_line_no"),
        )
    )
    return (
        lines.groupBy("file_name")
        .count()
        .join(reject_stats, "file_name", "left")
        .fillna(0, ["short_lines", "bad_number_lines"])
        .select(
            F.lit(layout.feed).alias("feed"),
            "file_name",
            (F.col("count") - F.col("short_lines") - F.col("bad_number_lines")).alias(
                "good_lines"
            ),
            "short_lines",
            "bad_number_lines",
            "first_bad_line_no",
        )
    )
