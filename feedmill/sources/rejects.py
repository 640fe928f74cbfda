"""Handle malformed lines by skipping them, quarantining them or failing the job.

Parsers add a `reason` column, which is null for accepted lines. Rejected lines from text files
are reported with their line number in the source file.
"""

import json
import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.decoding import UTF_8
from feedmill.sinks.files import write_files
from feedmill.sources import lines

_log = logging.getLogger(__name__)

DECODING_ERROR = "not in the declared encoding"
# Reason for lines that are neither records nor errors.
SKIPPED = "passed over"

_REJECTION = "_rejection"
_PLACE = "_place"
_SPLIT = "_split"
_TALLY = "_tally"
_REJECTION_PREFIX = "rejected line "


class RejectedLineError(ValueError):
    """Raised when a job in strict mode encounters an invalid line."""


def get_decoding_error(df: DataFrame) -> Column:
    """Return a column that is `DECODING_ERROR` for undecodable lines and null otherwise."""
    return F.when(_is_undecodable(df), DECODING_ERROR)


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return accepted records without the raw line and validation columns."""
    return parsed_df.filter("reason IS NULL").drop("line", "reason", lines.UNDECODABLE)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with position and reason; `raw` holds undecodable lines as bytes."""
    return (
        parsed_df.filter(_is_rejected())
        .select(_build_rejection_struct(parsed_df))
        .select(f"{_REJECTION}.*")
    )


def write_quarantine(
    rejected_df: DataFrame, feed: str, quarantine_path: str | None
) -> DataFrame:
    """Write rejected lines as Parquet to `<quarantine_path>/feed=<feed>` and read them back.

    Uses a new scratch directory if no quarantine path is given.
    """
    path = f"{quarantine_path or storage.new_scratch_path(rejected_df.sparkSession, 'quarantine')}/feed={feed}"
    _log.info("rejected lines of %s go to %s", feed, path)
    return write_files(rejected_df.hint("rebalance"), path, replace=True)


@dataclass(frozen=True)
class RejectHandler:
    """Computes a job's result and captures rejected lines in a single scan.

    Rejected lines are materialized with the result and then quarantined. If `strict` is set, the
    job instead fails on the first rejected line that any task encounters, and nothing is written.
    """

    feed: str
    quarantine: str | None
    strict: bool
    encoding: str = UTF_8

    def select(
        self, parsed_df: DataFrame, columns: Sequence[Column | str]
    ) -> DataFrame:
        """Materialize `columns` for accepted lines, resolving any `line_no` to a line number."""
        metadata_cols = self._carried(parsed_df), F.col("line_no").alias(_PLACE)
        materialized_df = self._store(parsed_df.select(*columns, *metadata_cols))
        positions_df = materialized_df.select(F.col(_PLACE).alias("line_no"))
        splits_df = (
            lines.compute_split_stats(positions_df)
            if lines.has_file_positions(positions_df)
            else None
        )
        self._set_apart(materialized_df, splits_df)
        valid_df = materialized_df.filter(F.isnull(_REJECTION)).drop(_REJECTION, _PLACE)
        return (
            lines.positions_to_line_numbers(valid_df, splits_df)
            if lines.has_file_positions(valid_df)
            else valid_df
        )

    def aggregate(
        self,
        parsed_df: DataFrame,
        group_by: Sequence[str],
        measures: Sequence[Column],
        where: Column,
    ) -> DataFrame:
        """Aggregate the accepted lines that match `where`.

        Each rejected line forms its own group so that it survives the aggregation. Each text file
        split also forms a group, which provides its line count.
        """
        is_stats_row = F.col("_is_tally")
        has_positions = lines.has_file_positions(parsed_df)
        stats_flag = F.explode(F.lit([False, True])) if has_positions else F.lit(False)
        flagged_df = parsed_df.withColumn("_is_tally", stats_flag).filter(
            is_stats_row | where | _is_rejected()
        )
        keys = {name: F.col(name) for name in group_by} | {
            _REJECTION: self._carried(parsed_df)
        }
        group_cols = [
            F.when(~is_stats_row, key).alias(name) for name, key in keys.items()
        ]
        stats_aggs = [F.count("*")]
        if has_positions:
            file_pos = F.when(is_stats_row, F.col("line_no"))
            group_cols = [*group_cols, file_pos["split"].alias(_SPLIT)]
            stats_aggs = lines.build_split_aggregates(file_pos)
        agg_df = self._store(
            flagged_df.groupBy(group_cols).agg(
                *measures, F.struct(stats_aggs).alias(_TALLY)
            )
        )

        splits_df = None
        if has_positions:
            splits_df = agg_df.select(
                F.col(_SPLIT).alias("split"), f"{_TALLY}.*"
            ).dropna()
            agg_df = agg_df.filter(F.isnull(_SPLIT))
        self._set_apart(agg_df, splits_df)
        return agg_df.filter(F.isnull(_REJECTION)).drop(_REJECTION, _SPLIT, _TALLY)

    def _carried(self, parsed_df: DataFrame) -> Column:
        rejection = _build_rejection_struct(parsed_df)
        if self.strict:
            details = F.struct(
                "file_name", "line_no", "reason", F.xxhash64("line").alias("hash")
            )
            raise_expr = F.raise_error(
                F.concat(F.lit(_REJECTION_PREFIX), F.hex(F.to_json(details)))
            )
            rejection = F.when(_is_rejected(), raise_expr).otherwise(rejection)
        return F.when(F.isnotnull("reason"), rejection).alias(_REJECTION)

    def _store(self, df: DataFrame) -> DataFrame:
        with self._naming_refusals(df.sparkSession):
            return storage.materialize(df)

    def _set_apart(
        self, materialized_df: DataFrame, splits_df: DataFrame | None
    ) -> None:
        if not self.strict:
            rejected_df = materialized_df.select(f"{_REJECTION}.*").filter(
                _is_rejected()
            )
            if splits_df is not None:
                rejected_df = lines.positions_to_line_numbers(
                    rejected_df, splits_df, per_file=True
                )
            write_quarantine(rejected_df, self.feed, self.quarantine)

    @contextmanager
    def _naming_refusals(self, spark: SparkSession) -> Iterator[None]:
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            if not (match := re.search(f"{_REJECTION_PREFIX}([0-9A-F]+)", str(error))):
                raise
            details = json.loads(bytes.fromhex(match[1]))
            line_no, file_name = details.get("line_no", "?"), details.get("file_name")
            if isinstance(line_no, dict):
                line_no = self._first_line_like(spark, file_name, details["hash"])
            message = f"{self.feed} line {line_no} in {file_name}: {details['reason']}"
            raise RejectedLineError(message) from None

    def _first_line_like(
        self, spark: SparkSession, file_name: str, line_hash: int
    ) -> int:
        """Return the number of the first line matching `line_hash`, scanning only `file_name`."""
        text_df = lines.read_text_files(
            spark, [storage.escape_glob(unquote(file_name))], self.encoding
        )
        is_match = (F.xxhash64("line") == line_hash).alias("is_like")
        numbered_df = lines.assign_line_numbers(
            lines.strip_trailing_cr(text_df).select("line_no", is_match)
        )
        return numbered_df.filter("is_like").agg(F.min("line_no")).first()[0]


def _is_rejected() -> Column:
    return F.coalesce(F.col("reason") != SKIPPED, F.lit(False))


def _is_undecodable(df: DataFrame) -> Column:
    return F.col(lines.UNDECODABLE) if lines.UNDECODABLE in df.columns else F.lit(False)


def _build_rejection_struct(parsed_df: DataFrame) -> Column:
    is_raw = _is_undecodable(parsed_df)
    text = F.when(~is_raw, F.col("line"))
    raw = F.when(is_raw, F.col("line").cast("binary"))
    fields = "file_name", "line_no", text.alias("line"), "reason", raw.alias("raw")
    return F.struct(*fields).alias(_REJECTION)
