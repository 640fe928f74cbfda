"""Parse headerless text lines into typed records using a layout of positional fields."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.decoding import UTF_8
from feedmill.sources import rejects
from feedmill.sources.lines import read_lines

SHORT_LINE = "short line"
EXTRA_FIELDS = "extra fields"


@dataclass(frozen=True)
class Field:
    """A field at a zero-based position in a line.

    Without `parse`, the raw value from the layout's `split` is used. A line is rejected if a
    `required` field is missing, null or outside the inclusive `bounds`.
    """

    name: str
    position: int
    parse: Callable[[Column], Column] | None = None
    bounds: tuple[int, int] | None = None
    required: bool = True

    def value(self, fields: Column) -> Column:
        """Extract this field from a split line and parse it."""
        raw = F.get(fields, self.position)
        return (self.parse(raw) if self.parse else raw).alias(self.name)

    def is_bad(self) -> Column:
        """Return a predicate that is true when the parsed value is null or out of bounds."""
        value = F.col(self.name)
        return (
            value.isNull() | ~value.between(*self.bounds)
            if self.bounds
            else value.isNull()
        )


@dataclass(frozen=True)
class RecordLayout:
    """Parsing and validation rules for a feed's lines. Undeclared fields are not validated."""

    feed: str
    split: Callable[[Column], Column]
    fields: Sequence[Field]
    extra_fields_allowed: bool = True
    encoding: str = UTF_8

    def lines(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the feed's lines, decoding text files with the layout's encoding."""
        return read_lines(spark, path, self.feed, self.encoding)

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add the typed field columns and a rejection `reason` (null if valid)."""
        return (
            lines_df.withColumn("_fields", self._split_line)
            .select(*lines_df.columns, self._typed_fields)
            .withColumn(
                "reason", F.coalesce(rejects.get_decoding_error(lines_df), self._reason)
            )
            .drop("_width")
        )

    def records(self, lines_df: DataFrame) -> DataFrame:
        """Parse a batch or streaming DataFrame into records, skipping invalid lines."""
        return rejects.get_accepted_records(self.parse(lines_df))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the feed's records, skipping invalid lines."""
        return self.records(self.lines(spark, path))

    def read_screened(
        self, spark: SparkSession, path: str, quarantine_path: str | None, strict: bool
    ) -> DataFrame:
        """Read the feed's records; invalid lines are quarantined, or fail the job if `strict`."""
        lines_df = self.lines(spark, path)
        self.screen(lines_df, quarantine_path, strict)
        return self.records(lines_df)

    def screen(
        self, lines_df: DataFrame, quarantine_path: str | None, strict: bool
    ) -> None:
        """Run a validation-only pass that quarantines invalid lines, or fails if `strict`.

        For jobs that need every record, an extra scan is cheaper than materializing the records.
        """
        self._screen(quarantine_path, strict).aggregate(
            self.parse(lines_df), [], [], where=F.lit(False)
        )

    def summarize(
        self,
        spark: SparkSession,
        path: str,
        quarantine_path: str | None,
        strict: bool,
        *,
        by: str,
        measures: Sequence[Column],
        where: Column | None = None,
    ) -> DataFrame:
        """Validate as in `read_screened` and aggregate records matching `where`, in one scan."""
        parsed_df = self.parse(self.lines(spark, path))
        predicate = F.lit(True) if where is None else where
        return self._screen(quarantine_path, strict).aggregate(
            parsed_df, [by], measures, predicate
        )

    def _screen(
        self, quarantine_path: str | None, strict: bool
    ) -> rejects.RejectHandler:
        return rejects.RejectHandler(self.feed, quarantine_path, strict, self.encoding)

    @cached_property
    def _split_line(self) -> Column:
        return self.split(F.col("line"))

    @cached_property
    def _typed_fields(self) -> Column:
        fields = F.col("_fields")
        record = F.struct(
            F.size(fields).alias("_width"), *(f.value(fields) for f in self.fields)
        )
        # `inline` blocks predicate pushdown. With a plain projection, each pushed-down filter would
        # duplicate the parsing expressions, tripling the cost of a scan.
        return F.inline(F.array(record))

    @cached_property
    def _reason(self) -> Column:
        required = [field for field in self.fields if field.required]
        field_count = F.col("_width")
        min_fields = 1 + max(field.position for field in required)
        reason = F.when(field_count < min_fields, SHORT_LINE)
        if not self.extra_fields_allowed:
            reason = reason.when(field_count > min_fields, EXTRA_FIELDS)
        for field in required:
            reason = reason.when(field.is_bad(), f"bad {field.name}")
        return reason
