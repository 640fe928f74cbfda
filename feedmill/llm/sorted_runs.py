"""Incremental line deduplication index, stored as LSM-style levels of sorted runs.

A run is a bucketed Parquet table, sorted by line hash, that covers consecutive batches. Bucketed
joins avoid shuffling stored runs when a batch is added. Runs are immutable; once compacted into a
larger run, they are no longer read and may be expired.
"""

import re
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.quoting import quote_string_literal
from feedmill.llm.frames import shuffle_partitions
from feedmill.session import defaulting_to
from feedmill.sources.tables import literal_table

_ENTRY_SCHEMA = "line_hash binary, n_docs bigint, keeper bigint"
_RUN_NAME = re.compile(r"level-(\d+)_batches-(\d+)-(\d+)_buckets-(\d+)_\w+")
# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000
# Lets a sort-merge join treat bucket files as already sorted.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class Run(NamedTuple):
    """A committed run covering batches `first` through `last`."""

    level: int
    first: int
    last: int
    buckets: int
    name: str


@dataclass(frozen=True)
class LineRuns:
    """An index from line hash to document count and largest document ID (`keeper`).

    Counts may saturate at `min_docs`, so it must not be increased for an existing index.
    Every `fan_in` runs at one level are compacted into one run at the next. Concurrent writers are
    not supported.
    """

    spark: SparkSession
    folder: str
    min_docs: int = 3
    fan_in: int = 4

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Ingest a batch of `line_hash` and `doc_id` rows. A document must not span batches.

        Batch IDs must be consecutive from 0. Batches that are already stored are skipped.
        """
        runs = self.runs()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(
                f"batch {next_batch_id} must be added before batch {batch_id}"
            )
        with defaulting_to(self.spark, _SORTED_BUCKET_SCAN_CONF):
            if batch_id == next_batch_id:
                n_buckets = (
                    runs[0].buckets
                    if runs
                    else min(shuffle_partitions(lines), _MAX_BUCKETS)
                )
                new_entries = reduce(
                    self._unsettled_by, runs, _build_batch_entries(lines, n_buckets)
                )
                self._write(new_entries, 0, batch_id, batch_id, n_buckets)
            self._compact()

    def repeated(self) -> DataFrame:
        """Return `line_hash` and `keeper` for lines found in at least `min_docs` documents."""
        return (
            self._merge(self.runs())
            .filter(F.col("n_docs") >= self.min_docs)
            .drop("n_docs")
        )

    def runs(self) -> list[Run]:
        """Return the minimal set of committed runs covering all batches, oldest first."""
        committed_runs = [
            Run(*map(int, match.groups()), name)
            for name in storage.children(self.spark, self.folder)
            if (match := _RUN_NAME.fullmatch(name))
            and storage.exists(self.spark, f"{self.folder}/{name}/_SUCCESS")
        ]
        active_runs = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def _unsettled_by(self, entries: DataFrame, run: Run) -> DataFrame:
        """Drop entries whose line has reached `min_docs` in `run`, unless they raise `keeper`."""
        saturated = (
            self._read(run).filter(F.col("n_docs") >= self.min_docs).hint("merge")
        )
        is_redundant = (entries.line_hash == saturated.line_hash) & (
            entries.keeper <= saturated.keeper
        )
        return entries.join(saturated, is_redundant, "left_anti")

    def _compact(self) -> None:
        while True:
            runs = self.runs()
            candidates = [run for run in runs if run.level == runs[-1].level]
            if len(candidates) < max(self.fan_in, 2):
                return
            level, first_batch, _, n_buckets, _ = candidates[0]
            merged = self._merge(candidates).repartition(n_buckets, "line_hash")
            self._write(merged, level + 1, first_batch, candidates[-1].last, n_buckets)

    def _merge(self, runs: list[Run]) -> DataFrame:
        """Merge runs from newest (smallest) to oldest, without shuffling the oldest."""
        tables = [self._read(run) for run in runs] or [
            literal_table(self.spark, [], _ENTRY_SCHEMA)
        ]
        return reduce(_merge_two_runs, reversed(tables))

    def _write(
        self,
        entries: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        n_buckets: int,
    ) -> None:
        table = _temp_table_name()
        name = f"level-{level}_batches-{first_batch}-{last_batch}_buckets-{n_buckets}_{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(n_buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(table, "parquet", path=self._location(name))
        self.spark.sql(f"DROP TABLE {table}")

    def _read(self, run: Run) -> DataFrame:
        table = _temp_table_name()
        self.spark.sql(
            f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet"
            f" CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS"
            f" LOCATION {quote_string_literal(self._location(run.name))}"
        )
        entries = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return entries

    def _location(self, name: str) -> str:
        return storage.qualify_path(self.spark, f"{self.folder}/{name}")


def _temp_table_name() -> str:
    """Generate a unique name for a temporary external table.

    Spark stores bucketing metadata only in the catalog. Dropping an external table keeps its files.
    """
    return f"line_run_{uuid.uuid4().hex}"


def _build_batch_entries(lines: DataFrame, n_buckets: int) -> DataFrame:
    """Aggregate a batch into entries partitioned like a run. Hot keys are counted across tasks."""
    line_docs = (
        lines.filter(F.col("doc_id").isNotNull())
        .select("line_hash", "doc_id")
        .distinct()
    )
    aggregates = F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    return (
        line_docs.groupBy("line_hash")
        .agg(*aggregates)
        .repartition(n_buckets, "line_hash")
    )


def _merge_two_runs(one: DataFrame, other: DataFrame) -> DataFrame:
    # Avoid union + groupBy: Spark 4.1 assumes a union of bucketed scans keeps their partitioning,
    # but only concatenates the partitions, so equal hashes would never be aggregated together.
    other = other.toDF("line_hash", "more_docs", "rival").hint("merge")
    return one.join(other, "line_hash", "full").select(
        "line_hash",
        (F.zeroifnull("n_docs") + F.zeroifnull("more_docs")).alias("n_docs"),
        F.greatest("keeper", "rival").alias("keeper"),
    )
