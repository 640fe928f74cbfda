"""A merge-on-read Parquet table with one current row per key, maintained by upserts.

To avoid rewriting a large table for every batch, each upsert writes only its own rows to an
`<n>_changes` directory, and readers deduplicate by key. Periodic compaction writes the current
rows to an `<n>_full` snapshot, after which older directories are no longer read.
A directory is committed once its `_SUCCESS` marker exists, so partial writes are never visible.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.operators.latest import latest_per_key

_CHANGES, _FULL = "changes", "full"
_BATCH, _DELETED = "_batch", "_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table that supports upserts.

    If `precedence` names a column, the row with its highest value is kept for each key, regardless
    of batch order. Otherwise the row from the latest batch is kept.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    precedence: str | None = None
    compact_every: int = 32

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current row for each key.

        `prefilter` is applied before the shuffle to make lookups of a few keys cheap.
        If it keeps a row, it must also keep every version that supersedes that row.
        """
        return self._winners(prefilter).select(self.schema.names)

    def highest_precedence(self) -> int:
        """Return the maximum stored `precedence` value, or 0 for a new table."""
        stored_df = self._stored(self._live_folders())
        return stored_df.agg(F.zeroifnull(F.max(self.precedence))).first()[0]

    def holds(self, batch_no: int) -> bool:
        """Return whether the given batch has already been committed."""
        return batch_no < self._next_batch_no()

    def upsert(
        self, df: DataFrame, batch_no: int | None = None, delete_if: str | None = None
    ) -> None:
        """Atomically insert new keys and update existing ones. Keys must be unique in `df`.

        Replaying a committed `batch_no` is a no-op. Rows where the boolean column `delete_if`
        is true delete their key instead.
        """
        if batch_no is None:
            batch_no = self._next_batch_no()
        elif self.holds(batch_no):
            return
        changes_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema),
            F.lit(batch_no).cast("bigint").alias(_BATCH),
            (F.col(delete_if) if delete_if else F.lit(False)).alias(_DELETED),
        )
        self._write(changes_df, batch_no, _CHANGES)
        if len(self._live_folders()) > self.compact_every:
            self._write(self._winners(), batch_no, _FULL)

    def _stored(self, dir_names: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema]).add(_BATCH, "long").add(_DELETED, "boolean")
        if not dir_names:
            return self.spark.createDataFrame([], schema).filter(F.lit(False))
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{n}" for n in dir_names)
        )

    def _winners(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        active_dirs = self._live_folders()
        stored_df = self._stored(active_dirs)
        if prefilter:
            stored_df = prefilter(stored_df)
        if len(active_dirs) > 1:
            stored_df = latest_per_key(
                stored_df, self.keys, [self.precedence or _BATCH]
            )
        return stored_df.filter(~F.col(_DELETED))

    def _write(self, df: DataFrame, batch_no: int, kind: str) -> None:
        path = f"{self.folder}/{batch_no:010d}_{kind}"
        storage.move_to_backup(self.spark, path)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)

    def _live_folders(self) -> list[str]:
        """List committed directories, newest first, up to and including the latest snapshot."""
        active_dirs = []
        for name in reversed(storage.children(self.spark, self.folder)):
            if storage.exists(self.spark, f"{self.folder}/{name}/_SUCCESS"):
                active_dirs.append(name)
                if name.endswith(_FULL):
                    break
        return active_dirs

    def _next_batch_no(self) -> int:
        active_dirs = self._live_folders()
        return int(active_dirs[0].partition("_")[0]) + 1 if active_dirs else 0
