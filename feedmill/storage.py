"""Hadoop file system utilities and shared scratch storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from feedmill.session import overriding

_BACKUP_DIR = "_replaced"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so the catalog and file writer resolve the same location."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parent as needed."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def new_sibling_path(spark: SparkSession, folder: str, area: str) -> str:
    """Generate a unique path under `area`, a sibling directory of `folder`."""
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    return f"{parent}/{area}/{name}-{uuid.uuid4().hex}"


def move_to_backup(spark: SparkSession, folder: str) -> None:
    """Move `folder`, if it exists, into the sibling `_replaced` directory to free its path."""
    if exists(spark, folder):
        move(spark, folder, new_sibling_path(spark, folder, _BACKUP_DIR))


def replace(spark: SparkSession, folder: str, successor: str) -> None:
    """Back up `folder` and swap in the fully written `successor`, rolling back on failure."""
    backup_path = new_sibling_path(spark, folder, _BACKUP_DIR)
    move(spark, folder, backup_path)
    try:
        move(spark, successor, folder)
    except BaseException:
        if not exists(spark, folder):
            move(spark, backup_path, folder)
        raise


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="feedmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under `spark.checkpoint.dir`."""
    return f"{_get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A new scratch directory owned by the current run, so its contents are safe to delete."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._path = qualify_path(spark, new_scratch_path(spark, purpose))
        make_folder(spark, self._path)

    @property
    def path(self) -> str:
        """The fully qualified path of the directory."""
        return self._path

    def remove(self, inner: str) -> None:
        """Recursively delete a subdirectory. Raises `ValueError` for paths outside this one."""
        if not qualify_path(self._spark, inner).startswith(f"{self._path}/"):
            raise ValueError(f"{inner} was not made by this run")
        fs, hadoop_path = _resolve(self._spark, inner)
        if not fs.delete(hadoop_path, True):
            raise OSError(f"could not remove {inner}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to `spark.checkpoint.dir`, truncating its lineage."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_by(rows: DataFrame, key: Column | str) -> DataFrame:
    """Repartition by `key` and checkpoint, so joins and aggregations on it avoid a reshuffle."""
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    with overriding(rows.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(rows.repartition(key))


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Like `checkpoint`, but writes Parquet so later plans get size stats and column pruning."""
    folder = new_scratch_path(rows.sparkSession, "step")
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
