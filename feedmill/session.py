"""SparkSession setup and default configs for the library's jobs.

These defaults never affect results, and values set at submit time always take precedence.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str, configs: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying the library's defaults to unset configs."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(configs or {}))
        .getOrCreate()
    )
    apply_default_configs(spark, _DEFAULTS)
    return spark


def apply_default_configs(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply defaults to unset session configs and return the keys that were applied."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def defaulting_to(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults to unset session configs, unsetting them on exit."""
    applied_keys = apply_default_configs(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def overriding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring its previous state on exit."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def described_as(spark: SparkSession, description: str) -> Iterator[None]:
    """Set the description of Spark jobs started in this block to identify them in the event log."""
    sc = spark.sparkContext
    previous = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(description)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.job.description", previous)
