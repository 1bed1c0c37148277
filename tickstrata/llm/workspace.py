"""Scratch storage for multi-pass operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tickstrata.sources.scratch import ScratchDirectory

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchDirectory]:
    """Yield a scratch directory, with Spark configured to delete shuffle files as soon as each pass finishes.

    Shuffle files would otherwise accumulate until the next garbage collection. Deleting them is safe because
    every pass writes its result to shared storage.
    """
    with setting(spark, _SHUFFLE_CLEANUP_CONF, True), ScratchDirectory(
        spark
    ) as scratch:
        yield scratch


@contextmanager
def setting(spark: SparkSession, name: str, value: bool | int) -> Iterator[None]:
    """Temporarily override a Spark config. Other threads in the session see it, so results must not depend on it."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
