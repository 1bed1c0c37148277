"""Limit Python worker memory usage. Spark reuses workers, so memory a task retains is unavailable to later stages."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` and release unused memory at the end of each task."""

    def map_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(map_and_release, schema)


def release_memory() -> None:
    """Return freed memory to the OS. The Arrow and glibc allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
