"""Table maintenance: small-file compaction."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickstrata.session import run_concurrently, create_small_dataframe
from tickstrata.tables.table import TARGET_FILE_BYTES, Table

_SMALL_FILE_ROWS = 500_000


def count_small_file_tasks(df: DataFrame) -> int:
    """Return the number of write tasks needed to produce small files for exercising compaction."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        df.count() // _SMALL_FILE_ROWS,
        2,
    )


def compact_tables(
    spark: SparkSession,
    tables: Mapping[str, Table],
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the tables concurrently and report their active data file counts before and after."""

    def compact(name: str) -> tuple[str, int, int]:
        return (
            name,
            tables[name].head().files,
            tables[name].compact(target_file_bytes).files,
        )

    report = run_concurrently(spark, *(partial(compact, name) for name in tables))
    return create_small_dataframe(
        spark, report, "table_name string, files_before long, files_after long"
    )
