"""Streaming source for plain Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickstrata.sources.files import Folder

MAX_BATCH_BYTES = 1 << 40


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream.

    Each micro-batch is limited to ``max_files`` files, or to MAX_BATCH_BYTES by default, so that a large backlog
    is processed and checkpointed incrementally.
    """
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so turn the file name into a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    limit = (
        {"maxBytesPerTrigger": MAX_BATCH_BYTES}
        if max_files is None
        else {"maxFilesPerTrigger": max_files}
    )
    return spark.readStream.schema(schema).options(**limit).parquet(path)
