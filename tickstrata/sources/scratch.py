"""Scratch tables on the cluster's shared storage.

Tables in a ``ScratchDirectory`` are deleted when its ``with`` block exits. Tables written by ``materialize`` are kept,
since a result may still read from them. No job needs them after a restart, so a storage lifecycle policy can expire
them by age.
"""

import tempfile
import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickstrata.sources.files import Folder


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under ``spark.checkpoint.dir``. A checkpoint directory is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickstrata-"))
        checkpoint_dir = sc.getCheckpointDir()
    return (
        f"{checkpoint_dir.rstrip('/')}/tickstrata-{sc.applicationId}/{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics when it
    decides whether to broadcast the result in a later join.
    """
    return _read_materialized(df, scratch_folder(df.sparkSession))


def materialize_measured(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return the materialized DataFrame and the value of an aggregate metric, computed in a single pass."""
    return _write_and_observe(df, metric, scratch_folder(df.sparkSession))


class ScratchDirectory(Folder):
    """A temporary directory for intermediate tables, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, scratch_folder(spark))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._system.delete(self._at(""), True)

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``materialize``, but the result is only valid inside the ``with`` block."""
        return _read_materialized(df, self / uuid.uuid4().hex)

    def store_arrays(self, df: DataFrame) -> DataFrame:
        """Like ``store``, for data that is mostly arrays of hashes, which Spark reads faster from uncompressed ORC."""
        path = self / uuid.uuid4().hex
        df.write.orc(path, compression="none")
        return df.sparkSession.read.schema(df.schema).orc(path)

    def store_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like ``materialize_measured``, but the returned DataFrame is only valid inside the ``with`` block."""
        return _write_and_observe(df, metric, self / uuid.uuid4().hex)


def _read_materialized(df: DataFrame, path: str) -> DataFrame:
    # Scratch tables are mostly high-cardinality keys and hashes, so Parquet would build a dictionary and discard it.
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_and_observe(
    df: DataFrame, metric: Column, path: str
) -> tuple[DataFrame, Any]:
    observation = Observation()
    materialized_df = _read_materialized(
        df.observe(observation, metric.alias("measure")), path
    )
    return materialized_df, observation.get["measure"]
