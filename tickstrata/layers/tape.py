"""Trade tape: an append-only Parquet log with one row per trade, readable as a streaming source.

Silver overwrites rows, so it cannot be read as a stream. Each trade is appended to the tape when it is first
inserted into Silver. Duplicates and corrections are excluded, however late they arrive.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickstrata.operators.keyed import null_safe_join
from tickstrata.schemas import LONG, SILVER, struct, merge_schemas
from tickstrata.sources.files import Folder
from tickstrata.sources.parquet import stream_parquet
from tickstrata.tables.commits import COMPACT, WRITE, Commit
from tickstrata.tables.table import Table

TAPE_SCHEMA = merge_schemas(SILVER, struct(batch_id=LONG))


class Tape:
    """A single-writer, append-only log with one subdirectory for each Silver version that wrote trades.

    ``batch_id`` comes from the Silver row if that column exists, and otherwise from the commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._reached: int | None = None

    def extend(self, silver: Table) -> None:
        """Append the trades inserted into Silver since the last call, or a full snapshot if the tape is empty.

        Each version is published atomically. The tape directory is listed only on a job's first call.
        """
        if self._reached is None:
            self._reached = max(
                (int(name.removeprefix("v")) for name in self._folder.names("v*")),
                default=-1,
            )
        for commit in (
            silver.commits(after=self._reached)
            if self._reached >= 0
            else silver.last_commits(1)
        ):
            if self._reached < 0:
                self._append(silver.read(commit.version), commit)
            elif commit.operation != COMPACT and not self._folder.exists(
                f"v{commit.version}"
            ):
                written_df = (
                    silver.read(commit.version)
                    if commit.operation == WRITE
                    else silver.merged_rows([commit])
                )
                existing_keys_df = (
                    silver.snapshot(commit.version - 1)
                    .lookup(written_df)
                    .select(*commit.layout.keys)
                )
                self._append(
                    null_safe_join(
                        written_df, existing_keys_df, commit.layout.keys, "anti"
                    ),
                    commit,
                )
            self._reached = commit.version

    def read_stream(self, max_files: int | None = None) -> DataFrame:
        return stream_parquet(self.spark, self._folder / "v*", TAPE_SCHEMA, max_files)

    def _append(self, trades: DataFrame, commit: Commit) -> None:
        if "batch_id" not in trades.columns:
            trades = trades.withColumn("batch_id", lit(commit.batch_id).cast(LONG))
        temp_dir = f"_draft-{uuid.uuid4().hex}"
        trades.select(*TAPE_SCHEMA.names).write.parquet(self._folder / temp_dir)
        self._folder.move(temp_dir, f"v{commit.version}")
