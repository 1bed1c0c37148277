"""Parquet tables with atomic replace, upsert by key, time travel and compaction.

Every write goes to a new folder and is published by a single commit, so readers never see a partial write and
a crash leaves the table unchanged. An upsert writes only the incoming rows, regardless of table size. Those
changes are merged on read until compaction applies them to the base. Old versions are retained until expired.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickstrata.errors import MissingTableError
from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import to_ordinal
from tickstrata.operators.keyed import null_safe_join
from tickstrata.schemas import merge_schemas
from tickstrata.session import run_concurrently, create_small_dataframe
from tickstrata.sources.files import Folder
from tickstrata.tables.commits import (
    COMPACT,
    MERGE,
    WRITE,
    Commit,
    CommitLog,
    Layout,
    Part,
)
from tickstrata.tables.compaction import plan_compaction
from tickstrata.tables.key_dates import key_dates
from tickstrata.tables.snapshot import (
    BASE,
    BATCH,
    CHANGES,
    DELETED,
    WRITE_NAME,
    Snapshot,
)

TARGET_FILE_BYTES = 128 << 20

Properties = Mapping[str, Any]


class Table:
    """A versioned table at a path. ``layout`` applies when the table is created or replaced.

    One upsert job and one compaction job can run concurrently, provided the folder ``publishes_exclusively``.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._layout = layout
        self._log = CommitLog(self._folder)
        self._written: set[str] = set()
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._log.newest_version() >= 0

    def oldest_version(self) -> int:
        """Return the earliest version that is still readable."""
        return self._log.oldest_version()

    def head(self) -> Commit:
        """Return the latest commit, or an empty commit with version -1 if the table doesn't exist yet."""
        version = self._log.newest_version()
        return (
            self._log.at(version)
            if version >= 0
            else Commit(layout=self._layout or Layout())
        )

    def commits(self, after: int = -1) -> list[Commit]:
        """Return the commits with a version greater than ``after``, oldest first."""
        return [
            self._log.at(version)
            for version in range(max(after, -1) + 1, self._log.newest_version() + 1)
        ]

    def last_commits(self, n: int) -> list[Commit]:
        """Return the latest ``n`` commits, oldest first."""
        return self.commits(after=self._log.newest_version() - n)

    def history(self, limit: int = 10) -> DataFrame:
        """Return the latest ``limit`` commits as a DataFrame, newest first."""
        rows = [
            (c.version, c.committed_at, c.operation, c.batch_id, c.files, c.size)
            for c in self.last_commits(limit)
        ]
        schema = "version long, committed_at timestamp, operation string, batch_id long, files long, bytes long"
        return create_small_dataframe(self.spark, rows[::-1], schema)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of ``version``, defaulting to the latest."""
        commit = self.head() if version is None else self._log.at(version)
        if commit.version < 0:
            raise MissingTableError(f"there is no table at {self.path}")
        if version is not None:
            self._refuse_expired(version)
        return Snapshot(self._folder, commit)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self.snapshot(version).rows()

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the columns in ``schema`` from the latest version, or return an empty DataFrame if there is none."""
        return (
            self.read().select(*schema.names)
            if self.exists()
            else create_small_dataframe(self.spark, [], schema)
        )

    def merged_rows(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the latest row per key written by the merges in ``commits``, without a full table scan."""
        self._refuse_expired(max(commits[0].version - 1, 0))
        parts = [commit.changes[-1] for commit in commits if commit.operation == MERGE]
        return Snapshot(self._folder, commits[-1]).overlay((), parts)

    def replace(self, df: DataFrame, properties: Properties | None = None) -> Commit:
        """Overwrite the table with ``df``, replacing its schema and properties. Rows are written without a shuffle."""
        head = self.head()
        layout = self._layout or head.layout
        base = self._write_base(df, head, layout)
        new_commit = Commit(
            schema=merge_schemas(df.schema),
            layout=layout,
            base=base,
            properties=dict(properties or {}),
        )
        return self._log.append(
            head, lambda _: new_commit, tolerated=(WRITE, MERGE, COMPACT)
        )

    def upsert(
        self,
        df: DataFrame,
        properties: Properties | None = None,
        batch_id: int | None = None,
    ) -> Commit:
        """Upsert ``df``, which must have one row per key. Empty input creates no commit.

        A row with ``_deleted`` set to true deletes its key. New columns are added to the schema, and columns missing
        from ``df`` keep their existing values. ``properties`` and the ``batch_id`` label are saved in the commit.
        """
        head = self.head()
        parts = self._write_changes(df.withColumn(BATCH, lit(0)), head)
        return (
            self._commit_merge(head, parts[0], df.schema, batch_id, properties)
            if parts
            else head
        )

    def upsert_batches(self, df: DataFrame, batch_column: str) -> Commit:
        """Upsert ``df`` in a single write, with one commit per integer ``batch_column`` value in ascending order."""
        head = self.head()
        schema = df.drop(batch_column).schema
        parts = self._write_changes(df.withColumnRenamed(batch_column, BATCH), head)
        for part in sorted(parts, key=lambda part: int(part.partition)):
            head = self._commit_merge(head, part, schema, int(part.partition))
        return head

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> Commit:
        """Merge the changes into the base and combine small files, leaving the table's contents unchanged."""
        return self.rewrite(self.snapshot(), target_file_bytes)()

    def rewrite(
        self, snapshot: Snapshot, target_file_bytes: int = TARGET_FILE_BYTES
    ) -> Callable[[], Commit]:
        """Write compacted files and return a callable that commits them on top of any concurrent merges."""
        head = snapshot.commit
        base = self._folded_base(snapshot, target_file_bytes)
        if base == head.base and not head.changes:
            return lambda: head

        def build_commit(parent: Commit) -> Commit:
            concurrent_changes = tuple(
                part for part in parent.changes if part not in head.changes
            )
            return replace(
                parent,
                operation=COMPACT,
                batch_id=None,
                base=base,
                changes=concurrent_changes,
            )

        def commit() -> Commit:
            self._refuse_expired(head.version)
            return self._log.append(head, build_commit, tolerated=(MERGE,))

        return commit

    def expire(self, keep_versions: int) -> tuple[int, list[str]]:
        """Expire all but the latest ``keep_versions`` merges and overwrites. Must not run during a compaction.

        The oldest retained version is compacted first, so no retained folder contains rows that belong only to expired
        versions. Unreferenced folders are then deleted if this instance wrote them. Returns the bytes freed and the
        remaining unreferenced folders, which are left to the storage retention policy.
        """
        commits = self.commits()
        versions = [commit.version for commit in commits if commit.operation != COMPACT]
        oldest_retained = min(versions[-max(keep_versions, 1) :], default=0)
        if oldest_retained > self.oldest_version():
            self._log.expire_before(
                oldest_retained,
                self._folded_base(self.snapshot(oldest_retained), TARGET_FILE_BYTES),
            )
        unreferenced = _get_referenced_folders(commits) - _get_referenced_folders(
            self.commits(after=self.oldest_version() - 1)
        )
        unreferenced = set(filter(self._folder.exists, unreferenced))
        freed_bytes = sum(
            self._folder.remove(name) for name in sorted(unreferenced & self._written)
        )
        return freed_bytes, sorted(
            self._folder / name for name in unreferenced - self._written
        )

    def expired_folders(self, keep_versions: int, start_version: int = 0) -> list[str]:
        """List folders referenced only by versions before the latest ``keep_versions``, for a retention job to delete.

        The job can pass the oldest version it retained last run as ``start_version`` to skip earlier log entries.
        """
        commits = self.commits(after=start_version - 1)
        return sorted(
            self._folder / name
            for name in _get_referenced_folders(commits)
            - _get_referenced_folders(commits[-max(keep_versions, 1) :])
        )

    def _refuse_expired(self, version: int) -> None:
        if version < self.oldest_version():
            raise MissingTableError(f"version {version} of {self.path} has expired")

    def _folded_base(
        self, snapshot: Snapshot, target_file_bytes: int
    ) -> tuple[Part, ...]:
        """Compact a snapshot into base parts, rewriting only the partitions that have changes or small files."""
        commit = snapshot.commit
        plan = plan_compaction(snapshot, target_file_bytes)
        if plan is None:
            return commit.base
        stale_parts, df = plan
        return tuple(
            part for part in commit.base if part not in stale_parts
        ) + self._write_base(df, commit, commit.layout)

    def _commit_merge(
        self,
        head: Commit,
        part: Part,
        schema: StructType,
        batch_id: int | None,
        properties: Properties | None = None,
    ) -> Commit:
        def build_commit(parent: Commit) -> Commit:
            return replace(
                parent,
                operation=MERGE,
                batch_id=batch_id,
                schema=merge_schemas(
                    parent.schema,
                    StructType([field for field in schema if field.name != DELETED]),
                ),
                changes=(*parent.changes, part),
                properties=parent.properties | dict(properties or {}),
            )

        return self._log.append(head, build_commit, tolerated=(COMPACT,))

    def _write_changes(self, df: DataFrame, head: Commit) -> tuple[Part, ...]:
        keys = head.layout.keys
        if not keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        if self._layout and set(self._layout.keys) != set(keys):
            raise ValueError(
                f"{self.path} is keyed by {keys}, not by {self._layout.keys}"
            )
        if missing_columns := [
            name for name in head.schema.names if name not in df.columns
        ]:
            existing_df = Snapshot(self._folder, head).lookup(df)
            df = null_safe_join(
                df, existing_df.select(*keys, *missing_columns), keys, "left"
            )
        return self._write(
            df, f"{CHANGES}/{_generate_write_name(head)}", BATCH, head.layout.clock
        )

    def _write_base(
        self, df: DataFrame, head: Commit, layout: Layout
    ) -> tuple[Part, ...]:
        """Write base parts. If partitioned, record each date's max clock and a key-date index for a bigint key."""
        write_name = _generate_write_name(head)
        date_column = layout.date_column
        key_column = next(iter(layout.keys), None)
        parts = self._write(df, f"{BASE}/{write_name}", date_column, layout.clock)
        if not (parts and date_column):
            return parts
        written_df = self.spark.read.schema(df.schema).parquet(
            self._folder / f"{BASE}/{write_name}"
        )
        index_folder = (
            f"key_dates/{write_name}"
            if dict(df.dtypes).get(key_column) == "bigint"
            else None
        )

        def get_max_clock_by_date() -> dict[str | None, int]:
            by_date = written_df.groupBy(col(date_column).cast("string"))
            return (
                dict(by_date.agg(F.max(to_ordinal(written_df, layout.clock))).collect())
                if layout.clock
                else {}
            )

        def write_key_date_index() -> None:
            if index_folder:
                key_dates(written_df, key_column, date_column).write.parquet(
                    self._folder / index_folder
                )
                self._written.add(index_folder)

        max_clock_by_date, _ = run_concurrently(
            self.spark, get_max_clock_by_date, write_key_date_index
        )
        return tuple(
            replace(
                part,
                newest=max_clock_by_date.get(part.partition),
                key_dates=index_folder,
            )
            for part in parts
        )

    def _write(
        self,
        df: DataFrame,
        subfolder: str,
        partition_by: str | None,
        clock_column: str | None,
    ) -> tuple[Part, ...]:
        """Write ``df`` to a subfolder and return the resulting parts, or an empty tuple if it has no rows."""
        observation = Observation()
        metric_exprs = alias_columns(
            rows="count(*)",
            newest=(
                F.max(to_ordinal(df, clock_column)) if clock_column else "bigint(NULL)"
            ),
        )
        df.observe(observation, *metric_exprs).write.parquet(
            self._folder / subfolder, partitionBy=partition_by
        )
        metrics = observation.get
        if not metrics["rows"]:
            return ()
        folders = (
            [f"{subfolder}/{leaf}" for leaf in self._folder.names(f"{subfolder}/*=*")]
            if partition_by
            else [subfolder]
        )
        self._written.update(folders)
        return tuple(
            Part(
                folder,
                self._folder.count(f"{folder}/*.parquet"),
                self._folder.size(folder),
                metrics["newest"],
            )
            for folder in folders
        )


def _get_referenced_folders(commits: Sequence[Commit]) -> set[str]:
    parts = {part for commit in commits for part in commit.base + commit.changes}
    return {name for part in parts for name in (part.folder, part.key_dates) if name}


def _generate_write_name(head: Commit) -> str:
    """Generate a unique folder name that sorts after those of earlier versions."""
    return f"{WRITE_NAME}=v{head.version + 1:012d}-{uuid.uuid4().hex}"
