"""Snapshot reads of a table version: merge change files onto the base on read, pruning folders where possible."""

from collections.abc import Collection, Sequence
from datetime import date
from itertools import dropwhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, timestamp_micros, when
from pyspark.sql.types import BooleanType, StructType, TimestampType

from tickstrata.operators.keyed import greatest_per_key, null_safe_join
from tickstrata.schemas import LONG, TEXT, struct, merge_schemas
from tickstrata.session import create_small_dataframe
from tickstrata.sources.files import Folder
from tickstrata.tables.commits import Commit, Part, size_of
from tickstrata.tables.key_dates import find_dates_for_keys

BASE, CHANGES = "base", "changes"

# Change rows carry a tombstone flag. Their two partition columns (write name and batch) give the write order.
DELETED = "_deleted"
WRITE_NAME = "_write"
BATCH = "_batch"
_CHANGE_COLUMNS = struct(**{DELETED: BooleanType(), WRITE_NAME: TEXT, BATCH: LONG})

# A partition date. None represents the null partition, or all rows of an unpartitioned table.
Day = date | None


def is_on_dates(column: str, dates: Collection[Day]) -> Column:
    """Return a predicate that tests whether ``column`` is in ``dates``. It never evaluates to null."""
    return when(isnull(column), None in dates).otherwise(
        col(column).isin([day for day in dates if day])
    )


class Snapshot:
    """A read-only view of a table as of one commit."""

    def __init__(self, folder: Folder, commit: Commit):
        self.commit = commit
        self._folder = folder
        self._keys = commit.layout.keys

    def rows(self) -> DataFrame:
        """Return all rows in the snapshot."""
        return self.overlay(self.commit.base, self.commit.changes)

    @property
    def location(self) -> str:
        """The base folder's path, or an empty placeholder if the table is partitioned or has no base."""
        has_unpartitioned_base = self.commit.base and not self.commit.layout.date_column
        return self._folder / (
            self.commit.base[0].folder if has_unpartitioned_base else "empty"
        )

    def folders_by_date(self) -> dict[Day, str]:
        return {
            self.date_of(part): self._folder / part.folder for part in self.commit.base
        }

    def on_dates(self, dates: Collection[Day]) -> DataFrame:
        """Return the rows for ``dates`` without listing other date partitions."""
        base = [part for part in self.commit.base if self.date_of(part) in dates]
        return self.overlay(base, self.commit.changes).filter(
            is_on_dates(self.commit.layout.date_column, dates)
        )

    def since(self, min_clock: int) -> DataFrame | None:
        """Return rows whose clock column is at least ``min_clock`` ticks, or None if every part is pruned."""
        base, changes = self._recent_parts(min_clock)
        return (
            self.overlay(base, changes).filter(self._clock_reaches(min_clock))
            if base or changes
            else None
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in ``keys_df``."""
        return self._lookup(keys_df, self.commit.base, self.commit.changes)

    def lookup_since(self, keys_df: DataFrame, min_clock: int) -> DataFrame | None:
        """Return the result of ``since``, restricted to the keys in ``keys_df``."""
        base, changes = self._recent_parts(min_clock)
        return (
            self._lookup(keys_df, base, changes).filter(self._clock_reaches(min_clock))
            if base or changes
            else None
        )

    def overlay(self, base: Sequence[Part], changes: Sequence[Part]) -> DataFrame:
        """Merge ``changes`` onto ``base``, keeping the latest row per key and dropping deleted keys."""
        if not changes:
            return self._scan_base(base)
        changes_df = self._scan_changes(changes)
        upserts_df = self._last_written(changes_df, overlapping=len(changes) > 1)
        if not base:
            return upserts_df
        return null_safe_join(
            self._scan_base(base), changes_df.select(*self._keys), self._keys, "anti"
        ).union(upserts_df)

    def date_of(self, part: Part) -> Day:
        """Return the partition date of a base part."""
        return (
            date.fromisoformat(part.partition)
            if self.commit.layout.date_column and part.partition
            else None
        )

    def change_bytes_by_date(self) -> dict[Day, int]:
        """Estimate the bytes that the changes add to each date partition in which they insert or replace rows."""
        base = self.commit.base
        changes = self.commit.changes
        date_column = self.commit.layout.date_column
        if not changes or date_column is None:
            return {None: size_of(changes)} if changes else {}
        changes_df = self._scan_changes(changes)
        affected_df = changes_df.select(date_column, lit(1)).union(
            self._lookup(changes_df, base, ()).select(date_column, lit(0))
        )
        row_counts = dict(affected_df.groupBy(date_column).sum().collect())
        bytes_per_row = size_of(changes) / sum(row_counts.values())
        return {
            day: round(row_count * bytes_per_row)
            for day, row_count in row_counts.items()
        }

    def _lookup(
        self, keys_df: DataFrame, base: Sequence[Part], changes: Sequence[Part]
    ) -> DataFrame:
        distinct_keys_df = keys_df.select(*self._keys).distinct()
        base = self._parts_holding(keys_df, base)
        candidates_df = self._scan_base(base).unionByName(
            self._scan_changes(changes), allowMissingColumns=True
        )
        matched_df = null_safe_join(candidates_df, distinct_keys_df, self._keys, "semi")
        return self._last_written(matched_df, overlapping=bool(base) + len(changes) > 1)

    def _last_written(self, df: DataFrame, overlapping: bool) -> DataFrame:
        latest_df = (
            greatest_per_key(df, self._keys, [WRITE_NAME, BATCH]) if overlapping else df
        )
        return latest_df.filter(f"{DELETED} IS NOT TRUE").drop(*_CHANGE_COLUMNS.names)

    def _parts_holding(self, keys_df: DataFrame, base: Sequence[Part]) -> list[Part]:
        """Return the parts that may contain the keys, pruning by the key's date column or the key-date index."""
        if self.commit.layout.date_column in self._keys:
            dates = {
                day
                for (day,) in keys_df.select(self.commit.layout.date_column)
                .distinct()
                .collect()
            }
            return [part for part in base if self.date_of(part) in dates]
        index_paths = sorted(
            {self._folder / part.key_dates for part in base if part.key_dates}
        )
        dates = (
            find_dates_for_keys(keys_df, self._keys[0], index_paths)
            if index_paths
            else ()
        )
        return [
            part for part in base if not part.key_dates or self.date_of(part) in dates
        ]

    def _recent_parts(self, min_clock: int) -> tuple[Sequence[Part], Sequence[Part]]:
        def is_before_cutoff(part: Part) -> bool:
            return part.newest is None or part.newest < min_clock

        base = [part for part in self.commit.base if not is_before_cutoff(part)]
        # A change below the cutoff can't be pruned if it may overwrite an in-range row from an earlier write.
        return base, (
            self.commit.changes
            if base
            else list(dropwhile(is_before_cutoff, self.commit.changes))
        )

    def _clock_reaches(self, min_clock: int) -> Column:
        clock_field = self.commit.schema[self.commit.layout.clock]
        is_timestamp = isinstance(clock_field.dataType, TimestampType)
        return col(clock_field.name) >= (
            timestamp_micros(lit(min_clock)) if is_timestamp else min_clock
        )

    def _scan_base(self, parts: Sequence[Part]) -> DataFrame:
        return self._scan(
            BASE, [self._folder / part.folder for part in parts], self.commit.schema
        )

    def _scan_changes(self, parts: Sequence[Part]) -> DataFrame:
        schema = merge_schemas(self.commit.schema, _CHANGE_COLUMNS)
        return self._scan(
            CHANGES, [self._folder / part.folder for part in parts], schema
        )

    def _scan(
        self, subfolder: str, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        spark = self._folder.spark
        if not paths:
            return create_small_dataframe(spark, [], schema)
        df = (
            spark.read.schema(schema)
            .option("basePath", self._folder / subfolder)
            .parquet(*paths)
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))
