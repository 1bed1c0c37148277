"""Compaction planning: select the data to rewrite and lay out the output files."""

import math
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickstrata.tables.commits import Layout, Part
from tickstrata.tables.snapshot import Day, Snapshot, is_on_dates


def plan_compaction(
    snapshot: Snapshot, target_file_bytes: int
) -> tuple[list[Part], DataFrame] | None:
    """Return the base parts to replace and their rows merged with pending changes, or None if there is no work.

    Only date partitions that have changes or small files are rewritten.
    """
    commit = snapshot.commit
    bytes_by_date = Counter(snapshot.change_bytes_by_date())
    stale_parts = [
        p
        for p in commit.base
        if snapshot.date_of(p) in bytes_by_date or _is_fragmented(p, target_file_bytes)
    ]
    if not stale_parts and not commit.changes:
        return None
    for part in stale_parts:
        bytes_by_date[snapshot.date_of(part)] += part.size
    return stale_parts, _repartition_and_sort(
        snapshot.overlay(stale_parts, commit.changes),
        commit.layout,
        bytes_by_date,
        target_file_bytes,
    )


def _is_fragmented(part: Part, target_file_bytes: int) -> bool:
    """Return whether the average file size is below half the target, leaving one file out of the count."""
    return 2 * part.size < (part.files - 1) * target_file_bytes


def _repartition_and_sort(
    df: DataFrame,
    layout: Layout,
    bytes_by_date: Mapping[Day, int],
    target_file_bytes: int,
) -> DataFrame:
    """Repartition and sort by key: one file per small date, with large dates range-partitioned to the target size."""
    large_dates = [
        day for day, size in bytes_by_date.items() if size > target_file_bytes
    ]
    num_files = math.ceil(
        sum(bytes_by_date[day] for day in large_dates) / target_file_bytes
    )
    date_column = layout.date_column
    keys = layout.keys
    if date_column is None:
        if not keys:
            return df.repartition(max(num_files, 1))
        return (
            df.repartitionByRange(num_files, *keys)
            if large_dates
            else df.repartition(1)
        ).sortWithinPartitions(*keys)

    is_large = is_on_dates(date_column, large_dates)
    partitioned_df = df.filter(~is_large).repartition(date_column)
    if large_dates:
        partitioned_df = partitioned_df.union(
            df.filter(is_large).repartitionByRange(num_files, date_column, *keys)
        )
    return partitioned_df.sortWithinPartitions(date_column, *keys)
