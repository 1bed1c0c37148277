"""Silver reports: table statistics, commit history and diffs between versions."""

import json
from collections.abc import Sequence
from contextlib import suppress
from functools import partial, reduce
from itertools import dropwhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    equal_null,
    isnotnull,
    lit,
    struct,
    when,
)

from tickstrata.functions.naming import alias_columns
from tickstrata.layers.silver import TRADE_KEY, TRADE_VALUE_COLUMNS
from tickstrata.operators.keyed import null_safe_join, top_n_with_position
from tickstrata.session import run_concurrently, create_small_dataframe
from tickstrata.sources.files import Folder
from tickstrata.tables.commits import COMPACT, MERGE, WRITE, Commit
from tickstrata.tables.table import Table

_HISTORY_SCHEMA = """version long, committed_at timestamp, operation string, batch_id long,
    inserted_rows long, updated_rows long, total_rows long"""


def symbol_report(silver: DataFrame) -> DataFrame:
    """Return trade counts per symbol with exact table-wide totals. Null counts as a distinct symbol."""
    symbol_counts_df = silver.groupBy("symbol").agg(
        *alias_columns(trade_count="count(*)")
    )
    totals = symbol_counts_df.selectExpr(
        "struct(sum(trade_count) AS size, count(*) AS symbols)"
    ).scalar()
    distinct_id_count = silver.select("trade_id").distinct().select(count("*")).scalar()
    return (
        symbol_counts_df.withColumns(
            {"whole": totals, "unique_trade_ids": distinct_id_count}
        )
        .selectExpr(
            "symbol",
            "trade_count",
            "whole.size AS total_rows",
            "unique_trade_ids",
            "whole.symbols AS unique_symbols",
        )
        .orderBy(asc_nulls_last("symbol"))
    )


def date_report(silver: DataFrame) -> DataFrame:
    """Return the row count, symbol count, event time range and notional for each event date."""
    return silver.groupBy("event_date").agg(
        *alias_columns(
            row_count="count(*)",
            symbol_count="count(DISTINCT symbol)",
            first_event_ts="min(event_ts)",
            last_event_ts="max(event_ts)",
            notional="sum(price * qty)",
        )
    )


def latest_trades(silver: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most recent trades by event time."""
    columns = ["trade_id", "symbol", "side", "price", "qty", "event_ts"]
    order_by = [desc_nulls_last("event_ts"), "trade_id"]
    return top_n_with_position(silver.select(*columns), order_by, n).select(
        "position", *columns
    )


def with_symbols_per_id(trades: DataFrame) -> DataFrame:
    """Add ``symbols_with_id``. Values above 1 mark trades that would collide in a merge keyed on trade ID alone."""
    duplicate_ids_df = trades.groupBy("trade_id").count().filter("count > 1")
    return trades.join(duplicate_ids_df, "trade_id", "left").selectExpr(
        *trades.columns, "nvl(count, 1) AS symbols_with_id"
    )


def changed_trades(
    before: DataFrame, after: DataFrame, keys: Sequence[str] = TRADE_KEY
) -> DataFrame:
    """Return the trades inserted or updated between ``before`` and ``after``, with old and new values."""
    # The semi join lets Spark broadcast a small ``after``, which the outer join alone would not.
    old_df = null_safe_join(before, after.select(*keys), keys, "semi").select(
        *keys, struct(*TRADE_VALUE_COLUMNS).alias("old")
    )
    changed_columns = [
        when(~equal_null(name, f"old.{name}"), name) for name in TRADE_VALUE_COLUMNS
    ]
    diff_columns = alias_columns(
        change="if(old IS NULL, 'insert', 'update')",
        changed_columns=when(isnotnull("old"), concat_ws(",", *changed_columns)),
        symbol="symbol",
        old_price="old.price",
        new_price="price",
        old_qty="old.qty",
        new_qty="qty",
        old_event_ts="old.event_ts",
        new_event_ts="event_ts",
    )
    return (
        null_safe_join(after, old_df, keys, "left")
        .select("trade_id", *diff_columns)
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def version_diff(
    table: Table, old_version: int, new_version: int | None = None
) -> DataFrame:
    """Diff two table versions. Only merged trades are compared, unless the table was overwritten."""
    old_snapshot = table.snapshot(old_version)
    keys = old_snapshot.commit.layout.keys
    commits = [
        commit
        for commit in table.commits(after=old_version)
        if new_version is None or commit.version <= new_version
    ]
    if not commits or any(commit.operation == WRITE for commit in commits):
        return changed_trades(old_snapshot.rows(), table.read(new_version), keys)
    merged_df = table.merged_rows(commits)
    return changed_trades(old_snapshot.lookup(merged_df), merged_df, keys)


def merge_history(table: Table, limit: int = 5) -> DataFrame:
    """Return the latest commits, newest first, with their inserted, updated and total row counts.

    Merges don't read the table, so the counts are computed lazily from the keys each commit wrote, then cached
    under the table path. A commit is omitted once the preceding version expires.
    """
    cache_dir = Folder(table.spark, f"{table.path}/_row_counts")
    oldest_version = table.oldest_version()
    commits = [
        commit
        for commit in table.last_commits(limit)
        if commit.version > oldest_version or not oldest_version
    ]
    commit_groups: list[list[Commit]] = []
    for commit in dropwhile(
        lambda commit: cache_dir.exists(str(commit.version)), commits
    ):
        if not commit_groups or commit.operation == WRITE:
            commit_groups.append([])
        commit_groups[-1].append(commit)
    for group in commit_groups:
        _save_row_counts(table, group, cache_dir)
    rows = [
        (
            c.version,
            c.committed_at,
            c.operation,
            c.batch_id,
            *_row_counts(cache_dir, c.version),
        )
        for c in commits
    ]
    return create_small_dataframe(table.spark, rows[::-1], _HISTORY_SCHEMA)


def version_totals(table: Table) -> DataFrame:
    """List each merge and overwrite version, with its row count and notional if it is still ``readable``."""
    commits = [commit for commit in table.commits() if commit.operation != COMPACT]
    oldest_version = table.oldest_version()
    metrics = alias_columns(row_count="count(*)", notional="sum(price * qty)")
    readable_versions = [
        commit.version for commit in commits if commit.version >= oldest_version
    ]
    totals_df = reduce(
        DataFrame.union,
        (
            table.read(n).select(lit(n).alias("version"), *metrics)
            for n in readable_versions
        ),
    )
    rows = [
        (commit.version, commit.batch_id, commit.version in readable_versions)
        for commit in commits
    ]
    versions_df = create_small_dataframe(
        table.spark, rows, "version long, batch_id long, readable boolean"
    )
    return versions_df.join(totals_df, "version", "left")


def _row_counts(cache_dir: Folder, version: int) -> list[int]:
    """Read the cached inserted, updated and total row counts for a version."""
    return json.loads(cache_dir.read_text(str(version)))


def _save_row_counts(
    table: Table, commits: Sequence[Commit], cache_dir: Folder
) -> None:
    """Compute and cache row counts for consecutive commits. Only the first may be an overwrite."""
    start = (
        commits[0].version if commits[0].operation == WRITE else commits[0].version - 1
    )

    def count_initial_rows() -> int:
        if start < 0:
            return 0
        return (
            _row_counts(cache_dir, start)[-1]
            if cache_dir.exists(str(start))
            else table.read(start).count()
        )

    merges = [commit for commit in commits if commit.operation == MERGE]
    total, counts = run_concurrently(
        table.spark,
        count_initial_rows,
        partial(_count_merged_rows, table, start, merges),
    )
    for commit in commits:
        inserted, updated = counts.get(commit.version, (0, 0))
        total += inserted
        inserted = total if commit.operation == WRITE else inserted
        with suppress(FileExistsError):
            cache_dir.publish_text(
                str(commit.version), json.dumps([inserted, updated, total])
            )


def _count_merged_rows(
    table: Table, start: int, merges: Sequence[Commit]
) -> dict[int, tuple[int, int]]:
    """Count inserts and updates by version for the merges after version ``start``, using a single lookup."""
    if not merges:
        return {}
    keys = merges[0].layout.keys

    def select_keys(df: DataFrame, version: int) -> DataFrame:
        return df.select(*keys, lit(version).alias("version"))

    keys_df = reduce(
        DataFrame.union,
        (select_keys(table.merged_rows([merge]), merge.version) for merge in merges),
    )
    if start >= 0:
        keys_df = keys_df.union(
            select_keys(table.snapshot(start).lookup(keys_df), start)
        )
    counts_df = (
        keys_df.withColumn("debut", F.min("version").over(Window.partitionBy(*keys)))
        .filter(col("version") > start)
        .groupBy("version")
        .agg(
            *alias_columns(
                inserted="count_if(version = debut)",
                updated="count_if(version > debut)",
            )
        )
    )
    return {row.version: (row.inserted, row.updated) for row in counts_df.collect()}
