"""Incrementally update Gold tables, recomputing only the data affected by new Silver merges.

Each Gold table commits its last processed source version atomically with its rows. Updates are therefore
idempotent, catch up after a crash, and always produce the same result as a full recompute.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, isnull, struct

from tickstrata.functions.time import MINUTE, floor_time, utc_date
from tickstrata.layers import gold
from tickstrata.layers.gold import (
    DAILY_TOP,
    DAILY_TOTALS,
    GOLD_TABLES,
    METRICS,
    MINUTE_KEY,
    REVENUE,
    TOP,
    Gold,
)
from tickstrata.layers.silver import TRADE_VALUE_COLUMNS
from tickstrata.operators.keyed import top_n_per_key, null_safe_join
from tickstrata.session import run_concurrently
from tickstrata.sources.scratch import ScratchDirectory
from tickstrata.tables.commits import MERGE, WRITE, Commit
from tickstrata.tables.snapshot import DELETED, Day, Snapshot, is_on_dates
from tickstrata.tables.table import Table

SOURCE_VERSION = "source_version"
TOUCHED_DAYS = "touched_days"


def update(
    silver: Table, target: Gold, table_names: Collection[str] = GOLD_TABLES
) -> None:
    """Update the named Gold tables. Updating the metrics also updates the per-minute totals they depend on."""

    def update_totals() -> None:
        if REVENUE in table_names or METRICS in table_names:
            update_minutes(silver, target.tables[REVENUE])
        if METRICS in table_names:
            update_symbol_metrics(target)

    def update_top() -> None:
        if TOP in table_names:
            update_top_trades(silver, target)

    run_concurrently(silver.spark, update_totals, update_top)


def _get_pending_commits(
    source: Table, target_head: Commit
) -> tuple[list[Commit], bool]:
    """Return the source commits not yet applied to the target, and whether a full rebuild is required."""
    processed_version = target_head.properties.get(SOURCE_VERSION)
    if processed_version is None:
        return source.last_commits(1), True
    commits = source.commits(after=processed_version)
    return commits, any(commit.operation == WRITE for commit in commits)


def update_minutes(silver: Table, target: Table) -> None:
    """Incrementally update the totals per symbol and minute.

    New trades, including late arrivals, are added to the stored totals, and exact duplicates have no effect.
    A group is recomputed from Silver only when a correction retracts one of its trades, since subtracting an
    outlier would leave floating-point error in the total.
    """
    head = target.head()
    commits, needs_rebuild = _get_pending_commits(silver, head)
    if not commits:
        return
    snapshot = silver.snapshot(commits[-1].version)
    properties = {SOURCE_VERSION: commits[-1].version}
    if needs_rebuild:
        target.replace(
            gold.with_processing_time(gold.ordered_minutes(snapshot.rows())), properties
        )
        return
    with ScratchDirectory(silver.spark) as scratch:
        change_totals = gold.minute_totals(
            _get_signed_changes(silver, commits), has_lost="bool_or(direction < 0)"
        )
        affected_groups, day_flags = scratch.store_measured(
            change_totals, collect_set(struct("day", "has_lost"))
        )
        additions = affected_groups.filter("NOT has_lost").drop("has_lost")
        retractions = affected_groups.filter("has_lost")
        existing = target.snapshot(head.version).on_dates(
            [day for day, has_retraction in day_flags if not has_retraction]
        )
        existing = null_safe_join(
            existing.select(*additions.columns),
            additions.select(*MINUTE_KEY),
            MINUTE_KEY,
            "semi",
        )
        totals = gold.roll_up_totals(additions.union(existing), *MINUTE_KEY, "day")
        if recompute_days := [
            day for day, has_retraction in day_flags if has_retraction
        ]:
            totals = totals.unionByName(
                _recompute_totals(
                    snapshot, retractions.select(*MINUTE_KEY, "day"), recompute_days
                )
            )
        properties[TOUCHED_DAYS] = list(
            {day and day.isoformat() for day, _ in day_flags}
        )
        target.upsert(
            gold.with_processing_time(totals).withColumn(
                DELETED, isnull("trade_count")
            ),
            properties,
        )


def _get_signed_changes(silver: Table, commits: Sequence[Commit]) -> DataFrame:
    """Return the commits' net changes, with ``direction`` 1 for added trade values and -1 for replaced ones."""
    columns = list(dict.fromkeys([*commits[-1].layout.keys, *TRADE_VALUE_COLUMNS]))
    postimages = silver.merged_rows(commits)
    preimages = silver.snapshot(commits[0].version - 1).lookup(postimages)
    changes = postimages.selectExpr(*columns, "1 AS direction").union(
        preimages.selectExpr(*columns, "-1")
    )
    return (
        changes.groupBy(*columns)
        .agg(F.sum("direction").alias("direction"))
        .filter("direction != 0")
    )


def _recompute_totals(
    silver: Snapshot, groups: DataFrame, days: Collection[Day]
) -> DataFrame:
    """Recompute the given groups' totals from Silver. Groups with no remaining trades get null totals.

    Only the groups' date partitions are read, so Silver's ``event_date`` must match the date of ``event_ts``,
    which every merge ensures.
    """
    trades = silver.on_dates(days).withColumn("minute", floor_time("event_ts", MINUTE))
    return null_safe_join(
        groups,
        gold.minute_totals(null_safe_join(trades, groups, MINUTE_KEY, "semi")),
        groups.columns,
        "left",
    )


def update_symbol_metrics(target: Gold) -> None:
    """Roll up the changed days' per-minute totals into daily totals per symbol, then refresh the metrics."""
    minute_table = target.tables[REVENUE]
    daily_table = target.daily[DAILY_TOTALS]
    commits, needs_rebuild = _get_pending_commits(minute_table, daily_table.head())
    if commits:
        snapshot = minute_table.snapshot(commits[-1].version)
        if needs_rebuild:
            totals = gold.roll_up_totals(snapshot.rows(), "symbol", "day")
        else:
            iso_dates = {
                day
                for commit in commits
                if commit.operation == MERGE
                for day in commit.properties[TOUCHED_DAYS]
            }
            changed_days = [day and date.fromisoformat(day) for day in iso_dates]
            totals = gold.roll_up_totals(
                snapshot.on_dates(changed_days), "symbol", "day"
            )
            totals = totals.union(
                daily_table.read().filter(~is_on_dates("day", changed_days))
            ).hint("rebalance")
        daily_table.replace(totals, {SOURCE_VERSION: commits[-1].version})
    _refresh_rollup(
        daily_table, target.tables[METRICS], gold.symbol_metrics_from_totals
    )


def update_top_trades(silver: Table, target: Gold, n: int = gold.TOP_COUNT) -> None:
    """Update the top n trades per day, then derive the overall top n from them.

    A day's previous top n and the merged trades are normally sufficient. Its Silver partition is rescanned only
    when a correction lowers a ranked trade's notional or moves it to another day, because any unranked trade
    could then replace it.
    """
    daily_table = target.daily[DAILY_TOP]
    commits, needs_rebuild = _get_pending_commits(silver, daily_table.head())
    if commits:
        snapshot = silver.snapshot(commits[-1].version)
        keys = commits[-1].layout.keys
        if needs_rebuild:
            candidates = _with_notional_and_day(snapshot.rows())
        else:
            previous_top = daily_table.read()
            merged = _with_notional_and_day(silver.merged_rows(commits))
            corrected = null_safe_join(
                merged,
                previous_top.select(*keys, struct("notional", "day").alias("was")),
                keys,
            )
            demoted = corrected.filter(
                "(notional >= was.notional AND day <=> was.day) IS NOT TRUE"
            )
            recompute_days = [
                day for (day,) in demoted.select("was.day").distinct().collect()
            ]
            candidates = null_safe_join(
                previous_top, merged.select(*keys), keys, "anti"
            ).union(merged)
            if recompute_days:
                candidates = candidates.filter(
                    ~is_on_dates("day", recompute_days)
                ).union(_with_notional_and_day(snapshot.on_dates(recompute_days)))
        daily_top = top_n_per_key(candidates, ["day"], gold.top_trades_order(), n).drop(
            "position"
        )
        daily_table.replace(daily_top, {SOURCE_VERSION: commits[-1].version})
    _refresh_rollup(daily_table, target.tables[TOP], partial(gold.top_trades, n=n))


def _with_notional_and_day(trades: DataFrame) -> DataFrame:
    return gold.with_notional(trades).withColumn("day", utc_date("event_ts"))


def _refresh_rollup(
    daily_table: Table, target: Table, rollup_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Overwrite the target with a rollup of a small daily table, if that table has unprocessed commits."""
    commits, _ = _get_pending_commits(daily_table, target.head())
    if commits:
        target.replace(
            gold.with_processing_time(rollup_fn(daily_table.read(commits[-1].version))),
            {SOURCE_VERSION: commits[-1].version},
        )
