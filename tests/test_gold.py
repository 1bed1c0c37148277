"""Tests for Gold aggregates, full refresh, and incremental updates validated against a full recompute."""

import pytest

from tests.compare import assert_same_frames, assert_same_rows, collect_tuples
from tests.rows import DAY_SECONDS, at, create_df, create_silver_df, trade
from tickstrata import schemas
from tickstrata.lakehouse import Lakehouse
from tickstrata.layers import gold, gold_updates, silver
from tickstrata.layers.gold import METRICS, REVENUE, TOP
from tickstrata.sources.files import Folder
from tickstrata.sources.scratch import scratch_folder

FULL_RECOMPUTE = {
    REVENUE: gold.minute_totals,
    METRICS: gold.symbol_metrics,
    TOP: gold.top_trades,
}
METRIC_COLUMNS = schemas.SYMBOL_METRICS.names[:-1]


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path))


def merge(lake: Lakehouse, *trades: dict) -> None:
    silver.merge(lake.silver, create_df(lake.spark, trades, schemas.TRADE))


def test_metrics_compute_vwap_and_avoid_division_by_zero(spark):
    trades = [
        trade(1, price=10.0, qty=1.0),
        trade(2, price=20.0, qty=3.0),
        trade(3, price=30.0, qty=None, side="sell"),
        trade(4, symbol="zero", qty=0.0, side="BUY"),
        trade(5, symbol=None, qty=None),
    ]
    expected = [
        ("AAA/USD", 3, 70.0, 4.0, 17.5, 2, 1, 2.0),
        ("zero", 1, 0.0, 0.0, None, 0, 0, None),
        (None, 1, None, None, None, 1, 0, None),
    ]
    assert_same_rows(
        collect_tuples(
            gold.symbol_metrics(create_silver_df(spark, trades)), *METRIC_COLUMNS
        ),
        expected,
    )


def test_minute_window_includes_start_and_excludes_end(spark):
    trades = create_silver_df(
        spark, [trade(1, 0), trade(2, 59.999999), trade(3, 60), trade(4, None)]
    )
    minutes = collect_tuples(gold.minute_totals(trades), "minute", "trade_count")
    assert_same_rows(minutes, [(at(0), 2), (at(60), 1), (None, 1)])


def test_top_trades_breaks_ties_by_lowest_id_and_sorts_nulls_last(spark):
    trades = create_silver_df(
        spark,
        [trade(1, qty=None), trade(4), trade(3), trade(2, qty=-1.0), trade(5, qty=2.0)],
    )
    assert collect_tuples(gold.top_trades(trades, 4), "trade_id") == [
        (5,),
        (3,),
        (4,),
        (2,),
    ]


def test_refresh_uses_one_timestamp_for_all_tables_and_skips_empty_silver(spark, lake):
    assert lake.gold.refresh(create_silver_df(spark, [trade(1), trade(2, 60)]))
    assert not lake.gold.refresh(create_silver_df(spark, []))

    timestamps = [
        row
        for name in FULL_RECOMPUTE
        for row in collect_tuples(lake.gold.read(name), "gold_processed_at")
    ]
    assert (len(timestamps), len(set(timestamps))) == (5, 1)


def test_incremental_updates_match_full_recompute(spark, lake):
    steps = [
        lambda: merge(
            lake,
            trade(1),
            trade(2, 1),
            trade(3, 60),
            trade(4, None, symbol=None),
            trade(5, 2, price=1e17),
        ),
        lambda: merge(
            lake,
            trade(3, DAY_SECONDS, symbol="BBB/USD"),
            trade(5, 2, price=0.001),
            trade(6, None),
        ),
        lambda: (
            lake.silver.compact(),
            merge(lake, trade(4, 0)),
            merge(lake, trade(3, DAY_SECONDS, qty=None)),
        ),
        lake.silver.compact,
        lambda: lake.silver.replace(create_silver_df(spark, [trade(9, 120)])),
    ]
    for step in steps:
        step()
        gold_updates.update(lake.silver, lake.gold)
        for name, recompute in FULL_RECOMPUTE.items():
            assert_same_frames(
                lake.table(name).read().drop("gold_processed_at"),
                recompute(lake.trades()),
            )


def test_update_writes_only_changed_groups_and_rerun_is_noop(lake):
    revenue = lake.gold.tables[REVENUE]
    merge(lake, *(trade(trade_id, 60 * trade_id) for trade_id in range(10)))
    gold_updates.update_minutes(lake.silver, revenue)
    merge(lake, trade(3, 300))
    for _ in range(2):
        gold_updates.update_minutes(lake.silver, revenue)

    assert revenue.head().version == 1
    assert collect_tuples(
        revenue.merged_rows([revenue.head()]), "minute", "trade_count"
    ) == [(at(300), 2)]
    assert revenue.read().count() == 9


def test_late_and_duplicate_trades_do_not_rescan_their_minute(lake, tmp_path):
    revenue = lake.gold.tables[REVENUE]
    large_id = 1 << 40
    lake.silver.replace(
        create_silver_df(lake.spark, [trade(1, 0), trade(large_id, DAY_SECONDS)])
    )
    gold_updates.update_minutes(lake.silver, revenue)
    next(tmp_path.glob(f"silver/base/*/event_date={at(0).date()}")).rename(
        tmp_path / "out of reach"
    )

    merge(lake, trade(2 * large_id, 30), trade(large_id, DAY_SECONDS))
    gold_updates.update_minutes(lake.silver, revenue)
    assert collect_tuples(
        revenue.merged_rows([revenue.head()]), "minute", "trade_count"
    ) == [(at(0), 2)]


@pytest.mark.parametrize("corrected_qty", [0.5, None])
def test_downward_correction_promotes_next_trade_into_top_n(lake, corrected_qty):
    top = lake.gold.tables[TOP]
    merge(lake, *(trade(trade_id, qty=float(trade_id)) for trade_id in (1, 2, 3, 4)))
    gold_updates.update_top_trades(lake.silver, lake.gold, n=2)
    merge(lake, trade(4, qty=corrected_qty))
    gold_updates.update_top_trades(lake.silver, lake.gold, n=2)

    assert sorted(collect_tuples(top.read(), "trade_id")) == [(2,), (3,)]


def test_moving_top_trade_to_another_day_reranks_original_day(lake):
    merge(lake, trade(1, qty=1.0), trade(2, qty=2.0))
    for correction in (
        trade(2, qty=2.0),
        trade(2, DAY_SECONDS, qty=2.0),
        trade(2, DAY_SECONDS, qty=0.5),
    ):
        merge(lake, correction)
        gold_updates.update_top_trades(lake.silver, lake.gold, n=1)
    assert collect_tuples(lake.gold.read(TOP), "trade_id") == [(1,)]


def test_upsert_downward_correction_and_compaction_skip_unaffected_partitions(
    spark, lake, tmp_path
):
    large_id = 1 << 40
    scratch = Folder(spark, scratch_folder(spark).rpartition("/")[0])
    lake.silver.replace(
        create_silver_df(spark, [trade(1, 0), trade(large_id, DAY_SECONDS, qty=9.0)])
    )
    gold_updates.update(lake.silver, lake.gold)
    first_day_partitions = list(tmp_path.glob(f"**/base/*/*={at(0).date()}"))
    for partition_dir in first_day_partitions:
        partition_dir.rename(partition_dir.with_name("_out_of_reach"))

    initial_scratch_count = scratch.count("*")
    merge(
        lake,
        trade(large_id, DAY_SECONDS, qty=0.5),
        trade(large_id + 1, DAY_SECONDS + 60, qty=2.0),
    )
    gold_updates.update(lake.silver, lake.gold)
    for table in (lake.silver, lake.gold.tables[REVENUE]):
        table.compact()

    assert (
        len(first_day_partitions) == 2 and scratch.count("*") == initial_scratch_count
    )
    assert collect_tuples(
        lake.gold.read(METRICS), "trade_count", "notional_volume"
    ) == [(3, 35.0)]
    assert sorted(collect_tuples(lake.gold.read(TOP), "notional")) == [
        (5.0,),
        (10.0,),
        (20.0,),
    ]


def test_read_period_prunes_date_partitions(spark, lake):
    lake.gold.refresh(
        create_silver_df(
            spark, [trade(n, n * DAY_SECONDS / 2) for n in range(6)] + [trade(9, None)]
        )
    )
    period = lake.gold.read_period(at(DAY_SECONDS + 1), at(2 * DAY_SECONDS))

    assert collect_tuples(period, "minute") == [(at(1.5 * DAY_SECONDS),)]
    assert all(f"day={at(DAY_SECONDS).date()}" in path for path in period.inputFiles())
