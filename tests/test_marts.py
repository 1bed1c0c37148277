"""Test staging views, marts, data tests and the quality gate."""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import DAY_SECONDS, at, create_df, create_silver_df, trade
from tickstrata import schemas
from tickstrata.lakehouse import Lakehouse
from tickstrata.layers import gold_updates, silver
from tickstrata.layers.gold import METRICS
from tickstrata.layers.marts import HOURLY, SUMMARY, Marts
from tickstrata.layers.publishing import CatalogPublisher
from tickstrata.layers.staging import METRICS_VIEW, REVENUE_VIEW
from tickstrata.quality import gate
from tickstrata.quality.data_tests import ColumnTests, run_tests
from tickstrata.session import create_small_dataframe


@pytest.fixture
def lake_of(spark, tmp_path):
    def build_lakehouse(*trades: dict) -> Lakehouse:
        lake = Lakehouse(spark, str(tmp_path))
        lake.silver.replace(create_silver_df(spark, trades))
        lake.gold.refresh(lake.trades())
        return lake

    return build_lakehouse


def run_gate(lake: Lakehouse, alerts: list) -> gate.GateReport:
    subscriptions_df = create_df(
        lake.spark, [{"symbol": "AAA/USD"}], schemas.SUBSCRIPTION
    )
    return lake.refresh_marts(
        subscriptions_df, lambda step, reason: alerts.append((step, reason))
    )


def test_marts_aggregate_rounded_minute_totals(lake_of):
    lake = lake_of(
        trade(1, 0, price=1.005),
        trade(2, 600, price=2.015, side="sell"),
        trade(3, 1200, qty=None),
        trade(4, None, price=4.0),
        trade(5, 0, symbol=None),
    )
    models = lake.marts.build(lake.trades(), lake.gold)

    expected_hourly = [
        ("AAA/USD", at(0), 3.03, 3, 1.52),
        ("AAA/USD", None, 4.0, 1, 4.0),
        (None, at(0), 10.0, 1, 10.0),
    ]
    assert_same_rows(collect_tuples(models[HOURLY]), expected_hourly)
    expected_summary = [
        ("AAA/USD", 4, 2.34, 3, 1, 3.0, 7.03, at(0), at(1200)),
        (None, 1, 10.0, 1, 0, None, None, None, None),
    ]
    assert_same_rows(
        collect_tuples(models[SUMMARY].drop("gold_processed_at")), expected_summary
    )


@pytest.mark.parametrize(("partitions", "late_trades"), [(1, 0), (16, 0), (16, 777)])
def test_half_cent_aggregates_match_decimal_rounding(
    spark, tmp_path, partitions, late_trades
):
    def round_to_cents(amount: Decimal) -> float:
        return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))

    cases = {
        f"{n} at {price}": (n, Decimal(price))
        for n in (2001, 10_001)
        for price in ("0.105", "1.005", "2.675")
    }
    trade_specs = [
        (symbol, float(price), batch_id)
        for symbol, (count, price) in cases.items()
        for batch_id in range(count)
    ]
    trades = [
        trade(n, symbol=symbol, price=price, batch_id=batch_id)
        for n, (symbol, price, batch_id) in enumerate(trade_specs)
    ]
    lake = Lakehouse(spark, str(tmp_path))
    trades_df = create_df(spark, trades, schemas.BATCHED_TRADE)
    initial_df, late_df = (
        trades_df.filter(f"batch_id {op} {late_trades}").drop("batch_id")
        for op in (">=", "<")
    )
    lake.silver.replace(silver.with_derived_columns(initial_df).repartition(partitions))
    gold_updates.update(lake.silver, lake.gold, [METRICS])
    silver.merge(lake.silver, late_df)
    gold_updates.update(lake.silver, lake.gold, [METRICS])
    models = lake.marts.build(lake.trades(), lake.gold)

    expected_totals = {
        symbol: round_to_cents(count * price)
        for symbol, (count, price) in cases.items()
    }
    total_columns = [
        (REVENUE_VIEW, "notional_volume"),
        (METRICS_VIEW, "notional_volume"),
        (SUMMARY, "total_revenue"),
    ]
    for model, column in [
        *total_columns,
        (HOURLY, "hourly_notional_volume"),
        (HOURLY, "avg_per_minute_volume"),
    ]:
        assert dict(collect_tuples(models[model], "symbol", column)) == expected_totals
    for model in (METRICS_VIEW, SUMMARY):
        assert dict(collect_tuples(models[model], "symbol", "vwap")) == {
            symbol: round_to_cents(case[1]) for symbol, case in cases.items()
        }


def test_sums_include_values_that_overflow_decimal(lake_of):
    overflow_trades = [
        trade(trade_id, symbol="overflow", price=9e19) for trade_id in (3, 4)
    ]
    lake = lake_of(trade(1, price=1e30), trade(2), *overflow_trades)
    metrics_df = lake.marts.build(lake.trades(), lake.gold, [SUMMARY])[METRICS_VIEW]
    expected = [("AAA/USD", 1e30, 5e29), ("overflow", 1.8e20, 9e19)]
    assert_same_rows(
        collect_tuples(metrics_df, "symbol", "notional_volume", "vwap"), expected
    )


def test_symbol_metrics_match_known_values(lake_of):
    fills = [("BTC/USD", 85000.0, 0.001, "buy"), ("BTC/USD", 85100.0, 0.002, "sell")]
    fills += [
        ("BTC/USD", 85200.0, 0.0015, "buy"),
        ("ETH/USD", 2700.0, 0.5, "buy"),
        ("ETH/USD", 2705.0, 1.0, "sell"),
    ]
    single_fills = [
        ("a", 85000.0, 0.001),
        ("b", 2700.5, 1.5),
        ("c", 121.42, 10.0),
        ("d", 0.0, 1.0),
    ]
    fills += [(*fill, "buy") for fill in single_fills]
    columns = ("symbol", "price", "qty", "side")
    lake = lake_of(
        *(
            trade(trade_id, **dict(zip(columns, fill, strict=True)))
            for trade_id, fill in enumerate(fills)
        )
    )
    metrics_df = lake.marts.build(lake.trades(), lake.gold, [SUMMARY])[METRICS_VIEW]

    assert sorted(
        collect_tuples(
            metrics_df,
            "symbol",
            "notional_volume",
            "total_qty",
            "vwap",
            "buy_sell_ratio",
        )
    ) == [
        ("BTC/USD", 383.0, 0.0045, 85111.11, 2.0),
        ("ETH/USD", 4055.0, 1.5, 2703.33, 1.0),
        ("a", 85.0, 0.001, 85000.0, None),
        ("b", 4050.75, 1.5, 2700.5, None),
        ("c", 1214.2, 10.0, 121.42, None),
        ("d", 0.0, 1.0, 0.0, None),
    ]


def test_other_session_reads_published_models_without_stale_rows(spark, lake_of):
    lake = lake_of(trade(1), trade(2, DAY_SECONDS), trade(3, None))
    publisher = CatalogPublisher()
    reader_session = spark.newSession()
    for price, total in ((10.0, 30.0), (40.0, 60.0)):
        silver.merge(
            lake.silver, create_df(spark, [trade(1, price=price)], schemas.TRADE)
        )
        lake.gold.refresh(lake.trades())
        lake.marts.build(lake.trades(), lake.gold)
        for _ in range(2):
            lake.publish(publisher)
        assert collect_tuples(
            reader_session.sql(
                "SELECT count(*), sum(price) FROM staging.stg_silver_trades"
            )
        ) == [(3, total)]
        assert collect_tuples(
            reader_session.sql(
                "SELECT notional_volume FROM staging.stg_gold_symbol_metrics"
            )
        ) == [(total,)]
        assert collect_tuples(
            spark.newSession().sql(
                "SELECT total_revenue FROM marts.mart_symbol_summary"
            )
        ) == [(total,)]
    assert collect_tuples(
        reader_session.sql(
            "SELECT trade_id FROM staging.stg_silver_trades WHERE event_date IS NULL"
        )
    ) == [(3,)]
    assert (
        sum(
            not table.isTemporary
            for table in spark.catalog.listTables(publisher.sources)
        )
        == 3
    )


def test_views_can_be_queried_by_name(spark, lake_of):
    lake_of(trade(1, price=2.00005, qty=0.123456785)).register_views()

    assert collect_tuples(spark.sql("SELECT price, qty FROM stg_silver_trades")) == [
        (2.0001, 0.12345679)
    ]
    for view in ("stg_gold_revenue_per_minute", "stg_gold_symbol_metrics"):
        assert collect_tuples(
            spark.sql(
                f"SELECT notional_volume FROM {view} WHERE gold_processed_at IS NOT NULL"
            )
        ) == [(0.25,)]


def test_data_tests_count_failures_per_test_type(spark):
    df = create_small_dataframe(
        spark, [("a",)] * 3 + [("A",)] * 2 + [("",)] + [(None,)] * 4, "v string"
    )
    column_tests = [
        ColumnTests("model", "v", ("unique", "not_null", "accepted_values"), ("a", "A"))
    ]

    results = collect_tuples(
        run_tests({"model": df}, column_tests), "test", "failures", "passed"
    )
    assert results == [
        ("unique", 2, False),
        ("not_null", 4, False),
        ("accepted_values", 1, False),
    ]


def test_gate_passes_clean_data_without_alerts(lake_of):
    alerts = []
    report = run_gate(lake_of(trade(1), trade(2, 3600, side=None)), alerts)

    assert report.passed and not alerts and len(report.tests) == 9
    assert [step[1:] for step in report.steps] == [
        ("success", 2),
        ("success", 0),
        ("success", 1),
        ("skipped", 0),
    ]


def test_gate_alerts_on_failed_tests_and_skips_row_count(lake_of):
    alerts = []
    report = run_gate(lake_of(trade(1), trade(1), trade(2, side="Sell")), alerts)

    assert not report.passed
    assert [step[1:] for step in report.steps] == [
        ("success", 1),
        ("failed", 1),
        ("skipped", None),
        ("success", 1),
    ]
    reason = "unique on stg_silver_trades.trade_id (1), accepted_values on stg_silver_trades.side (1)"
    assert alerts == [(gate.TEST, reason)]


def test_gate_alerts_on_empty_summary(lake_of):
    alerts = []
    assert not run_gate(lake_of(), alerts).passed
    assert alerts == [(gate.COUNT, "mart_symbol_summary has 0 rows")]


def test_gate_alerts_when_step_raises(lake_of, monkeypatch):
    def fail_write(*_):
        raise OSError("disk full")

    alerts = []
    monkeypatch.setattr(Marts, "write", fail_write)
    with pytest.raises(OSError, match="disk full"):
        run_gate(lake_of(trade(1)), alerts)
    assert alerts == [(gate.BUILD, "disk full")]
