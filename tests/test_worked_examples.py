"""One small test case for each audit and analysis, with expected results calculated by hand."""

import math
from datetime import timedelta

import pytest

from tests.compare import assert_same_rows, collect_tuples
from tests.generated import write_tables
from tests.rows import DAY_SECONDS, at, trade
from tickstrata.plans import catalog, silver

MONDAY = at(0).date()
TUESDAY = MONDAY + timedelta(days=1)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        return collect_tuples(
            catalog()[plan](spark, write_tables(tmp_path, tables)), *columns
        )

    return run_plan


def frames(*frame_specs: tuple[int, float, str]) -> list[dict]:
    return [
        {
            "frame_id": frame_id,
            "connection_id": connection_id,
            "received_at": at(seconds),
            "payload": payload,
        }
        for frame_id, (connection_id, seconds, payload) in enumerate(frame_specs)
    ]


def make_bronze_rows(*entry_lists: list[dict] | None) -> list[dict]:
    """Build one Bronze row for each list of entries, ten seconds apart."""
    return [
        {"kafka_ts": at(10 * n), "ingested_at": at(10 * n), "data": data}
        for n, data in enumerate(entry_lists)
    ]


def make_subscriptions(*symbols: str) -> list[dict]:
    return [
        dict(
            zip(
                ("symbol", "base_asset", "quote_asset"), (s, *s.split("/")), strict=True
            )
        )
        for s in symbols
    ]


def test_bronze_history(run):
    actual = sorted(
        run(
            "bronze_history",
            bronze_events=make_bronze_rows(*[None] * 12) + make_bronze_rows(None),
        )
    )
    assert (len(actual), actual[0], actual[-1]) == (
        10,
        (2, at(20), "append", 1, 4),
        (11, at(110), "append", 1, 13),
    )


def test_candles(run):
    trades = [
        trade(2, 0, price=4.0),
        trade(1, 0, price=2.0),
        trade(3, 60, price=1.0, qty=2.0),
        trade(4, 1, qty=0.0),
    ]
    minute_candles = [
        ("minute", at(0), 2.0, 4.0, 2.0, 4.0, 2, 2.0, 3.0),
        ("minute", at(60), 1.0, 1.0, 1.0, 1.0, 1, 2.0, 1.0),
    ]
    rollups = [
        (resolution, at(0), 2.0, 4.0, 1.0, 1.0, 3, 4.0, 2.0)
        for resolution in ("hour", "day")
    ]
    assert_same_rows(
        [(row[0], *row[2:]) for row in run("candles", silver_trades=trades)],
        minute_candles + rollups,
    )


def test_tick_bars(run):
    trades = [trade(n, n, price=float(n)) for n in range(1, 53)] + [
        trade(99, DAY_SECONDS)
    ]
    actual = run(
        "tick_bars",
        "day",
        "bar_number",
        "open",
        "close",
        "trade_count",
        "vwap",
        silver_trades=trades,
    )
    expected = [
        (MONDAY, 1, 1, 50, 50, 25.5),
        (MONDAY, 2, 51, 52, 2, 51.5),
        (TUESDAY, 1, 10, 10, 1, 10),
    ]
    assert sorted(actual) == expected


def test_daily_risk_metrics(run):
    trades = [
        trade(0, 0, price=99.0),
        *(trade(n, 60 * n + 1, price=p) for n, p in enumerate((4.0, 8.0, 2.0))),
    ]
    actual = run("daily_risk_metrics", silver_trades=[*trades, trade(9, DAY_SECONDS)])
    assert_same_rows(
        actual,
        [
            ("AAA/USD", MONDAY, 3, math.log(2) * 5**0.5, 0.75),
            ("AAA/USD", TUESDAY, 1, None, 0.0),
        ],
    )


def test_order_flow_hourly(run):
    trades = [
        trade(1, qty=3.0),
        trade(2, side="sell", ord_type="market"),
        trade(3, 7200, side="sell", qty=2.0),
    ]
    actual = [
        row[1:]
        for row in run(
            "order_flow_hourly", silver_trades=[*trades, trade(4, side="BUY")]
        )
    ]
    assert sorted(actual) == [
        (at(0), 3, 1, 0.75, 0.25, 0.75),
        (at(7200), 0, 2, 0, 0, 0.5),
    ]


def test_taker_orders(run):
    fills = [
        trade(1, price=100.0),
        trade(2, price=104.0, qty=3.0),
        trade(3, side="sell", price=100.0),
    ]
    fills += [trade(4, side="sell", price=98.0), trade(5, 1)]
    actual = run(
        "taker_orders",
        "first_trade_id",
        "fill_count",
        "vwap",
        "slippage_bps",
        silver_trades=fills,
    )
    assert sorted(actual) == [(1, 2, 103, 300), (3, 2, 99, 100), (5, 1, 10, 0)]


def test_price_impact_fit(run):
    price_moves = [("buy", 30), ("sell", -10)] * 5
    trades = [
        trade(
            second,
            60 * minute + second,
            side=side,
            price=math.exp(second * return_bps / 10_000),
        )
        for minute, (side, return_bps) in enumerate(price_moves)
        for second in (0, 1)
    ]
    assert_same_rows(
        run("price_impact_fit", silver_trades=trades),
        [("AAA/USD", 10, 20.0, 10.0, 1.0)],
    )


def test_daily_symbol_leaderboard(run):
    trades = [
        trade(0, day * DAY_SECONDS, symbol=s)
        for day, symbols in enumerate(["AABBC", "CCCD"])
        for s in symbols
    ]
    assert sorted(run("daily_symbol_leaderboard", silver_trades=trades)) == [
        (MONDAY, "A", 2, 0.4, 1, None, 20),
        (MONDAY, "B", 2, 0.4, 1, None, 20),
        (MONDAY, "C", 1, 0.2, 3, None, 10),
        (TUESDAY, "C", 3, 0.75, 1, 3, 30),
        (TUESDAY, "D", 1, 0.25, 2, None, 10),
    ]


def test_top_trades_per_symbol_day(run):
    trades = [trade(n) for n in range(11)] + [trade(11, qty=9.0)]
    actual = sorted(
        run(
            "top_trades_per_symbol_day",
            "position",
            "trade_id",
            "day_share",
            silver_trades=trades,
        )
    )
    assert actual == [(1, 11, 0.45), *((n + 2, n, 0.05) for n in range(9))]


def test_converted_daily_volume_uses_latest_rate_as_of_each_day(run):
    eur_trades = [trade(0, day * DAY_SECONDS, symbol="X/EUR") for day in range(4)]
    fx_trades = [
        trade(0, day * DAY_SECONDS, symbol="EUR/USD", price=rate)
        for day, rate in ((1, 2.0), (3, 5.0))
    ]
    tables = {
        "silver_trades": eur_trades + fx_trades,
        "subscriptions": make_subscriptions("X/EUR", "EUR/USD", "Y/USD"),
    }
    actual = sorted(
        run("converted_daily_volume", "symbol", "day", "converted_volume", **tables)
    )
    assert [volume for symbol, _, volume in actual if symbol == "X/EUR"] == [
        None,
        20,
        20,
        50,
    ]
