"""Test market analytics on worked examples and compare sketch estimates with exact counts."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate
from random import Random

import pytest

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import DAY_SECONDS, at, create_df, create_silver_df, trade
from tickstrata import schemas
from tickstrata.market import bad_prints, bars, benchmarks, rankings, relations
from tickstrata.quality import trade_audits


def test_empty_bars_forward_fill_close_within_each_day(spark):
    trades = [
        trade(2, 0, price=2.0),
        trade(1, 0, price=1.0),
        trade(3, 2700, price=3.0),
        trade(4, DAY_SECONDS + 900),
    ]
    filled_bars = collect_tuples(
        bars.gap_filled_bars(create_silver_df(spark, trades)),
        "bar_start",
        "close",
        "bars_since_trade",
    )
    assert sorted(filled_bars) == [
        (at(0), 2.0, 0),
        (at(900), 2.0, 1),
        (at(1800), 2.0, 2),
        (at(2700), 3.0, 0),
        (at(DAY_SECONDS + 900), 10.0, 0),
    ]


def test_volume_spike_lookback_window_crosses_midnight(spark):
    counts_by_offset = {-3600: 120, 0: 10, 60: 10}
    offsets = [
        offset for offset, count in counts_by_offset.items() for _ in range(count)
    ]
    spikes_df = bars.volume_spikes(
        create_silver_df(
            spark, [trade(trade_id, offset) for trade_id, offset in enumerate(offsets)]
        )
    )
    assert sorted(collect_tuples(spikes_df, "minute", "prior_count")) == [
        (at(-3600), 0),
        (at(60), 10),
    ]


def test_markout_uses_last_trade_at_or_before_horizon(spark):
    trades = [
        trade(1, 0, price=100.0, side="sell"),
        trade(3, 60, price=101.0, side=None),
        trade(2, 60, price=500.0, side=None),
        trade(4, 60.000001, price=900.0),
    ]
    markouts = collect_tuples(
        benchmarks.markouts(create_silver_df(spark, trades)),
        "trade_id",
        "mark_trade_id",
        "markout_bps",
    )
    assert_same_rows(markouts, [(1, 3, -100.0), (4, 4, 0.0)])


def test_sigma_clipping_matches_reference_and_stops_after_ten_iterations(spark):
    rng = Random(9)
    prices_by_symbol = {
        "endless": [100.0] * 30 + [100.0 * 9**power for power in range(1, 14)],
        "narrow": [1e9 + rng.randrange(10) / 100 for _ in range(60)] + [1e9 + 1, 1e15],
        "constant": [0.1] * 20,
        "single": [5.0],
    }

    def sigma_clip(prices: list[float], iterations: int = 0) -> tuple:
        if len(set(prices)) > 1 and iterations < 10:
            mean = statistics.mean(prices)
            stddev = statistics.stdev(prices)
            inliers = [price for price in prices if abs(price - mean) <= 3 * stddev]
            if len(inliers) < len(prices):
                return sigma_clip(inliers, iterations + 1)
        return len(prices), iterations, statistics.mean(prices)

    trades = [
        trade(0, symbol=symbol, price=price)
        for symbol, prices in prices_by_symbol.items()
        for price in prices
    ]
    result_df = bad_prints.clipped_vwap(create_silver_df(spark, trades))
    actual = collect_tuples(result_df, "symbol", "kept_count", "rounds", "clipped_vwap")
    assert sigma_clip(prices_by_symbol["endless"])[1] == 10
    assert_same_rows(
        actual,
        [(symbol, *sigma_clip(prices)) for symbol, prices in prices_by_symbol.items()],
    )


def test_comoving_groups_include_transitively_connected_symbols(spark):
    rng = Random(10)
    c_returns, d_returns, independent_returns = (
        [rng.gauss(0, 0.01) for _ in range(300)] for _ in range(3)
    )
    returns = {
        "C": c_returns,
        "B": [c + d for c, d in zip(c_returns, d_returns, strict=True)],
        "D": d_returns,
        "A": independent_returns,
    }
    trades = [
        trade(hour, 3600 * hour, symbol=symbol, price=math.exp(log_price))
        for symbol, log_returns in returns.items()
        for hour, log_price in enumerate(accumulate(log_returns))
    ]
    groups_df = relations.comoving_groups(
        create_silver_df(spark, trades), min_correlation=0.5
    )
    assert sorted(collect_tuples(groups_df)) == [
        ("A", "A", 1, 0),
        ("B", "B", 3, 2),
        ("C", "B", 3, 1),
        ("D", "B", 3, 1),
    ]


def test_conversion_prefers_shortest_path_then_most_traded_pair(spark):
    prices = {
        "A/USD": [2.0],
        "B/USD": [4.0],
        "C/A": [3.0],
        "C/B": [1.0, 3.0],
        "C/D": [16.0],
    }
    prices |= {"IDLE/USD": [], "X/Y": [1.0]}
    trades = [
        trade(0, symbol=symbol, price=price)
        for symbol, symbol_prices in prices.items()
        for price in symbol_prices
    ]
    pairs = [
        dict(zip(schemas.SUBSCRIPTION.names, (symbol, *symbol.split("/")), strict=True))
        for symbol in prices
    ]

    rates_df = relations.conversion_rates(
        create_silver_df(spark, trades), create_df(spark, pairs, schemas.SUBSCRIPTION)
    )
    reachable = [
        ("USD", 0, None, 1.0),
        ("A", 1, "A/USD", 2.0),
        ("B", 1, "B/USD", 4.0),
        ("C", 2, "C/B", 8.0),
    ]
    unreachable = [(asset, None, None, None) for asset in ("IDLE", "X", "Y")]
    assert_same_rows(
        collect_tuples(rates_df), [*reachable, ("D", 3, "C/D", 0.5), *unreachable]
    )


@pytest.fixture(scope="module")
def many_trades(spark):
    """Generate multi-partition trades with skewed lot size frequencies and cardinality far above sketch capacity."""
    return spark.range(0, 200_000, 1, 6).selectExpr(
        "if(id % 1000 = 1, 'quiet', 'busy') AS symbol",
        "exp(randn(1)) - 0.1 AS price",
        "if(rand(2) < 0.2, floor(pow(1000, rand(3))), rand(4)) AS qty",
    )


def test_notional_quantile_rank_error_is_within_half_a_percent(many_trades):
    notionals_by_symbol = {}
    for symbol, notional in sorted(
        collect_tuples(many_trades.selectExpr("symbol", "price * qty"))
    ):
        notionals_by_symbol.setdefault(symbol, []).append(notional)

    estimates = collect_tuples(rankings.notional_quantiles(many_trades))
    assert len(estimates) == 6
    for symbol, percentile, count, estimate in estimates:
        assert count == len(notionals_by_symbol[symbol])
        assert (
            bisect_left(notionals_by_symbol[symbol], estimate)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(notionals_by_symbol[symbol], estimate)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_frequent_lots_have_no_false_negatives_and_bounded_count_error(many_trades):
    lot_counts = Counter(collect_tuples(many_trades, "symbol", "qty"))
    symbol_counts = Counter(symbol for symbol, _ in lot_counts.elements())
    estimates = {
        (symbol, qty): estimate
        for symbol, qty, estimate, _ in collect_tuples(
            rankings.frequent_lots(many_trades)
        )
    }

    expected_lots = {
        lot
        for lot, count in lot_counts.items()
        if count >= max(5, 0.005 * symbol_counts[lot[0]])
    }
    assert expected_lots and expected_lots <= estimates.keys()
    assert all(
        0 <= estimate - lot_counts[lot] <= 0.001 * symbol_counts[lot[0]]
        for lot, estimate in estimates.items()
    )


def test_distinct_trades_are_estimated_within_five_percent_at_every_level(spark):
    num_hours, rows_per_hour = 30, 20_000
    bronze_df = spark.range(num_hours * rows_per_hour).selectExpr(
        f"timestamp_seconds(id div {rows_per_hour} * 3600) AS kafka_ts",
        f"array(struct(id AS trade_id), struct(id + {rows_per_hour} AS trade_id), NULL) AS data",
    )
    estimates = collect_tuples(
        trade_audits.estimate_distinct_trades(bronze_df),
        "level",
        "entry_count",
        "distinct_trades",
    )

    assert Counter(level for level, _, _ in estimates) == {
        "hour": num_hours,
        "day": 2,
        "all": 1,
    }
    for _, entry_count, distinct_count in estimates:
        assert distinct_count == pytest.approx(
            entry_count / 2 + rows_per_hour, rel=0.05
        )
