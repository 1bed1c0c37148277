"""Per-trade price benchmarks for measuring execution quality."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import MINUTE, to_micros, utc_date
from tickstrata.market.prints import HAS_SIDE, TRADE_ORDER, filter_priced_trades
from tickstrata.operators.ordered import (
    WindowAggregate,
    with_range_aggregates,
    with_running_aggregates,
)

_OUTPUT_COLUMNS = ("trade_id", "symbol", "event_ts", "price")


def _volume_sums() -> dict[str, WindowAggregate]:
    return {
        "trades": WindowAggregate(F.sum, lit(1)),
        "volume": WindowAggregate(F.sum, col("qty")),
        "notional": WindowAggregate(F.sum, expr("price * qty")),
    }


def rolling_vwap(trades: DataFrame, length: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute the symbol's VWAP over a trailing window of ``length`` ending at each trade's timestamp."""
    priced_trades = filter_priced_trades(trades).select(*_OUTPUT_COLUMNS, "qty")
    with_totals = with_range_aggregates(
        priced_trades, ["symbol"], "event_ts", "trade_id", _volume_sums(), before=length
    )
    return with_totals.select(
        *_OUTPUT_COLUMNS,
        *alias_columns(
            window_trades="trades", window_qty="volume", vwap="notional / volume"
        ),
    )


def daily_running_vwap(trades: DataFrame) -> DataFrame:
    """Compute the symbol's cumulative quantity and VWAP from the start of the day through each trade."""
    priced_trades = filter_priced_trades(trades).select(
        *_OUTPUT_COLUMNS, "qty", utc_date("event_ts").alias("day")
    )
    running_columns = alias_columns(
        trade_number="trades", running_qty="volume", running_vwap="notional / volume"
    )
    with_totals = with_running_aggregates(
        priced_trades, ["symbol", "day"], TRADE_ORDER, _volume_sums()
    )
    return with_totals.select("trade_id", "symbol", "day", *running_columns)


def markouts(trades: DataFrame, horizon: timedelta = MINUTE) -> DataFrame:
    """Compute the side-adjusted price move ``horizon`` after each buy or sell, in basis points.

    This implements an as-of join as a running aggregate: each trade adds a probe row to its symbol's timeline at
    ``event_ts + horizon``, which picks up the latest actual trade at or before that time.
    """
    trades_and_probes = (
        filter_priced_trades(trades)
        .selectExpr(
            *_OUTPUT_COLUMNS,
            "side",
            f"explode(if({HAS_SIDE}, array(0, 1), array(0))) AS asks",
        )
        # The lowest bit sorts probe rows (asks = 1) after trades with the same timestamp.
        .withColumn(
            "place",
            expr(f"2 * (unix_micros(event_ts) + asks * {to_micros(horizon)}L) + asks"),
        )
        .drop("event_ts")
    )
    latest_trade = WindowAggregate(
        F.max, expr("if(asks = 0, struct(place, trade_id, price), NULL)")
    )
    markout_columns = alias_columns(
        mark_trade_id="mark.trade_id",
        mark_price="mark.price",
        markout_bps="10000 * if(side = 'buy', mark.price - price, price - mark.price) / price",
    )
    with_marks = with_running_aggregates(
        trades_and_probes, ["symbol"], ["place", "trade_id"], {"mark": latest_trade}
    )
    return with_marks.filter("asks = 1").select(
        "trade_id", "symbol", "side", "price", *markout_columns
    )
