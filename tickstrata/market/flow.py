"""Order flow analytics: buy/sell imbalance and price impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, ln

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import HOUR, MINUTE
from tickstrata.market.prints import (
    CLOSE_PRICE,
    HAS_SIDE,
    OPEN_PRICE,
    clamp,
    aggregate_by_period,
    filter_priced_trades,
)


def hourly_order_flow(trades: DataFrame) -> DataFrame:
    """Compute buy and sell quantity per symbol and hour, with the hourly and cumulative buy share."""
    hourly_flow = aggregate_by_period(
        filter_priced_trades(trades).filter(HAS_SIDE),
        "hour",
        HOUR,
        buy_qty="sum(if(side = 'buy', qty, 0))",
        sell_qty="sum(if(side = 'sell', qty, 0))",
        market_order_share="sum(if(ord_type = 'market', qty, 0)) / sum(qty)",
    )
    running_window = (
        Window.partitionBy("symbol")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    buy_qty = col("buy_qty")
    total_qty = expr("buy_qty + sell_qty")
    share_columns = alias_columns(
        buy_share=buy_qty / total_qty,
        market_order_share="market_order_share",
        running_buy_share=F.sum(buy_qty).over(running_window)
        / F.sum(total_qty).over(running_window),
    )
    return hourly_flow.select("symbol", "hour", "buy_qty", "sell_qty", *share_columns)


def taker_orders(trades: DataFrame) -> DataFrame:
    """Reconstruct taker orders from their fills and compute each order's slippage.

    Fills of the same order share a symbol, timestamp and side. ``slippage_bps`` measures how much worse the order's
    VWAP was than its first fill price.
    """
    fill_aggregates = alias_columns(
        first_trade_id="min(trade_id)",
        fill_count="count(*)",
        total_qty="sum(qty)",
        first_price="min_by(price, trade_id)",
        vwap="sum(price * qty) / sum(qty)",
    )
    # Subtracting nearly equal prices leaves few significant digits. Round off the noise, which varies between runs.
    slippage = F.round(
        expr(
            "10000 * if(side = 'buy', vwap - first_price, first_price - vwap) / first_price"
        ),
        6,
    )
    orders = (
        filter_priced_trades(trades)
        .filter(HAS_SIDE)
        .groupBy("symbol", "event_ts", "side")
        .agg(*fill_aggregates)
    )
    return orders.withColumn("slippage_bps", slippage)


def price_impact(
    trades: DataFrame, min_points: int = 10, max_move_bps: float = 100
) -> DataFrame:
    """Fit a least-squares regression per symbol of one-minute log returns, in basis points, on trade imbalance.

    Returns are clamped so that a single bad print cannot dominate the fit.
    """
    observations = aggregate_by_period(
        filter_priced_trades(trades).filter(HAS_SIDE),
        "minute",
        MINUTE,
        trade_count="count(*)",
        x="sum(if(side = 'buy', 1, -1)) / count(*)",
        y=clamp(10000 * ln(expr(CLOSE_PRICE) / expr(OPEN_PRICE)), max_move_bps),
    ).filter("trade_count >= 2")
    # Floating-point variance may not be exactly zero for constant values, so detect them by comparing min and max.
    moments = alias_columns(
        point_count="count(*)",
        mean_x="avg(x)",
        mean_y="avg(y)",
        var_x="if(min(x) < max(x), var_pop(x), NULL)",
        var_y="if(min(y) < max(y), var_pop(y), NULL)",
        covariance="covar_pop(x, y)",
    )
    regression_columns = alias_columns(
        slope="try_divide(covariance, var_x)",
        intercept="mean_y - try_divide(covariance, var_x) * mean_x",
        r_squared=clamp(expr("try_divide(covariance * covariance, var_x * var_y)"), 1),
    )
    symbol_stats = (
        observations.groupBy("symbol")
        .agg(*moments)
        .filter(col("point_count") >= min_points)
    )
    return symbol_stats.select("symbol", "point_count", *regression_columns)
