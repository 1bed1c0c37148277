"""Bars and indicators per symbol and period.

Trades are aggregated by period before any sorting. Window functions then run over bars, whose count is bounded by
the time range, so they cost no more for a heavily traded symbol than for a thinly traded one.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    zeroifnull,
)

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    period_index,
    utc_date,
)
from tickstrata.market.prints import (
    CLOSE_PRICE,
    OPEN_PRICE,
    TRADE_ORDER,
    aggregate_by_period,
    placed,
    filter_priced_trades,
)
from tickstrata.operators.ordered import WindowAggregate, with_running_aggregates
from tickstrata.operators.smoothing import with_ema

_TRADE_AGGREGATES = {
    "open": OPEN_PRICE,
    "high": "max(price)",
    "low": "min(price)",
    "close": CLOSE_PRICE,
    "trade_count": "count(*)",
    "total_qty": "sum(qty)",
    "notional": "sum(price * qty)",
}
_ROLLUP_AGGREGATES = {
    "open": "min_by(open, event_ts)",
    "high": "max(high)",
    "low": "min(low)",
    "close": "max_by(close, event_ts)",
    "trade_count": "sum(trade_count)",
    "total_qty": "sum(total_qty)",
    "notional": "sum(notional)",
}


def candles(trades: DataFrame) -> DataFrame:
    """Build OHLCV bars per minute, hour and day. Each coarser resolution is rolled up from the previous one."""
    bars = aggregate_by_period(
        filter_priced_trades(trades), "bar_start", MINUTE, **_TRADE_AGGREGATES
    )
    all_bars = bars.select(lit("minute").alias("resolution"), "*")
    for resolution, length in (("hour", HOUR), ("day", DAY)):
        bars = aggregate_by_period(
            bars.withColumnRenamed("bar_start", "event_ts"),
            "bar_start",
            length,
            **_ROLLUP_AGGREGATES,
        )
        all_bars = all_bars.union(bars.select(lit(resolution), "*"))
    return all_bars.selectExpr("* EXCEPT (notional)", "notional / total_qty AS vwap")


def gap_filled_bars(trades: DataFrame, length: timedelta = 15 * MINUTE) -> DataFrame:
    """Build a regular series from each day's first traded bar to its last, forward-filling the close in empty bars."""
    traded_bars = aggregate_by_period(
        filter_priced_trades(trades),
        "start",
        length,
        n="count(*)",
        notional="sum(price * qty)",
        close=CLOSE_PRICE,
    )
    day_window = Window.partitionBy("symbol", utc_date("start")).orderBy("bar")
    return (
        traded_bars.withColumn("bar", period_index("start", length))
        .withColumn("empty_after", lead("bar").over(day_window) - col("bar") - 1)
        .selectExpr(
            "*", "explode(sequence(0, int(nvl(empty_after, 0)))) AS bars_since_trade"
        )
        .selectExpr(
            "symbol",
            f"timestamp_micros((bar + bars_since_trade) * {to_micros(length)}) AS bar_start",
            "if(bars_since_trade = 0, n, 0) AS trade_count",
            "if(bars_since_trade = 0, notional, 0) AS notional_volume",
            "close",
            "bars_since_trade",
        )
    )


def tick_bars(trades: DataFrame, trades_per_bar: int = 50) -> DataFrame:
    """Build bars of ``trades_per_bar`` trades per symbol and day. The last bar of a day may have fewer.

    Unlike time bars, tick bars sample more often when the market is active and less often when it is quiet.
    """
    priced_trades = filter_priced_trades(trades).select(
        "symbol",
        utc_date("event_ts").alias("day"),
        "event_ts",
        "trade_id",
        "price",
        "qty",
    )
    numbered_trades = with_running_aggregates(
        priced_trades,
        ["symbol", "day"],
        TRADE_ORDER,
        {"number": WindowAggregate(F.sum, lit(1))},
    )
    bar_aggregates = _TRADE_AGGREGATES | {
        "open": "min_by(price, number)",
        "close": "max_by(price, number)",
    }
    return (
        numbered_trades.groupBy(
            "symbol", "day", ceil(col("number") / trades_per_bar).alias("bar_number")
        )
        .agg(
            *alias_columns(
                first_ts="min(event_ts)", last_ts="max(event_ts)", **bar_aggregates
            )
        )
        .selectExpr("* EXCEPT (notional)", "notional / total_qty AS vwap")
    )


def minute_ema(trades: DataFrame, spans: Sequence[int] = (12, 26)) -> DataFrame:
    """Compute EMAs of minute closes over each symbol's full history. Minutes without trades apply no decay."""
    closes = aggregate_by_period(
        filter_priced_trades(trades), "minute", MINUTE, close=CLOSE_PRICE
    )
    block_index = period_index("minute", 120 * min(spans) * MINUTE)
    return with_ema(
        closes,
        "symbol",
        "minute",
        "close",
        block_index,
        {f"ema_{span}": span for span in spans},
    )


def daily_risk(trades: DataFrame) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and day from that day's minute closes."""
    day_window = Window.partitionBy("symbol", "day").orderBy("minute")
    risk_metrics = alias_columns(
        minute_count="count(*)",
        realized_volatility="sqrt(sum(pow(ln(close / previous), 2)))",
        max_drawdown="max(1 - close / peak)",
    )
    return (
        aggregate_by_period(
            filter_priced_trades(trades), "minute", MINUTE, close=CLOSE_PRICE
        )
        .withColumn("day", utc_date("minute"))
        .withColumns(
            {
                "previous": lag("close").over(day_window),
                "peak": F.max("close").over(day_window),
            }
        )
        .groupBy("symbol", "day")
        .agg(*risk_metrics)
    )


def volume_spikes(
    trades: DataFrame, min_trades: int = 10, factor: int = 5, lookback: int = 60
) -> DataFrame:
    """Return minutes whose trade count exceeds ``factor`` times the symbol's mean over the prior ``lookback`` minutes.

    The window is partitioned by symbol and day, so the lookback minutes before each day are copied into its partition.
    """
    minute_bars = aggregate_by_period(
        placed(trades),
        "minute",
        MINUTE,
        trade_count="count(*)",
        notional_volume="sum(price * qty)",
    )
    minute_index = col("number")
    trade_count = col("trade_count")
    minutes_per_day = DAY // MINUTE
    days = sequence(
        floor(minute_index / minutes_per_day),
        floor((minute_index + lookback) / minutes_per_day),
    )
    lookback_window = (
        Window.partitionBy("symbol", "day")
        .orderBy("number")
        .rangeBetween(-lookback, -1)
    )
    return (
        minute_bars.withColumn("number", period_index("minute", MINUTE))
        .select("*", posexplode(days).alias("copy", "day"))
        .withColumn("prior_count", zeroifnull(F.sum(trade_count).over(lookback_window)))
        .filter("copy = 0")
        .filter(
            (trade_count >= min_trades)
            & (trade_count * lookback > factor * col("prior_count"))
        )
        .select("symbol", "minute", "trade_count", "prior_count", "notional_volume")
    )
