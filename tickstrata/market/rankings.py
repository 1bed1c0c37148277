"""Daily symbol and trade rankings, and approximate trade size statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    expr,
    greatest,
    lag,
    lit,
    percentile_approx,
    rank,
    when,
)

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import utc_date
from tickstrata.market.prints import placed, filter_priced_trades
from tickstrata.operators.keyed import top_n_per_key

# The quantile sketch has a relative rank error of 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# A frequent-items sketch of this size overcounts by less than 0.1% of a symbol's trades.
_MAX_TRACKED_LOTS = 3_000


def daily_leaderboard(trades: DataFrame) -> DataFrame:
    """Rank symbols by daily trade count, with their share of trades and their rank on the previous calendar day."""
    aggregates = alias_columns(
        trade_count="count(*)", notional_volume="sum(price * qty)"
    )
    daily_totals = (
        placed(trades)
        .groupBy(utc_date("event_ts").alias("day"), "symbol")
        .agg(*aggregates)
    )
    day_window = Window.partitionBy("day")
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    traded_previous_day = datediff("day", lag("day").over(symbol_window)) == 1
    return (
        daily_totals.withColumn(
            "trade_share", col("trade_count") / F.sum("trade_count").over(day_window)
        )
        .withColumn("day_rank", rank().over(day_window.orderBy(desc("trade_count"))))
        .withColumn(
            "previous_rank",
            when(traded_previous_day, lag("day_rank").over(symbol_window)),
        )
        .select(
            "day",
            "symbol",
            "trade_count",
            "trade_share",
            "day_rank",
            "previous_rank",
            "notional_volume",
        )
    )


def daily_top_trades(trades: DataFrame, n: int = 10) -> DataFrame:
    """Return the n largest trades per symbol and day, with their share of the symbol's daily notional volume."""
    keys = ["symbol", "day"]
    priced_trades = filter_priced_trades(trades).withColumns(
        {"day": utc_date("event_ts"), "notional": expr("price * qty")}
    )
    return (
        top_n_per_key(priced_trades, keys, [desc("notional"), "trade_id"], n)
        .join(priced_trades.groupBy(*keys).agg(F.sum("notional").alias("traded")), keys)
        .selectExpr(
            *keys,
            "position",
            "trade_id",
            "side",
            "notional",
            "try_divide(notional, traded) AS day_share",
        )
    )


def notional_quantiles(
    trades: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of trade notional using one fixed-size, mergeable sketch per symbol."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(expr("price * qty"), quantiles, _QUANTILE_ACCURACY)
    return (
        trades.filter("symbol IS NOT NULL AND qty IS NOT NULL")
        .groupBy("symbol")
        .agg(
            *alias_columns(
                trade_count="count(*)",
                percentile=lit(list(percentiles)),
                estimate=estimates,
            )
        )
        .selectExpr("symbol", "trade_count", "inline(arrays_zip(percentile, estimate))")
        .select("symbol", "percentile", "trade_count", "estimate")
    )


def frequent_lots(
    trades: DataFrame, min_share: float = 0.005, min_count: int = 5
) -> DataFrame:
    """Find lot sizes that account for at least ``min_share`` of a symbol's trades, a sign of automated orders.

    Most quantities occur once, so exact counts would shuffle nearly every trade. A per-symbol frequent-items
    sketch is used instead. It never undercounts, so no frequent quantity is missed.
    """
    if min_share < 0.002:
        raise ValueError("the sketch cannot tell shares below 0.002 from its own error")
    # Each reported quantity has a true share of at least min_share / 2, which bounds the number of results.
    max_lots = math.ceil(2 / min_share)
    threshold = greatest(lit(min_count), expr(f"{min_share} * symbol_trades"))
    return (
        trades.filter("symbol IS NOT NULL AND qty > 0")
        .groupBy("symbol")
        .agg(
            *alias_columns(
                symbol_trades="count(*)",
                lots=f"approx_top_k(qty, {max_lots}, {_MAX_TRACKED_LOTS})",
            )
        )
        .selectExpr("symbol", "inline(lots) AS (qty, estimated_count)", "symbol_trades")
        .filter(col("estimated_count") >= threshold)
    )
