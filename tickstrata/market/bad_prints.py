"""Finding far-off prices, and averaging without them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import HOUR, floor_time, utc_date
from tickstrata.market.prints import placed, filter_priced_trades
from tickstrata.operators.keyed import null_safe_join
from tickstrata.operators.quantiles import discrete_percentiles
from tickstrata.sources.scratch import materialize, materialize_measured

_DAY_KEYS = ["symbol", "day"]
_VWAP_EXPR = "sum(price * qty) / sum(qty)"


def price_outliers(
    trades: DataFrame, low: float = 0.9, high: float = 1.1, min_prices: int = 5
) -> DataFrame:
    """The trades priced outside ``low`` to ``high`` times the exact median of their symbol's hour."""
    keys = ["symbol", "hour"]
    ratio = expr("price / median_price")
    hourly = placed(trades).withColumn("hour", floor_time("event_ts", HOUR))
    medians = discrete_percentiles(
        hourly.filter("price > 0"), keys, "price", {"median_price": 50}
    )
    # Once its size is known, a small table of medians is broadcast and the trades need no shuffle.
    medians = materialize(
        medians.filter(col("value_count") >= min_prices).drop("value_count")
    )
    return (
        hourly.join(medians, keys)
        .filter(~ratio.between(low, high))
        .select(
            "trade_id",
            "symbol",
            "event_ts",
            "price",
            "median_price",
            ratio.alias("price_ratio"),
        )
    )


def clipped_vwap(
    trades: DataFrame, deviations: float = 3, max_passes: int = 10
) -> DataFrame:
    """Each symbol's daily volume-weighted average price, before and after sigma clipping.

    Clipping repeatedly removes the trades that lie more than ``deviations`` standard deviations from the mean
    of those that remain. What remains is always a band of prices, so the state is two numbers per symbol and
    day. Each pass aggregates distinct prices, not trades, and only for the days that are still changing.
    """
    levels = filter_priced_trades(trades).groupBy(
        "symbol", utc_date("event_ts").alias("day"), "price"
    )
    levels = materialize(levels.agg(*alias_columns(n="count(*)", qty="sum(qty)")))
    # Squares are taken around a typical price, or a narrow band would drown in the digits of the price itself.
    start = alias_columns(
        trade_count="sum(n)",
        raw_vwap=_VWAP_EXPR,
        centre="percentile_approx(price, 0.5, 100)",
        rounds="0",
        low="min(price)",
        high="max(price)",
    )
    bands = materialize(levels.groupBy(*_DAY_KEYS).agg(*start))
    passes = []
    while True:
        judged, unsettled = materialize_measured(
            _evaluate_bands(levels, bands, deviations, max_passes), count_if("clips")
        )
        passes.append(judged)
        if not unsettled:
            break
        bands = judged.filter("clips").withColumn("rounds", expr("rounds + 1"))
    settled = reduce(DataFrame.union, passes).filter("NOT clips")
    return settled.select(
        *_DAY_KEYS, "trade_count", "kept_count", "rounds", "raw_vwap", "clipped_vwap"
    )


def _evaluate_bands(
    levels: DataFrame, bands: DataFrame, deviations: float, max_passes: int
) -> DataFrame:
    """What each band keeps, the narrower band that follows from it, and whether that ``clips`` anything."""
    moments = alias_columns(
        kept_count="sum(n)",
        clipped_vwap=_VWAP_EXPR,
        lowest="min(price)",
        highest="max(price)",
        shift="sum(n * (price - centre)) / sum(n)",
        squares="sum(n * pow(price - centre, 2))",
    )
    verdict = alias_columns(
        variance="greatest(try_divide(squares - kept_count * shift * shift, kept_count - 1), 0)",
        low=f"greatest(lowest, centre + shift - {deviations} * sqrt(variance))",
        high=f"least(highest, centre + shift + {deviations} * sqrt(variance))",
        clips=f"rounds < {max_passes} AND lowest < highest AND (low > lowest OR high < highest)",
    )
    kept = null_safe_join(levels, bands, _DAY_KEYS).filter("price BETWEEN low AND high")
    return (
        kept.groupBy(*_DAY_KEYS, "trade_count", "raw_vwap", "centre", "rounds")
        .agg(*moments)
        .select("*", *verdict)
    )
