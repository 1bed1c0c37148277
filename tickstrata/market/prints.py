"""Shared trade filters and per-period aggregation for market analytics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, signum

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import floor_time

# Sort order of trades within a symbol. Fills of the same order share a timestamp, so trade_id breaks ties.
TRADE_ORDER = ("event_ts", "trade_id")
OPEN_PRICE = "min_by(price, struct(event_ts, trade_id))"
CLOSE_PRICE = "max_by(price, struct(event_ts, trade_id))"
HAS_SIDE = "side IN ('buy', 'sell')"


def placed(trades: DataFrame) -> DataFrame:
    """Return trades with a non-null symbol and timestamp."""
    return trades.filter("symbol IS NOT NULL AND event_ts IS NOT NULL")


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Return trades with a non-null symbol and timestamp and a positive price and quantity."""
    return placed(trades).filter("price > 0 AND qty > 0")


def aggregate_by_period(
    trades: DataFrame, name: str, length: timedelta, **aggregates: Column | str
) -> DataFrame:
    """Aggregate by symbol and UTC period of ``event_ts``, with the period start in column ``name``."""
    return trades.groupBy("symbol", floor_time("event_ts", length).alias(name)).agg(
        *alias_columns(**aggregates)
    )


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``, preserving nulls."""
    return signum(value) * least(F.abs(value), lit(limit))
