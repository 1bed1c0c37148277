"""Marts: the symbol summary and hourly volume, built from the staging views and materialized as tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.rounding import round_quotient
from tickstrata.functions.time import HOUR, floor_time
from tickstrata.layers.gold import Gold
from tickstrata.layers.staging import METRICS_VIEW, REVENUE_VIEW, register_views
from tickstrata.session import run_concurrently
from tickstrata.tables.table import Table

SUMMARY = "mart_symbol_summary"
HOURLY = "mart_hourly_volume"

# Staging rounds per-minute notional to cents. Summing whole cents keeps the total exact and order-independent.
_TOTAL_CENTS_SQL = "sum(rint(notional_volume * 100))"


def symbol_summary(metrics_view: DataFrame, revenue_view: DataFrame) -> DataFrame:
    """Return each symbol's metrics, revenue, and first and last traded minute. A null symbol gets null revenue."""
    revenue_df = revenue_view.groupBy("symbol").agg(
        *alias_columns(
            total_revenue=f"{_TOTAL_CENTS_SQL} / 100",
            first_minute="min(revenue_minute)",
            last_minute="max(revenue_minute)",
        )
    )
    return metrics_view.join(revenue_df, "symbol", "left").select(
        "symbol",
        "trade_count",
        "vwap",
        "buy_count",
        "sell_count",
        "buy_sell_ratio",
        "total_revenue",
        "first_minute",
        "last_minute",
        "gold_processed_at",
    )


def hourly_volume(revenue_view: DataFrame) -> DataFrame:
    """Aggregate notional volume, trade count and mean notional per active minute by symbol and UTC hour."""
    divisor = "100 * count(notional_volume)"
    return revenue_view.groupBy(
        "symbol", floor_time("revenue_minute", HOUR).alias("hour")
    ).agg(
        *alias_columns(
            hourly_notional_volume=f"{_TOTAL_CENTS_SQL} / 100",
            hourly_trade_count="sum(trade_count)",
            avg_per_minute_volume=round_quotient(
                _TOTAL_CENTS_SQL,
                divisor,
                f"try_divide({_TOTAL_CENTS_SQL}, {divisor})",
                2,
            ),
        )
    )


class Marts:
    """The two mart tables, stored under a common base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = {
            name: Table(spark, f"{path}/{name}") for name in (SUMMARY, HOURLY)
        }

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a mart, register it as a temp view, and return the stored rows."""
        self.tables[name].replace(df)
        stored_df = self.tables[name].read()
        stored_df.createOrReplaceTempView(name)
        return stored_df

    def build(
        self, silver: DataFrame, gold: Gold, names: Sequence[str] = (SUMMARY, HOURLY)
    ) -> dict[str, DataFrame]:
        """Register the three staging views, write the named marts, and return the views and marts by name."""
        views = register_views(silver, gold)
        builders = {
            SUMMARY: partial(symbol_summary, views[METRICS_VIEW], views[REVENUE_VIEW]),
            HOURLY: partial(hourly_volume, views[REVENUE_VIEW]),
        }
        mart_dfs = run_concurrently(
            self.spark, *(partial(self.write, name, builders[name]()) for name in names)
        )
        return views | dict(zip(names, mart_dfs, strict=True))
