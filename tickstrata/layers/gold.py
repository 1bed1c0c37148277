"""Gold layer: notional volume per minute, metrics per symbol, and the largest trades."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, current_timestamp, desc_nulls_last, lit
from pyspark.sql.types import DecimalType

from tickstrata import schemas
from tickstrata.functions.naming import alias_columns
from tickstrata.functions.rounding import to_decimal, exact_product, exact_sum
from tickstrata.functions.time import DAY, MINUTE, floor_time, utc_date
from tickstrata.session import run_concurrently
from tickstrata.tables.commits import Layout
from tickstrata.tables.table import Table

TOP_COUNT = 100

REVENUE, METRICS, TOP = GOLD_TABLES = (
    "revenue_per_minute",
    "symbol_metrics",
    "top_trades",
)
DAILY_TOTALS = "totals_per_day"
DAILY_TOP = "top_trades_per_day"
MINUTE_KEY = ("minute", "symbol")

_SCHEMAS = {
    REVENUE: schemas.REVENUE_PER_MINUTE,
    METRICS: schemas.SYMBOL_METRICS,
    TOP: schemas.TOP_TRADES,
}
_EXACT_SUMS_SCHEMA = schemas.struct(
    exact_notional=DecimalType(38, 18), exact_qty=DecimalType(38, 18)
)
_LAYOUTS = {
    REVENUE: Layout(("day", *MINUTE_KEY), date_column="day"),
    METRICS: Layout(("symbol",)),
    TOP: Layout(),
}
_TRADE_AGGREGATES = {
    "notional_volume": "sum(price * qty)",
    "trade_count": "count(*)",
    "total_qty": "sum(qty)",
    "buy_count": "count_if(side = 'buy')",
    "sell_count": "count_if(side = 'sell')",
    "exact_notional": exact_sum("exact_notional", "price * qty"),
    "exact_qty": exact_sum("exact_qty", "qty"),
}
_ROLLUP_AGGREGATES = {name: f"sum({name})" for name in _TRADE_AGGREGATES} | {
    "exact_notional": exact_sum("exact_notional", "notional_volume"),
    "exact_qty": exact_sum("exact_qty", "total_qty"),
}


def minute_totals(trades: DataFrame, **further: str) -> DataFrame:
    """Aggregate sums and counts per symbol and UTC minute. Groups with a null symbol or minute are kept."""
    grouped = _with_exact_values(trades).groupBy(
        "symbol", floor_time("event_ts", MINUTE).alias("minute")
    )
    return grouped.agg(*alias_columns(**_TRADE_AGGREGATES, **further)).withColumn(
        "day", utc_date("minute")
    )


def ordered_minutes(trades: DataFrame) -> DataFrame:
    """Return ``minute_totals`` in storage order: range-partitioned and sorted by minute and symbol."""
    return minute_totals(trades).orderBy("day", *MINUTE_KEY)


def roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up ``minute_totals`` rows by the given grouping keys."""
    return totals.groupBy(*keys).agg(*alias_columns(**_ROLLUP_AGGREGATES))


def symbol_metrics(trades: DataFrame) -> DataFrame:
    """Compute totals, volume-weighted average price and buy/sell ratio per symbol. Division by zero gives null."""
    return _with_ratios(
        _with_exact_values(trades)
        .groupBy("symbol")
        .agg(*alias_columns(**_TRADE_AGGREGATES))
    )


def symbol_metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Compute ``symbol_metrics`` from pre-aggregated per-minute or daily totals."""
    return _with_ratios(roll_up_totals(totals, "symbol"))


def _with_exact_values(trades: DataFrame) -> DataFrame:
    return trades.select(
        "*",
        *alias_columns(
            exact_notional=exact_product("price", "qty"), exact_qty=to_decimal("qty")
        ),
    )


def _with_ratios(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "symbol",
        "trade_count",
        "notional_volume",
        "total_qty",
        "try_divide(notional_volume, total_qty) AS vwap",
        "buy_count",
        "sell_count",
        "try_divide(buy_count, sell_count) AS buy_sell_ratio",
        *_EXACT_SUMS_SCHEMA.names,
    )


def with_notional(trades: DataFrame) -> DataFrame:
    """Compute ``notional`` and select the columns of the top trades table."""
    return trades.selectExpr(
        "trade_id",
        "symbol",
        "side",
        "price",
        "qty",
        "price * qty AS notional",
        "event_ts",
    )


def top_trades_order() -> list[Column]:
    """Return the sort order for top trades, with tie-breakers that make the ranking deterministic."""
    return [desc_nulls_last("notional"), asc("trade_id"), asc("symbol")]


def top_trades(trades: DataFrame, n: int = TOP_COUNT) -> DataFrame:
    """Return the n largest trades by notional value. Each task keeps a local top n, avoiding a full sort."""
    return with_notional(trades).orderBy(*top_trades_order()).limit(n)


def with_processing_time(
    df: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Add the ``gold_processed_at`` timestamp included in every Gold row."""
    return df.withColumn(
        "gold_processed_at",
        current_timestamp() if processed_at is None else lit(processed_at),
    )


class Gold:
    """The three Gold tables, stored under a common path.

    The per-minute table is partitioned by day. It also stores buy and sell counts, so the symbol metrics can be
    rolled up from it. Both aggregate tables also keep their sums as exact decimals for the views to round.
    The two ``daily`` tables are used only for incremental updates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = {
            name: Table(spark, f"{path}/{name}", layout)
            for name, layout in _LAYOUTS.items()
        }
        self.daily = {
            name: Table(spark, f"{path}/{name}") for name in (DAILY_TOTALS, DAILY_TOP)
        }

    def read(self, name: str) -> DataFrame:
        """Read a Gold table. The result is empty until trades from Silver have been processed."""
        return self.tables[name].read_or_empty(_SCHEMAS[name])

    def read_exact(self, name: str) -> DataFrame:
        """Read an aggregate table, including ``exact_notional`` and ``exact_qty``."""
        return self.tables[name].read_or_empty(
            schemas.merge_schemas(_SCHEMAS[name], _EXACT_SUMS_SCHEMA)
        )

    def read_period(self, start: datetime, end: datetime) -> DataFrame:
        """Read the per-minute totals in ``[start, end)``, scanning only the matching date partitions."""
        snapshot = self.tables[REVENUE].snapshot()
        first_day, last_day = (
            bound.astimezone(UTC).date() for bound in (start, end - end.resolution)
        )
        totals = snapshot.on_dates(
            [
                first_day + DAY * offset
                for offset in range((last_day - first_day).days + 1)
            ]
        )
        return totals.filter((col("minute") >= start) & (col("minute") < end)).select(
            *_SCHEMAS[REVENUE].names
        )

    def rebuild(
        self, name: str, silver_df: DataFrame, processed_at: datetime | None = None
    ) -> None:
        """Fully recompute one table from Silver and overwrite it."""
        transform = {
            REVENUE: ordered_minutes,
            METRICS: symbol_metrics,
            TOP: top_trades,
        }[name]
        self.tables[name].replace(
            with_processing_time(transform(silver_df), processed_at)
        )

    def refresh(self, silver_df: DataFrame, with_top: bool = True) -> bool:
        """Fully refresh the tables in two scans of Silver. Return False without writing if Silver is empty."""
        if silver_df.isEmpty():
            return False
        now = datetime.now(UTC)

        def write_totals() -> None:
            self.rebuild(REVENUE, silver_df, now)
            self.tables[METRICS].replace(
                with_processing_time(
                    symbol_metrics_from_totals(self.tables[REVENUE].read()), now
                )
            )

        writes = (
            [write_totals, partial(self.rebuild, TOP, silver_df, now)]
            if with_top
            else [write_totals]
        )
        run_concurrently(self.spark, *writes)
        return True
