"""Analyst-facing staging views over Silver and Gold, with renamed and rounded columns. No data is copied."""

from pyspark.sql import DataFrame

from tickstrata.functions.rounding import round_quotient, round_total, round_value
from tickstrata.layers.gold import METRICS, REVENUE, Gold

TRADES_VIEW = "stg_silver_trades"
REVENUE_VIEW = "stg_gold_revenue_per_minute"
METRICS_VIEW = "stg_gold_symbol_metrics"

_ROUNDED_NOTIONAL = (
    f"{round_total('exact_notional', 'notional_volume', 2)} AS notional_volume"
)
_ROUNDED_QTY = f"{round_total('exact_qty', 'total_qty', 8)} AS total_qty"

# SQL template for each view. ``source`` is a placeholder for the source table.
VIEW_QUERIES = {
    TRADES_VIEW: f"""
        SELECT trade_id, symbol, side, {round_value("price", 4)} AS price, {round_value("qty", 8)} AS qty,
               ord_type, event_ts, kafka_ts, ingested_at, event_date, silver_processed_at
        FROM {{source}} WHERE trade_id IS NOT NULL""",
    REVENUE_VIEW: f"""
        SELECT symbol, minute AS revenue_minute, {_ROUNDED_NOTIONAL}, trade_count, {_ROUNDED_QTY}, gold_processed_at
        FROM {{source}}""",
    METRICS_VIEW: f"""
        SELECT symbol, trade_count, {_ROUNDED_NOTIONAL}, {_ROUNDED_QTY},
               {round_quotient("exact_notional", "exact_qty", "vwap", 2)} AS vwap, buy_count, sell_count,
               {round_quotient("buy_count", "sell_count", "buy_sell_ratio", 4)} AS buy_sell_ratio, gold_processed_at
        FROM {{source}}""",
}


def register_temp_view(name: str, source: DataFrame) -> DataFrame:
    """Register and return a temp view over Silver, or over a Gold table that includes its exact sums."""
    view_df = source.sparkSession.sql(VIEW_QUERIES[name], source=source)
    view_df.createOrReplaceTempView(name)
    return view_df


def register_views(silver: DataFrame, gold: Gold) -> dict[str, DataFrame]:
    """Register all three views in this session and return them by name."""
    sources = {
        TRADES_VIEW: silver,
        REVENUE_VIEW: gold.read_exact(REVENUE),
        METRICS_VIEW: gold.read_exact(METRICS),
    }
    return {name: register_temp_view(name, source) for name, source in sources.items()}
