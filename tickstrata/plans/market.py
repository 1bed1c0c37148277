"""Market analytics over Silver."""

from pyspark.sql import DataFrame, SparkSession

from tickstrata.market import bad_prints, bars, benchmarks, flow, rankings, relations
from tickstrata.plans.common_sql import (
    CLOSE_PRICE,
    TRADES_WITH_SYMBOL_AND_TS,
    PRICED_TRADES,
)
from tickstrata.plans.inputs import read_table


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_trades")


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLCV bars per symbol at minute, hour and day resolution, for charting."""
    return bars.candles(_read_trades(spark, data_dir))


CANDLES_SQL = f"""
SELECT resolution, symbol, date_trunc(resolution, event_ts) AS bar_start,
       first(price ORDER BY event_ts, trade_id) AS open, max(price) AS high, min(price) AS low, {CLOSE_PRICE} AS close,
       count(*) AS trade_count, sum(qty) AS total_qty, sum(price * qty) / sum(qty) AS vwap
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS resolution FROM {PRICED_TRADES}) GROUP BY ALL"""


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 15-minute bars per symbol, forward-filling the close price across empty intervals."""
    return bars.gap_filled_bars(_read_trades(spark, data_dir))


GAP_FILLED_BARS_SQL = f"""
WITH traded AS (
    SELECT symbol, epoch_us(event_ts) // 900000000 AS bar, count(*) AS n, sum(price * qty) AS notional,
           {CLOSE_PRICE} AS close
    FROM {PRICED_TRADES} GROUP BY ALL),
grid AS (SELECT symbol, unnest(generate_series(min(bar), max(bar))) AS slot FROM traded GROUP BY symbol, bar // 96)
SELECT grid.symbol, to_timestamp(slot * 900) AS bar_start, if(slot = bar, n, 0) AS trade_count,
       if(slot = bar, notional, 0) AS notional_volume, close, (slot - bar)::INT AS bars_since_trade
FROM grid ASOF JOIN traded ON grid.symbol = traded.symbol AND slot >= bar"""


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 50-trade tick bars per symbol and day, for models that sample by activity rather than time."""
    return bars.tick_bars(_read_trades(spark, data_dir))


TICK_BARS_SQL = f"""
SELECT symbol, event_ts::DATE AS day, (number + 49) // 50 AS bar_number, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts, arg_min(price, number) AS open, max(price) AS high, min(price) AS low,
       {CLOSE_PRICE} AS close, count(*) AS trade_count, sum(qty) AS total_qty, sum(price * qty) / sum(qty) AS vwap
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, event_ts::DATE ORDER BY event_ts, trade_id) AS number
      FROM {PRICED_TRADES})
GROUP BY ALL"""


def minute_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow EMAs of each symbol's minute closes. Their difference indicates the trend."""
    return bars.minute_ema(_read_trades(spark, data_dir))


_MINUTE_CLOSES = f"""(
    SELECT symbol, date_trunc('minute', event_ts) AS minute, {CLOSE_PRICE} AS close FROM {PRICED_TRADES} GROUP BY ALL)"""

MINUTE_EMA_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY minute) AS i FROM {_MINUTE_CLOSES}),
smoothed AS (
    SELECT *, close AS ema_12, close AS ema_26 FROM numbered WHERE i = 1
    UNION ALL
    SELECT n.*, n.close * 2 / 13 + ema_12 * 11 / 13, n.close * 2 / 27 + ema_26 * 25 / 27
    FROM smoothed s JOIN numbered n ON n.symbol = s.symbol AND n.i = s.i + 1)
SELECT * EXCLUDE i FROM smoothed"""


def daily_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and day, to compare risk across symbols."""
    return bars.daily_risk(_read_trades(spark, data_dir))


DAILY_RISK_METRICS_SQL = f"""
SELECT symbol, minute::DATE AS day, count(*) AS minute_count, sqrt(sum(r * r)) AS realized_volatility,
       max(1 - close / peak) AS max_drawdown
FROM (SELECT *, ln(close / lag(close) OVER so_far) AS r, max(close) OVER so_far AS peak
      FROM {_MINUTE_CLOSES} WINDOW so_far AS (PARTITION BY symbol, minute::DATE ORDER BY minute))
GROUP BY ALL"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a symbol's trade rate spiked relative to the preceding hour."""
    return bars.volume_spikes(_read_trades(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
SELECT symbol, minute, count(*) AS trade_count,
       coalesce(sum(count(*)) OVER (PARTITION BY symbol ORDER BY epoch(minute)
           RANGE BETWEEN 3600 PRECEDING AND 60 PRECEDING), 0)::BIGINT AS prior_count,
       sum(price * qty) AS notional_volume
FROM (SELECT *, date_trunc('minute', event_ts) AS minute FROM {TRADES_WITH_SYMBOL_AND_TS})
GROUP BY symbol, minute QUALIFY trade_count >= 10 AND 12 * trade_count > prior_count"""


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its symbol's trailing five-minute volume-weighted average price (VWAP).

    VWAP is the standard benchmark for execution quality.
    """
    return benchmarks.rolling_vwap(_read_trades(spark, data_dir))


ROLLING_VWAP_SQL = f"""
SELECT trade_id, symbol, event_ts, price, count(*) OVER recent AS window_trades, sum(qty) OVER recent AS window_qty,
       sum(price * qty) OVER recent / window_qty AS vwap
FROM {PRICED_TRADES}
WINDOW recent AS (PARTITION BY symbol ORDER BY epoch_us(event_ts) RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW)"""


def daily_running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its symbol's cumulative quantity and VWAP since the start of the day."""
    return benchmarks.daily_running_vwap(_read_trades(spark, data_dir))


DAILY_RUNNING_VWAP_SQL = f"""
SELECT trade_id, symbol, event_ts::DATE AS day, count(*) OVER so_far AS trade_number,
       sum(qty) OVER so_far AS running_qty, sum(price * qty) OVER so_far / running_qty AS running_vwap
FROM {PRICED_TRADES} WINDOW so_far AS (PARTITION BY symbol, event_ts::DATE ORDER BY event_ts, trade_id)"""


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-minute markout of each buy and sell, positive when the price moved in the trade's favour."""
    return benchmarks.markouts(_read_trades(spark, data_dir))


TRADE_MARKOUTS_SQL = f"""
WITH marks AS (
    SELECT symbol, event_ts, max(trade_id) AS mark_trade_id, {CLOSE_PRICE} AS mark_price FROM {PRICED_TRADES} GROUP BY ALL)
SELECT trade_id, t.symbol, side, price, mark_trade_id, mark_price,
       if(side = 'buy', 1, -1) * 10000 * (mark_price - price) / price AS markout_bps
FROM {PRICED_TRADES} t ASOF JOIN marks m ON t.symbol = m.symbol AND t.event_ts + INTERVAL 60 SECOND >= m.event_ts
WHERE side IN ('buy', 'sell')"""


def order_flow_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buy and sell quantity per symbol and hour, with the cumulative buy share."""
    return flow.hourly_order_flow(_read_trades(spark, data_dir))


ORDER_FLOW_HOURLY_SQL = f"""
SELECT symbol, hour, buy_qty, sell_qty, buy_qty / total AS buy_share, at_market / total AS market_order_share,
       sum(buy_qty) OVER so_far / sum(total) OVER so_far AS running_buy_share
FROM (SELECT symbol, date_trunc('hour', event_ts) AS hour, sum(qty) AS total,
             coalesce(sum(qty) FILTER (side = 'buy'), 0) AS buy_qty,
             coalesce(sum(qty) FILTER (side = 'sell'), 0) AS sell_qty,
             coalesce(sum(qty) FILTER (ord_type = 'market'), 0) AS at_market
      FROM {PRICED_TRADES} WHERE side IN ('buy', 'sell') GROUP BY ALL)
WINDOW so_far AS (PARTITION BY symbol ORDER BY hour)"""


def taker_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct taker orders from their fills and compute each order's slippage."""
    return flow.taker_orders(_read_trades(spark, data_dir))


TAKER_ORDERS_SQL = f"""
SELECT symbol, event_ts, side, min(trade_id) AS first_trade_id, count(*) AS fill_count, sum(qty) AS total_qty,
       first_price, sum(price * qty) / sum(qty) AS vwap,
       round(if(side = 'buy', 1e4, -1e4) * sum((price - first_price) * qty) / sum(qty) / first_price, 6) AS slippage_bps
FROM (SELECT *, first(price) OVER (PARTITION BY symbol, event_ts, side ORDER BY trade_id) AS first_price FROM {PRICED_TRADES})
WHERE side IN ('buy', 'sell') GROUP BY symbol, event_ts, side, first_price"""


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price impact per symbol by regressing intra-minute returns on buy/sell imbalance."""
    return flow.price_impact(_read_trades(spark, data_dir))


PRICE_IMPACT_FIT_SQL = f"""
WITH points AS (
    SELECT symbol, sum(if(side = 'buy', 1, -1)) / count(*) AS x,
           greatest(-100, least(100, 10000 * ln({CLOSE_PRICE} / first(price ORDER BY event_ts, trade_id)))) AS y
    FROM {PRICED_TRADES} WHERE side IN ('buy', 'sell') GROUP BY symbol, date_trunc('minute', event_ts) HAVING count(*) > 1)
SELECT symbol, count(*) AS point_count, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), pow(corr(y, x), 2), NULL) AS r_squared
FROM points GROUP BY symbol HAVING count(*) >= 10"""


def daily_symbol_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by daily trade count, with each symbol's share of trades and previous-day rank."""
    return rankings.daily_leaderboard(_read_trades(spark, data_dir))


DAILY_SYMBOL_LEADERBOARD_SQL = f"""
WITH ranked AS (
    SELECT day, symbol, count(*) AS trade_count, count(*) / sum(count(*)) OVER (PARTITION BY day) AS trade_share,
           (rank() OVER (PARTITION BY day ORDER BY count(*) DESC))::INT AS day_rank,
           sum(price * qty) AS notional_volume
    FROM (SELECT *, event_ts::DATE AS day FROM {TRADES_WITH_SYMBOL_AND_TS}) GROUP BY day, symbol)
SELECT r.* EXCLUDE notional_volume, p.day_rank AS previous_rank, r.notional_volume
FROM ranked r LEFT JOIN ranked p ON p.symbol = r.symbol AND p.day = r.day - 1"""


def top_trades_per_symbol_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades per symbol and day, each with its share of the symbol's daily notional."""
    return rankings.daily_top_trades(_read_trades(spark, data_dir))


TOP_TRADES_PER_SYMBOL_DAY_SQL = f"""
SELECT symbol, day, (row_number() OVER (PARTITION BY symbol, day ORDER BY notional DESC, trade_id))::INT AS position,
       trade_id, side, notional, notional / sum(notional) OVER (PARTITION BY symbol, day) AS day_share
FROM (SELECT *, event_ts::DATE AS day, price * qty AS notional FROM {PRICED_TRADES}) QUALIFY position <= 10"""


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of trade notional per symbol, to set large-trade thresholds."""
    return rankings.notional_quantiles(_read_trades(spark, data_dir))


def approx_frequent_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent lot sizes per symbol, which can indicate automated orders."""
    return rankings.frequent_lots(_read_trades(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced more than 10% from their symbol's hourly median, which distort averages and rankings."""
    return bad_prints.price_outliers(_read_trades(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH hourly AS (SELECT *, date_trunc('hour', event_ts) AS hour FROM {TRADES_WITH_SYMBOL_AND_TS}),
medians AS (
    SELECT symbol, hour, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM hourly WHERE price > 0 GROUP BY symbol, hour HAVING count(*) >= 5)
SELECT trade_id, symbol, event_ts, price, median_price, price / median_price AS price_ratio
FROM hourly JOIN medians USING (symbol, hour) WHERE price_ratio > 1.1 OR price_ratio < 0.9"""


def clipped_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily VWAP that is robust to bad prints, using iterative sigma clipping to remove outliers."""
    return bad_prints.clipped_vwap(_read_trades(spark, data_dir))


CLIPPED_VWAP_SQL = f"""
WITH RECURSIVE kept AS (
    SELECT symbol, event_ts::DATE AS day, price, qty, 0 AS step FROM {PRICED_TRADES}
    UNION ALL
    SELECT symbol, day, price, qty, step + 1 FROM kept WHERE step < 10 WINDOW peers AS (PARTITION BY symbol, day)
    QUALIFY min(price) OVER peers = max(price) OVER peers
         OR abs(price - avg(price) OVER peers) <= 3 * stddev_samp(price) OVER peers),
steps AS (SELECT symbol, day, step, count(*) AS n, sum(price * qty) / sum(qty) AS vwap FROM kept GROUP BY ALL)
SELECT symbol, day, max(n) AS trade_count, min(n) AS kept_count, (count(DISTINCT n) - 1)::INT AS rounds,
       arg_min(vwap, step) AS raw_vwap, arg_max(vwap, step) AS clipped_vwap
FROM steps GROUP BY symbol, day"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of symbols' hourly returns, to identify hedges and redundant exposure."""
    return relations.return_correlations(_read_trades(spark, data_dir))


RETURN_CORRELATIONS_SQL = f"""
WITH changes AS (
    SELECT symbol, hour, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY hour)) AS r
    FROM (SELECT symbol, date_trunc('hour', event_ts) AS hour, {CLOSE_PRICE} AS close FROM {PRICED_TRADES} GROUP BY ALL)
    QUALIFY r IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_hours,
       if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM changes a JOIN changes b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 10"""


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-moving symbols into the connected components of their return correlation graph."""
    return relations.comoving_groups(_read_trades(spark, data_dir))


COMOVING_SYMBOL_GROUPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS a, unnest([symbol_b, symbol_a]) AS b
    FROM ({RETURN_CORRELATIONS_SQL}) WHERE correlation >= 0.7),
reached AS (
    SELECT symbol, symbol AS member FROM {PRICED_TRADES} UNION SELECT symbol, b FROM reached JOIN links ON member = a)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE a = symbol) AS link_count
FROM reached GROUP BY symbol"""


def asset_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each asset's rate to the main quote currency by chaining traded pairs, to make notionals comparable."""
    return relations.conversion_rates(
        _read_trades(spark, data_dir), read_table(spark, data_dir, "subscriptions")
    )


ASSET_CONVERSION_RATES_SQL = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT symbol, n, unnest([base_asset, quote_asset]) AS asset, unnest([quote_asset, base_asset]) AS neighbour,
           unnest([mean, 1 / mean]) AS worth
    FROM subscriptions JOIN (
        SELECT symbol, count(*) AS n, sum(price * qty) / sum(qty) AS mean
        FROM silver_trades WHERE price > 0 AND qty > 0 GROUP BY symbol) USING (symbol)),
reached(asset, hops, via_symbol, rate) USING KEY (asset) AS (
    (SELECT quote_asset, 0, NULL::VARCHAR, 1::DOUBLE FROM subscriptions
     GROUP BY quote_asset ORDER BY count(*) DESC, quote_asset LIMIT 1)
    UNION ALL
    SELECT links.asset, min(hops) + 1, first(symbol ORDER BY n DESC, symbol),
           first(worth * rate ORDER BY n DESC, symbol)
    FROM reached JOIN links ON neighbour = reached.asset
    WHERE links.asset NOT IN (SELECT asset FROM recurring.reached) GROUP BY links.asset)
SELECT * FROM (SELECT base_asset AS asset FROM subscriptions UNION SELECT quote_asset FROM subscriptions)
LEFT JOIN reached USING (asset)"""


def converted_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute notional volume per day and symbol in the main quote currency, with each symbol's market share."""
    return relations.converted_daily_volume(
        _read_trades(spark, data_dir), read_table(spark, data_dir, "subscriptions")
    )


CONVERTED_DAILY_VOLUME_SQL = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT event_ts::DATE AS day, symbol, base_asset, quote_asset, count(*) AS trades,
           sum(price * qty) AS notional_volume, sum(price * qty) / sum(qty) AS mean
    FROM {PRICED_TRADES} JOIN subscriptions USING (symbol) GROUP BY ALL),
latest AS (
    SELECT valued.day, symbol, base_asset, quote_asset, if(days.day = valued.day, trades, 0) AS n, mean
    FROM (SELECT DISTINCT day FROM days) valued JOIN days ON days.day <= valued.day
    QUALIFY days.day = max(days.day) OVER (PARTITION BY valued.day, symbol)),
links AS MATERIALIZED (
    SELECT day, symbol, n, unnest([base_asset, quote_asset]) AS asset, unnest([quote_asset, base_asset]) AS neighbour,
           unnest([mean, 1 / mean]) AS worth
    FROM latest),
reached(day, asset, rate) USING KEY (day, asset) AS (
    SELECT DISTINCT day, (SELECT quote_asset FROM subscriptions GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1), 1e0
    FROM days
    UNION ALL
    SELECT links.day, links.asset, first(worth * rate ORDER BY n DESC, symbol)
    FROM reached JOIN links ON links.day = reached.day AND neighbour = reached.asset
    WHERE (links.day, links.asset) NOT IN (SELECT (day, asset) FROM recurring.reached) GROUP BY ALL)
SELECT days.day, symbol, quote_asset, notional_volume, notional_volume * rate AS converted_volume,
       converted_volume / sum(converted_volume) OVER (PARTITION BY days.day) AS market_share
FROM days LEFT JOIN reached ON days.day = reached.day AND asset = quote_asset"""
