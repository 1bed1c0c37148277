"""Streaming plans that update results incrementally, each run to completion over a recorded table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickstrata.functions.time import DAY, period_index
from tickstrata.lakehouse import Lakehouse
from tickstrata.layers import silver
from tickstrata.layers.gold import METRICS, REVENUE, TOP
from tickstrata.plans import common_sql as sql
from tickstrata.plans.inputs import read_table, stream_table
from tickstrata.sources.replay import Replay
from tickstrata.sources.scratch import scratch_folder
from tickstrata.streaming import live_market, monitors
from tickstrata.streaming.closed_minutes import CLOSED_MINUTES, start_closed_minutes
from tickstrata.streaming.runner import (
    NO_PAUSE,
    ONCE,
    STATE_PARTITIONS,
    create_stateful_session,
)
from tickstrata.tables.table import Table


def _run_to_completion(
    spark: SparkSession, start_fn: Callable[..., StreamingQuery], schema: StructType
) -> DataFrame:
    scratch_dir = scratch_folder(spark)
    start_fn(
        f"{scratch_dir}/result", f"{scratch_dir}/checkpoint", ONCE
    ).awaitTermination()
    return Table(spark, f"{scratch_dir}/result").read_or_empty(schema)


def _build_live_gold_table(
    trades: DataFrame, precedence: Sequence[str], name: str
) -> DataFrame:
    lake = Lakehouse.in_scratch(trades.sparkSession, precedence=precedence)
    lake.start_silver(ONCE, trades, gold_tables=[name]).awaitTermination()
    return lake.gold.read(name).drop("gold_processed_at")


def stream_revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute revenue from a trade stream with duplicates, late arrivals and corrections."""
    return _build_live_gold_table(
        stream_table(spark, data_dir, "trade_batches"), silver.BY_BATCH, REVENUE
    )


STREAM_REVENUE_PER_MINUTE_SQL = sql.revenue_per_minute(sql.DEDUPED_BATCH_TRADES)


def stream_symbol_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's totals, average price and buy/sell ratio directly from the Bronze stream."""
    trades = silver.flatten(stream_table(spark, data_dir, "bronze_events"))
    return _build_live_gold_table(trades, silver.BY_INGESTION, METRICS)


STREAM_SYMBOL_METRICS_SQL = sql.symbol_metrics(sql.DEDUPED_BRONZE_TRADES)


def stream_top_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 100 largest trades as corrections increase or decrease trade values."""
    return _build_live_gold_table(
        stream_table(spark, data_dir, "trade_batches"), silver.BY_BATCH, TOP
    )


STREAM_TOP_TRADES_SQL = sql.top_trades(sql.DEDUPED_BATCH_TRADES)


def stream_closed_minutes(
    spark: SparkSession, data_dir: str, state_partitions: int = STATE_PARTITIONS
) -> DataFrame:
    """Stream Silver one ingestion day at a time, appending each minute window once the two-minute watermark closes it.

    Emitted windows are final, which suits consumers that cannot handle updates.
    """
    trades = read_table(
        create_stateful_session(spark, state_partitions), data_dir, "silver_trades"
    )
    trades = trades.select("symbol", "event_ts", "price", "qty", "ingested_at")
    replay = Replay(trades, period_index("ingested_at", DAY))
    scratch_dir = scratch_folder(spark)
    replay.play(
        start_closed_minutes(
            replay.stream,
            f"{scratch_dir}/minutes",
            f"{scratch_dir}/checkpoint",
            NO_PAUSE,
        )
    )
    return spark.read.schema(CLOSED_MINUTES).parquet(f"{scratch_dir}/minutes")


STREAM_CLOSED_MINUTES_SQL = f"""
WITH timed AS (
    SELECT *, ingested_at::DATE AS batch, date_trunc('minute', event_ts) + INTERVAL 3 MINUTE AS closed_by
    FROM silver_trades WHERE event_ts IS NOT NULL),
fronts AS (
    SELECT batch, max(max(event_ts)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front,
           max(max(event_ts)) OVER () AS last_front
    FROM timed GROUP BY batch),
kept AS (
    SELECT * FROM timed JOIN fronts USING (batch) WHERE (closed_by <= front) IS NOT TRUE AND closed_by <= last_front)
{sql.revenue_per_minute("kept")}"""


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a streaming volume-weighted average price per symbol over five-minute windows sliding every minute."""
    start_fn = partial(
        live_market.start_sliding_vwap, stream_table(spark, data_dir, "silver_trades")
    )
    return _run_to_completion(spark, start_fn, live_market.SLIDING_VWAP)


STREAM_SLIDING_VWAP_SQL = f"""
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS trade_count,
       sum(qty) AS total_qty, sum(price * qty) / sum(qty) AS vwap
FROM (SELECT *, date_trunc('minute', event_ts) - to_minutes(unnest(range(5))) AS window_start FROM {sql.PRICED_TRADES})
GROUP BY symbol, window_start"""


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's streaming trades into bursts separated by more than one minute of inactivity."""
    start_fn = partial(
        live_market.start_bursts, stream_table(spark, data_dir, "silver_trades")
    )
    return _run_to_completion(spark, start_fn, live_market.BURSTS)


STREAM_TRADE_BURSTS_SQL = f"""
WITH gaps AS (
    SELECT *, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY symbol ORDER BY event_ts)) AS gap
    FROM {sql.PRICED_TRADES}),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY symbol ORDER BY event_ts) AS burst FROM gaps)
SELECT symbol, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS trade_count,
       sum(price * qty) AS notional_volume
FROM numbered GROUP BY symbol, burst"""


def stream_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's latest price by event time, so late trades cannot overwrite a newer price."""
    start_fn = partial(
        live_market.start_ticker, stream_table(spark, data_dir, "silver_trades")
    )
    return _run_to_completion(spark, start_fn, live_market.TICKER)


STREAM_LAST_PRICE_SQL = f"""
SELECT symbol, last(trade_id ORDER BY event_ts, trade_id) AS last_trade_id, max(event_ts) AS last_ts,
       {sql.CLOSE_PRICE} AS last_price, list(price ORDER BY event_ts DESC, trade_id DESC)[2] AS previous_price,
       max(price) AS high, min(price) AS low, count(*) AS trade_count
FROM {sql.PRICED_TRADES} GROUP BY symbol"""


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, state_partitions: int = STATE_PARTITIONS
) -> DataFrame:
    """Count empty messages, rejected entries and invalid values per minute in the Bronze stream."""
    session = create_stateful_session(spark, state_partitions)
    bronze = stream_table(session, data_dir, "bronze_events")
    subscriptions = read_table(session, data_dir, "subscriptions")
    return _run_to_completion(
        spark,
        partial(monitors.start_quality_monitor, bronze, subscriptions),
        monitors.QUALITY,
    )


STREAM_QUALITY_MONITOR_SQL = f"""
WITH messages AS (
    SELECT date_trunc('minute', kafka_ts) AS minute, count(*) AS message_count,
           count(*) FILTER (coalesce(len(data), 0) = 0) AS empty_count,
           coalesce(sum(len(data)), 0)::BIGINT AS entry_count
    FROM bronze_events GROUP BY ALL)
SELECT messages.*, entry_count - count(trade_id) AS rejected_count,
       count(trade_id) - count(base_asset) AS bad_symbol_count,
       count(*) FILTER (side NOT IN ('buy', 'sell')) AS bad_side_count,
       count(trade_id) - count(event_ts) AS bad_time_count
FROM messages LEFT JOIN {sql.BRONZE_TRADES} ON minute = date_trunc('minute', kafka_ts)
     LEFT JOIN subscriptions USING (symbol)
GROUP BY minute, message_count, empty_count, entry_count"""


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feed and topic streams to find trades that were not delivered to the topic within two minutes."""
    frames = stream_table(spark, data_dir, "feed_frames")
    records = stream_table(spark, data_dir, "topic_records")
    return _run_to_completion(
        spark,
        partial(monitors.start_delivery_audit, frames, records),
        monitors.DELIVERY_AUDIT,
    )


_UNNEST_TRADE_IDS = f"unnest(list_distinct(list_transform(entries, lambda entry: ({sql.TYPED_ENTRY}).trade_id))) AS trade_id"

STREAM_DELIVERY_AUDIT_SQL = f"""
WITH sent AS (SELECT frame_id, received_at, {_UNNEST_TRADE_IDS} FROM {sql.PARSED_FRAMES} WHERE {sql.IS_TRADE_EVENT}),
logged AS (SELECT kafka_ts, {_UNNEST_TRADE_IDS} FROM {sql.PARSED_RECORDS} WHERE {sql.IS_TRADE_EVENT})
SELECT frame_id, sent.trade_id, received_at, count(kafka_ts) AS match_count, min(kafka_ts) AS first_kafka_ts
FROM sent LEFT JOIN logged
     ON sent.trade_id = logged.trade_id AND abs(epoch_us(kafka_ts) - epoch_us(received_at)) <= 120000000
GROUP BY ALL"""
