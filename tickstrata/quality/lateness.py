"""Audits of pipeline latency, symbol freshness and data loss under candidate watermark delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, unix_micros

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import HOUR, MINUTE, SECOND, floor_time, to_micros
from tickstrata.layers.silver import flatten
from tickstrata.operators.ordered import WindowAggregate, with_running_aggregates
from tickstrata.operators.quantiles import scattered_percentiles
from tickstrata.sources.scratch import materialize

# Start and end timestamp columns used to measure each stage's latency.
_STAGES = {
    "topic": ("event_ts", "kafka_ts"),
    "bronze": ("kafka_ts", "ingested_at"),
    "silver": ("ingested_at", "silver_processed_at"),
}
_PERCENTILES = {"p50_us": 50, "p95_us": 95, "p99_us": 99}


def hourly_latency(silver: DataFrame) -> DataFrame:
    """Compute exact latency percentiles, in microseconds, per stage and hour of ``kafka_ts``."""
    keys = ["hour", "stage"]
    delay_exprs = {
        name: unix_micros(end) - unix_micros(start)
        for name, (start, end) in _STAGES.items()
    }
    delays = silver.select(
        alias_columns(hour=floor_time("kafka_ts", HOUR), **delay_exprs)
    ).unpivot("hour", None, "stage", "delay")
    is_slow = col("delay") > to_micros(2 * MINUTE)
    tail_latency = delays.groupBy(*keys).agg(
        *alias_columns(max_us="max(delay)", over_two_minutes=count_if(is_slow))
    )
    percentiles = scattered_percentiles(delays, keys, "delay", _PERCENTILES)
    return percentiles.withColumnRenamed("value_count", "trade_count").join(
        tail_latency, keys
    )


def symbol_freshness(
    silver: DataFrame, subscriptions: DataFrame, staleness_factor: float = 20
) -> DataFrame:
    """Report the time since each subscribed symbol last traded, to detect subscriptions dropped on reconnect.

    Idle time is measured against the latest ``kafka_ts`` of any trade. Trade frequency varies by orders of magnitude
    across symbols, so a symbol is ``stale`` once its idle time exceeds ``staleness_factor`` times the mean gap
    between the minutes in which it trades.
    """
    per_minute = silver.groupBy(
        "symbol", floor_time("kafka_ts", MINUTE).alias("minute")
    )
    per_minute = per_minute.agg(
        *alias_columns(trade_count="count(*)", last_logged="max(kafka_ts)")
    )
    aggregates = alias_columns(
        trade_count="sum(trade_count)",
        last_logged="max(last_logged)",
        usual_gap_seconds="try_divide(unix_seconds(max(minute)) - unix_seconds(min(minute)), count(*) - 1)",
    )
    per_symbol = materialize(per_minute.groupBy("symbol").agg(*aggregates))
    latest_ts = per_symbol.select(F.max("last_logged")).scalar()
    status_expr = f"""CASE
        WHEN last_logged IS NULL THEN 'never_traded'
        WHEN usual_gap_seconds IS NULL THEN 'unknown'
        WHEN silent_seconds > {staleness_factor} * usual_gap_seconds THEN 'stale'
        ELSE 'fresh'
    END AS status"""
    return (
        subscriptions.select("symbol")
        .join(per_symbol, "symbol", "left")
        .fillna({"trade_count": 0})
        .withColumn(
            "silent_seconds",
            (unix_micros(latest_ts) - unix_micros("last_logged")) / to_micros(SECOND),
        )
        .selectExpr("*", status_expr)
    )


def watermark_losses(
    bronze: DataFrame, delays: Sequence[int] = (10, 30, 120, 600, 3600)
) -> DataFrame:
    """For each watermark delay in seconds, count the records that would be late and the trades lost entirely.

    A record's lag is how far its event time falls behind the maximum event time of all earlier Bronze appends.
    Lags are computed once, and all delays are evaluated in the same aggregation.
    """
    trades = materialize(
        flatten(bronze).selectExpr(
            "trade_id", "ingested_at", "unix_micros(event_ts) AS traded"
        )
    )
    appends = materialize(
        trades.groupBy("ingested_at").agg(F.max("traded").alias("newest"))
    )
    running_max = with_running_aggregates(
        appends,
        [],
        ["ingested_at"],
        {"front": WindowAggregate(F.max, col("newest"), "before")},
    )

    lag = col("front") - col("traded")
    late_counts = array(
        *(count_if(lag >= to_micros(delay * SECOND)) for delay in delays)
    )
    per_trade = (
        trades.join(running_max, "ingested_at")
        .groupBy("trade_id")
        .agg(*alias_columns(deliveries="count(*)", late=late_counts))
    )
    metrics_per_delay = [
        alias_columns(
            delay_seconds=lit(delay),
            candidate_count="nvl(sum(deliveries), 0)",
            late_count=f"nvl(sum(late[{index}]), 0)",
            lost_trades=f"count_if(late[{index}] = deliveries)",
        )
        for index, delay in enumerate(delays)
    ]
    return per_trade.agg(
        array(*map(struct, metrics_per_delay)).alias("outcomes")
    ).select(inline("outcomes"))
