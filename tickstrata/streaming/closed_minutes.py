"""Append-only, finalized per-minute aggregates for consumers that cannot handle corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import to_micros
from tickstrata.schemas import DOUBLE, INSTANT, LONG, TEXT, struct
from tickstrata.streaming.ingest import WATERMARK_DELAY
from tickstrata.streaming.runner import MERGE_INTERVAL, start

CLOSED_MINUTES = struct(
    symbol=TEXT,
    minute=INSTANT,
    notional_volume=DOUBLE,
    trade_count=LONG,
    total_qty=DOUBLE,
)


def start_closed_minutes(
    trades: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = MERGE_INTERVAL,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Aggregate deduplicated trades by symbol and minute. Append each window to Parquet once the watermark passes it.

    Late trades for a window that has already been written are dropped. The state holds only the open windows, so
    read the trades in a session from ``create_stateful_session``.
    """
    minute_totals = (
        trades.filter("event_ts IS NOT NULL")
        .select("symbol", "event_ts", "price", "qty")
        .withWatermark("event_ts", f"{to_micros(delay)} microseconds")
        .groupBy("symbol", window("event_ts", "1 minute"))
        .agg(
            *alias_columns(
                notional_volume="sum(price * qty)",
                trade_count="count(*)",
                total_qty="sum(qty)",
            )
        )
        .withColumn("minute", col("window.start"))
        .select(*CLOSED_MINUTES.names)
    )
    writer = (
        minute_totals.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
    )
    return start(writer, checkpoint, interval)
