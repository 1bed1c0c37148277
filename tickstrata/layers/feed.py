"""Convert feed frames to topic records, identify rejected frames and preview the topic's contents."""

from pyspark.sql import DataFrame

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.wire import (
    IS_TRADE_EVENT,
    serialize_trade_message,
    with_parsed_message,
)
from tickstrata.schemas import DOUBLE, TEXT, struct


def to_trade_event_records(frames: DataFrame) -> DataFrame:
    """Filter feed frames to trade events and convert them to topic records, preserving payloads byte for byte."""
    events = with_parsed_message(frames, "payload", entry=None).filter(IS_TRADE_EVENT)
    return events.select(
        alias_columns(
            log_offset="frame_id",
            log_partition="0L",
            kafka_ts="received_at",
            payload="binary(payload)",
        )
    )


def get_rejected_frames(frames: DataFrame) -> DataFrame:
    """Return the frames that are not trade events, each with the first matching rejection reason."""
    reason = """CASE
        WHEN message IS NULL THEN 'not_json_object'
        WHEN message.channel IS NULL THEN 'no_channel'
        WHEN message.channel != 'trade' THEN 'other_channel'
        ELSE 'other_type'
    END AS reason"""
    rejected_df = with_parsed_message(frames, "payload", entry=None).filter(
        f"({IS_TRADE_EVENT}) IS NOT TRUE"
    )
    return rejected_df.selectExpr("frame_id", "received_at", reason, "payload")


def to_replay_records(trades: DataFrame) -> DataFrame:
    """Serialize typed trades back into topic records, one message per trade."""
    payload = serialize_trade_message().cast("binary")
    return trades.select(
        alias_columns(
            log_offset="trade_id", log_partition="0L", kafka_ts="now()", payload=payload
        )
    )


def preview_trades(records: DataFrame) -> DataFrame:
    """Return the symbol, price and quantity of every entry in the topic, plus a formatted console line."""
    line = """concat(
        rpad(symbol, greatest(length(symbol), 8)),
        ' price=', coalesce(string(price), '?'),
        ' qty=', coalesce(string(qty), '?')
    ) AS line"""
    return (
        with_parsed_message(
            records, "payload", struct(symbol=TEXT, price=DOUBLE, qty=DOUBLE)
        )
        .selectExpr(
            "log_partition",
            "log_offset",
            "posexplode(message.data) AS (position, entry)",
        )
        .selectExpr(
            "* EXCEPT (entry)",
            "coalesce(entry.symbol, '?') AS symbol",
            "entry.price",
            "entry.qty",
        )
        .selectExpr("*", line)
    )
