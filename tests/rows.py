"""Builders for test rows. All symbols, trades and messages are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickstrata import schemas
from tickstrata.session import create_small_dataframe

MIDNIGHT = datetime(2031, 2, 3, tzinfo=UTC)
DAY_SECONDS = 86_400


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after MIDNIGHT."""
    return MIDNIGHT + timedelta(seconds=seconds)


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema_or_ddl: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    return create_small_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def trade(trade_id: int | None, seconds: float | None = 0, **overrides) -> dict:
    """Build a Silver row with event time ``at(seconds)`` and no ingestion delay, unless set in ``overrides``."""
    event_ts = None if seconds is None else at(seconds)
    defaults = {
        "symbol": "AAA/USD",
        "price": 10.0,
        "qty": 1.0,
        "ord_type": "limit",
        "side": "buy",
        "batch_id": 0,
    }
    processing_times = dict.fromkeys(
        ("kafka_ts", "ingested_at", "silver_processed_at"), event_ts or MIDNIGHT
    )
    event_times = {"event_ts": event_ts, "event_date": event_ts and event_ts.date()}
    return (
        {"trade_id": trade_id} | defaults | processing_times | event_times | overrides
    )


def create_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.SILVER)


def entry(trade_id, seconds: float = 0, **overrides) -> dict:
    """Build a trade in the feed's wire format."""
    defaults = {
        "symbol": "AAA/USD",
        "price": 10.0,
        "qty": 1.0,
        "ord_type": "limit",
        "side": "buy",
    }
    return (
        defaults
        | {"trade_id": trade_id, "timestamp": f"{at(seconds):%Y-%m-%dT%H:%M:%S.%fZ}"}
        | overrides
    )


def message(*entries, **overrides) -> str:
    return json.dumps(
        {"channel": "trade", "type": "update", "data": entries} | overrides
    )


def topic_records(payloads: Iterable[str | None], first_offset: int = 0) -> list[dict]:
    """Build one topic record per payload, with timestamps one second apart."""
    return [
        {
            "log_offset": offset,
            "log_partition": 0,
            "kafka_ts": at(offset),
            "payload": payload and payload.encode(),
        }
        for offset, payload in enumerate(payloads, start=first_offset)
    ]


def feed_frames(payloads: Iterable[str], first_id: int = 0) -> list[dict]:
    """Build one feed frame per payload, with timestamps one second apart."""
    return [
        {
            "frame_id": frame_id,
            "connection_id": 1,
            "received_at": at(frame_id),
            "payload": payload,
        }
        for frame_id, payload in enumerate(payloads, start=first_id)
    ]
