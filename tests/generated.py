"""Generate test versions of the recorded tables. All data, including malformed records, is synthetic."""

import json
from collections.abc import Mapping
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.rows import DAY_SECONDS, at, entry, message, trade
from tickstrata import schemas
from tickstrata.plans import inputs

_EVOLVED_TRADE_SCHEMA = StructType(
    [field for field in schemas.TRADE if field.name != "ord_type"]
).add("fee", schemas.DOUBLE)
_SCHEMAS = inputs.SCHEMAS | {"evolved_trades": _EVOLVED_TRADE_SCHEMA}

_SUBSCRIBED_SYMBOLS = [
    "AAA/USD",
    "BBB/USD",
    "CCC/BBB",
    "CCC/DDD",
    "EEE/FFF",
    "IDLE/USD",
]
_SYMBOLS = [
    *_SUBSCRIBED_SYMBOLS[:-1],
    "aaa/usd",
    " AAA/USD",
    "",
    'Q"Q/USD',
    "É/USD",
    "É/USD",
    "\U0001f600/USD",
    None,
]
_HOT_SECOND, _HOT_ID = DAY_SECONDS - 30, 7
_EDGE_CASE_TIMESTAMPS = [
    None,
    "soon",
    "2031-02-30T00:00:00Z",
    "2031-02-04T02:00:00+02:00",
]
_INVALID_MESSAGES = [
    "",
    "pong",
    "[1, 2]",
    "17",
    "null",
    "{}",
    '{"channel": "heartbeat"}',
    '{"channel": "trade"} and more',
]


def write_file(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every input table to ``data_dir`` and return its path. Tables missing from ``tables`` are written empty."""
    for name, schema in _SCHEMAS.items():
        write_file(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables with many nulls, ties and boundary values.

    The data is skewed: a third of Silver rows share a symbol and timestamp, and a third of deliveries share a trade ID.
    """
    rng = Random(seed)
    time_offsets = sorted(_random_seconds(rng) for _ in range(300))
    payloads = [_random_message_text(rng, seconds) for seconds in time_offsets]
    return {
        "silver_trades": [
            _random_trade(rng, trade_id)
            for trade_id in rng.sample(range(-50, 2000), 1500)
        ],
        "trade_batches": [_random_delivery(rng) for _ in range(500)],
        "evolved_trades": [
            _random_delivery(rng) | {"fee": rng.choice([0.5, 0.25, None])}
            for _ in range(150)
        ],
        "bronze_events": [_random_bronze_row(rng, seconds) for seconds in time_offsets]
        * 2,
        "feed_frames": [
            {
                "frame_id": n,
                "connection_id": rng.choice([1, 1, 2, n]),
                "received_at": at(seconds),
                "payload": payload,
            }
            for n, (seconds, payload) in enumerate(
                zip(time_offsets, payloads, strict=True)
            )
        ],
        "topic_records": [
            {
                "log_offset": log_offset,
                "log_partition": rng.choice([0, 0, 0, 1, 2]),
                "kafka_ts": at(seconds + rng.choice([0, 120, 120.001, -120, -120.001])),
                "payload": payload.encode() if rng.random() < 0.95 else None,
            }
            for log_offset, (seconds, payload) in enumerate(
                zip(time_offsets, payloads, strict=True)
            )
        ],
        "subscriptions": [
            dict(
                zip(
                    schemas.SUBSCRIPTION.names,
                    (symbol, *symbol.split("/")),
                    strict=True,
                )
            )
            for symbol in _SUBSCRIBED_SYMBOLS
        ],
    }


def _random_seconds(rng: Random) -> float:
    """Return a time in seconds on a 30-second boundary near a full hour, sometimes shifted by one microsecond."""
    hour = rng.choice([24, 24, rng.randrange(12, 40), 48])
    return (
        hour * 3600 + rng.randrange(-12, 12) * 30 + rng.choice([0, 0, 0, 1e-6, -1e-6])
    )


def _random_trade_values(rng: Random) -> dict:
    """Generate trade fields. Price and quantity are binary fractions, so sums are exact and often end in half a cent."""
    return {
        "symbol": rng.choice(_SYMBOLS),
        "price": rng.choices(
            [100 + rng.randrange(-40, 40) / 8, 0.0, -0.0, -5.0, 4096.0],
            [60, 1, 1, 1, 1],
        )[0],
        "qty": rng.choices([rng.randrange(1, 20) / 4, 0.0, -1.0, None], [30, 1, 1, 2])[
            0
        ],
        "ord_type": rng.choice(["limit", "market", "Market", None]),
        "side": rng.choice(["buy", "buy", "sell", "sell", "BUY", "", None]),
    }


def _random_trade(rng: Random, trade_id: int | None) -> dict:
    event_seconds = _random_seconds(rng)
    values = _random_trade_values(rng)
    if rng.random() < 1 / 3:
        event_seconds = _HOT_SECOND
        values = values | {"symbol": "AAA/USD"}
    kafka_seconds = event_seconds + rng.choice([0, 0.25, 120, 121, -3, 7200])
    pipeline_timestamps = {
        "kafka_ts": at(kafka_seconds),
        "ingested_at": at(kafka_seconds // 10 * 10 + 10),
        "silver_processed_at": at(kafka_seconds + 20),
    }
    row = trade(
        trade_id,
        event_seconds if rng.random() < 0.95 else None,
        **values,
        **pipeline_timestamps,
    )
    return row if rng.random() < 0.95 else row | {"event_date": None}


def _random_trade_id(rng: Random) -> int | None:
    return rng.choices([_HOT_ID, rng.randrange(1900, 2100), None], [10, 19, 1])[0]


def _random_delivery(rng: Random) -> dict:
    row = _random_trade(rng, _random_trade_id(rng)) | {
        "batch_id": rng.choice([-1, 2, 3, 5, 10, 11])
    }
    return row | {"price": None} if row["batch_id"] == 5 or rng.random() < 0.05 else row


def _random_entries(
    rng: Random, seconds: float, invalid_overrides: list[dict]
) -> list[dict | None]:
    timestamp_overrides = [{}] * 6 + [
        {"timestamp": timestamp} for timestamp in _EDGE_CASE_TIMESTAMPS
    ]
    return [
        (
            entry(
                _random_trade_id(rng),
                seconds - rng.choice([0, 10, 30, 600]),
                **_random_trade_values(rng),
            )
            | rng.choice(timestamp_overrides)
            | rng.choice([{}] * 12 + invalid_overrides)
            if rng.random() < 0.95
            else None
        )
        for _ in range(rng.choice([0, 1, 1, 2, 5]))
    ]


def _random_message_text(rng: Random, seconds: float) -> str:
    invalid_overrides = [
        {"price": "1.5"},
        {"qty": True},
        {"trade_id": 4.5},
        {"trade_id": "8"},
        {"fee": 1},
        {"px": None},
    ]
    envelope = rng.choice(
        [{}] * 8
        + [
            {"type": "snapshot"},
            {"type": "Update"},
            {"channel": "book"},
            {"data": None},
        ]
    )
    sequence_field = rng.choice([{}, {"seq_no": 3}, {"seq_no": "3"}])
    payload = message(
        *_random_entries(rng, seconds, invalid_overrides), **envelope, **sequence_field
    )
    return rng.choices(
        [
            payload,
            payload[: len(payload) // 2],
            payload + payload,
            rng.choice(_INVALID_MESSAGES),
        ],
        [20, 1, 1, 3],
    )[0]


def _random_bronze_row(rng: Random, seconds: float) -> dict:
    data = (
        _random_entries(rng, seconds, [{"price": None}]) if rng.random() < 0.9 else None
    )
    envelope = {
        "channel": rng.choice(["trade", "book", None]),
        "type": "update",
        "data": data,
    }
    return envelope | {
        "json_str": json.dumps(envelope),
        "kafka_ts": at(seconds),
        "ingested_at": at(seconds // 60 * 60),
    }
