"""Explicit schemas for the wire format and for the tables that the jobs read."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()


def struct(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def merge_schemas(*schemas: StructType) -> StructType:
    """Merge schemas, keeping fields in order of first appearance. Raises TypeError on conflicting field types."""
    field_types: dict[str, DataType] = {}
    for field in (field for schema in schemas for field in schema):
        expected = field_types.setdefault(field.name, field.dataType)
        actual = field.dataType
        if expected.simpleString() != actual.simpleString():
            raise TypeError(
                f"column {field.name} is {expected.simpleString()}, not {actual.simpleString()}"
            )
    return struct(**field_types)


WIRE_TRADE = struct(
    symbol=TEXT,
    price=DOUBLE,
    qty=DOUBLE,
    ord_type=TEXT,
    side=TEXT,
    trade_id=LONG,
    timestamp=TEXT,
)
ENVELOPE = struct(channel=TEXT, type=TEXT)

FEED_FRAME = struct(
    frame_id=LONG, connection_id=LONG, received_at=INSTANT, payload=TEXT
)
TOPIC_RECORD = struct(
    log_offset=LONG, log_partition=LONG, kafka_ts=INSTANT, payload=BinaryType()
)
SUBSCRIPTION = struct(symbol=TEXT, base_asset=TEXT, quote_asset=TEXT)

BRONZE = struct(
    json_str=TEXT,
    kafka_ts=INSTANT,
    ingested_at=INSTANT,
    channel=TEXT,
    type=TEXT,
    data=ArrayType(WIRE_TRADE),
)

TRADE = struct(
    trade_id=LONG,
    symbol=TEXT,
    price=DOUBLE,
    qty=DOUBLE,
    ord_type=TEXT,
    side=TEXT,
    event_ts=INSTANT,
    kafka_ts=INSTANT,
    ingested_at=INSTANT,
)
BATCHED_TRADE = merge_schemas(struct(batch_id=LONG), TRADE)
SILVER = merge_schemas(
    TRADE, struct(event_date=DateType(), silver_processed_at=INSTANT)
)

REVENUE_PER_MINUTE = struct(
    symbol=TEXT,
    minute=INSTANT,
    notional_volume=DOUBLE,
    trade_count=LONG,
    total_qty=DOUBLE,
    gold_processed_at=INSTANT,
)
SYMBOL_METRICS = struct(
    symbol=TEXT,
    trade_count=LONG,
    notional_volume=DOUBLE,
    total_qty=DOUBLE,
    vwap=DOUBLE,
    buy_count=LONG,
    sell_count=LONG,
    buy_sell_ratio=DOUBLE,
    gold_processed_at=INSTANT,
)
TOP_TRADES = struct(
    trade_id=LONG,
    symbol=TEXT,
    side=TEXT,
    price=DOUBLE,
    qty=DOUBLE,
    notional=DOUBLE,
    event_ts=INSTANT,
    gold_processed_at=INSTANT,
)
