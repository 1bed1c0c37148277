"""DuckDB SQL fragments shared by the plans' reference queries."""

TRADES_WITH_SYMBOL_AND_TS = (
    "(SELECT * FROM silver_trades WHERE symbol IS NOT NULL AND event_ts IS NOT NULL)"
)
PRICED_TRADES = (
    f"(SELECT * FROM {TRADES_WITH_SYMBOL_AND_TS} WHERE price > 0 AND qty > 0)"
)
CLOSE_PRICE = "last(price ORDER BY event_ts, trade_id)"

TRADE_COLUMNS = (
    "trade_id, symbol, price, qty, ord_type, side, event_ts, kafka_ts, ingested_at"
)
BY_LOG_TIME = "kafka_ts, event_ts, price, qty, symbol, side, ord_type"
BY_INGESTION = f"ingested_at, {BY_LOG_TIME}"
BY_BATCH = f"batch_id, {BY_INGESTION}"

IS_TRADE_EVENT = (
    "(doc ->> '$.channel') = 'trade' AND (doc ->> '$.type') IN ('update', 'snapshot')"
)

# Parses the JSON value ``entry`` into a typed trade struct.
TYPED_ENTRY = """{
    'symbol': entry ->> '$.symbol',
    'price': if(json_type(entry, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), entry ->> '$.price', NULL)::DOUBLE,
    'qty': if(json_type(entry, '$.qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), entry ->> '$.qty', NULL)::DOUBLE,
    'ord_type': entry ->> '$.ord_type',
    'side': entry ->> '$.side',
    'trade_id': try_cast(
        if(json_type(entry, '$.trade_id') IN ('BIGINT', 'UBIGINT'), entry ->> '$.trade_id', NULL) AS BIGINT),
    'timestamp': entry ->> '$.timestamp'}"""


def messages(table: str, payload_expr: str) -> str:
    """Build a subquery that adds ``doc`` (the payload, if it is a JSON object) and ``entries`` (its data array)."""
    return f"""(
    SELECT *, if(json_type(doc, '$.data') = 'ARRAY', json_extract(doc, '$.data[*]'), NULL) AS entries
    FROM (SELECT *, if(json_type(try_cast({payload_expr} AS JSON)) = 'OBJECT', {payload_expr}, NULL)::JSON AS doc FROM {table}))"""


PARSED_FRAMES = messages("feed_frames", "payload")
PARSED_RECORDS = messages("topic_records", "decode(payload)")


def flatten_bronze(bronze: str) -> str:
    """Build a subquery that flattens Bronze events into one row per valid trade."""
    return f"""(
    SELECT {TRADE_COLUMNS}
    FROM (SELECT *, try_cast("timestamp" AS TIMESTAMPTZ) AS event_ts
          FROM (SELECT kafka_ts, ingested_at, unnest(data, recursive := true) FROM {bronze}))
    WHERE trade_id IS NOT NULL AND price IS NOT NULL)"""


def winners(trades: str, precedence: str, keys: str = "trade_id") -> str:
    """Build a subquery that deduplicates valid trades by key, keeping the row with the highest precedence."""
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in precedence.split(", "))
    return f"""(
    SELECT * FROM {trades} WHERE trade_id IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"""


def upsert_batches(batches: str) -> str:
    """Build a subquery for the contents of Silver after upserting ``batches``."""
    return f"""(
    WITH best AS {winners(batches, BY_BATCH)}
    SELECT {TRADE_COLUMNS}, event_ts::DATE AS event_date FROM best
    UNION ALL
    SELECT {TRADE_COLUMNS}, event_date FROM silver_trades ANTI JOIN best USING (trade_id))"""


BRONZE_TRADES = flatten_bronze("bronze_events")
DEDUPED_BRONZE_TRADES = winners(BRONZE_TRADES, BY_INGESTION)
DEDUPED_BATCH_TRADES = winners("trade_batches", BY_BATCH)


def revenue_per_minute(trades: str) -> str:
    return f"""
    SELECT symbol, date_trunc('minute', event_ts) AS minute, fsum(price * qty) AS notional_volume,
           count(*) AS trade_count, fsum(qty) AS total_qty
    FROM {trades} GROUP BY ALL"""


def symbol_metrics(trades: str) -> str:
    return f"""
    SELECT symbol, count(*) AS trade_count, fsum(price * qty) AS notional_volume, fsum(qty) AS total_qty,
           notional_volume / nullif(total_qty, 0) AS vwap,
           count(*) FILTER (side = 'buy') AS buy_count, count(*) FILTER (side = 'sell') AS sell_count,
           buy_count / nullif(sell_count, 0) AS buy_sell_ratio
    FROM {trades} GROUP BY symbol"""


def top_trades(trades: str) -> str:
    return f"""
    SELECT trade_id, symbol, side, price, qty, price * qty AS notional, event_ts
    FROM {trades} ORDER BY notional DESC NULLS LAST, trade_id LIMIT 100"""


def round_as_decimal(expr: str, scale: int) -> str:
    """Build an expression that casts a double to a decimal of 15 significant digits and rounds it to ``scale``."""
    return f"round(printf('%.15g', {expr})::DECIMAL(38, 20), {scale})::VARCHAR::DOUBLE"
