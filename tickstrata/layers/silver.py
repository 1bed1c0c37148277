"""Silver layer: typed, deduplicated trades, maintained by upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, lit, struct, when

from tickstrata.functions.time import parse_iso_timestamp, get_ordinal_range, utc_date
from tickstrata.operators.keyed import greatest_per_key, null_safe_join
from tickstrata.schemas import TRADE
from tickstrata.session import cached
from tickstrata.sources.scratch import materialize
from tickstrata.tables.commits import Commit, Layout
from tickstrata.tables.table import Properties, Table

TRADE_KEY = ("trade_id",)
SYMBOL_KEY = ("trade_id", "symbol")

IS_VALID = "trade_id IS NOT NULL AND price IS NOT NULL"

# Trade attributes reported by the exchange, excluding ingestion metadata.
TRADE_VALUE_COLUMNS = ("symbol", "price", "qty", "ord_type", "side", "event_ts")

# Deduplication precedence: keep the record that sorts highest by these columns. Arrival order comes
# first; the value columns are only tie-breakers, so the result never depends on partitioning.
BY_LOG_TIME = ("kafka_ts", "event_ts", "price", "qty", "symbol", "side", "ord_type")
BY_INGESTION = ("ingested_at", *BY_LOG_TIME)
BY_BATCH = ("batch_id", *BY_INGESTION)


def silver_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str] = TRADE_KEY,
    precedence: Sequence[str] = BY_INGESTION,
) -> Table:
    """Return the Silver table at ``path``. Use SYMBOL_KEY if trade IDs are only unique within a symbol."""
    return Table(
        spark, path, Layout(tuple(keys), date_column="event_date", clock=precedence[0])
    )


def flatten(bronze: DataFrame) -> DataFrame:
    """Return one typed row per Bronze entry that has a trade ID and a price. Supports batch and streaming input."""
    return (
        bronze.selectExpr("kafka_ts", "ingested_at", "explode(data) AS entry")
        .selectExpr("kafka_ts", "ingested_at", "entry.*")
        .filter(IS_VALID)
        .withColumn("event_ts", parse_iso_timestamp("timestamp"))
        .selectExpr(*TRADE.names)
    )


def get_rejected_entries(bronze: DataFrame) -> DataFrame:
    """Return the Bronze messages and entries that fail Silver validation, with the rejection reason."""
    reason_expr = """CASE
        WHEN position IS NULL THEN 'no_entries'
        WHEN entry.trade_id IS NULL THEN 'null_trade_id'
        ELSE 'null_price'
    END AS reason"""
    return (
        bronze.selectExpr(
            "kafka_ts",
            "ingested_at",
            "json_str",
            "posexplode_outer(data) AS (position, entry)",
        )
        .filter("entry.trade_id IS NULL OR entry.price IS NULL")
        .selectExpr(
            "kafka_ts",
            "ingested_at",
            "position",
            reason_expr,
            "entry.trade_id",
            "entry.symbol",
            "json_str",
        )
    )


def join_subscriptions(trades: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Filter trades to subscribed symbols and add their base and quote assets."""
    return trades.join(subscriptions, "symbol").select(
        *trades.columns, "base_asset", "quote_asset"
    )


def winners(
    trades: DataFrame,
    keys: Sequence[str] = TRADE_KEY,
    precedence: Sequence[str] = BY_BATCH,
) -> DataFrame:
    """Deduplicate valid trades, keeping the highest-precedence record for each key.

    Precedence columns missing from the input are ignored. All remaining columns act as final tie-breakers.
    """
    order_columns = [name for name in precedence if name in trades.columns]
    tie_breakers = [name for name in trades.columns if name not in order_columns]
    return greatest_per_key(
        trades.filter(IS_VALID),
        keys,
        [name for name in order_columns + tie_breakers if name not in keys],
    )


def with_derived_columns(trades: DataFrame) -> DataFrame:
    """Set ``event_date`` and ``silver_processed_at``, which are derived on every write."""
    return trades.withColumns(
        {"event_date": utc_date("event_ts"), "silver_processed_at": current_timestamp()}
    )


def merge(
    table: Table,
    trades: DataFrame,
    batch_id: int | None = None,
    properties: Properties | None = None,
) -> Commit:
    """Deduplicate and upsert a batch. Matches are overwritten regardless of timestamps, so the table isn't read."""
    return table.upsert(
        with_derived_columns(winners(trades, table.head().layout.keys)),
        properties,
        batch_id,
    )


def merge_batches(table: Table, batches: DataFrame) -> Commit:
    """Upsert each ``batch_id`` as a separate commit, in ascending order. Batches with no valid rows are skipped."""
    keys = (*table.head().layout.keys, "batch_id")
    return table.upsert_batches(
        with_derived_columns(winners(batches, keys)), "batch_id"
    )


def upsert_latest(
    table: Table,
    trades: DataFrame,
    precedence: Sequence[str] = BY_INGESTION,
    batch_id: int | None = None,
) -> Commit:
    """Upsert only new or higher-precedence records, so batches can be replayed or arrive out of order.

    A stored row can take precedence only if it arrived no earlier than the batch's oldest row. When batches arrive
    in order, the commit metadata rules this out and the table isn't read at all.
    """
    layout = table.head().layout
    if layout.clock != precedence[0]:
        raise ValueError(
            f"{table.path} tracks arrival by {layout.clock}, not by {precedence[0]}"
        )
    if not table.exists():
        return table.upsert(
            with_derived_columns(winners(trades, layout.keys, precedence)),
            batch_id=batch_id,
        )
    with cached(trades) as batch_df:
        arrival_range = get_ordinal_range(batch_df, layout.clock)
        stored_df = (
            table.snapshot().lookup_since(batch_df, arrival_range[0])
            if arrival_range
            else None
        )
        candidates_df = batch_df.withColumn("_is_stored", lit(False))
        if stored_df is not None:
            candidates_df = candidates_df.unionByName(
                stored_df.withColumn("_is_stored", lit(True)), allowMissingColumns=True
            )
        latest_df = winners(
            candidates_df.select(*batch_df.columns, "_is_stored"),
            layout.keys,
            [*precedence, "_is_stored"],
        )
        return table.upsert(
            with_derived_columns(latest_df.filter("NOT _is_stored").drop("_is_stored")),
            batch_id=batch_id,
        )


def backfill(table: Table, bronze: DataFrame) -> DataFrame:
    """Merge all of Bronze in one commit, updating a stored trade only if the new record was ingested later.

    Returns the resulting Silver row for each Bronze trade, with its ``action``: inserted, updated or kept.
    """
    keys = table.head().layout.keys
    trade_struct = struct(*TRADE.names)
    deduped_df = materialize(winners(flatten(bronze), keys))
    stored_df = (
        table.snapshot().lookup(deduped_df) if table.exists() else deduped_df.limit(0)
    )
    action_expr = """CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN ingested_at > stored.ingested_at THEN 'updated'
        ELSE 'kept'
    END"""
    merged_df = materialize(
        null_safe_join(
            deduped_df,
            stored_df.select(*keys, trade_struct.alias("stored")),
            keys,
            "left",
        )
        .withColumn("action", expr(action_expr))
        .withColumn(
            "held", when(col("action") == "kept", col("stored")).otherwise(trade_struct)
        )
        .select("held.*", "action")
    )
    table.upsert(
        with_derived_columns(merged_df.filter("action != 'kept'").drop("action"))
    )
    return merged_df
