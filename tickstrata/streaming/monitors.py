"""Streaming jobs that monitor the pipeline: Bronze data quality and feed-to-topic delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import (
    MINUTE,
    floor_time,
    to_micros,
    parse_iso_timestamp,
    get_ordinal_range,
    utc_date,
)
from tickstrata.functions.wire import IS_TRADE_EVENT, with_parsed_message
from tickstrata.operators.keyed import null_safe_join
from tickstrata.operators.ordered import WindowAggregate, with_range_aggregates
from tickstrata.schemas import INSTANT, LONG, struct
from tickstrata.streaming.runner import MERGE_INTERVAL, start_foreach_batch
from tickstrata.tables.commits import Layout
from tickstrata.tables.table import Table

_QUALITY_COUNTS = {
    "message_count": "count_if(nvl(position, 0) = 0)",
    "empty_count": "count_if(position IS NULL)",
    "entry_count": "count(position)",
    "rejected_count": "count_if(position IS NOT NULL AND NOT is_valid)",
    "bad_symbol_count": "count_if(is_valid AND is_subscribed IS NULL)",
    "bad_side_count": "count_if(is_valid AND side NOT IN ('buy', 'sell'))",
    "bad_time_count": "count_if(is_valid AND event_ts IS NULL)",
}
QUALITY = struct(minute=INSTANT, **dict.fromkeys(_QUALITY_COUNTS, LONG))
DELIVERY_AUDIT = struct(
    frame_id=LONG,
    trade_id=LONG,
    received_at=INSTANT,
    match_count=LONG,
    first_kafka_ts=INSTANT,
)


def compute_quality_per_minute(
    bronze: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Count empty messages, rejected entries and invalid values per minute of ``kafka_ts``, in a batch or stream."""
    derived_columns = alias_columns(
        minute=floor_time("kafka_ts", MINUTE),
        event_ts=parse_iso_timestamp("entry.timestamp"),
        is_valid="entry.trade_id IS NOT NULL AND entry.price IS NOT NULL",
    )
    return (
        bronze.selectExpr("kafka_ts", "posexplode_outer(data) AS (position, entry)")
        .select("position", "entry.symbol", "entry.side", *derived_columns)
        .join(
            subscriptions.selectExpr("symbol", "true AS is_subscribed"),
            "symbol",
            "left",
        )
        .groupBy("minute")
        .agg(*alias_columns(**_QUALITY_COUNTS))
    )


def start_quality_monitor(
    bronze: DataFrame,
    subscriptions: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = MERGE_INTERVAL,
) -> StreamingQuery:
    """Upsert the output of ``compute_quality_per_minute`` into a table.

    The state is one small row per minute, so use a session from ``create_stateful_session``.
    """
    table = Table(bronze.sparkSession, path, Layout(keys=("minute",)))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id=batch_id)

    return start_foreach_batch(
        compute_quality_per_minute(bronze, subscriptions),
        upsert_batch,
        [table],
        checkpoint,
        interval,
    )


def _union_trade_events(frames: DataFrame, records: DataFrame) -> DataFrame:
    """Union both streams into one row per trade event and distinct trade id. Frames have a null ``log_partition``."""
    feed_events = frames.select(
        alias_columns(
            number="frame_id",
            log_partition="bigint(NULL)",
            seen_at="received_at",
            text="payload",
        )
    )
    topic_events = records.select(
        alias_columns(
            number="log_offset",
            log_partition="log_partition",
            seen_at="kafka_ts",
            text="string(payload)",
        )
    )
    return (
        with_parsed_message(
            feed_events.union(topic_events), "text", struct(trade_id=LONG)
        )
        .filter(IS_TRADE_EVENT)
        .withColumn("trade_id", explode(array_distinct("message.data.trade_id")))
        .filter("trade_id IS NOT NULL")
        .select(
            "trade_id",
            "number",
            "log_partition",
            "seen_at",
            utc_date("seen_at").alias("day"),
        )
    )


def start_delivery_audit(
    frames: DataFrame,
    records: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = MERGE_INTERVAL,
    tolerance: timedelta = 2 * MINUTE,
) -> StreamingQuery:
    """For each trade in each frame, count the matching topic records within ``tolerance`` of the frame.

    A stream-stream outer join would have to drop late rows and delay the latest results. Instead, both streams
    are written to an event table (``sightings``), and each micro-batch re-audits the frames that match its trade
    ids and time range. Matches are counted with running totals, so a heavily duplicated id cannot cause a join
    explosion.
    """
    spark = frames.sparkSession
    tolerance_us = to_micros(tolerance)
    audit_table = Table(spark, path, Layout(("frame_id", "trade_id"), "day"))
    event_table = Table(
        spark,
        f"{path}/sightings",
        Layout(("trade_id", "number", "log_partition"), "day", "seen_at"),
    )

    def audit_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_commit = event_table.head()
        commit = event_table.upsert(batch_df, batch_id=batch_id)
        if commit.version == previous_commit.version:
            return
        new_events = event_table.merged_rows([commit])
        seen_at_us = unix_micros("seen_at")
        min_us, max_us = get_ordinal_range(new_events, "seen_at")
        related_events = new_events
        if previous_commit.version >= 0:
            events_in_range = (
                event_table.snapshot(commit.version)
                .since(min_us - 2 * tolerance_us)
                .filter(seen_at_us <= max_us + 2 * tolerance_us)
            )
            related_events = null_safe_join(
                events_in_range,
                new_events.select("trade_id").distinct(),
                ["trade_id"],
                "semi",
            )
        audit_df = with_range_aggregates(
            related_events,
            ["trade_id"],
            "seen_at",
            "number",
            {
                "matches": WindowAggregate(F.sum, lit(1)),
                "first_kafka_ts": WindowAggregate(F.min, col("seen_at")),
            },
            before=tolerance,
            after=tolerance,
            asks=isnull("log_partition")
            & seen_at_us.between(min_us - tolerance_us, max_us + tolerance_us),
            counts=isnotnull("log_partition"),
        )
        output_columns = alias_columns(
            frame_id="number",
            trade_id="trade_id",
            received_at="seen_at",
            match_count="nvl(matches, 0)",
        )
        audit_table.upsert(
            audit_df.select(*output_columns, "first_kafka_ts", "day"), batch_id=batch_id
        )

    return start_foreach_batch(
        _union_trade_events(frames, records),
        audit_batch,
        [event_table, audit_table],
        checkpoint,
        interval,
    )
