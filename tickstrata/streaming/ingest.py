"""Streaming jobs that ingest trades from the feed through the topic and Bronze into Silver."""

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickstrata.functions.time import MILLISECOND, MINUTE, to_micros, get_ordinal_range
from tickstrata.layers import feed, gold_updates, silver
from tickstrata.layers.bronze import Bronze, build_bronze_rows
from tickstrata.layers.gold import GOLD_TABLES, REVENUE, Gold
from tickstrata.layers.tape import Tape
from tickstrata.sources.topic import Topic
from tickstrata.streaming import runner
from tickstrata.streaming.runner import (
    INGEST_INTERVAL,
    MERGE_INTERVAL,
    NO_PAUSE,
    STREAM_BATCH,
    Progress,
)
from tickstrata.tables.table import Table

WATERMARK_DELAY = 2 * MINUTE

_MAX_EVENT_TIME_COLUMN = "event_time_front"


def start_publisher(
    frames: DataFrame, topic: Topic, checkpoint: str, interval: str | None = NO_PAUSE
) -> StreamingQuery:
    """Publish the trade events from a stream of feed frames, skipping all other frames."""
    return runner.start(
        topic.stream_writer(feed.to_trade_event_records(frames)), checkpoint, interval
    )


def start_bronze(
    records: DataFrame,
    bronze: Bronze,
    checkpoint: str,
    interval: str | None = INGEST_INTERVAL,
    extra_fields: StructType | None = None,
) -> StreamingQuery:
    """Append a stream of topic records to Bronze, exactly once and without a shuffle.

    To evolve the schema, restart the job with more ``extra_fields``. Existing files are not rewritten.
    """
    bronze_df = build_bronze_rows(records, extra_fields)
    bronze.admit(bronze_df.schema)
    writer = (
        bronze_df.writeStream.format("parquet")
        .partitionBy("ingest_date")
        .option("path", bronze.path)
    )
    return runner.start(writer, checkpoint, interval)


def start_silver(
    trades: DataFrame,
    table: Table,
    checkpoint: str,
    interval: str | None = MERGE_INTERVAL,
    precedence: Sequence[str] = silver.BY_INGESTION,
    *,
    gold: Gold | None = None,
    gold_tables: Collection[str] = GOLD_TABLES,
    tape: Tape | None = None,
) -> StreamingQuery:
    """Upsert a stream of flattened trades into Silver, no matter how late they arrive.

    The result is independent of batch boundaries, ordering and replays. Trades are deduplicated against the
    table itself, so there is no streaming state that could exhaust executor memory.

    If ``gold`` is given, its ``gold_tables`` are updated after every micro-batch: duplicates count once, and a
    correction retracts the trade's previous contribution regardless of its age. If ``tape`` is given, new trades
    are appended to it.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver.upsert_latest(table, batch_df, precedence, batch_id)
        if gold is not None:
            gold_updates.update(table, gold, gold_tables)
        if tape is not None:
            tape.extend(table)

    tables_to_compact = [table] if gold is None else [table, gold.tables[REVENUE]]
    return runner.start_foreach_batch(
        trades, upsert_batch, tables_to_compact, checkpoint, interval
    )


def start_silver_dropping_late(
    trades: DataFrame,
    table: Table,
    checkpoint: str,
    interval: str | None = MERGE_INTERVAL,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Upsert a stream of flattened trades, dropping those that are ``delay`` or more behind the maximum event
    time of earlier batches. Trades with a null event time are kept.

    Spark's built-in watermark drops rows only in operators that would also discard corrections, so the maximum
    event time is committed as a table property instead. As in Spark, the watermark is truncated to milliseconds.
    """

    def upsert_batch(batch_df: DataFrame, progress: Progress) -> None:
        event_times = list(get_ordinal_range(batch_df, "event_ts") or ())
        previous_max = table.head().properties.get(_MAX_EVENT_TIME_COLUMN)
        if previous_max is not None:
            event_times.append(previous_max)
            watermark = (
                previous_max - previous_max % to_micros(MILLISECOND) - to_micros(delay)
            )
            batch_df = batch_df.filter(
                isnull("event_ts") | (unix_micros("event_ts") > watermark)
            )
        silver.merge(
            table,
            batch_df,
            progress[STREAM_BATCH],
            progress | {_MAX_EVENT_TIME_COLUMN: max(event_times, default=None)},
        )

    return runner.start_exactly_once(
        trades.filter(silver.IS_VALID), upsert_batch, table, checkpoint, interval
    )
