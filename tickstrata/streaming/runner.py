"""Helpers for starting streaming queries.

Every job takes an ``interval``: a trigger interval such as ``"20 seconds"`` to run until stopped, or ONCE to
process all available data and then stop.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickstrata.errors import ConcurrentWriteError
from tickstrata.tables.commits import size_of
from tickstrata.tables.table import Table

ONCE = None
NO_PAUSE = "0 seconds"
INGEST_INTERVAL = "10 seconds"
MERGE_INTERVAL = "20 seconds"

STATE_PARTITIONS = 4

# A stream compacts its output table once the changes that must be merged on read reach either threshold.
MAX_PENDING_CHANGES = 200
MAX_PENDING_BYTES = 256 << 30

STREAM_ID = "stream_id"
STREAM_BATCH = "stream_batch"

Progress = dict[str, Any]


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that saves its progress in ``checkpoint`` and resumes from there."""
    trigger = (
        {"availableNow": True} if interval is ONCE else {"processingTime": interval}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def create_stateful_session(
    spark: SparkSession, state_partitions: int = STATE_PARTITIONS
) -> SparkSession:
    """Create a session with the given number of state store partitions. The number is fixed once checkpointed.

    By default a stream has one state store per shuffle partition, and each writes files in every micro-batch.
    That is unnecessary overhead for totals that are already aggregated before the shuffle.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], Any],
    tables: Sequence[Table],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Process each micro-batch with an idempotent handler that writes to ``tables``, and compact them as needed."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, batch_id)
        for table in tables:
            changes = table.head().changes
            if (
                len(changes) >= MAX_PENDING_CHANGES
                or size_of(changes) >= MAX_PENDING_BYTES
            ):
                # A conflict with a concurrent compaction job is safe to ignore: it has done the same work.
                with suppress(ConcurrentWriteError):
                    table.compact()

    return start(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def start_exactly_once(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Progress], Any],
    table: Table,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Process each micro-batch exactly once with a non-idempotent handler, such as one that increments totals.

    The handler receives the stream's progress and must commit it as table properties along with its rows, so
    that a batch replayed after a crash is detected and skipped. A stream with a different checkpoint is
    rejected because it would double-count the input.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        properties = table.head().properties
        if properties.get(STREAM_ID, stream_id) != stream_id:
            raise RuntimeError(
                f"{table.path} was filled under another checkpoint; start with a new table"
            )
        if batch_id > properties.get(STREAM_BATCH, -1):
            batch_handler(batch_df, {STREAM_ID: stream_id, STREAM_BATCH: batch_id})

    return start_foreach_batch(stream, process_batch, [table], checkpoint, interval)
