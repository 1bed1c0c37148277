"""Feed-to-Bronze plans: publishing, topic inspection, streaming ingestion, restart checks and reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tickstrata.functions.wire import MINIMAL_ENTRY_SCHEMA, with_parsed_message
from tickstrata.lakehouse import Lakehouse
from tickstrata.layers import bronze, feed
from tickstrata.plans import common_sql as sql
from tickstrata.plans.inputs import (
    open_topic,
    read_with_inferred_schema,
    read_table,
    stream_table,
)
from tickstrata.schemas import LONG, struct
from tickstrata.session import create_small_dataframe
from tickstrata.sources.replay import Replay
from tickstrata.sources.scratch import materialize_measured, scratch_folder
from tickstrata.sources.topic import FolderTopic
from tickstrata.streaming.ingest import start_bronze
from tickstrata.streaming.runner import ONCE

log = logging.getLogger(__name__)


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's trade events into a topic and return the published messages.

    Heartbeats, book updates and malformed frames are skipped. The raw payload is preserved, so fields that are not
    yet parsed still reach Bronze.
    """
    lake = Lakehouse.in_scratch(spark)
    lake.start_publisher(
        stream_table(spark, data_dir, "feed_frames"), ONCE
    ).awaitTermination()
    return with_parsed_message(
        lake.topic.read(spark), "payload", MINIMAL_ENTRY_SCHEMA
    ).selectExpr(
        "log_offset AS frame_id",
        "message.type",
        "nvl(array_size(message.data), 0) AS entry_count",
        "string(payload) AS message",
    )


FEED_PUBLISH_SQL = f"""
SELECT frame_id, doc ->> '$.type' AS type, coalesce(len(entries), 0)::INT AS entry_count, payload AS message
FROM {sql.PARSED_FRAMES} WHERE {sql.IS_TRADE_EVENT}"""


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine frames skipped by the publisher with a rejection reason, to help detect feed changes."""
    rejected_frames = feed.get_rejected_frames(
        read_table(spark, data_dir, "feed_frames")
    )
    return Lakehouse.in_scratch(spark).quarantine("feed", rejected_frames)


FEED_REJECTS_SQL = f"""
SELECT frame_id, received_at,
       CASE WHEN doc IS NULL THEN 'not_json_object' WHEN (doc ->> '$.channel') IS NULL THEN 'no_channel'
            WHEN (doc ->> '$.channel') != 'trade' THEN 'other_channel' ELSE 'other_type' END AS reason,
       payload
FROM {sql.PARSED_FRAMES} WHERE ({sql.IS_TRADE_EVENT}) IS NOT TRUE"""


def topic_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol, price and quantity of each trade in the topic and log the count, to verify publishing."""
    records = read_table(spark, data_dir, "topic_records")
    trades, trade_count = materialize_measured(feed.preview_trades(records), count("*"))
    log.info("the topic holds %d trades", trade_count)
    return trades


def silver_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every Silver trade as a wire message for a replay, and read the messages back."""
    topic = FolderTopic(scratch_folder(spark))
    topic.write(feed.to_replay_records(read_table(spark, data_dir, "silver_trades")))
    return (
        with_parsed_message(topic.read(spark), "payload")
        .selectExpr("inline(message.data)", "string(payload) AS message")
        .selectExpr(
            "trade_id",
            "symbol",
            "price",
            "qty",
            "ord_type",
            "side",
            "timestamp AS timestamp_text",
            "message",
        )
    )


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an append-only Bronze table of raw messages and their parsed envelopes.

    Malformed and duplicate messages are retained, so downstream layers can be rebuilt after topic retention expires.
    """
    lake = Lakehouse.in_scratch(spark, topic=open_topic(spark, data_dir))
    lake.start_bronze(ONCE).awaitTermination()
    return lake.bronze.read().selectExpr(
        "json_str", "kafka_ts", "channel", "type", "data"
    )


BRONZE_INGEST_STREAM_SQL = f"""
SELECT decode(payload) AS json_str, kafka_ts, doc ->> '$.channel' AS channel, doc ->> '$.type' AS type,
       list_transform(entries, lambda entry: if(json_type(entry) = 'OBJECT', {sql.TYPED_ENTRY}, NULL)) AS data
FROM {sql.PARSED_RECORDS}"""


def _build_topic_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.in_halves(read_table(spark, data_dir, "topic_records"), "kafka_ts")


def bronze_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check checkpoint recovery by running the Bronze job on half the topic, the full topic, then no new data.

    Returns the table's metrics after each run, which show that every record was ingested exactly once.
    """
    lake = Lakehouse.in_scratch(spark)
    replay = _build_topic_replay(spark, data_dir)
    report, previous_rows = [], 0
    for run in (1, 2, 3):
        replay.release(run)
        start_bronze(
            replay.stream, lake.bronze, lake.checkpoint("bronze"), ONCE
        ).awaitTermination()
        metric_exprs = [
            "count(*)",
            "nvl(sum(array_size(data)), 0)",
            "unix_micros(max(kafka_ts))",
        ]
        total_rows, total_entries, latest_kafka_ts = (
            lake.bronze.read().selectExpr(*metric_exprs).first()
        )
        report.append(
            (
                run,
                total_rows - previous_rows,
                total_rows,
                total_entries,
                latest_kafka_ts,
            )
        )
        previous_rows = total_rows
    schema = "run int, appended_rows long, total_rows long, total_entries long, latest_kafka_ts timestamp"
    return create_small_dataframe(spark, report, schema)


_RECORDS_BY_RUN = f"""(
    SELECT *, if(2 * epoch_us(kafka_ts) <= min(epoch_us(kafka_ts)) OVER () + max(epoch_us(kafka_ts)) OVER (), 1, 2)
              AS first_run
    FROM {sql.PARSED_RECORDS})"""

BRONZE_RESTART_RESUME_SQL = f"""
SELECT run::INT AS run, count(*) FILTER (first_run = run) AS appended_rows, count(first_run) AS total_rows,
       coalesce(sum(len(entries)), 0)::BIGINT AS total_entries, max(kafka_ts) AS latest_kafka_ts
FROM range(1, 4) runs(run) LEFT JOIN {_RECORDS_BY_RUN} ON first_run <= run GROUP BY run"""


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the Bronze job halfway with a new ``seq_no`` field, and read all rows with the evolved schema."""
    lake = Lakehouse.in_scratch(spark)
    replay = _build_topic_replay(spark, data_dir)
    for run, extra_fields in ((1, None), (2, struct(seq_no=LONG))):
        replay.release(run)
        start_bronze(
            replay.stream, lake.bronze, lake.checkpoint("bronze"), ONCE, extra_fields
        ).awaitTermination()
    return lake.bronze.read().selectExpr(
        "log_partition",
        "log_offset",
        "kafka_ts",
        "channel",
        "type",
        "array_size(data) AS entry_count",
        "seq_no",
    )


BRONZE_SCHEMA_EVOLUTION_SQL = f"""
SELECT log_partition, log_offset, kafka_ts, doc ->> '$.channel' AS channel, doc ->> '$.type' AS type,
       len(entries)::INT AS entry_count,
       if(first_run = 2 AND json_type(doc, '$.seq_no') IN ('BIGINT', 'UBIGINT'), doc ->> '$.seq_no', NULL)::BIGINT
           AS seq_no
FROM {_RECORDS_BY_RUN}"""


def bronze_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three sample Bronze rows with the table's row count and column names, and log the full schema."""
    bronze_df = read_with_inferred_schema(spark, data_dir, "bronze_events")
    log.info("Bronze schema:\n%s", bronze_df.schema.treeString())
    return bronze.sample_report(bronze_df)


def bronze_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten Bronze appends with cumulative row counts, to check that ingestion is keeping up."""
    return bronze.get_append_history(read_table(spark, data_dir, "bronze_events"))


BRONZE_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY ingested_at) - 1 AS version, ingested_at AS committed_at, 'append' AS operation,
       count(*) AS rows_added, (sum(count(*)) OVER (ORDER BY ingested_at))::BIGINT AS total_rows
FROM bronze_events GROUP BY ingested_at ORDER BY version DESC LIMIT 10"""
