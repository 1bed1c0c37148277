"""Plans for the Silver layer: streaming upserts, merges, recovery, time travel, partitioning and reports."""

import logging
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickstrata.lakehouse import Lakehouse
from tickstrata.layers import repair, silver, silver_reports
from tickstrata.layers.maintenance import count_small_file_tasks
from tickstrata.layers.tape import TAPE_SCHEMA
from tickstrata.plans import common_sql as sql
from tickstrata.plans.inputs import (
    open_topic,
    read_with_inferred_schema,
    read_table,
    stream_table,
)
from tickstrata.schemas import BATCHED_TRADE, LONG, SILVER, TRADE, struct, merge_schemas
from tickstrata.session import run_concurrently
from tickstrata.sources.replay import Replay
from tickstrata.sources.scratch import materialize, scratch_folder
from tickstrata.streaming.ingest import WATERMARK_DELAY, start_silver
from tickstrata.streaming.runner import NO_PAUSE, ONCE, start, start_foreach_batch
from tickstrata.tables.table import Table

log = logging.getLogger(__name__)

_PROCESSED_AT_COLUMN = "silver_processed_at"


def _create_silver_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a scratch Silver table with the ``silver_trades`` input as version 0."""
    table = silver.silver_table(spark, scratch_folder(spark))
    table.replace(read_table(spark, data_dir, "silver_trades"))
    return table


def _create_merged_silver_table(spark: SparkSession, data_dir: str) -> Table:
    table = _create_silver_table(spark, data_dir)
    silver.merge_batches(table, read_table(spark, data_dir, "trade_batches"))
    return table


def silver_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into a typed Silver table, upserting the latest record for each trade.

    The feed contains duplicates and corrections, so only this table can be aggregated without double counting.
    """
    lake = Lakehouse.in_scratch(spark, precedence=silver.BY_INGESTION)
    trades = silver.flatten(stream_table(spark, data_dir, "bronze_events"))
    lake.start_silver(ONCE, trades).awaitTermination()
    return lake.trades().drop(_PROCESSED_AT_COLUMN)


SILVER_UPSERT_STREAM_SQL = (
    f"SELECT *, event_ts::DATE AS event_date FROM {sql.DEDUPED_BRONZE_TRADES}"
)


def topic_to_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Bronze and Silver streams in sequence, from raw topic bytes to one row per trade."""
    lake = Lakehouse.in_scratch(spark, topic=open_topic(spark, data_dir))
    lake.start_bronze(ONCE).awaitTermination()
    lake.start_silver(ONCE).awaitTermination()
    return lake.trades().drop("ingested_at", _PROCESSED_AT_COLUMN)


_TOPIC_AS_BRONZE = f"""(
    SELECT kafka_ts, NULL AS ingested_at, list_transform(entries, lambda entry: {sql.TYPED_ENTRY}) AS data
    FROM {sql.PARSED_RECORDS})"""

TOPIC_TO_SILVER_STREAM_SQL = f"""
SELECT * EXCLUDE ingested_at, event_ts::DATE AS event_date
FROM {sql.winners(sql.flatten_bronze(_TOPIC_AS_BRONZE), sql.BY_LOG_TIME)}"""


def silver_merge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches of new, duplicate and corrected trades into an existing Silver table, one commit per batch."""
    return (
        _create_merged_silver_table(spark, data_dir).read().drop(_PROCESSED_AT_COLUMN)
    )


SILVER_MERGE_BATCHES_SQL = f"SELECT * FROM {sql.upsert_batches('trade_batches')}"


def silver_concurrent_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batches while a second writer compacts Silver, and return the final table.

    The compaction commits last from a stale snapshot, so the concurrent merges must take precedence over its files
    to avoid lost updates.
    """
    table = silver.silver_table(spark, scratch_folder(spark))
    trades = read_table(spark, data_dir, "silver_trades")
    table.replace(trades.repartition(count_small_file_tasks(trades), "trade_id"))
    batches = read_table(spark, data_dir, "trade_batches").withColumn(
        "won_in", col("batch_id")
    )
    compactor = Table(spark, table.path)
    commit_compaction, _ = run_concurrently(
        spark,
        partial(compactor.rewrite, compactor.snapshot()),
        partial(silver.merge_batches, table, batches),
    )
    commit_compaction()
    compactor.compact()
    return (
        table.read()
        .to(merge_schemas(SILVER, struct(won_in=LONG)))
        .withColumnRenamed("won_in", "batch_id")
        .drop(_PROCESSED_AT_COLUMN)
    )


SILVER_CONCURRENT_COMPACTION_SQL = f"""
SELECT held.*, batch_id FROM {sql.upsert_batches("trade_batches")} held LEFT JOIN {sql.DEDUPED_BATCH_TRADES} USING (trade_id)"""


def silver_new_trade_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batches into Silver, append each trade's first stored version to the tape, and consume the tape.

    The live market jobs read the tape because it never contains duplicates or corrections.
    """
    lake = Lakehouse.in_scratch(spark, precedence=silver.BY_BATCH)
    lake.silver.replace(read_table(spark, data_dir, "silver_trades").to(TAPE_SCHEMA))
    lake.tape.extend(lake.silver)
    replay = Replay(read_table(spark, data_dir, "trade_batches"), col("batch_id"))
    replay.play(lake.start_silver(NO_PAUSE, replay.stream, with_tape=True))
    output_path = f"{lake.paths['live']}/follower"
    writer = (
        lake.tape.read_stream()
        .writeStream.format("parquet")
        .option("path", output_path)
    )
    start(writer, lake.checkpoint("follower"), ONCE).awaitTermination()
    return (
        spark.read.schema(TAPE_SCHEMA).parquet(output_path).drop(_PROCESSED_AT_COLUMN)
    )


SILVER_NEW_TRADE_TAPE_SQL = f"""
SELECT {sql.TRADE_COLUMNS}, event_date, NULL::BIGINT AS batch_id FROM silver_trades
UNION ALL
SELECT {sql.TRADE_COLUMNS}, event_ts::DATE, batch_id
FROM {sql.winners("trade_batches", sql.BY_BATCH, "trade_id, batch_id")} ANTI JOIN silver_trades USING (trade_id)
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY trade_id)"""


class PlannedCrash(Exception):
    """Raised to fail a streaming query when testing crash recovery."""


def silver_crash_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between a write and its checkpoint, resume, then replay everything with a new checkpoint.

    Returns the final table, which matches the result of a single uninterrupted run.
    """
    lake = Lakehouse.in_scratch(spark, precedence=silver.BY_BATCH)
    replay = Replay.in_halves(read_table(spark, data_dir, "trade_batches"), "batch_id")

    def merge_and_crash(batch_df: DataFrame, batch_id: int) -> None:
        silver.upsert_latest(lake.silver, batch_df, lake.precedence, batch_id)
        raise PlannedCrash

    original_checkpoint = lake.checkpoint("silver")
    new_checkpoint = lake.checkpoint("silver_from_scratch")
    replay.release(1)
    try:
        start_foreach_batch(
            replay.stream, merge_and_crash, [lake.silver], original_checkpoint, ONCE
        ).awaitTermination()
    except StreamingQueryException as error:
        if PlannedCrash.__name__ not in str(error):
            raise
    replay.release(2)
    for checkpoint in (original_checkpoint, new_checkpoint):
        start_silver(
            replay.stream, lake.silver, checkpoint, ONCE, lake.precedence
        ).awaitTermination()
    return lake.trades().drop(_PROCESSED_AT_COLUMN)


SILVER_CRASH_REPLAY_SQL = f"SELECT {sql.TRADE_COLUMNS}, event_ts::DATE AS event_date FROM {sql.DEDUPED_BATCH_TRADES}"


def stream_late_drop(
    spark: SparkSession, data_dir: str, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Stream the batches into Silver one at a time, using a watermark to drop late-arriving trades."""
    lake = Lakehouse.in_scratch(spark)
    replay = Replay(read_table(spark, data_dir, "trade_batches"), col("batch_id"))
    replay.play(lake.start_silver_dropping_late(replay.stream, delay, NO_PAUSE))
    return lake.silver.read_or_empty(merge_schemas(TRADE, BATCHED_TRADE))


STREAM_LATE_DROP_SQL = f"""
WITH valid AS (SELECT * FROM trade_batches WHERE trade_id IS NOT NULL AND price IS NOT NULL),
marks AS (
    SELECT batch_id, date_trunc('millisecond', max(max(event_ts)) OVER (
               ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - INTERVAL 2 MINUTE AS watermark
    FROM valid GROUP BY batch_id),
kept AS (SELECT * FROM valid JOIN marks USING (batch_id) WHERE (event_ts <= watermark) IS NOT TRUE)
SELECT {sql.TRADE_COLUMNS}, batch_id FROM {sql.winners("kept", sql.BY_BATCH)}"""


def silver_upsert_by_symbol(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = silver.SYMBOL_KEY
) -> DataFrame:
    """Upsert the batches by symbol and trade id, so that symbols which share an id don't overwrite each other."""
    table = silver.silver_table(spark, scratch_folder(spark), keys)
    silver.merge_batches(table, read_table(spark, data_dir, "trade_batches"))
    return silver_reports.with_symbols_per_id(table.read_or_empty(TRADE))


SILVER_UPSERT_BY_SYMBOL_SQL = f"""
SELECT {sql.TRADE_COLUMNS}, count(*) OVER (PARTITION BY trade_id) AS symbols_with_id
FROM {sql.winners("trade_batches", sql.BY_BATCH, "symbol, trade_id")}"""


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a source that adds one column and omits another, evolving the schema and keeping the omitted values."""
    table = _create_silver_table(spark, data_dir)
    source_df = read_with_inferred_schema(spark, data_dir, "evolved_trades")
    silver.merge(table, source_df)
    return (
        table.read()
        .to(merge_schemas(SILVER, source_df.schema))
        .drop(_PROCESSED_AT_COLUMN)
    )


SILVER_SCHEMA_EVOLUTION_SQL = f"""
WITH best AS {sql.winners("evolved_trades", sql.BY_INGESTION.replace("ord_type", "fee"))}
SELECT {sql.TRADE_COLUMNS}, event_date, NULL::DOUBLE AS fee FROM silver_trades ANTI JOIN best USING (trade_id)
UNION ALL BY NAME
SELECT best.*, kept.ord_type, best.event_ts::DATE AS event_date
FROM best LEFT JOIN silver_trades kept USING (trade_id)"""


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Silver from Bronze without overwriting newer records, and return the action taken for each trade."""
    return silver.backfill(
        _create_silver_table(spark, data_dir),
        read_table(spark, data_dir, "bronze_events"),
    )


SILVER_BACKFILL_SQL = f"""
WITH best AS {sql.DEDUPED_BRONZE_TRADES}, held AS (SELECT {sql.TRADE_COLUMNS} FROM silver_trades)
SELECT best.*, if(held.trade_id IS NULL, 'inserted', 'updated') AS action
FROM best LEFT JOIN held ON best.trade_id = held.trade_id WHERE (best.ingested_at <= held.ingested_at) IS NOT TRUE
UNION ALL
SELECT held.*, 'kept' FROM best JOIN held ON best.trade_id = held.trade_id AND best.ingested_at <= held.ingested_at"""


def bronze_reparse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from Bronze, repair it by reparsing the raw messages, and return the inserted or updated trades.

    The Bronze job parses quoted numbers as null, so affected trades lose their quantity or never reach Silver.
    """
    table = silver.silver_table(spark, scratch_folder(spark))
    bronze = read_table(spark, data_dir, "bronze_events")
    silver.merge(table, silver.flatten(bronze))
    return repair.repair(table, bronze)


def _cast_quoted_number(field: str, pattern: str, sql_type: str) -> str:
    field_expr = f"(entry ->> '$.{field}')"
    return f"try_cast(if(regexp_full_match({field_expr}, '{pattern}'), {field_expr}, NULL) AS {sql_type})"


_INTEGER_PATTERN = "-?(0|[1-9][0-9]*)"
_NUMBER_PATTERN = f"{_INTEGER_PATTERN}([.][0-9]+)?([eE][+-]?[0-9]+)?"
_REPARSED_BRONZE = f"""(
    SELECT kafka_ts, ingested_at, list_transform(entries, lambda entry: struct_update({sql.TYPED_ENTRY},
               price := {_cast_quoted_number("price", _NUMBER_PATTERN, "DOUBLE")}, qty := {_cast_quoted_number("qty", _NUMBER_PATTERN, "DOUBLE")},
               trade_id := {_cast_quoted_number("trade_id", _INTEGER_PATTERN, "BIGINT")})) AS data
    FROM {sql.messages("bronze_events", "json_str")})"""

BRONZE_REPARSE_REPAIR_SQL = f"""
WITH held AS {sql.DEDUPED_BRONZE_TRADES}
SELECT *, if(trade_id IN (SELECT trade_id FROM held), 'updated', 'inserted') AS action
FROM (FROM {sql.winners(sql.flatten_bronze(_REPARSED_BRONZE), sql.BY_INGESTION)} EXCEPT FROM held)"""


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batches, then return Silver's last five commits with their inserted and updated row counts."""
    return silver_reports.merge_history(
        _create_merged_silver_table(spark, data_dir)
    ).drop("committed_at")


_VERSIONED_BATCHES = """(
    SELECT *, dense_rank() OVER (ORDER BY batch_id) AS version
    FROM trade_batches WHERE trade_id IS NOT NULL AND price IS NOT NULL)"""

SILVER_HISTORY_SQL = f"""
WITH written AS (
    SELECT version, batch_id, trade_id FROM {_VERSIONED_BATCHES} UNION SELECT 0, NULL, trade_id FROM silver_trades),
judged AS (
    SELECT version, batch_id, version = min(version) OVER (PARTITION BY trade_id) AS is_new FROM written
    UNION ALL SELECT 0, NULL, NULL)
SELECT version, if(version = 0, 'write', 'merge') AS operation, batch_id,
       count(*) FILTER (is_new) AS inserted_rows, count(*) FILTER (NOT is_new) AS updated_rows,
       (sum(inserted_rows) OVER (ORDER BY version))::BIGINT AS total_rows
FROM judged GROUP BY version, batch_id ORDER BY version DESC LIMIT 5"""


def silver_as_of(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Merge the batches, then read Silver as of ``version``, by default three versions before the latest.

    Time travel is useful for reproducing an earlier report or inspecting the table before a bad merge.
    """
    table = _create_merged_silver_table(spark, data_dir)
    return table.read(
        max(table.head().version - 3, 0) if version is None else version
    ).drop(_PROCESSED_AT_COLUMN)


SILVER_AS_OF_SQL = f"""
WITH early AS (SELECT * FROM {_VERSIONED_BATCHES} QUALIFY version <= max(version) OVER () - 3)
SELECT * FROM {sql.upsert_batches("early")}"""


def silver_expire_versions(
    spark: SparkSession, data_dir: str, keep_versions: int = 3
) -> DataFrame:
    """Merge the batches, expire all but the latest ``keep_versions`` versions, and return totals per version."""
    table = _create_merged_silver_table(spark, data_dir)
    freed_bytes, _ = table.expire(keep_versions)
    log.info("expiring old versions freed %d bytes", freed_bytes)
    return silver_reports.version_totals(table)


SILVER_EXPIRE_VERSIONS_SQL = f"""
WITH written AS (
    SELECT version, batch_id, trade_id, price, qty
    FROM {sql.winners(_VERSIONED_BATCHES, sql.BY_BATCH, "trade_id, batch_id")}
    UNION ALL SELECT 0, NULL, trade_id, price, qty FROM silver_trades),
lives AS (SELECT *, lead(version) OVER (PARTITION BY trade_id ORDER BY version) AS replaced_in FROM written),
versions AS (
    SELECT *, version > max(version) OVER () - 3 AS readable
    FROM (SELECT version, batch_id FROM written UNION SELECT 0, NULL))
SELECT v.version, v.batch_id, readable, if(readable, count(trade_id), NULL) AS row_count, fsum(price * qty) AS notional
FROM versions v LEFT JOIN lives ON readable AND lives.version <= v.version AND (replaced_in <= v.version) IS NOT TRUE
GROUP BY v.version, v.batch_id, readable"""


def silver_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values for trades that merging the batches would insert or update, excluding no-ops."""
    incoming = materialize(silver.winners(read_table(spark, data_dir, "trade_batches")))
    return silver_reports.changed_trades(
        read_table(spark, data_dir, "silver_trades"), incoming
    )


SILVER_VERSION_DIFF_SQL = f"""
SELECT n.trade_id, if(o.trade_id IS NULL, 'insert', 'update') AS change,
       if(o.trade_id IS NULL, NULL, concat_ws(',',
           if(o.symbol IS DISTINCT FROM n.symbol, 'symbol', NULL), if(o.price != n.price, 'price', NULL),
           if(o.qty IS DISTINCT FROM n.qty, 'qty', NULL), if(o.ord_type IS DISTINCT FROM n.ord_type, 'ord_type', NULL),
           if(o.side IS DISTINCT FROM n.side, 'side', NULL),
           if(o.event_ts IS DISTINCT FROM n.event_ts, 'event_ts', NULL))) AS changed_columns,
       n.symbol, o.price AS old_price, n.price AS new_price, o.qty AS old_qty, n.qty AS new_qty,
       o.event_ts AS old_event_ts, n.event_ts AS new_event_ts
FROM {sql.DEDUPED_BATCH_TRADES} n LEFT JOIN silver_trades o ON n.trade_id = o.trade_id
WHERE changed_columns IS DISTINCT FROM ''"""


def silver_layout_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver partitioned by event date to enable partition pruning, then read it back and summarize each date."""
    return silver_reports.date_report(_create_silver_table(spark, data_dir).read())


SILVER_LAYOUT_BY_DATE_SQL = """
SELECT event_date, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts, sum(price * qty) AS notional
FROM silver_trades GROUP BY event_date"""


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the Bronze messages and entries that cannot be loaded into Silver, each with a rejection reason."""
    rejects = silver.get_rejected_entries(read_table(spark, data_dir, "bronze_events"))
    return Lakehouse.in_scratch(spark).quarantine("silver", rejects)


SILVER_REJECTS_SQL = """
SELECT kafka_ts, ingested_at, (place - 1)::INT AS position,
       if(entry.trade_id IS NULL, 'null_trade_id', 'null_price') AS reason, entry.trade_id, entry.symbol, json_str
FROM (SELECT *, unnest(data) AS entry, generate_subscripts(data, 1) AS place FROM bronze_events)
WHERE entry.trade_id IS NULL OR entry.price IS NULL
UNION ALL
SELECT kafka_ts, ingested_at, NULL, 'no_entries', NULL, NULL, json_str
FROM bronze_events WHERE coalesce(len(data), 0) = 0"""


def subscribed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Bronze into typed trades for the subscribed symbols, without deduplicating."""
    trades = silver.flatten(read_table(spark, data_dir, "bronze_events"))
    return silver.join_subscriptions(
        trades, read_table(spark, data_dir, "subscriptions")
    )


SUBSCRIBED_TRADES_SQL = (
    f"SELECT * FROM {sql.BRONZE_TRADES} JOIN subscriptions USING (symbol)"
)


def silver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log Silver's schema and return trade counts per symbol, with total rows, distinct ids and distinct symbols."""
    trades = read_with_inferred_schema(spark, data_dir, "silver_trades")
    log.info("Silver schema:\n%s", trades.schema.treeString())
    return silver_reports.symbol_report(trades)


SILVER_REPORT_SQL = """
SELECT symbol, count(*) AS trade_count, (SELECT count(*) FROM silver_trades) AS total_rows,
       (SELECT count(DISTINCT trade_id) FROM silver_trades) AS unique_trade_ids, count(*) OVER () AS unique_symbols
FROM silver_trades GROUP BY symbol"""


def silver_latest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent trades in Silver as a quick freshness check."""
    return silver_reports.latest_trades(read_table(spark, data_dir, "silver_trades"))


SILVER_LATEST_TRADES_SQL = """
SELECT (row_number() OVER (ORDER BY event_ts DESC NULLS LAST, trade_id))::INT AS position,
       trade_id, symbol, side, price, qty, event_ts
FROM silver_trades QUALIFY position <= 5"""
