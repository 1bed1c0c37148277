"""Plans for the staging views, marts, data tests, quality gate and end-to-end pipeline run."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, lit

from tickstrata.lakehouse import Lakehouse
from tickstrata.layers import gold_updates, marts, silver
from tickstrata.layers.gold import METRICS, REVENUE, Gold
from tickstrata.layers.marts import HOURLY, SUMMARY, Marts
from tickstrata.layers.publishing import CatalogPublisher
from tickstrata.layers.staging import (
    METRICS_VIEW,
    REVENUE_VIEW,
    TRADES_VIEW,
    register_temp_view,
)
from tickstrata.plans import common_sql as sql
from tickstrata.plans.inputs import read_table, stream_table
from tickstrata.quality import data_tests
from tickstrata.quality.gate import refresh_marts
from tickstrata.session import create_small_dataframe
from tickstrata.sources.scratch import materialize, scratch_folder

_PROCESSED_AT_COLUMN = "gold_processed_at"


def _build_gold_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    gold = Gold(spark, scratch_folder(spark))
    gold.rebuild(table_name, read_table(spark, data_dir, "silver_trades"))
    return gold.read_exact(table_name)


def _prepare_lakehouse_for_marts(trades: DataFrame) -> Lakehouse:
    """Create a scratch lakehouse with the two Gold tables that the marts depend on."""
    lake = Lakehouse.in_scratch(trades.sparkSession)
    lake.gold.refresh(trades, with_top=False)
    return lake


def stg_silver_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver staging view, with price and quantity rounded for analysts."""
    return register_temp_view(TRADES_VIEW, read_table(spark, data_dir, "silver_trades"))


STG_SILVER_TRADES_SQL = """
SELECT trade_id, symbol, side, round(price::VARCHAR::DECIMAL(38, 24), 4)::VARCHAR::DOUBLE AS price,
       round(qty::VARCHAR::DECIMAL(38, 24), 8)::VARCHAR::DOUBLE AS qty,
       ord_type, event_ts, kafka_ts, ingested_at, event_date, silver_processed_at
FROM silver_trades WHERE trade_id IS NOT NULL"""


def stg_gold_revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view over the persisted per-minute Gold table, with columns renamed and rounded."""
    return register_temp_view(
        REVENUE_VIEW, _build_gold_table(spark, data_dir, REVENUE)
    ).drop(_PROCESSED_AT_COLUMN)


def _revenue_view_sql(trades: str) -> str:
    return f"""
    SELECT symbol, minute AS revenue_minute, {sql.round_as_decimal("notional_volume", 2)} AS notional_volume, trade_count,
           {sql.round_as_decimal("total_qty", 8)} AS total_qty
    FROM ({sql.revenue_per_minute(trades)})"""


STG_GOLD_REVENUE_PER_MINUTE_SQL = _revenue_view_sql("silver_trades")


def stg_gold_symbol_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view over the persisted per-symbol Gold table, with metrics rounded."""
    return register_temp_view(
        METRICS_VIEW, _build_gold_table(spark, data_dir, METRICS)
    ).drop(_PROCESSED_AT_COLUMN)


def _metrics_view_sql(trades: str) -> str:
    return f"""
    SELECT * REPLACE (
        {sql.round_as_decimal("notional_volume", 2)} AS notional_volume, {sql.round_as_decimal("total_qty", 8)} AS total_qty,
        {sql.round_as_decimal("vwap", 2)} AS vwap, {sql.round_as_decimal("buy_sell_ratio", 4)} AS buy_sell_ratio)
    FROM ({sql.symbol_metrics(trades)})"""


STG_GOLD_SYMBOL_METRICS_SQL = _metrics_view_sql("silver_trades")


def _build_summary_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the staging views and the persisted summary mart, keyed by model name."""
    trades = read_table(spark, data_dir, "silver_trades")
    lake = _prepare_lakehouse_for_marts(trades)
    return lake.marts.build(trades, lake.gold, [SUMMARY])


def mart_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the summary mart: metrics, total revenue, and first and last traded minute per symbol."""
    return _build_summary_models(spark, data_dir)[SUMMARY].drop(_PROCESSED_AT_COLUMN)


def _summary_sql(trades: str) -> str:
    return f"""
    SELECT symbol, trade_count, vwap, buy_count, sell_count, buy_sell_ratio, total_revenue, first_minute, last_minute
    FROM ({_metrics_view_sql(trades)}) LEFT JOIN (
        SELECT symbol, sum(notional_volume::DECIMAL(30, 2))::DOUBLE AS total_revenue,
               min(revenue_minute) AS first_minute, max(revenue_minute) AS last_minute
        FROM ({_revenue_view_sql(trades)}) GROUP BY symbol) USING (symbol)"""


MART_SYMBOL_SUMMARY_SQL = _summary_sql("silver_trades")


def mart_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of notional volume and trade count per symbol and hour, and return it latest hour first."""
    hourly_df = marts.hourly_volume(
        register_temp_view(REVENUE_VIEW, _build_gold_table(spark, data_dir, REVENUE))
    )
    mart_df = Marts(spark, scratch_folder(spark)).write(HOURLY, hourly_df)
    return mart_df.orderBy(desc_nulls_last("hour"), asc_nulls_last("symbol"))


MART_HOURLY_VOLUME_SQL = f"""
SELECT symbol, date_trunc('hour', revenue_minute) AS hour, sum(cents) / 100 AS hourly_notional_volume,
       sum(trade_count)::BIGINT AS hourly_trade_count,
       sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // nullif(2 * count(cents), 0)) / 100
           AS avg_per_minute_volume
FROM (SELECT *, round(notional_volume * 100)::BIGINT AS cents FROM ({STG_GOLD_REVENUE_PER_MINUTE_SQL}))
GROUP BY ALL"""


def model_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models under test and run the nine declared data tests to catch invalid rows early."""
    reference_models = {
        data_tests.SUBSCRIPTIONS_MODEL: read_table(spark, data_dir, "subscriptions")
    }
    return data_tests.run_tests(
        _build_summary_models(spark, data_dir) | reference_models
    )


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols and sides that fail the accepted-values tests, with a trade count for each."""
    trades = read_table(spark, data_dir, "silver_trades")
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return data_tests.unaccepted_values(trades, subscriptions)


UNACCEPTED_VALUES_SQL = """
SELECT 'symbol' AS column_name, symbol AS bad_value, count(*) AS trade_count, min(trade_id) AS example_trade_id
FROM silver_trades ANTI JOIN subscriptions USING (symbol) WHERE symbol IS NOT NULL GROUP BY symbol
UNION ALL
SELECT 'side', side, count(*), min(trade_id) FROM silver_trades WHERE side NOT IN ('buy', 'sell') GROUP BY side"""

MODEL_DATA_TESTS_SQL = f"""
WITH bad AS ({UNACCEPTED_VALUES_SQL}), unnamed AS (SELECT count(*) AS n FROM silver_trades WHERE symbol IS NULL)
SELECT *, failures = 0 AS passed FROM (VALUES
    ('stg_silver_trades', 'trade_id', 'unique',
        (SELECT count(trade_id) FROM (SELECT trade_id FROM silver_trades GROUP BY ALL HAVING count(*) > 1))),
    ('stg_silver_trades', 'trade_id', 'not_null', (SELECT count(*) - count(trade_id) FROM silver_trades)),
    ('stg_silver_trades', 'symbol', 'not_null', (SELECT n FROM unnamed)),
    ('stg_silver_trades', 'symbol', 'accepted_values', (SELECT count(*) FROM bad WHERE column_name = 'symbol')),
    ('stg_silver_trades', 'side', 'accepted_values', (SELECT count(*) FROM bad WHERE column_name = 'side')),
    ('stg_gold_symbol_metrics', 'symbol', 'unique', 0),
    ('stg_gold_symbol_metrics', 'symbol', 'not_null', (SELECT least(n, 1) FROM unnamed)),
    ('mart_symbol_summary', 'symbol', 'unique', 0),
    ('mart_symbol_summary', 'symbol', 'not_null', (SELECT least(n, 1) FROM unnamed))
) tests(model, column_name, test, failures)"""


def mart_refresh_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled mart refresh on all trades, then on valid trades only, and return the step results.

    The second run shows whether excluding the invalid trades would be enough to pass the quality gate.
    """
    trades = read_table(spark, data_dir, "silver_trades")
    subscriptions = read_table(spark, data_dir, "subscriptions")
    valid_trades = (
        data_tests.flag_invalid_trades(trades, subscriptions)
        .filter("NOT offends")
        .drop("offends")
    )
    steps = []
    for run, run_trades in (("all", trades), ("clean", valid_trades)):
        lake = _prepare_lakehouse_for_marts(run_trades)
        steps += [
            (run, *step)
            for step in refresh_marts(
                run_trades, subscriptions, lake.gold, lake.marts
            ).steps
        ]
    return create_small_dataframe(
        spark, steps, "run string, step string, status string, observed long"
    )


MART_REFRESH_GATE_SQL = """
WITH judged AS (
    SELECT *, symbol IS NULL OR symbol NOT IN (SELECT symbol FROM subscriptions)
              OR (side NOT IN ('buy', 'sell')) IS TRUE AS offends
    FROM silver_trades),
figures AS (
    SELECT run, count(DISTINCT (symbol, date_trunc('hour', event_ts))) FILTER (offends IS NOT NULL) AS hours,
           count(*) FILTER (offends) AS offending, count(DISTINCT symbol) AS symbols
    FROM (VALUES ('all'), ('clean')) runs(run) LEFT JOIN judged ON run = 'all' OR NOT offends GROUP BY run)
SELECT run, 'run_models' AS step, 'success' AS status, hours AS observed FROM figures
UNION ALL SELECT run, 'test_models', if(offending > 0, 'failed', 'success'), offending FROM figures
UNION ALL SELECT run, 'check_mart_row_count', if(offending > 0, 'skipped', if(symbols > 0, 'success', 'failed')),
                 if(offending > 0, NULL, symbols) FROM figures
UNION ALL SELECT run, 'notify_failure', if(offending > 0 OR symbols = 0, 'success', 'skipped'),
                 if(offending > 0 OR symbols = 0, 1, 0) FROM figures"""


def catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and marts to the catalog before and after merging the batches, and return their counts.

    Each run is counted from a new session that reads by catalog name only. The plan uses its own isolated schemas.
    """
    lake = Lakehouse.in_scratch(spark)
    suffix = uuid.uuid4().hex
    publisher = CatalogPublisher(
        staging=f"staging_{suffix}",
        marts=f"marts_{suffix}",
        sources=f"sources_{suffix}",
    )

    def publish_and_count(run: int) -> DataFrame:
        gold_updates.update(lake.silver, lake.gold, [METRICS])
        lake.marts.build(lake.trades(), lake.gold)
        lake.publish(publisher)
        return materialize(
            publisher.contents(spark.newSession()).select(lit(run).alias("run"), "*")
        )

    lake.silver.replace(
        silver.with_derived_columns(read_table(spark, data_dir, "silver_trades"))
    )
    initial_counts = publish_and_count(1)
    silver.merge(
        lake.silver,
        silver.winners(read_table(spark, data_dir, "trade_batches")).drop("batch_id"),
    )
    return initial_counts.union(publish_and_count(2))


CATALOG_PUBLISH_SQL = f"""
SELECT run, unnest(['stg_silver_trades', 'stg_gold_revenue_per_minute', 'stg_gold_symbol_metrics',
                    'mart_symbol_summary', 'mart_hourly_volume']) AS model, symbol,
       unnest(['staging', 'staging', 'staging', 'marts', 'marts']) AS layer,
       unnest(['view', 'view', 'view', 'table', 'table']) AS kind,
       unnest([count(*), count(DISTINCT [date_trunc('minute', event_ts)]), 1, 1,
               count(DISTINCT [date_trunc('hour', event_ts)])]) AS row_count,
       count(*) AS trade_count
FROM (SELECT 1 AS run, symbol, event_ts FROM silver_trades
      UNION ALL SELECT 2, symbol, event_ts FROM {sql.upsert_batches("trade_batches")})
GROUP BY run, symbol"""


def feed_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every layer, from raw feed frames to the summary mart, and log and persist the data test results."""
    lake = Lakehouse.in_scratch(spark)
    lake.run_once(
        stream_table(spark, data_dir, "feed_frames"),
        read_table(spark, data_dir, "subscriptions"),
    ).log()
    return (
        lake.marts.tables[SUMMARY].read().drop("buy_sell_ratio", _PROCESSED_AT_COLUMN)
    )


_FEED_AS_BRONZE = f"""(
    SELECT received_at AS kafka_ts, NULL AS ingested_at,
           list_transform(entries, lambda entry: {sql.TYPED_ENTRY}) AS data
    FROM {sql.PARSED_FRAMES} WHERE {sql.IS_TRADE_EVENT})"""

FEED_TO_MARTS_SQL = f"""
WITH trades AS {sql.winners(sql.flatten_bronze(_FEED_AS_BRONZE), sql.BY_LOG_TIME)}
SELECT * EXCLUDE buy_sell_ratio FROM ({_summary_sql("trades")})"""
