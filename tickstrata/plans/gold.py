"""Plans for the three Gold tables: full and incremental refresh, reporting and compaction."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tickstrata.lakehouse import Lakehouse
from tickstrata.layers import gold, gold_reports, gold_updates, maintenance, silver
from tickstrata.layers.gold import METRICS, REVENUE, TOP, Gold
from tickstrata.plans import common_sql as sql
from tickstrata.plans.inputs import read_table
from tickstrata.session import run_concurrently
from tickstrata.sources.scratch import scratch_folder

_PROCESSED_AT_COLUMN = "gold_processed_at"


def _refresh_gold(spark: SparkSession, data_dir: str) -> Gold:
    tables = Gold(spark, scratch_folder(spark))
    tables.refresh(read_table(spark, data_dir, "silver_trades"))
    return tables


def _rebuild_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    tables = Gold(spark, scratch_folder(spark))
    tables.rebuild(name, read_table(spark, data_dir, "silver_trades"))
    return tables.read(name).drop(_PROCESSED_AT_COLUMN)


def gold_revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write notional volume, trade count and quantity per symbol and minute, and return them sorted by time."""
    return _rebuild_table(spark, data_dir, REVENUE).orderBy(
        asc_nulls_last("minute"), asc_nulls_last("symbol")
    )


GOLD_REVENUE_PER_MINUTE_SQL = sql.revenue_per_minute("silver_trades")


def gold_time_ordered_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-minute Gold partitioned by day and sorted by time, and return each row with its storage position.

    This layout lets ``Gold.read_period`` read a time range without a full table scan.
    """
    tables = Gold(spark, scratch_folder(spark))
    tables.rebuild(REVENUE, read_table(spark, data_dir, "silver_trades"))
    return gold_reports.get_file_order(tables)


GOLD_TIME_ORDERED_STORE_SQL = f"""
SELECT minute::DATE AS day, row_number() OVER (PARTITION BY day ORDER BY minute, symbol NULLS FIRST) AS position,
       minute, symbol, notional_volume, trade_count, total_qty
FROM ({GOLD_REVENUE_PER_MINUTE_SQL})"""


def gold_symbol_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write totals, VWAP and buy/sell ratio per symbol, and return them sorted by symbol."""
    return _rebuild_table(spark, data_dir, METRICS).orderBy(asc_nulls_last("symbol"))


GOLD_SYMBOL_METRICS_SQL = sql.symbol_metrics("silver_trades")


def gold_top_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 100 largest trades by notional value."""
    return _rebuild_table(spark, data_dir, TOP)


GOLD_TOP_TRADES_SQL = sql.top_trades("silver_trades")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the three Gold tables from Silver and return a summary of each.

    Both aggregate tables count every trade exactly once, so their trade counts and notionals must match.
    """
    return gold_reports.table_summary(_refresh_gold(spark, data_dir))


GOLD_REFRESH_SQL = f"""
SELECT table_name, count(*) AS row_count, sum(trade_count)::BIGINT AS trade_count, sum(notional_volume) AS notional
FROM (SELECT 'revenue_per_minute' AS table_name, trade_count, notional_volume FROM ({GOLD_REVENUE_PER_MINUTE_SQL})
      UNION ALL SELECT 'symbol_metrics', trade_count, notional_volume FROM ({GOLD_SYMBOL_METRICS_SQL})
      UNION ALL SELECT 'top_trades', 1, notional FROM ({GOLD_TOP_TRADES_SQL}))
GROUP BY table_name"""


def gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten latest per-minute rows, per-symbol totals and the ten largest trades from the Gold tables."""
    return gold_reports.build_highlights(_refresh_gold(spark, data_dir))


GOLD_REPORT_SQL = f"""
SELECT 'revenue_per_minute' AS section,
       (row_number() OVER (ORDER BY minute DESC NULLS LAST, symbol NULLS LAST))::INT AS position,
       symbol, minute AS ts, NULL::BIGINT AS trade_id, trade_count, notional_volume AS notional
FROM ({GOLD_REVENUE_PER_MINUTE_SQL}) QUALIFY position <= 10
UNION ALL
SELECT 'symbol_metrics', (row_number() OVER (ORDER BY symbol NULLS LAST))::INT, symbol, NULL, NULL,
       trade_count, notional_volume
FROM ({GOLD_SYMBOL_METRICS_SQL})
UNION ALL
SELECT 'top_trades', (row_number() OVER (ORDER BY notional DESC NULLS LAST, trade_id))::INT AS position,
       symbol, event_ts, trade_id, 1, notional
FROM ({GOLD_TOP_TRADES_SQL}) QUALIFY position <= 10"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-minute Gold, merge the batches into Silver, and recompute only the affected minutes."""
    lake = Lakehouse.in_scratch(spark)
    revenue_table = lake.gold.tables[REVENUE]
    lake.silver.replace(
        silver.with_derived_columns(read_table(spark, data_dir, "silver_trades"))
    )
    gold_updates.update_minutes(lake.silver, revenue_table)
    silver.merge_batches(lake.silver, read_table(spark, data_dir, "trade_batches"))
    gold_updates.update_minutes(lake.silver, revenue_table)
    return lake.gold.read(REVENUE).drop(_PROCESSED_AT_COLUMN)


GOLD_INCREMENTAL_REFRESH_SQL = sql.revenue_per_minute(
    sql.upsert_batches("trade_batches")
)


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver (in daily batches) and two Gold tables as deliberately small files, then compact all three.

    Returns a summary of each compacted table, with its file counts before and after compaction.
    """
    lake = Lakehouse.in_scratch(spark)
    trades = read_table(spark, data_dir, "silver_trades")
    tables = {name: lake.table(name) for name in ("silver", REVENUE, METRICS)}
    num_partitions = maintenance.count_small_file_tasks(trades)
    daily_batches = trades.repartition(num_partitions, "trade_id").selectExpr(
        "*", "nvl(unix_date(event_date), 0) AS day"
    )
    run_concurrently(
        spark,
        partial(lake.silver.upsert_batches, daily_batches, "day"),
        partial(
            tables[REVENUE].replace,
            gold.with_processing_time(gold.minute_totals(trades)).repartition(
                num_partitions
            ),
        ),
        partial(
            tables[METRICS].replace,
            gold.with_processing_time(gold.symbol_metrics(trades)).repartition(
                num_partitions
            ),
        ),
    )
    if not lake.silver.exists():
        lake.silver.replace(trades)
    file_counts = maintenance.compact_tables(spark, tables)
    summaries = reduce(
        DataFrame.union,
        (
            gold_reports.summarize_coverage(name, table.read())
            for name, table in tables.items()
        ),
    )
    return summaries.join(file_counts, "table_name")
