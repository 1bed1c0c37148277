"""Test each plan against its reference SQL, or against its invariants if it has no SQL."""

import json
import sys
from functools import partial

import pytest

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    records,
    collect_tuples,
)
from tickstrata.plans import catalog, common_sql, gold, ingest
from tickstrata.session import run_concurrently

PLANS = catalog()
SQL = {
    name: getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None)
    for name, plan in PLANS.items()
}


@pytest.fixture(params=["recorded", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.mark.parametrize("name", [name for name in PLANS if SQL[name]])
def test_plan_matches_reference_sql(
    spark, recorded_dir, awkward_dir, empty_dir, small_slices, name
):
    def check_plan(input_dir: str) -> None:
        assert_matches_sql(PLANS[name](spark, input_dir), SQL[name], input_dir)

    run_concurrently(
        spark,
        *(
            partial(check_plan, input_dir)
            for input_dir in (recorded_dir, awkward_dir, empty_dir)
        ),
    )


@pytest.mark.parametrize(
    "name", [name for name in PLANS if not SQL[name] and name != "compact_tables"]
)
def test_plan_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).isEmpty()


def test_republished_trades_round_trip(spark, data_dir):
    messages = records(ingest.silver_republish(spark, data_dir))
    reference_sql = """SELECT trade_id, symbol, price, qty, ord_type, side, strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%fZ')
        FROM silver_trades"""
    expected_trades = set(connect_duckdb(data_dir).sql(reference_sql).fetchall())

    assert {tuple(row.values())[:-1] for row in messages} == expected_trades
    assert len(messages) == len(expected_trades)
    fields = ("trade_id", "symbol", "price", "qty", "ord_type", "side", "timestamp")
    assert {
        tuple(map(json.loads(row["message"])["data"][0].get, fields))
        for row in messages
    } == expected_trades


def test_topic_peek_lists_every_entry(spark, data_dir):
    reference_sql = f"""
        SELECT log_partition, log_offset, position, coalesce(trade.symbol, '?') AS symbol, trade.price, trade.qty
        FROM (SELECT *, {common_sql.TYPED_ENTRY} AS trade
              FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS position
                    FROM {common_sql.PARSED_RECORDS}))"""
    assert_matches_sql(
        ingest.topic_peek(spark, data_dir).drop("line"), reference_sql, data_dir
    )


def test_bronze_report_shows_three_sample_rows_and_totals(spark, awkward_dir):
    report_df = ingest.bronze_report(spark, awkward_dir)
    sample_columns = ("kafka_ts", "ingested_at", "channel", "type")
    bronze_rows = collect_tuples(
        spark.read.parquet(f"{awkward_dir}/bronze_events.parquet"), *sample_columns
    )

    column_names = "json_str,kafka_ts,ingested_at,channel,type,data"
    assert (
        collect_tuples(report_df, "total_rows", "column_names")
        == [(len(bronze_rows), column_names)] * 3
    )
    assert set(collect_tuples(report_df, *sample_columns)) <= set(bronze_rows)


def test_compaction_preserves_rows_and_reduces_file_count(spark, data_dir):
    report_df = gold.compact_tables(spark, data_dir)
    reference_sql = """
        SELECT unnest(['silver', 'revenue_per_minute', 'symbol_metrics']),
               unnest([count(*), count(DISTINCT (symbol, date_trunc('minute', event_ts))), count(DISTINCT [symbol])]),
               count(*), fsum(price * qty)
        FROM silver_trades"""

    table_stats = collect_tuples(
        report_df, "table_name", "row_count", "trade_count", "notional"
    )
    assert_same_rows(
        table_stats, connect_duckdb(data_dir).sql(reference_sql).fetchall()
    )
    for row_count, files_before, files_after in collect_tuples(
        report_df, "row_count", "files_before", "files_after"
    ):
        assert (
            0 < files_after < files_before
            if row_count
            else files_after == files_before == 0
        )
