"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tickstrata.layers import bronze, feed, gold, silver
from tickstrata.market import bars, benchmarks
from tickstrata.plans.inputs import read_table


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def explain(capsys):
    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_ingestion_avoids_shuffles_and_redundant_json_parsing(table, explain):
    publish_plan = explain(feed.to_trade_event_records(table("feed_frames")))

    assert (count_shuffles(publish_plan), publish_plan.count("from_json(")) == (0, 2)
    assert (
        count_shuffles(
            explain(silver.flatten(bronze.build_bronze_rows(table("topic_records"))))
        )
        == 0
    )


def test_partial_deduplication_runs_before_shuffle(table, explain):
    pre_shuffle_plan = explain(silver.winners(table("trade_batches"))).partition(
        "Exchange "
    )[2]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_gold_prunes_columns_and_avoids_sorting_silver(table, explain):
    revenue_plan = explain(gold.minute_totals(table("silver_trades")))
    top_trades_plan = explain(gold.top_trades(table("silver_trades")))

    assert (
        "ReadSchema: struct<symbol:string,price:double,qty:double,side:string,event_ts:timestamp>"
        in revenue_plan
    )
    assert count_shuffles(revenue_plan) == 1 and "partial_sum" in revenue_plan
    assert (
        count_shuffles(top_trades_plan) == 0
        and "TakeOrderedAndProject" in top_trades_plan
    )


def test_all_candle_resolutions_share_one_scan(table, explain):
    assert explain(bars.candles(table("silver_trades"))).count("FileScan") == 1


@pytest.mark.parametrize(
    "benchmark",
    [benchmarks.rolling_vwap, benchmarks.daily_running_vwap, benchmarks.markouts],
)
def test_benchmarks_use_one_shuffle_and_no_joins(table, explain, benchmark):
    plan = explain(benchmark(table("silver_trades")))
    assert count_shuffles(plan) == 1 and "Join" not in plan
