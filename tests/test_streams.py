"""Tests that streaming results are unaffected by batch boundaries, restarts and reprocessed batches."""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, pmod, xxhash64, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tests.compare import assert_matches_sql, collect_tuples
from tests.generated import write_file
from tests.rows import at, entry, create_df, message, topic_records, trade
from tickstrata import schemas
from tickstrata.functions.time import HOUR, SECOND, period_index
from tickstrata.lakehouse import Lakehouse
from tickstrata.layers import silver
from tickstrata.layers.gold import METRICS, REVENUE, TOP
from tickstrata.plans import common_sql, live
from tickstrata.plans.inputs import read_table
from tickstrata.plans.silver import SILVER_UPSERT_STREAM_SQL
from tickstrata.sources.replay import Replay
from tickstrata.streaming import ingest, live_market, monitors, runner
from tickstrata.streaming.closed_minutes import start_closed_minutes
from tickstrata.streaming.runner import ONCE
from tickstrata.tables.table import Table

DELIVERIES = range(3)

MARKET_JOBS = {
    "sliding_vwap": (
        live_market.start_sliding_vwap,
        live_market.SLIDING_VWAP,
        live.STREAM_SLIDING_VWAP_SQL,
    ),
    "bursts": (
        live_market.start_bursts,
        live_market.BURSTS,
        live.STREAM_TRADE_BURSTS_SQL,
    ),
    "ticker": (
        live_market.start_ticker,
        live_market.TICKER,
        live.STREAM_LAST_PRICE_SQL,
    ),
}


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path), precedence=silver.BY_INGESTION)


@pytest.fixture(params=["shuffled", "by_time"])
def replay(request, spark, awkward_dir) -> Callable[[str, str], Replay]:
    """Split an edge-case table into three batches, by row hash or at the two midnights its rows cluster around."""

    def split_into_batches(table_name: str, timestamp_col: str) -> Replay:
        df = read_table(spark, awkward_dir, table_name)
        batch_key = (
            xxhash64(*df.columns)
            if request.param == "shuffled"
            else period_index(timestamp_col, 24 * HOUR) - 2
        )
        return Replay(df, pmod(zeroifnull(batch_key), len(DELIVERIES)))

    return split_into_batches


def uncommit_last_batch(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        Path(checkpoint, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def run_with_crashes(
    start_query: Callable[..., StreamingQuery], checkpoint: str, *replays: Replay
) -> None:
    """Run a query once per batch, simulating a crash after each run so that the next one reprocesses that batch."""
    for batch_id in DELIVERIES:
        for source in replays:
            source.release(batch_id)
        start_query(checkpoint, ONCE).awaitTermination()
        uncommit_last_batch(checkpoint)


def create_replay(spark, *batches: list[dict]) -> Replay:
    rows = [
        row | {"batch_id": batch_id}
        for batch_id, batch in enumerate(batches)
        for row in batch
    ]
    return Replay(create_df(spark, rows, schemas.BATCHED_TRADE), col("batch_id"))


def test_bronze_appends_exactly_once_with_one_ingestion_timestamp_per_batch(lake):
    for batch_id, payloads in enumerate(
        [[message(entry(1)), "junk", None], [message(entry(1))]]
    ):
        write_file(
            Path(lake.topic.path, f"{batch_id}.parquet"),
            topic_records(payloads, 10 * batch_id),
            schemas.TOPIC_RECORD,
        )
        lake.start_bronze(ONCE).awaitTermination()
        uncommit_last_batch(lake.checkpoint("bronze"))

    rows = sorted(
        collect_tuples(lake.bronze.read(), "log_offset", "channel", "ingested_at")
    )
    assert [row[:2] for row in rows] == [
        (0, "trade"),
        (1, None),
        (2, None),
        (10, "trade"),
    ]
    assert rows[0][2] == rows[1][2] == rows[2][2] < rows[3][2]


def test_bronze_schema_evolves_without_rewriting_files_or_breaking_silver(lake):
    def ingest_record(offset: int, extra_fields) -> set[str]:
        records = topic_records([message(entry(offset), seq_no=offset)], offset)
        write_file(
            Path(lake.topic.path, f"{offset}.parquet"), records, schemas.TOPIC_RECORD
        )
        lake.start_bronze(ONCE, extra_fields=extra_fields).awaitTermination()
        lake.start_silver(ONCE).awaitTermination()
        return set(lake.bronze.read().inputFiles())

    assert ingest_record(1, None) < ingest_record(
        2, schemas.struct(seq_no=schemas.LONG)
    )
    assert sorted(collect_tuples(lake.bronze.read(), "log_offset", "seq_no")) == [
        (1, None),
        (2, 2),
    ]
    assert sorted(collect_tuples(lake.trades(), "trade_id")) == [(1,), (2,)]
    with pytest.raises(TypeError, match="seq_no"):
        lake.start_bronze(ONCE, extra_fields=schemas.struct(seq_no=schemas.TEXT))


def test_streaming_silver_and_gold_match_reference_sql(
    lake, replay, awkward_dir, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_PENDING_CHANGES", 2)
    bronze = replay("bronze_events", "ingested_at")
    start_query = partial(
        ingest.start_silver, silver.flatten(bronze.stream), lake.silver, gold=lake.gold
    )
    run_with_crashes(start_query, lake.checkpoint("silver"), bronze)

    assert [commit.operation for commit in lake.silver.commits()] == [
        "merge",
        "merge",
        "compact",
        "merge",
    ]
    assert_matches_sql(
        lake.trades().drop("silver_processed_at"), SILVER_UPSERT_STREAM_SQL, awkward_dir
    )
    sql_builders = {
        REVENUE: common_sql.revenue_per_minute,
        METRICS: common_sql.symbol_metrics,
        TOP: common_sql.top_trades,
    }
    for name, build_sql in sql_builders.items():
        assert_matches_sql(
            lake.gold.read(name).drop("gold_processed_at"),
            build_sql(common_sql.DEDUPED_BRONZE_TRADES),
            awkward_dir,
        )


def test_silver_reads_each_batch_once(spark, lake):
    trades = create_replay(
        spark, [trade(1), trade(2)], [trade(2, price=20.0), trade(3), trade(4)]
    )
    query = lake.start_silver(runner.NO_PAUSE, trades.stream)
    trades.play(query)
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [2, 3]


def test_stateful_session_sets_state_partitions_without_changing_shared_session(
    spark, tmp_path
):
    trades = create_replay(runner.create_stateful_session(spark, 3), [trade(1)])
    trades.play(
        start_closed_minutes(
            trades.stream,
            f"{tmp_path}/minutes",
            f"{tmp_path}/progress",
            runner.NO_PAUSE,
        )
    )

    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("job", MARKET_JOBS)
def test_market_metrics_match_reference_sql(spark, replay, awkward_dir, tmp_path, job):
    (start_query, schema, sql), trades = MARKET_JOBS[job], replay(
        "silver_trades", "event_ts"
    )
    run_with_crashes(
        partial(start_query, trades.stream, f"{tmp_path}/result"),
        f"{tmp_path}/progress",
        trades,
    )
    assert_matches_sql(
        Table(spark, f"{tmp_path}/result").read_or_empty(schema), sql, awkward_dir
    )


def test_quality_monitor_matches_reference_sql(spark, replay, awkward_dir, tmp_path):
    bronze = replay("bronze_events", "kafka_ts")
    subscriptions_df = read_table(spark, awkward_dir, "subscriptions")
    start_query = partial(
        monitors.start_quality_monitor,
        bronze.stream,
        subscriptions_df,
        f"{tmp_path}/result",
    )
    run_with_crashes(start_query, f"{tmp_path}/progress", bronze)

    result_df = Table(spark, f"{tmp_path}/result").read_or_empty(monitors.QUALITY)
    assert_matches_sql(result_df, live.STREAM_QUALITY_MONITOR_SQL, awkward_dir)


def test_delivery_audit_matches_reference_sql(spark, replay, awkward_dir, tmp_path):
    frames = replay("feed_frames", "received_at")
    records = replay("topic_records", "kafka_ts")
    start_query = partial(
        monitors.start_delivery_audit,
        frames.stream,
        records.stream,
        f"{tmp_path}/result",
    )
    run_with_crashes(start_query, f"{tmp_path}/progress", frames, records)

    result_df = Table(spark, f"{tmp_path}/result").read_or_empty(
        monitors.DELIVERY_AUDIT
    )
    assert_matches_sql(result_df, live.STREAM_DELIVERY_AUDIT_SQL, awkward_dir)


def test_late_trade_merges_bursts_only_within_session_gap(spark, tmp_path):
    trades = create_replay(
        spark, [trade(1, 0), trade(2, 120), trade(3, 180.000001)], [trade(4, 60)]
    )
    trades.play(
        live_market.start_bursts(
            trades.stream, f"{tmp_path}/result", f"{tmp_path}/progress", runner.NO_PAUSE
        )
    )

    bursts = collect_tuples(
        Table(spark, f"{tmp_path}/result").read(), "first_ts", "last_ts", "trade_count"
    )
    assert sorted(bursts) == [(at(0), at(120), 3), (at(180.000001), at(180.000001), 1)]


def test_running_totals_reject_stream_with_different_checkpoint(spark, tmp_path):
    trades = create_replay(spark, [trade(1)])
    trades.release(0)
    live_market.start_ticker(
        trades.stream, f"{tmp_path}/result", f"{tmp_path}/first", ONCE
    ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        live_market.start_ticker(
            trades.stream, f"{tmp_path}/result", f"{tmp_path}/second", ONCE
        ).awaitTermination()


def test_watermark_drops_late_trades_across_restarts(spark, lake):
    at_watermark = trade(3, 70)
    after_watermark = trade(4, 70.000001)
    correction = trade(1, 0, qty=5.0)
    null_event_time = trade(5, None)
    trades = create_replay(
        spark,
        [trade(1, 0), trade(2, 100.0009), trade(9, 999, price=None)],
        [at_watermark, after_watermark, correction, null_event_time],
        [trade(6, 69), trade(7, 71)],
    )
    start_query = partial(
        ingest.start_silver_dropping_late, trades.stream, lake.silver, delay=30 * SECOND
    )
    run_with_crashes(start_query, lake.checkpoint("silver"), trades)

    assert sorted(collect_tuples(lake.trades(), "trade_id", "qty")) == [
        (trade_id, 1.0) for trade_id in (1, 2, 4, 5, 7)
    ]


def test_minute_window_is_emitted_once_when_watermark_reaches_window_end(
    spark, tmp_path
):
    late_trade = trade(4, 59)
    on_time_trade = trade(5, 119)
    trades = create_replay(
        spark,
        [trade(1, 0), trade(2, 60), trade(3, 180)],
        [late_trade, on_time_trade],
        [trade(6, 240)],
    )
    start_query = partial(start_closed_minutes, trades.stream, f"{tmp_path}/minutes")
    run_with_crashes(start_query, f"{tmp_path}/progress", trades)

    minutes = collect_tuples(
        spark.read.parquet(f"{tmp_path}/minutes"), "minute", "trade_count"
    )
    assert sorted(minutes) == [(at(0), 1), (at(60), 2)]
