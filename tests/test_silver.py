"""Tests for Silver flattening, deduplication, merges and merge reports."""

from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import (
    DAY_SECONDS,
    at,
    entry,
    create_df,
    message,
    create_silver_df,
    topic_records,
    trade,
)
from tickstrata import schemas
from tickstrata.layers import repair, silver, silver_reports
from tickstrata.layers.bronze import build_bronze_rows
from tickstrata.layers.tape import Tape
from tickstrata.tables.table import Table


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return silver.silver_table(spark, f"{tmp_path}/silver")


@pytest.fixture
def load(spark):
    return lambda *trades: create_df(spark, trades, schemas.TRADE)


def create_bronze_df(spark, *entry_lists, ingested: int = 9):
    rows = [
        {"kafka_ts": at(5), "ingested_at": at(ingested), "data": data}
        for data in entry_lists
    ]
    return create_df(spark, rows, schemas.BRONZE)


def test_every_entry_is_either_flattened_or_rejected(spark):
    null_fields = dict.fromkeys(["symbol", "qty", "side", "ord_type"])
    valid_entries = [
        entry(1, 2),
        entry(2, price=0.0, timestamp="pending", **null_fields),
    ]
    bronze_df = create_bronze_df(
        spark, None, [], [*valid_entries, None, entry(None), entry(3, price=None)]
    )

    assert collect_tuples(silver.flatten(bronze_df)) == [
        (1, "AAA/USD", 10.0, 1.0, "limit", "buy", at(2), at(5), at(9)),
        (2, None, 0.0, None, None, None, None, at(5), at(9)),
    ]
    assert collect_tuples(
        silver.get_rejected_entries(bronze_df), "position", "reason"
    ) == [
        (None, "no_entries"),
        (None, "no_entries"),
        (2, "null_trade_id"),
        (3, "null_trade_id"),
        (4, "null_price"),
    ]


def test_deduplication_keeps_latest_valid_record_and_breaks_ties_by_value(load):
    trades_df = load(
        trade(1, price=99.0),
        trade(1, price=5.0, ingested_at=at(10)),
        trade(1, price=None, ingested_at=at(20)),
        trade(2, qty=None),
        trade(2, qty=-1.0),
    )
    assert sorted(
        collect_tuples(silver.winners(trades_df), "trade_id", "price", "qty")
    ) == [(1, 5.0, 1.0), (2, 10.0, -1.0)]


def test_merge_overwrites_entire_row_even_with_older_timestamps(spark, table, load):
    table.replace(
        create_silver_df(spark, [trade(1, DAY_SECONDS), trade(2, DAY_SECONDS)])
    )
    for _ in range(2):
        silver.merge(table, load(trade(1, 0, symbol=None)))

    rows = sorted(
        collect_tuples(
            table.read(), "trade_id", "symbol", "event_date", "silver_processed_at"
        )
    )
    assert [row[:3] for row in rows] == [
        (1, None, at(0).date()),
        (2, "AAA/USD", at(DAY_SECONDS).date()),
    ]
    assert rows[0][3] not in (None, rows[1][3])


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_upsert_latest_is_order_independent(table, load, order):
    batches = [
        load(trade(1, price=1.0), trade(2, price=1.0, ingested_at=at(50))),
        load(
            trade(1, price=2.0, ingested_at=at(10)),
            trade(2, price=2.0, ingested_at=at(10)),
        ),
        load(
            trade(1, price=3.0, ingested_at=at(10)),
            trade(3, price=3.0, ingested_at=at(60)),
        ),
    ]
    for index in order:
        last_result = silver.upsert_latest(table, batches[index])

    assert sorted(collect_tuples(table.read(), "trade_id", "price")) == [
        (1, 3.0),
        (2, 1.0),
        (3, 3.0),
    ]
    assert silver.upsert_latest(table, batches[order[0]]) == last_result


def test_upsert_latest_rejects_mismatched_precedence(table, load):
    with pytest.raises(ValueError, match="ingested_at"):
        silver.upsert_latest(table, load(trade(1)), silver.BY_LOG_TIME)


def test_composite_key_allows_same_trade_id_across_symbols(spark, tmp_path, load):
    table = silver.silver_table(spark, str(tmp_path), silver.SYMBOL_KEY)
    silver.merge(table, load(trade(1), trade(1, symbol=None), trade(2)))
    silver.merge(table, load(trade(1, symbol=None, price=20.0)))

    actual = collect_tuples(
        silver_reports.with_symbols_per_id(table.read()),
        "trade_id",
        "symbol",
        "price",
        "symbols_with_id",
    )
    assert_same_rows(
        actual, [(1, "AAA/USD", 10.0, 2), (1, None, 20.0, 2), (2, "AAA/USD", 10.0, 1)]
    )


def test_backfill_updates_only_older_trades_and_is_idempotent(spark, table):
    table.replace(
        create_silver_df(spark, [trade(1, 8), trade(2, 9), trade(3, 10), trade(5)])
    )
    bronze_df = create_bronze_df(
        spark, [entry(trade_id, price=20.0) for trade_id in (1, 2, 3, 4)], ingested=9
    )

    actions = sorted(
        collect_tuples(silver.backfill(table, bronze_df), "trade_id", "price", "action")
    )
    assert actions == [
        (1, 20.0, "updated"),
        (2, 10.0, "kept"),
        (3, 10.0, "kept"),
        (4, 20.0, "inserted"),
    ]
    assert sorted(collect_tuples(table.read(), "trade_id", "price")) == [
        *(row[:2] for row in actions),
        (5, 10.0),
    ]
    assert set(collect_tuples(silver.backfill(table, bronze_df), "action")) == {
        ("kept",)
    }
    assert table.head().version == 1


def test_merge_history_computes_row_counts_once_across_compactions_and_overwrites(
    spark, table, load, tmp_path
):
    silver.merge(table, load(trade(1), trade(2)), batch_id=7)
    table.compact()
    silver.merge(table, load(trade(2), trade(3), trade(4)), batch_id=8)
    table.replace(create_silver_df(spark, [trade(4)]))
    silver.merge(table, load(trade(3), trade(4)), batch_id=9)

    expected = [
        (4, "merge", 9, 1, 1, 2),
        (3, "write", None, 1, 0, 1),
        (2, "merge", 8, 2, 1, 4),
        (1, "compact", None, 0, 0, 2),
        (0, "merge", 7, 2, 0, 2),
    ]
    for limit in (3, 4, 9):
        assert (
            collect_tuples(
                silver_reports.merge_history(table, limit).drop("committed_at")
            )
            == expected[:limit]
        )

    for subdir in ("base", "changes"):
        (tmp_path / "silver" / subdir).rename(tmp_path / f"{subdir} out of reach")
    assert (
        collect_tuples(silver_reports.merge_history(table).drop("committed_at"))
        == expected
    )


def test_version_diff_reports_only_net_changes(spark, table, load):
    table.replace(create_silver_df(spark, [trade(1), trade(2), trade(3)]))
    silver.merge(
        table,
        load(
            trade(1, ingested_at=at(5)),
            trade(2, price=11.0, side=None),
            trade(3, qty=2.0),
            trade(4),
        ),
    )
    silver.merge(table, load(trade(3)))
    table.replace(create_silver_df(spark, [trade(1, 1)]))

    def collect_diff(old_version: int, new_version: int | None) -> list[tuple]:
        return sorted(
            collect_tuples(
                silver_reports.version_diff(table, old_version, new_version),
                "trade_id",
                "change",
                "changed_columns",
            )
        )

    assert collect_diff(0, 2) == [(2, "update", "price,side"), (4, "insert", None)]
    assert collect_diff(1, 2) == [(3, "update", "qty")]
    assert collect_diff(0, None) == [(1, "update", "event_ts")]
    assert collect_diff(3, None) == []


def test_tape_appends_each_trade_exactly_once(spark, table, load, tmp_path):
    tape = Tape(spark, f"{tmp_path}/tape")
    tape.extend(table)
    silver.merge(table, load(trade(1), trade(2)))
    tape.extend(table)
    silver.merge(table, load(trade(2, price=99.0), trade(3)))
    table.compact()
    for _ in range(2):
        tape.extend(table)

    tape_rows = collect_tuples(
        spark.read.parquet(f"{tmp_path}/tape/v*"), "trade_id", "price"
    )
    assert sorted(tape_rows) == [(1, 10.0), (2, 10.0), (3, 10.0)]


def test_restarted_tape_catches_up_with_first_version_of_each_trade(
    spark, table, load, tmp_path
):
    table.replace(create_silver_df(spark, [trade(1)]))
    Tape(spark, f"{tmp_path}/tape").extend(table)
    silver.merge(table, load(trade(2, price=20.0)), batch_id=7)
    silver.merge(table, load(trade(2, price=99.0), trade(3)), batch_id=8)
    for _ in range(2):
        Tape(spark, f"{tmp_path}/tape").extend(table)

    tape_rows = collect_tuples(
        spark.read.parquet(f"{tmp_path}/tape/v*"), "trade_id", "price", "batch_id"
    )
    assert sorted(tape_rows) == [(1, 10.0, None), (2, 20.0, 7), (3, 10.0, 8)]


def test_repair_recovers_quoted_numbers_and_is_idempotent(spark, table):
    parseable = [entry(1), entry("2"), entry(3, price="1.5e1"), entry(4, qty="-0.25")]
    unparseable = [
        entry(5, price=" 1"),
        entry(6, price="NaN"),
        entry("7.0"),
        entry(str(2**63)),
        entry(8, qty="1\n"),
    ]
    payloads = [message(*parseable, *unparseable), message(entry("9"))[:-1], "junk"]
    records_df = create_df(spark, topic_records(payloads), schemas.TOPIC_RECORD)
    bronze_df = build_bronze_rows(records_df).withColumn("ingested_at", lit(at(9)))
    silver.merge(table, silver.flatten(bronze_df))

    repairs = sorted(
        collect_tuples(
            repair.repair(table, bronze_df), "trade_id", "price", "qty", "action"
        )
    )
    assert repairs == [
        (2, 10.0, 1.0, "inserted"),
        (3, 15.0, 1.0, "inserted"),
        (4, 10.0, -0.25, "updated"),
    ]
    assert sorted(collect_tuples(table.read(), "trade_id", "qty")) == [
        (1, 1.0),
        (2, 1.0),
        (3, 1.0),
        (4, -0.25),
        (8, None),
    ]
    assert repair.repair(table, bronze_df).isEmpty() and table.head().version == 1
