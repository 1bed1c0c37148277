"""Tests for parsing and filtering wire messages. The malformed payloads are synthetic."""

import json
from random import Random

import pytest

from tests.compare import records, collect_tuples
from tests.rows import at, entry, feed_frames, create_df, message, topic_records
from tickstrata import schemas
from tickstrata.functions.wire import with_parsed_message
from tickstrata.layers import bronze, feed
from tickstrata.sources import topic

_PYTHON_TYPES = {"string": (str,), "double": (int, float), "long": (int,)}


def parse_with_spark(spark, payloads, **options) -> list:
    df = create_df(spark, [{"text": payload} for payload in payloads], "text string")
    return [
        row["message"] for row in records(with_parsed_message(df, "text", **options))
    ]


def parse_with_python(payload: str) -> dict | None:
    def matches_type(field, value) -> bool:
        overflows_long = (
            field.dataType == schemas.LONG and isinstance(value, int) and value >= 2**63
        )
        return (
            type(value) in _PYTHON_TYPES[field.dataType.typeName()]
            and not overflows_long
        )

    def apply_schema(item: dict) -> dict:
        return {
            f.name: item[f.name] if matches_type(f, item.get(f.name)) else None
            for f in schemas.WIRE_TRADE
        }

    try:
        document = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    data = document.get("data")
    entries = (
        [apply_schema(item) if isinstance(item, dict) else None for item in data]
        if isinstance(data, list)
        else None
    )
    return {
        "channel": document.get("channel"),
        "type": document.get("type"),
        "data": entries,
    }


def test_parser_matches_python_on_edge_cases(spark):
    valid = message(entry(1))
    payloads = [
        *("", " ", "pong", "17", "null", '"text"', "[]", "{}", "{'channel': 'trade'}"),
        *(
            f"[{valid}]",
            f"{valid} x",
            f"{valid}{valid}",
            f"{valid},{valid}",
            f"{valid},",
            f" \n{valid}\t",
        ),
        valid + '], "end": true}',
        message(),
        message(data=None),
        message(data="[]"),
        message(data=entry(1)),
        message(None, entry(1), {}),
        message(entry(1), 5, "{}", [entry(2)], entry(3, price="x")),
        message(
            entry(4.5),
            entry("2"),
            entry(2**63),
            entry(3, price="1.5", qty=[1]),
            entry(4, price=7, qty=True),
        ),
        message(entry(1, price="NaN", qty=""), entry(2, price={"value": 1})),
        message(entry(1, symbol=' "É" \n', fee=2), seq_no=3, _fault="x"),
        json.dumps(
            {"data": [entry(1)], "Channel": "trade", "type": "update"}, indent=2
        ),
    ]
    assert parse_with_spark(spark, payloads) == [
        parse_with_python(payload) for payload in payloads
    ]


def test_truncated_messages_parse_as_null(spark):
    payload = message(entry(1, price="bad"), None, entry(2), seq_no=1)
    assert set(
        parse_with_spark(
            spark, [None, *(payload[:length] for length in range(len(payload)))]
        )
    ) == {None}


def test_parser_matches_python_on_fuzzed_messages(spark):
    rng = Random(5)
    original = message(entry(1), None, entry(2, qty="3"))
    positions = [rng.randrange(len(original)) for _ in range(3000)]
    payloads = [
        original[:i]
        + rng.choice(["", *'{}[],:"0x '])
        + original[i + rng.randrange(3) :]
        for i in positions
    ]

    assert parse_with_spark(spark, payloads) == [
        parse_with_python(payload) for payload in payloads
    ]


def test_extra_field_type_mismatch_does_not_affect_other_fields(spark):
    payloads = [message(entry(1), seq_no=value) for value in (3, "3", 3.5, None)]
    actual = parse_with_spark(
        spark, payloads, extra_fields=schemas.struct(seq_no=schemas.LONG)
    )
    assert [(parsed["seq_no"], parsed["data"]) for parsed in actual] == [
        (seq_no, [entry(1)]) for seq_no in (3, None, None, None)
    ]


def test_every_frame_is_published_unchanged_or_rejected_with_reason(spark):
    published = [
        message(entry(1, fee="x")),
        message(type="snapshot"),
        message(data=None),
        message(),
        message(),
    ]
    rejected = {
        message(entry(1))[:-1]: "not_json_object",
        "[]": "not_json_object",
        "{}": "no_channel",
        '{"method": "subscribe", "result": {"channel": "trade"}}': "no_channel",
        '{"channel": "heartbeat"}': "other_channel",
        message(channel="Trade"): "other_channel",
        message(type="update "): "other_type",
        message(type=None): "other_type",
    }
    frames_df = create_df(
        spark, feed_frames([*published, *rejected]), schemas.FEED_FRAME
    )

    assert collect_tuples(feed.to_trade_event_records(frames_df), "payload") == [
        (payload.encode(),) for payload in published
    ]
    assert (
        dict(collect_tuples(feed.get_rejected_frames(frames_df), "payload", "reason"))
        == rejected
    )


def test_preview_shows_placeholders_for_missing_values(spark):
    payloads = [
        None,
        "pong",
        message(entry(1, price=2.5), None, entry(2, symbol="LONGER/THAN8", qty="1")),
    ]
    lines = collect_tuples(
        feed.preview_trades(
            create_df(spark, topic_records(payloads), schemas.TOPIC_RECORD)
        ),
        "position",
        "line",
    )
    assert lines == [
        (0, "AAA/USD  price=2.5 qty=1.0"),
        (1, "?        price=? qty=?"),
        (2, "LONGER/THAN8 price=10.0 qty=?"),
    ]


def test_bronze_retains_records_with_invalid_utf8(spark):
    invalid_df = create_df(
        spark, [{"kafka_ts": at(0), "payload": b"\xff{"}], schemas.TOPIC_RECORD
    )
    assert collect_tuples(
        bronze.build_bronze_rows(invalid_df), "json_str", "channel", "data"
    ) == [("�{", None, None)]


def test_kafka_rows_convert_to_topic_records_and_are_written_without_key(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    row = {"value": b"{}", "partition": 2, "offset": 9, "timestamp": at(1)}
    consumed_df = topic.from_kafka(create_df(spark, [row], kafka_schema))

    assert consumed_df.schema.simpleString() == schemas.TOPIC_RECORD.simpleString()
    assert collect_tuples(consumed_df) == [(9, 2, at(1), b"{}")]
    assert records(topic.to_kafka(consumed_df)) == [{"value": b"{}"}]


def test_kafka_options_use_earliest_offsets_and_idempotent_writes():
    kafka_topic = topic.KafkaTopic("broker:9092", "trades")
    read_options = {
        "subscribe": "trades",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    write_options = {
        "topic": "trades",
        "kafka.enable.idempotence": "true",
        "kafka.acks": "all",
        "kafka.linger.ms": "20",
    }

    assert (
        kafka_topic.read_options
        == {"kafka.bootstrap.servers": "broker:9092"} | read_options
    )
    assert (
        kafka_topic.write_options
        == {"kafka.bootstrap.servers": "broker:9092"} | write_options
    )
