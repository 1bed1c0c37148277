"""Tests for timestamp and rounding functions."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import expr

from tests.compare import collect_tuples
from tests.rows import at
from tickstrata.functions import time
from tickstrata.functions.rounding import (
    to_decimal,
    exact_product,
    round_quotient,
    round_value,
)
from tickstrata.session import create_small_dataframe


def evaluate(spark, values, value_type, expression) -> list:
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {value_type}"
    )
    return [
        result for (result,) in collect_tuples(df.select(expression.alias("result")))
    ]


def test_timestamps_are_truncated_in_utc_including_pre_epoch(spark):
    timestamps = [
        at(3599.999999),
        at(3600),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        None,
    ]

    hours = evaluate(
        spark, timestamps, "timestamp", time.floor_time("value", time.HOUR)
    )
    days = evaluate(spark, timestamps, "timestamp", time.utc_date("value"))

    assert hours == [at(0), at(3600), datetime(1969, 12, 31, 23, tzinfo=UTC), None]
    assert days == [date(2031, 2, 3), date(2031, 2, 3), date(1969, 12, 31), None]


def test_iso_timestamps_default_to_utc_without_offset(spark):
    expected = {
        "2031-02-03T00:00:01.000002Z": at(1.000002),
        "2031-02-03T00:00:01.5Z": at(1.5),
        "2031-02-03T00:00:01.000002999Z": at(1.000002),
        "2031-02-03T02:00:01+02:00": at(1),
        "2031-02-02T14:30:01-0930": at(1),
        "2031-02-03T01:00:01+01": at(1),
        "2031-02-03T00:00:01": at(1),
        "2031-02-03 00:00:01,25": at(1.25),
        "2031-02-03T00:01Z": at(60),
        "20310203T000001Z": at(1),
        "2031-02-03": at(0),
    }
    assert evaluate(
        spark, expected, "string", time.parse_iso_timestamp("value")
    ) == list(expected.values())


def test_invalid_timestamps_parse_to_null(spark):
    texts = [None, "", "pending", "now", "2031", "12:30:00", "1927843200"]
    texts += ["2031-02-30T00:00:00Z", "2031-02-03T25:00:00Z"]
    assert evaluate(spark, texts, "string", time.parse_iso_timestamp("value")) == [
        None
    ] * len(texts)


def test_timestamps_are_formatted_in_utc_with_microseconds(spark):
    formatted = evaluate(
        spark,
        [at(0), at(61.00001), None],
        "timestamp",
        time.format_iso_timestamp("value"),
    )
    assert formatted == [
        "2031-02-03T00:00:00.000000Z",
        "2031-02-03T00:01:01.000010Z",
        None,
    ]


@pytest.mark.parametrize("digits", [2, 4, 8])
def test_round_value_uses_decimal_representation(spark, digits):
    rng = Random(digits)
    midpoints = [
        float(f"{rng.randrange(-(10**7), 10**7)}5e-{digits + 1}") for _ in range(500)
    ]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randrange(-10, 13) for _ in range(2000)
    ]
    values = [0.0, 1.005, 2.00005, -2.00005, *midpoints, *random_values]

    expected = [
        float(Decimal(repr(value)).quantize(Decimal(10) ** -digits, ROUND_HALF_UP))
        for value in values
    ]
    assert evaluate(
        spark, [*values, None], "double", expr(round_value("value", digits))
    ) == [*expected, None]


def test_products_use_exact_decimal_arithmetic(spark):
    assert 0.145 * 3 < 0.435
    pairs = [
        (0.145, 3.0),
        (85312.123456, 0.123456789012),
        (1e12, 0.5),
        (1e200, 1.0),
        (1.0, None),
    ]
    products = evaluate(
        spark, pairs, "array<double>", expr(exact_product("value[0]", "value[1]"))
    )
    assert products == [
        Decimal("0.435"),
        Decimal("85312.123456") * Decimal("0.123456789012"),
        5 * 10**11,
        None,
        None,
    ]


def test_round_quotient_avoids_double_rounding(spark):
    pairs = [
        (0.315, 3.0),
        (-0.315, 3.0),
        (0.314999999999, 3.0),
        (1.0, 0.0),
        (None, 1.0),
        (1e19, 1e-9),
        (3e30, 2e30),
    ]
    quotient_sql = round_quotient(
        to_decimal("value[0]"),
        to_decimal("value[1]"),
        "try_divide(value[0], value[1])",
        2,
    )
    assert evaluate(spark, pairs, "array<double>", expr(quotient_sql)) == [
        0.11,
        -0.11,
        0.1,
        None,
        None,
        1e19 / 1e-9,
        1.5,
    ]
