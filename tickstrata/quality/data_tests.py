"""Declarative data tests for models: unique, not null and accepted values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
)

from tickstrata.functions.naming import alias_columns
from tickstrata.layers.marts import SUMMARY
from tickstrata.layers.staging import METRICS_VIEW, TRADES_VIEW

ACCEPTED_SIDES = ("buy", "sell")
SUBSCRIPTIONS_MODEL = "subscriptions"
TEST_RESULTS_SCHEMA = (
    "model string, column_name string, test string, failures long, passed boolean"
)

# Aggregate expressions that count each test's failures over a column's distinct values.
_FAILURE_COUNT_EXPRS = {
    "unique": "count_if(value IS NOT NULL AND occurrences > 1)",
    "not_null": "nvl(sum(occurrences) FILTER (WHERE value IS NULL), 0)",
    "accepted_values": "count_if(is_unaccepted)",
}


@dataclass(frozen=True)
class ColumnTests:
    """Test specification for one column.

    ``accepted`` is either a tuple of allowed values or the name of a model whose column of the same name holds them.
    """

    model: str
    column: str
    tests: tuple[str, ...]
    accepted: tuple[str, ...] | str = ()


MODEL_TESTS = (
    ColumnTests(TRADES_VIEW, "trade_id", ("unique", "not_null")),
    ColumnTests(
        TRADES_VIEW, "symbol", ("not_null", "accepted_values"), SUBSCRIPTIONS_MODEL
    ),
    ColumnTests(TRADES_VIEW, "side", ("accepted_values",), ACCEPTED_SIDES),
    ColumnTests(METRICS_VIEW, "symbol", ("unique", "not_null")),
    ColumnTests(SUMMARY, "symbol", ("unique", "not_null")),
)


def run_tests(
    models: Mapping[str, DataFrame], specs: Sequence[ColumnTests] = MODEL_TESTS
) -> DataFrame:
    """Return one row per test with its failure count: duplicated values, null rows, or distinct unaccepted values.

    All tests on a column share one scan of just that column. A failing test does not stop the others.
    """
    results = reduce(
        DataFrame.union, (_run_column_tests(models, spec) for spec in specs)
    )
    return results.selectExpr("*", "failures = 0 AS passed")


def _run_column_tests(models: Mapping[str, DataFrame], spec: ColumnTests) -> DataFrame:
    values = (
        models[spec.model].groupBy(spec.column).count().toDF("value", "occurrences")
    )
    if "accepted_values" in spec.tests:
        accepted = spec.accepted
        values = _flag_unaccepted_values(
            values,
            (
                models[accepted].select(spec.column)
                if isinstance(accepted, str)
                else accepted
            ),
        )
    failures = map_from_arrays(
        lit(list(spec.tests)),
        array(*(expr(_FAILURE_COUNT_EXPRS[t]) for t in spec.tests)),
    )
    return values.agg(failures.alias("outcomes")).select(
        *alias_columns(model=lit(spec.model), column_name=lit(spec.column)),
        explode("outcomes").alias("test", "failures"),
    )


def _is_unaccepted(column: str, accepted: Sequence[str]) -> Column:
    return isnotnull(column) & ~col(column).isin(*accepted)


def _flag_unaccepted_values(
    values: DataFrame, accepted: DataFrame | Sequence[str]
) -> DataFrame:
    """Add an ``is_unaccepted`` flag to a DataFrame of distinct values. Null is always accepted."""
    if not isinstance(accepted, DataFrame):
        return values.withColumn("is_unaccepted", _is_unaccepted("value", accepted))
    lookup_df = (
        accepted.toDF("value").distinct().selectExpr("value", "true AS is_listed")
    )
    is_unaccepted = isnotnull("value") & isnull("is_listed")
    return values.join(lookup_df, "value", "left").withColumn(
        "is_unaccepted", is_unaccepted
    )


def unaccepted_values(trades: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the symbols and sides that fail the accepted-values tests, with a trade count and an example trade id."""

    def find_unaccepted(column: str, accepted: DataFrame | Sequence[str]) -> DataFrame:
        aggregates = alias_columns(
            trade_count="count(*)", example_trade_id="min(trade_id)"
        )
        values = _flag_unaccepted_values(
            trades.groupBy(col(column).alias("value")).agg(*aggregates), accepted
        )
        output_columns = alias_columns(column_name=lit(column), bad_value="value")
        return values.filter("is_unaccepted").select(
            *output_columns, "trade_count", "example_trade_id"
        )

    return find_unaccepted("symbol", subscriptions.select("symbol")).union(
        find_unaccepted("side", ACCEPTED_SIDES)
    )


def flag_invalid_trades(trades: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add an ``offends`` flag that is true when a trade's symbol or side fails a model test."""
    subscribed = subscriptions.selectExpr("symbol", "true AS is_subscribed")
    is_invalid = isnull("is_subscribed") | _is_unaccepted("side", ACCEPTED_SIDES)
    return trades.join(subscribed, "symbol", "left").select(
        *trades.columns, is_invalid.alias("offends")
    )
