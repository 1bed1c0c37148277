"""Classify trades as buys or sells from the surrounding price movements."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    isnotnull,
    lit,
    nullifzero,
)

from tickstrata.functions.time import DAY, period_index
from tickstrata.learning.linear import feature_vector, linear_score
from tickstrata.market.prints import HAS_SIDE, TRADE_ORDER, filter_priced_trades
from tickstrata.operators.ordered import with_neighbours
from tickstrata.sources.scratch import materialize_measured

_NEIGHBOURS_PER_SIDE = 3
_LAG_COLUMNS = [f"before_{distance}" for distance in range(1, _NEIGHBOURS_PER_SIDE + 1)]
_LEAD_COLUMNS = [f"after_{distance}" for distance in range(1, _NEIGHBOURS_PER_SIDE + 1)]


def classify_sides(trades: DataFrame) -> DataFrame:
    """Train on labelled trades before the last day, then predict sides for that day and for earlier unlabelled trades.

    A buy lifts the offer, so it tends to print above the trades before and after it. The model is a logistic
    regression on whether a price is above, at or below each of its neighbours. ``baseline_side`` is the plain
    tick rule: a buy if the price rose.

    There are only 3**6 tick sign patterns, so counting trades by pattern and side is lossless and lets
    the optimizer iterate over weighted patterns instead of individual trades.
    """
    tick_signs, last_day = materialize_measured(
        _compute_tick_signs(trades), expr("nvl(max(day), 0)")
    )
    is_training = (col("day") < last_day) & isnotnull("label")
    pattern_counts = (
        tick_signs.filter(is_training)
        .groupBy("label", *_LAG_COLUMNS, *_LEAD_COLUMNS)
        .count()
    )
    pattern_counts, num_examples = materialize_measured(pattern_counts, count("*"))
    log_odds = _fit_buy_log_odds(pattern_counts) if num_examples else lit(0.0)
    return (
        tick_signs.filter(~is_training)
        .withColumn("buy_probability", 1 / (1 + exp(-log_odds)))
        .selectExpr(
            "trade_id",
            "label",
            "buy_probability",
            "if(buy_probability >= 0.5, 'buy', 'sell') AS predicted_side",
            "if(before_1 > 0, 'buy', 'sell') AS baseline_side",
        )
    )


def _compute_tick_signs(trades: DataFrame) -> DataFrame:
    """Compute the sign of the price difference between each trade and its neighbours, or 0 for a missing neighbour."""
    priced_trades = filter_priced_trades(trades).selectExpr(
        "trade_id",
        "symbol",
        "event_ts",
        "price",
        f"if({HAS_SIDE}, side, NULL) AS label",
    )
    signs = [
        expr(f"tinyint(nvl(sign(price - {name}), 0)) AS {name}")
        for name in _LAG_COLUMNS + _LEAD_COLUMNS
    ]
    day = period_index("event_ts", DAY).alias("day")
    return with_neighbours(
        priced_trades, ["symbol"], TRADE_ORDER, "price", _NEIGHBOURS_PER_SIDE
    ).select("trade_id", "label", day, *signs)


def _first_nonzero_sign(sign_cols: list[str]) -> Column:
    return coalesce(*map(nullifzero, sign_cols), lit(0))


def _fit_buy_log_odds(pattern_counts: DataFrame) -> Column:
    """Fit a count-weighted logistic regression and return the log odds of a buy as a column expression."""
    features = [
        *map(col, _LAG_COLUMNS + _LEAD_COLUMNS),
        _first_nonzero_sign(_LAG_COLUMNS),
        _first_nonzero_sign(_LEAD_COLUMNS),
    ]
    examples = pattern_counts.select(
        feature_vector(features), expr("double(label = 'buy')").alias("label"), "count"
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.001, tol=1e-5, family="binomial"
    ).fit(examples)
    return linear_score(features, model.coefficients.toArray(), model.intercept)


def side_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and of the tick rule baseline on labelled trades."""
    return predictions.selectExpr(
        "count(label) AS labelled",
        "avg(double(predicted_side = label)) AS model_accuracy",
        "avg(double(baseline_side = label)) AS baseline_accuracy",
    )
