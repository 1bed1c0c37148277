"""Forecast each symbol's trade count one hour ahead."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    lag,
    lit,
    log1p,
    sequence,
    timestamp_micros,
    try_divide,
    when,
)

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import HOUR, to_micros, period_index
from tickstrata.learning.linear import feature_vector, linear_score
from tickstrata.market.prints import placed
from tickstrata.sources.scratch import materialize, materialize_measured

# Window frames, in hours relative to the forecast hour. The mean log count over each frame is a feature.
_LOOKBACKS = {
    "recent": (-3, -1),
    "shift": (-8, -1),
    "day": (-24, -1),
    "history": (Window.unboundedPreceding, -1),
    "yesterday": (-25, -22),
}


def forecast_last_day(trades: DataFrame) -> DataFrame:
    """Train on all but the last day, then forecast each hour of that day for every symbol seen before it.

    A single ridge regression is shared by all symbols. It predicts the change in log count from the previous hour,
    given how that hour compares with the symbol's recent history and with the same time a day earlier. To avoid
    leakage, features use only past data and all weights are fitted on data from before the last day.
    """
    counts_df = (
        placed(trades)
        .groupBy("symbol", period_index("event_ts", HOUR).alias("number"))
        .count()
    )
    counts_df, latest_hour = materialize_measured(
        counts_df, expr("nvl(max(number), 0)")
    )
    test_start = latest_hour - latest_hour % 24
    is_training = col("number") < test_start
    label = when(is_training, col("label"))
    features_df = _with_lookbacks(_build_hourly_grid(counts_df, test_start))
    features_df, has_label_variance = materialize_measured(
        features_df, F.min(label) < F.max(label)
    )
    features_df = _scale_by_market_activity(features_df)

    log_change = (
        _fit_log_change(features_df.filter(is_training))
        if has_label_variance
        else lit(0.0)
    )
    log_change *= _fit_shrinkage_factor(
        features_df.filter(col("number").between(test_start - 24, test_start - 1)),
        log_change,
    )
    predicted_count = greatest(
        (1 + col("previous_count")) * exp(log_change) - 1, lit(0.0)
    )
    forecasts = features_df.filter(~is_training).withColumn(
        "predicted_count", predicted_count
    )
    hour = timestamp_micros(col("number") * to_micros(HOUR)).alias("hour")
    return forecasts.select(
        "symbol", hour, "actual_count", "previous_count", "predicted_count"
    )


def _build_hourly_grid(counts_df: DataFrame, test_start: int) -> DataFrame:
    """Build zero-filled hourly counts and log counts from each symbol's first hour to the end of the test day."""
    return (
        counts_df.filter(col("number") < test_start)
        .groupBy("symbol")
        .agg(F.min("number").alias("first"))
        .select(
            "symbol", explode(sequence("first", lit(test_start + 23))).alias("number")
        )
        .join(counts_df, ["symbol", "number"], "left")
        .select(
            "symbol",
            "number",
            *alias_columns(actual_count="nvl(count, 0)", level="log1p(nvl(count, 0))"),
        )
    )


def _with_lookbacks(grid_df: DataFrame) -> DataFrame:
    symbol_window = Window.partitionBy("symbol").orderBy("number")
    means = {
        name: avg("level").over(symbol_window.rowsBetween(*frame))
        for name, frame in _LOOKBACKS.items()
    }
    features = alias_columns(
        previous_count=lag("actual_count").over(symbol_window),
        previous=lag("level").over(symbol_window),
        **{name: coalesce(mean, means["history"]) for name, mean in means.items()},
    )
    return (
        grid_df.select("*", *features)
        .filter("previous IS NOT NULL")
        .withColumn("label", expr("level - previous"))
    )


def _scale_by_market_activity(features_df: DataFrame) -> DataFrame:
    """Scale each lookback feature by market-wide activity in the previous hour relative to that lookback window.

    This scales a symbol's history up during activity spikes, and down to zero when the feed has no trades.
    """
    # Round the ratios, like the weights, so that floating-point summation order cannot affect predictions.
    ratios = {
        f"{name}_pace": f"round(try_divide(sum(previous), sum({name})), 6)"
        for name in _LOOKBACKS
    }
    market_df = materialize(features_df.groupBy("number").agg(*alias_columns(**ratios)))
    scaled_features = {
        name: expr(f"nvl({name} * {name}_pace, previous)") for name in _LOOKBACKS
    }
    return features_df.join(market_df, "number").withColumns(scaled_features)


def _fit_log_change(train_df: DataFrame) -> Column:
    """Fit a ridge regression and return the predicted change in log count as a column expression."""
    features = [expr(f"{name} - previous") for name in _LOOKBACKS]
    ridge = LinearRegression(
        regParam=0.001, fitIntercept=False, standardization=False, solver="normal"
    )
    model = ridge.fit(train_df.select(feature_vector(features), "label"))
    return linear_score(features, model.coefficients.toArray(), model.intercept)


def _fit_shrinkage_factor(last_train_day_df: DataFrame, log_change: Column) -> float:
    """Fit a least-squares multiplier for the predicted change on the last training day, clipped to [0, 1].

    This shrinks the forecast towards the previous hour's count when the model fits recent data poorly.
    """
    factor = last_train_day_df.select(
        try_divide(F.sum(log_change * col("label")), F.sum(log_change * log_change))
    ).first()[0]
    return round(min(max(factor or 0.0, 0.0), 1.0), 2)


def _squared_log_error(forecast_column: str) -> Column:
    return F.pow(log1p(forecast_column) - log1p("actual_count"), 2)


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the mean squared log error of the model and of a naive previous-hour baseline."""
    model_error = _squared_log_error("predicted_count")
    baseline_error = _squared_log_error("previous_count")
    return forecasts.select(
        alias_columns(model_error=avg(model_error), baseline_error=avg(baseline_error))
    )
