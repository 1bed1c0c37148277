"""Learn calm and turbulent market regimes, and label each symbol's minutes with them."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    lag,
    ln,
    nullifzero,
    percentile_approx,
    sort_array,
    struct,
)

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import MINUTE, period_index, utc_date
from tickstrata.learning import markov
from tickstrata.market.prints import (
    CLOSE_PRICE,
    clamp,
    aggregate_by_period,
    filter_priced_trades,
)
from tickstrata.sources.scratch import materialize

# Clamp features so that the model doesn't dedicate a state to outliers from bad prints.
_MAX_RETURN = 8
_MAX_LOG_VOLUME = 3

# Two persistent states whose emissions differ only in return variance. Volume differences are learned from the data.
_INITIAL_MODEL = markov.MarkovModel(
    shares=np.array([0.7, 0.3]),
    transitions=np.array([[0.97, 0.03], [0.07, 0.93]]),
    means=np.zeros((2, 2)),
    variances=np.array([[1.5, 2.0], [8.0, 2.0]]),
)


def normalize_minute_features(trades: DataFrame) -> DataFrame:
    """Compute each traded minute's return and log volume, normalized by per-symbol medians to make symbols comparable.

    Returns are first divided by the square root of the elapsed time, since thinly traded symbols skip minutes.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("minute")
    minute_index = period_index("minute", MINUTE)
    log_return = ln(col("close") / lag("close").over(symbol_window))
    minute_bars = materialize(
        aggregate_by_period(
            filter_priced_trades(trades),
            "minute",
            MINUTE,
            close=CLOSE_PRICE,
            trade_count="count(*)",
            total_qty="sum(qty)",
        )
        .withColumns(
            {
                "log_return": log_return,
                "elapsed": minute_index - lag(minute_index).over(symbol_window),
            }
        )
        .selectExpr("* EXCEPT (elapsed)", "log_return / sqrt(elapsed) AS move")
    )
    symbol_medians = minute_bars.groupBy("symbol").agg(
        percentile_approx(nullifzero(F.abs("move")), 0.5).alias("usual_move"),
        percentile_approx("total_qty", 0.5).alias("usual_qty"),
    )
    feature_cols = alias_columns(
        relative_return=clamp(expr("move / nvl(usual_move, 1)"), _MAX_RETURN),
        relative_log_volume=clamp(expr("ln(total_qty / usual_qty)"), _MAX_LOG_VOLUME),
    )
    return (
        minute_bars.join(symbol_medians, "symbol")
        .select(*minute_bars.columns, *feature_cols)
        .drop("move")
    )


def label_regimes(trades: DataFrame) -> DataFrame:
    """Label every traded minute ``calm`` or ``turbulent``, and add the probability that it is turbulent.

    Regimes are the states of one hidden Markov model fitted on ``normalize_minute_features`` across all symbols. Each
    symbol-day is a sequence of at most 1,440 minutes. Labels use the whole day's data, so they have look-ahead bias
    and must not be used as a trading signal.
    """
    minute_features = normalize_minute_features(trades)
    steps = sort_array(collect_list(struct(*minute_features.drop("symbol").columns)))
    sequences = materialize(
        minute_features.groupBy("symbol", utc_date("minute").alias("day"))
        .agg(steps.alias("steps"))
        .withColumn(
            "features",
            expr(
                "transform(steps, s -> array(s.relative_return, s.relative_log_volume))"
            ),
        )
    )
    model = markov.fit(sequences.select("features"), _INITIAL_MODEL)
    turbulent_state = 1 if model.variances[1, 0] >= model.variances[0, 0] else 0
    return (
        sequences.withColumn(
            "turbulent_probability",
            markov.state_probabilities(col("features"), model, turbulent_state),
        )
        .select("symbol", inline(arrays_zip("steps", "turbulent_probability")))
        .select("symbol", "steps.*", "turbulent_probability")
        .withColumn(
            "regime", expr("if(turbulent_probability > 0.5, 'turbulent', 'calm')")
        )
    )


def regime_summary(labelled_minutes: DataFrame) -> DataFrame:
    """Summarize each regime: minute count, volatility and volume relative to symbol medians, and trades per minute."""
    return labelled_minutes.groupBy("regime").agg(
        *alias_columns(
            minutes="count(*)",
            relative_volatility="avg(abs(relative_return))",
            relative_volume="exp(avg(relative_log_volume))",
            trades_per_minute="avg(trade_count)",
        )
    )
