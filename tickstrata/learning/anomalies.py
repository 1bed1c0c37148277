"""Detect anomalies by scoring each minute of trading against a per-symbol baseline."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    lag,
    lit,
    percentile_approx,
    signum,
    sort_array,
    sqrt,
    struct,
    when,
)

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import MINUTE
from tickstrata.market.prints import aggregate_by_period, placed
from tickstrata.sources.scratch import materialize


class _Signal(NamedTuple):
    """A measure for which higher values are more anomalous. ``least_spread`` is a lower bound on its spread, so
    that low-variance symbols aren't flagged for minor deviations."""

    measure: str
    least_spread: float


_SIGNALS = {
    "volume": _Signal("log1p(notional_volume / usual_volume)", 0.5),
    "activity": _Signal("ln(trade_count)", 0.5),
    "range": _Signal("log1p(range_bps)", 0.5),
    "imbalance": _Signal("abs(imbalance) * sqrt(trade_count)", 0.6),
}
# Z-score of the 95th percentile of a normal distribution.
_P95_Z_SCORE = 1.645
# Weight of the market-wide prior, in equivalent minutes of a symbol's own history.
_PRIOR_MINUTES = 20


def minute_features(trades: DataFrame) -> DataFrame:
    """Compute volume, price range and buy/sell imbalance per symbol and minute, including faulty trades.

    The range is extended to the median midpoint of the previous three traded minutes, so a single outlier trade
    produces a wide range but the reversion that follows does not.
    """
    minutes_df = aggregate_by_period(
        placed(trades),
        "minute",
        MINUTE,
        trade_count="count(*)",
        faulty_count="count_if(price <= 0 OR qty <= 0)",
        notional_volume="nvl(sum(abs(price * qty)), 0)",
        imbalance="(count_if(side = 'buy') - count_if(side = 'sell')) / count(*)",
        low="min(ln(price))",
        high="max(ln(price))",
    )
    symbol_window = Window.partitionBy("symbol").orderBy("minute")
    lagged_midpoints = [
        lag(expr("(low + high) / 2"), offset).over(symbol_window)
        for offset in (1, 2, 3)
    ]
    return (
        minutes_df.withColumn("anchor", sort_array(array(*lagged_midpoints))[1])
        .withColumn(
            "range_bps",
            expr("nvl(10000 * (greatest(high, anchor) - least(low, anchor)), 0)"),
        )
        .drop("low", "high", "anchor")
    )


def score_minutes(trades: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score each symbol's minutes, and flag those that look like feed faults or manipulation.

    Each signal is standardized using the symbol's median and 95th percentile, which are robust to outliers.
    Baselines for symbols with little history shrink towards the market-wide baseline. ``score`` is the L2 norm of
    the positive z-scores, and ``main_signal`` names the largest. A zero or negative price or quantity is always
    a fault and contributes a signal equal to the threshold.
    """
    minutes_df = materialize(minute_features(trades))
    median_volume = alias_columns(
        usual_volume="nvl(percentile_approx(nullif(notional_volume, 0), 0.5), 1)"
    )
    signals_df = minutes_df.join(
        materialize(minutes_df.groupBy("symbol").agg(*median_volume)), "symbol"
    )
    signals_df = signals_df.withColumns(
        {f"{name}_signal": expr(signal.measure) for name, signal in _SIGNALS.items()}
    )

    z_scores = [
        f"({name}_signal - {name}_centre) / {name}_spread AS {name}_z"
        for name in _SIGNALS
    ]
    components = {name: greatest(f"{name}_z", lit(0.0)) for name in _SIGNALS}
    components["fault"] = threshold * signum("faulty_count")
    top_signal = greatest(
        *(
            struct(alias_columns(size=z, name=lit(name)))
            for name, z in components.items()
        )
    )
    score = col("score")
    return (
        signals_df.join(_compute_baselines(signals_df), "symbol")
        .selectExpr(*minutes_df.columns, *z_scores)
        .withColumn("score", sqrt(sum(z * z for z in components.values())))
        .withColumns(
            {
                "is_anomalous": score >= threshold,
                "main_signal": when(score > 0, top_signal["name"]),
            }
        )
    )


def _compute_baselines(signals_df: DataFrame) -> DataFrame:
    """Estimate each signal's centre and spread per symbol from its median and 95th percentile."""
    quantiles = {
        name: percentile_approx(f"{name}_signal", [0.5, 0.95]) for name in _SIGNALS
    }
    symbol_stats_df = materialize(
        signals_df.groupBy("symbol").agg(*alias_columns(n="count(*)", **quantiles))
    )
    pooled_exprs = [
        f"array(sum(n * {name}[0]) / sum(n), sum(n * {name}[1]) / sum(n)) AS {name}"
        for name in _SIGNALS
    ]
    market_prior = symbol_stats_df.selectExpr(*pooled_exprs).first()
    n = col("n")

    def shrink_quantile(name: str, index: int) -> Column:
        return (
            n * col(name)[index] + _PRIOR_MINUTES * lit(market_prior[name][index])
        ) / (n + _PRIOR_MINUTES)

    baselines = {}
    for name, signal in _SIGNALS.items():
        median = shrink_quantile(name, 0)
        p95 = shrink_quantile(name, 1)
        baselines[f"{name}_centre"] = median
        baselines[f"{name}_spread"] = greatest(
            (p95 - median) / _P95_Z_SCORE, lit(signal.least_spread)
        )
    return symbol_stats_df.select("symbol", *alias_columns(**baselines))
