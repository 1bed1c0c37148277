"""Return correlations between symbols and conversion rates between assets."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    ln,
    sequence,
    try_divide,
)

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import DAY, HOUR, period_index
from tickstrata.market.prints import (
    CLOSE_PRICE,
    aggregate_by_period,
    filter_priced_trades,
)
from tickstrata.operators.components import connected_components
from tickstrata.operators.correlation import correlation_matrix
from tickstrata.sources.scratch import materialize, materialize_measured


def hourly_returns(trades: DataFrame) -> DataFrame:
    """Compute close-to-close log returns per symbol and traded hour. A symbol's first hour has a null return."""
    closes = aggregate_by_period(
        filter_priced_trades(trades), "hour", HOUR, close=CLOSE_PRICE
    )
    previous_close = lag("close").over(Window.partitionBy("symbol").orderBy("hour"))
    return closes.select(
        "symbol", "hour", ln(col("close") / previous_close).alias("log_return")
    )


def _correlations(returns: DataFrame, min_hours: int) -> DataFrame:
    return correlation_matrix(
        returns.filter("log_return IS NOT NULL"),
        "symbol",
        "hour",
        "log_return",
        min_hours,
    )


def return_correlations(trades: DataFrame, min_hours: int = 10) -> DataFrame:
    """Correlate hourly returns for symbol pairs with at least ``min_hours`` overlapping observations."""
    matrix = _correlations(materialize(hourly_returns(trades)), min_hours)
    return matrix.toDF("symbol_a", "symbol_b", "shared_hours", "correlation")


def comoving_groups(
    trades: DataFrame, min_correlation: float = 0.7, min_hours: int = 10
) -> DataFrame:
    """Group strongly correlated symbols into connected components, each labelled by its minimum symbol."""
    returns = materialize(hourly_returns(trades))
    correlated_pairs = _correlations(returns, min_hours).filter(
        col("correlation") >= min_correlation
    )
    edges = materialize(correlated_pairs.select("a", "b"))
    degree_increments = returns.selectExpr("symbol", "0 AS links").union(
        edges.selectExpr("explode(array(a, b))", "1")
    )
    members = materialize(
        degree_increments.groupBy("symbol")
        .agg(F.sum("links").alias("link_count"))
        .join(connected_components(edges).toDF("symbol", "component"), "symbol", "left")
        .withColumn("component", coalesce("component", "symbol"))
    )
    groups = members.groupBy("component").agg(
        *alias_columns(group_symbol="min(symbol)", group_size="count(*)")
    )
    return members.join(groups, "component").select(
        "symbol", "group_symbol", "group_size", "link_count"
    )


def conversion_rates(trades: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Price each subscribed asset in the most common quote asset, via the shortest path of traded symbols.

    Ties go to the symbol with the most trades. Each symbol is priced at its VWAP over the full history.
    """
    aggregates = alias_columns(
        period="0", trades="count(*)", price="sum(price * qty) / sum(qty)"
    )
    rates = _compute_rates_by_period(
        trades.filter("price > 0 AND qty > 0").groupBy("symbol").agg(*aggregates),
        subscriptions,
    )
    assets = subscriptions.selectExpr(
        "explode(array(base_asset, quote_asset)) AS asset"
    ).distinct()
    return assets.join(rates.drop("period"), "asset", "left")


def converted_daily_volume(trades: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute each subscribed symbol's daily notional volume in the main quote asset, and its daily market share.

    Notionals in different quote assets cannot be summed or ranked. Each day is converted at its own VWAPs,
    forward-filled for symbols that did not trade, so later days never change earlier results. Both metrics are
    null when there is no conversion path to the main quote asset.
    """
    aggregates = alias_columns(
        trades="count(*)",
        notional_volume="sum(price * qty)",
        price="sum(price * qty) / sum(qty)",
    )
    daily_totals = (
        filter_priced_trades(trades)
        .groupBy(period_index("event_ts", DAY).alias("period"), "symbol")
        .agg(*aggregates)
    )
    daily_totals, last_period = materialize_measured(
        daily_totals, expr("nvl(max(period), 0)")
    )
    next_traded_period = lead("period", default=last_period + 1).over(
        Window.partitionBy("symbol").orderBy("period")
    )
    forward_filled = daily_totals.withColumn(
        "until", next_traded_period - 1
    ).withColumn("valid_on", explode(sequence("period", "until")))
    prices = forward_filled.selectExpr(
        "symbol",
        "if(valid_on = period, trades, 0) AS trades",
        "price",
        "valid_on AS period",
    )
    rates = _compute_rates_by_period(prices, subscriptions).selectExpr(
        "period", "asset AS quote_asset", "rate"
    )
    day, converted_volume = alias_columns(
        day="date_from_unix_date(int(period))",
        converted_volume="notional_volume * rate",
    )
    market_volume = F.sum("converted_volume").over(Window.partitionBy("day"))
    return (
        daily_totals.join(subscriptions, "symbol")
        .join(rates, ["period", "quote_asset"], "left")
        .select(day, "symbol", "quote_asset", "notional_volume", converted_volume)
        .withColumn("market_share", try_divide("converted_volume", market_volume))
    )


def _compute_rates_by_period(prices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute conversion rates for all periods at once by breadth-first search from the main quote asset.

    ``prices`` must have the columns ``period``, ``symbol``, ``trades`` and ``price``.
    """
    bidirectional_edges_expr = """stack(2,
        base_asset, quote_asset, price,
        quote_asset, base_asset, try_divide(1, price)
    ) AS (asset, neighbour, worth)"""
    edges = materialize(
        subscriptions.join(prices, "symbol").selectExpr(
            "period", "symbol", "trades", bidirectional_edges_expr
        )
    )
    quote_counts = (
        subscriptions.groupBy("quote_asset")
        .count()
        .orderBy(desc("count"), "quote_asset")
    )
    root_cols = alias_columns(
        asset=quote_counts.select("quote_asset").limit(1).scalar(),
        hops="0",
        via_symbol="string(NULL)",
        rate="1d",
    )
    # Include period 0 so the main quote asset gets a rate even when there are no trades.
    periods = edges.select("period").union(subscriptions.select(lit(0))).distinct()
    frontiers = [materialize(periods.select("period", *root_cols))]
    while True:
        # Edges are bidirectional, so a neighbour of the current frontier is either unvisited or in the last two.
        visited = reduce(DataFrame.union, frontiers[-2:])
        best_path = expr(
            "min(struct(-trades, symbol, hops + 1 AS hops, worth * rate AS rate))"
        )
        next_frontier = (
            edges.join(
                frontiers[-1].selectExpr(
                    "period", "asset AS neighbour", "hops", "rate"
                ),
                ["period", "neighbour"],
            )
            .join(visited, ["period", "asset"], "anti")
            .groupBy("period", "asset")
            .agg(best_path.alias("way"))
            .selectExpr(
                "period", "asset", "way.hops", "way.symbol AS via_symbol", "way.rate"
            )
        )
        next_frontier, frontier_size = materialize_measured(next_frontier, count("*"))
        if not frontier_size:
            return reduce(DataFrame.union, frontiers)
        frontiers.append(next_frontier)
