"""Test model accuracy on held-out days and recovery of patterns injected into synthetic trades."""

import math
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.compare import assert_same_frames, records, collect_tuples
from tests.rows import DAY_SECONDS, at, create_silver_df, trade
from tickstrata.functions.time import DAY, floor_time
from tickstrata.learning import activity, anomalies, forecast, regimes, sides
from tickstrata.market.prints import placed, filter_priced_trades
from tickstrata.plans.inputs import read_table


@pytest.fixture(scope="module")
def recorded(spark, recorded_dir) -> DataFrame:
    return read_table(spark, recorded_dir, "silver_trades")


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir) -> DataFrame:
    return read_table(spark, awkward_dir, "silver_trades")


@pytest.fixture(scope="module")
def last_midnight(recorded):
    return collect_tuples(recorded.select(F.max(floor_time("event_ts", DAY))))[0][0]


def random_walk(
    symbol: str, turbulent_minutes: range = range(0), scale: float = 1
) -> list[dict]:
    """Generate ten hours of trades, with higher volatility and volume during `turbulent_minutes`."""
    rng = Random(symbol)
    price = 100 * scale
    trades = []
    for minute in range(600):
        multiplier = 6 if minute in turbulent_minutes else 1
        for second in range(rng.randint(3, 6)):
            price *= math.exp(rng.gauss(0, 1e-4 * multiplier))
            qty = multiplier * rng.uniform(1, 2) / scale
            side = rng.choice(["buy", "sell"])
            trades.append(
                trade(
                    len(trades),
                    60 * minute + second,
                    symbol=symbol,
                    price=price,
                    qty=qty,
                    side=side,
                )
            )
    return trades


def test_forecast_beats_baseline_without_lookahead(recorded, last_midnight):
    forecast_df = forecast.forecast_last_day(recorded)
    errors = forecast.forecast_errors(forecast_df).first()
    known_symbol_count = (
        placed(recorded)
        .filter(col("event_ts") < last_midnight)
        .select("symbol")
        .distinct()
        .count()
    )
    assert errors.model_error < 0.9 * errors.baseline_error
    assert forecast_df.count() == 24 * known_symbol_count

    def collect_until_noon(df: DataFrame) -> list[tuple]:
        return sorted(
            collect_tuples(
                df.filter(col("hour") <= last_midnight + DAY / 2),
                "symbol",
                "hour",
                "predicted_count",
            )
        )

    before_noon_df = recorded.filter(
        col("event_ts") < last_midnight + DAY / 2
    ).repartition(5)
    assert collect_until_noon(
        forecast.forecast_last_day(before_noon_df)
    ) == collect_until_noon(forecast_df)


def test_forecast_beats_baseline_when_feed_stops_early(recorded, last_midnight):
    truncated_df = recorded.filter(col("event_ts") < last_midnight + DAY / 24)
    errors = forecast.forecast_errors(forecast.forecast_last_day(truncated_df)).first()
    assert errors.model_error < errors.baseline_error


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_forecast_beats_baseline_across_scale_factors(spark, recorded_dir, scale):
    trades_df = read_table(spark, Path(recorded_dir).with_name(scale), "silver_trades")
    errors = forecast.forecast_errors(forecast.forecast_last_day(trades_df)).first()
    assert errors.model_error < errors.baseline_error


def test_forecast_rejects_model_that_fails_validation_on_last_training_day(spark):
    def get_active_symbol(hour: int) -> str:
        return "AB"[hour % 2] if hour < 48 else "B"

    trades = [
        trade(0, 3600 * hour, symbol=get_active_symbol(hour))
        for hour in range(96)
        for _ in range(9)
    ]
    forecasts = collect_tuples(
        forecast.forecast_last_day(create_silver_df(spark, trades)),
        "predicted_count",
        "actual_count",
    )
    assert len(forecasts) == 48 and all(
        predicted == actual for predicted, actual in forecasts
    )


@pytest.mark.parametrize("first_trade", [-1, -3601, -7201])
def test_forecast_returns_valid_counts_with_minimal_history(spark, first_trade):
    forecast_df = forecast.forecast_last_day(
        create_silver_df(spark, [trade(1, first_trade), trade(2, 7200)])
    )
    assert [
        0 <= predicted < 10
        for (predicted,) in collect_tuples(forecast_df, "predicted_count")
    ] == [True] * 24


def test_side_classifier_beats_tick_rule_without_label_leakage(recorded, last_midnight):
    predictions_df = sides.classify_sides(recorded)
    accuracy = sides.side_accuracy(predictions_df).first()
    assert accuracy.labelled > 1000
    assert accuracy.model_accuracy > accuracy.baseline_accuracy

    masked_df = recorded.withColumn(
        "side", when(col("event_ts") < last_midnight, col("side"))
    )
    assert_same_frames(
        sides.classify_sides(masked_df).drop("label"), predictions_df.drop("label")
    )


def test_side_classifier_handles_empty_and_single_class_training_data(spark):
    train_trades = [trade(1, 0), trade(2, 1, price=11.0)]
    holdout_trades = [trade(3, DAY_SECONDS), trade(4, DAY_SECONDS, side="?")]

    untrained_predictions = collect_tuples(
        sides.classify_sides(create_silver_df(spark, holdout_trades)),
        "trade_id",
        "label",
        "buy_probability",
    )
    assert sorted(untrained_predictions) == [(3, "buy", 0.5), (4, None, 0.5)]
    assert collect_tuples(
        sides.classify_sides(create_silver_df(spark, train_trades + holdout_trades)),
        "buy_probability",
    ) == [(1.0,), (1.0,)]


def test_clusters_are_converged_numbered_by_symbol_and_deterministic(recorded):
    rows = sorted(
        collect_tuples(
            activity.activity_clusters(recorded),
            "symbol",
            "cluster",
            "distance",
            "peak_hour",
        )
    )
    profiles = np.array(
        [
            row[1]
            for row in sorted(
                collect_tuples(
                    activity.activity_profiles(recorded), "symbol", "profile"
                )
            )
        ]
    )
    clusters = np.array([row[1] for row in rows])
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]
    assert [row[2] for row in rows] == pytest.approx(distances.min(axis=1))
    assert [row[3] for row in rows] == profiles.argmax(axis=1).tolist()
    rerun_rows = collect_tuples(
        activity.activity_clusters(recorded.repartition(7)), "symbol", "cluster"
    )
    assert sorted(rerun_rows) == [row[:2] for row in rows]


@pytest.mark.parametrize("hours", [(5, 5, 5), (9, 5, 9), (3, 2, 1)])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours):
    trades = [
        trade(0, 3600 * hour, symbol=str(i))
        for i, hour in enumerate(hours)
        for _ in range(20)
    ]
    clusters_df = activity.activity_clusters(
        create_silver_df(spark, [*trades, trade(0, symbol="too quiet")])
    )

    distinct_hours = list(dict.fromkeys(hours))
    expected = [
        (str(i), hour, distinct_hours.index(hour), 0.0) for i, hour in enumerate(hours)
    ]
    assert (
        sorted(
            collect_tuples(clusters_df, "symbol", "peak_hour", "cluster", "distance")
        )
        == expected
    )


def test_injected_anomalies_are_flagged_with_cause_and_few_false_positives(spark):
    injected = {
        100: ("range", [trade(0, 6030, price=150.0)]),
        200: ("volume", [trade(0, 12030, price=100.0, qty=1e6)]),
        300: ("imbalance", [trade(0, 18030, price=100.0, qty=0.01)] * 80),
        400: ("fault", [trade(0, 24030, price=0.0)]),
    }
    trades = random_walk("AAA/USD") + random_walk("BBB/USD", scale=1e-5)
    trades += [row for _, rows in injected.values() for row in rows]

    scored_df = anomalies.score_minutes(create_silver_df(spark, trades))
    flagged = collect_tuples(scored_df.filter("is_anomalous"), "minute", "main_signal")
    assert {(at(60 * minute), cause) for minute, (cause, _) in injected.items()} <= set(
        flagged
    )
    assert len(flagged) <= len(injected) + 2


def test_turbulent_regimes_are_detected_across_price_scales(spark):
    turbulent_periods = {
        "AAA/USD": range(100, 220),
        "BBB/USD": range(400, 560),
        "CALM/USD": range(0),
    }
    trades = [
        row
        for n, (symbol, period) in enumerate(turbulent_periods.items())
        for row in random_walk(symbol, period, 1000**n)
    ]
    labelled_df = regimes.label_regimes(create_silver_df(spark, trades))

    is_correct = [
        (regime == "turbulent")
        == ((minute - at(0)).seconds // 60 in turbulent_periods[symbol])
        for symbol, minute, regime in collect_tuples(
            labelled_df, "symbol", "minute", "regime"
        )
    ]
    assert len(is_correct) == 1800 and np.mean(is_correct) > 0.95
    volatility = dict(
        collect_tuples(
            regimes.regime_summary(labelled_df), "regime", "relative_volatility"
        )
    )
    assert volatility["turbulent"] > 3 * volatility["calm"]


def test_constant_prices_are_labelled_calm(spark):
    labelled_df = regimes.label_regimes(
        create_silver_df(spark, [trade(minute, 60 * minute) for minute in range(30)])
    )
    assert set(collect_tuples(labelled_df, "regime")) == {("calm",)}


@pytest.mark.parametrize(
    ("model", "output"),
    [
        (forecast.forecast_last_day, "predicted_count"),
        (sides.classify_sides, "buy_probability"),
        (activity.activity_clusters, "distance"),
        (anomalies.score_minutes, "score"),
        (regimes.label_regimes, "turbulent_probability"),
    ],
)
def test_model_outputs_are_finite_on_edge_case_data(
    awkward, small_slices, model, output
):
    values = [row[output] for row in records(model(awkward))]
    assert 0 < len(values) <= filter_priced_trades(awkward).count()
    assert all(math.isfinite(value) and value >= 0 for value in values)
