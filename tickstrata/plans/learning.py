"""Machine learning plans over Silver. Models that have a baseline log their performance against it."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tickstrata.learning import activity, anomalies, forecast, regimes, sides
from tickstrata.plans.inputs import read_table

log = logging.getLogger(__name__)


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to forecast each symbol's trade count one hour ahead, and evaluate it on the last day."""
    forecasts = forecast.forecast_last_day(read_table(spark, data_dir, "silver_trades"))
    log.info(
        "hourly forecast: %s", forecast.forecast_errors(forecasts).first().asDict()
    )
    return forecasts


def side_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a buy/sell classifier on price movement, to impute missing or invalid trade sides."""
    predictions = sides.classify_sides(read_table(spark, data_dir, "silver_trades"))
    log.info("side classifier: %s", sides.side_accuracy(predictions).first().asDict())
    return predictions.drop("baseline_side")


def symbol_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols by hour-of-day trading profile, to identify expected periods of low activity."""
    return activity.activity_clusters(read_table(spark, data_dir, "silver_trades"))


def anomalous_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each symbol's minutes for anomalies in volume, range and buy/sell balance, to detect faults or abuse."""
    return anomalies.score_minutes(read_table(spark, data_dir, "silver_trades"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol's minutes with a calm or turbulent volatility regime learned from returns and volumes."""
    return regimes.label_regimes(read_table(spark, data_dir, "silver_trades"))
