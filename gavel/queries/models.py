"""Queries that fit a model and apply it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gavel.functions import clock
from gavel.models import anomalies, forecast, payment, recommendations, segments
from gavel.queries.base import (
    query,
    load_trade_keys,
    load_trades,
    load_trades_with_sector,
)

# Models train on trades before this time; the following week is held out for evaluation.
TRAINING_CUTOFF = datetime(2025, 3, 22)


@query
def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by trade frequency, value and timing."""
    return segments.customer_segments(load_trades(spark, data_dir))


@query
def hourly_flow_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast hourly trade counts per sector for the week from ``cutoff``, using daily and weekly seasonality."""
    return forecast.hourly_flow_forecast(
        load_trades_with_sector(spark, data_dir), cutoff
    )


@query
def payment_method_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict credit, debit and cash probabilities for each trade from ``cutoff`` on, using customer history."""
    return payment.payment_method_prediction(load_trades(spark, data_dir), cutoff)


@query
def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five assets each customer had not bought before ``cutoff``, using collaborative filtering."""
    return recommendations.recommend(
        load_trade_keys(spark, data_dir).filter(
            f"event_time < {clock.timestamp_literal(cutoff)}"
        )
    )


@query
def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each trade's price, size, hour and payment method are for its customer and asset."""
    return anomalies.anomaly_scores(load_trades(spark, data_dir))
