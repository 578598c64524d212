"""Predict each customer's payment method, so that trades without one can be attributed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, zeroifnull

from gavel.functions import clock
from gavel.operators.cleaning import CONTROLLED_METHODS
from gavel.operators.skew import join_summary
from gavel.schemas import BUSINESS_KEY
from gavel.session import materialize


def count_payment_methods(trades: DataFrame) -> DataFrame:
    """Fit the model by counting each customer's trades per controlled method, with the total in ``n_labelled``."""
    labelled = trades.filter(col("payment_method").isin(*CONTROLLED_METHODS))
    counts = [
        count_if(col("payment_method") == method).alias(method)
        for method in CONTROLLED_METHODS
    ]
    return labelled.groupBy("customer_id").agg(
        F.count("*").alias("n_labelled"), *counts
    )


def predict_payment(
    trades: DataFrame, method_counts: DataFrame, prior_strength: float = 3.0
) -> DataFrame:
    """Add one probability column per controlled payment method to ``trades``.

    Each is the mean of a Dirichlet posterior: the customer's own counts plus ``prior_strength`` pseudo-counts split by
    market share. No probability is ever zero, and unseen customers fall back to the market shares.
    """
    smoothed_counts = (zeroifnull(F.sum(method)) + 1 for method in CONTROLLED_METHODS)
    n_customers, *market_counts = method_counts.agg(
        F.count("*"), *smoothed_counts
    ).first()
    total = zeroifnull("n_labelled") + prior_strength
    probabilities = [
        (
            (zeroifnull(method) + prior_strength * count / sum(market_counts)) / total
        ).alias(f"p_{method.lower()}")
        for method, count in zip(CONTROLLED_METHODS, market_counts)
    ]
    with_counts = join_summary(
        trades, method_counts, ["customer_id"], "n_labelled", "left", n_keys=n_customers
    )
    return with_counts.select(*trades.columns, *probabilities)


def payment_method_prediction(trades: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on trades before ``cutoff`` and score the remaining trades whose method is missing or a controlled one."""
    is_training = col("event_time") < expr(clock.timestamp_literal(cutoff))
    counts = materialize(count_payment_methods(trades.filter(is_training)))
    is_eligible = coalesce("payment_method", lit("")).isin("", *CONTROLLED_METHODS)
    return predict_payment(
        trades.filter(~is_training & is_eligible).select(
            *BUSINESS_KEY, "payment_method"
        ),
        counts,
    )
