"""Segment customers by trade frequency, trade size and time of day."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, lit

from gavel.functions import clock, money
from gavel.session import materialize, run_concurrently

FEATURES = ("ln(n_events)", "ln(avg_quantity)", "ln(avg_ticket)", "night_share")


def customer_profiles(trades: DataFrame) -> DataFrame:
    """Compute each customer's trade count, mean quantity, mean amount and share of trades from 18:00 to midnight."""
    return trades.groupBy("customer_id").agg(
        count("*").alias("n_events"),
        avg("quantity").alias("avg_quantity"),
        expr(money.ratio("sum(amount)", "count(*)")).alias("avg_ticket"),
        expr(f"count_if({clock.hour_of_day('event_time')} >= 18) / count(*)").alias(
            "night_share"
        ),
    )


def customer_segments(
    trades: DataFrame, k: int = 4, restarts: int = 3, seed: int = 1
) -> DataFrame:
    """Assign each profile to one of ``k`` segments, using the best of several k-means fits on standardized features."""
    profiles = materialize(customer_profiles(trades))
    moments = profiles.selectExpr(
        [f"struct(avg({feature}), stddev_pop({feature}))" for feature in FEATURES]
    ).first()
    if not any(stddev for _, stddev in moments):
        return profiles.withColumn("segment", lit(0).cast("long"))

    scaled = [
        (expr(feature) - mean) / (stddev or 1)
        for feature, (mean, stddev) in zip(FEATURES, moments)
    ]
    dataset = profiles.withColumn("features", array_to_vector(array(scaled)))
    # The default solver fails when there are fewer distinct profiles than segments.
    estimators = [
        KMeans(k=k, seed=seed + restart, tol=0.01, solver="row")
        for restart in range(restarts)
    ]
    models = run_concurrently(
        trades.sparkSession,
        *(partial(estimator.fit, dataset) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(dataset).select(
        *profiles.columns, col("prediction").cast("long").alias("segment")
    )
