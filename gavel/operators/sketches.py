"""Approximate aggregates from fixed-size mergeable sketches, avoiding the extra full shuffle of exact results."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from gavel.functions import casts
from gavel.operators.enrichment import derived_column
from gavel.operators.levels import roll_up

_SKETCH_MERGE_BUCKETS = 64


def active_customers(trades: DataFrame, precision: int = 14) -> DataFrame:
    """Count trades and approximate distinct customers per sector and day, per sector, per day and overall.

    Rollups merge the sector-day HyperLogLog sketches, whose standard error is 1.04 / sqrt(2 ** precision).
    """
    sketches = trades.groupBy("sector", derived_column("event_date")).agg(
        count("*").alias("n_events"),
        hll_sketch_agg("customer_id", precision).alias("buyers"),
    )
    levels = {
        "sector_day": ["sector", "event_date"],
        "sector": ["sector"],
        "day": ["event_date"],
        "all": [],
    }
    approx_customers = hll_sketch_estimate(hll_union_agg("buyers"))
    return roll_up(
        sketches,
        levels,
        [
            F.sum("n_events").alias("n_events"),
            approx_customers.alias("approx_customers"),
        ],
    )


def ticket_quantiles(trades: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per payment method, with a rank error of at most ``n / accuracy``."""
    quantiles = trades.groupBy("payment_method").agg(
        count("*").alias("n_events"),
        percentile_approx(
            col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy
        ).alias("amounts"),
    )
    return quantiles.selectExpr(
        "payment_method",
        "n_events",
        "amounts[0] AS p50_amount",
        "amounts[1] AS p90_amount",
        "amounts[2] AS p99_amount",
    )


def heavy_customers(raw: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: customers with more than ``share`` of the raw rows that have a castable customer id.

    All such customers are returned, and none with less than half that share. A frequent-items sketch of k entries
    overcounts by at most 3.5 / k of all rows, which here is less than a quarter of ``share``.
    Sketches are merged in two stages so that no single task receives a sketch from every input split.
    """
    capacity = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    bucketed_ids = raw.selectExpr(
        f"{casts.to_long('customer_id')} AS customer_id",
        f"spark_partition_id() % {_SKETCH_MERGE_BUCKETS} AS merger",
    )
    partial_sketches = bucketed_ids.groupBy("merger").agg(
        expr(
            f"approx_top_k_accumulate(customer_id, {capacity}) FILTER (WHERE customer_id IS NOT NULL) AS sketch"
        ),
        expr("count(customer_id) AS n_rows"),
    )
    # Group by a constant, because a global aggregate would also try to combine sketches from empty partitions.
    merged = (
        partial_sketches.groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
            expr("sum(n_rows) AS total_rows"),
        )
        .filter("total_rows > 0")
    )
    top = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (customer_id, approx_rows)",
        "total_rows",
    )
    return top.filter(col("approx_rows") > share * col("total_rows"))
