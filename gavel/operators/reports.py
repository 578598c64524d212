"""Business reports built on the marts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    timestamp_micros,
    unix_micros,
)

from gavel.functions import clock, money
from gavel.operators.marts import totals_rollup_exprs

MIN_EVENTS_FOR_VOLATILITY = 5
PULSE_MINUTES = 60


def top_products_by_revenue(product_mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by descending revenue, breaking ties by ascending name."""
    top = product_mart.orderBy(desc("total_amount"), asc_nulls_last("product")).limit(k)
    return top.select(
        "product", "sector", "n_events", "units", "total_amount", "avg_price"
    )


def top_volatile_products(
    product_mart: DataFrame, min_events: int = MIN_EVENTS_FOR_VOLATILITY, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by price range among those with at least ``min_events`` trades."""
    eligible = product_mart.filter(col("n_events") >= min_events)
    top = eligible.orderBy(desc("price_range"), asc_nulls_last("product")).limit(k)
    return top.select(
        "product",
        "sector",
        "min_price",
        "max_price",
        "avg_price",
        "price_range",
        "price_cv",
    )


def payment_share(payment_mart: DataFrame) -> DataFrame:
    """Return each payment method's percentage of total revenue, largest first."""
    total_revenue = expr("sum(total_amount) OVER ()")
    shares = payment_mart.withColumn("revenue", total_revenue).selectExpr(
        "payment_method",
        "n_events",
        "total_amount",
        f"{money.percent('total_amount', 'revenue')} AS amount_pct",
        "avg_ticket",
    )
    return shares.orderBy(desc("total_amount"), asc_nulls_last("payment_method"))


def pulse_start(
    as_of: datetime | Column | None, minutes: int = PULSE_MINUTES
) -> Column:
    """Return the start of the lookback window. It is not truncated, so a partial first minute is excluded."""
    end = as_of if isinstance(as_of, Column) else expr(clock.timestamp_literal(as_of))
    return timestamp_micros(unix_micros(end) - minutes * clock.MINUTE)


def revenue_since(minute_mart: DataFrame, start: Column) -> DataFrame:
    """Return trade count and revenue per minute from ``start``, oldest first, omitting minutes with no trades."""
    return (
        minute_mart.filter(col("minute") >= start)
        .groupBy("minute")
        .agg(*totals_rollup_exprs())
        .orderBy("minute")
    )


def revenue_pulse(
    minute_mart: DataFrame, as_of: datetime | None = None, minutes: int = PULSE_MINUTES
) -> DataFrame:
    """Return trade count and revenue per minute, starting ``minutes`` before ``as_of`` (default: now)."""
    return revenue_since(minute_mart, pulse_start(as_of, minutes))
