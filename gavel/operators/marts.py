"""Data marts with totals by product, payment method and minute. Null and '' keys form separate groups."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, try_sum, var_pop

from gavel.functions import money
from gavel.operators.enrichment import derived_column


def aggregate_totals(trades: DataFrame, *by, **measures) -> DataFrame:
    """Compute ``n_events``, the exact ``total_amount`` and any extra ``measures`` for each ``by`` group."""
    extra_aggs = [measure.alias(name) for name, measure in measures.items()]
    return trades.groupBy(*by).agg(
        expr("count(*) AS n_events"), expr("sum(amount) AS total_amount"), *extra_aggs
    )


def totals_rollup_exprs() -> list:
    """Return the aggregate expressions that roll :func:`aggregate_totals` output up to a coarser grain."""
    return [
        expr("sum(n_events) AS n_events"),
        expr(f"{money.cast_to_total('sum(total_amount)')} AS total_amount"),
    ]


def aggregate_price_sums(trades: DataFrame, *by) -> DataFrame:
    """Compute :func:`aggregate_totals` plus the intermediate aggregates needed for price statistics."""
    return aggregate_totals(
        trades,
        *by,
        units=try_sum("quantity"),
        price_sum=F.sum("price"),
        min_price=F.min("price"),
        max_price=F.max("price"),
        price_variance=var_pop("price"),
    )


def price_statistics(trades: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute volume, revenue and price volatility for each ``by`` group.

    The mean price is not weighted by quantity. ``price_cv`` is the sample standard deviation divided by the unrounded
    mean, and is null for a single trade. ``units`` is null on 64-bit overflow instead of raising an error.
    """
    return _statistics_from_sums(aggregate_price_sums(trades, *by), by)


def _statistics_from_sums(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    stddev = "sqrt(try_divide(price_variance * n_events, n_events - 1))"
    return sums.selectExpr(
        *by,
        "n_events",
        "units",
        "total_amount",
        f"{money.mean('price_sum', 'n_events')} AS avg_price",
        "min_price",
        "max_price",
        f"{money.round_to_cents('max_price - min_price')} AS price_range",
        f"round({stddev} / {money.ratio('price_sum', 'n_events')}, 4) AS price_cv",
    )


def product_mart(trades: DataFrame) -> DataFrame:
    """Compute :func:`price_statistics` per product name (not id). ``trades`` must have a ``sector`` column."""
    return price_statistics(trades, ["product", "sector"])


def payment_mart(trades: DataFrame) -> DataFrame:
    """Compute trade count, revenue and average ticket per payment method."""
    return with_avg_ticket(aggregate_totals(trades, "payment_method"))


def with_avg_ticket(totals: DataFrame) -> DataFrame:
    """Add the mean amount, rounded to cents, to :func:`aggregate_totals` output."""
    return totals.withColumn("avg_ticket", expr(money.mean("total_amount", "n_events")))


def minute_mart(trades: DataFrame) -> DataFrame:
    """Compute trade count, revenue and mean price per minute and product name. Minutes without trades are omitted."""
    return with_avg_price(
        aggregate_totals(
            trades, derived_column("minute"), "product", price_sum=F.sum("price")
        )
    )


def with_avg_price(totals: DataFrame) -> DataFrame:
    """Replace ``price_sum`` in :func:`aggregate_totals` output with the mean price, rounded to cents."""
    return totals.withColumn(
        "avg_price", expr(money.mean("price_sum", "n_events"))
    ).drop("price_sum")


def grand_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, trade count and revenue of each non-empty mart."""
    labelled = (
        df.select(lit(name).alias("mart"), "n_events", "total_amount")
        for name, df in marts.items()
    )
    return (
        reduce(DataFrame.union, labelled)
        .groupBy("mart")
        .agg(count("*").alias("n_rows"), *totals_rollup_exprs())
    )


def daily_sums(trades: DataFrame) -> DataFrame:
    """Compute :func:`aggregate_price_sums` per day, product and payment method, for the product and payment marts."""
    return aggregate_price_sums(
        trades, derived_column("event_date"), "product", "payment_method"
    )


def product_mart_from_daily_sums(sums: DataFrame) -> DataFrame:
    """Build :func:`product_mart` from :func:`daily_sums` enriched with ``sector``, using the law of total variance."""
    product_mean = money.ratio(
        *(
            f"sum({name}) OVER (PARTITION BY product)"
            for name in ("price_sum", "n_events")
        )
    )
    partial_aggs = sums.withColumn(
        "offset", expr(f"{money.ratio('price_sum', 'n_events')} - {product_mean}")
    )
    product_sums = partial_aggs.groupBy("product", "sector").agg(
        *totals_rollup_exprs(),
        expr(money.sum_or_null("units")).alias("units"),
        expr(f"{money.cast_to_total('sum(price_sum)')} AS price_sum"),
        expr("min(min_price) AS min_price"),
        expr("max(max_price) AS max_price"),
        expr(
            "sum(n_events * (price_variance + offset * offset)) / sum(n_events) AS price_variance"
        ),
    )
    return _statistics_from_sums(product_sums, ["product", "sector"])


def payment_mart_from_daily_sums(sums: DataFrame) -> DataFrame:
    """Build :func:`payment_mart` from :func:`daily_sums`."""
    return with_avg_ticket(sums.groupBy("payment_method").agg(*totals_rollup_exprs()))
