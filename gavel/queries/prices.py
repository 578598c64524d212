"""Queries over price movements."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import correlation, prices
from gavel.queries import shared_sql as sql
from gavel.queries.base import query, load_trades


@query
def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OHLC candles, volume and volume-weighted average price (VWAP) for each asset."""
    return prices.price_candles(load_trades(spark, data_dir))


PRICE_CANDLES_SQL = f"""{sql.WITH_TRADES}
    SELECT product_id, date_trunc('hour', event_time) AS hour_start,
        first(price ORDER BY event_time, customer_id, amount)::DOUBLE AS open_price, max(price)::DOUBLE AS high_price,
        min(price)::DOUBLE AS low_price, last(price ORDER BY event_time, customer_id, amount)::DOUBLE AS close_price,
        count(*) AS n_events, sum(quantity)::BIGINT AS units, sum(price * quantity) / units AS weighted_price
    FROM clean GROUP BY product_id, hour_start"""


@query
def rolling_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price range and coefficient of variation per asset and minute over a trailing one-hour window."""
    return prices.rolling_price_volatility(load_trades(spark, data_dir))


ROLLING_PRICE_VOLATILITY_SQL = f"""{sql.WITH_TRADES}
    SELECT DISTINCT ON (product_id, minute) product_id, minute, count(*) OVER period AS n_events,
        (max(price) OVER period - min(price) OVER period)::DOUBLE AS price_range,
        CASE WHEN n_events < 5 THEN NULL WHEN price_range = 0 THEN 0
            ELSE stddev_samp(price) OVER period / avg(price) OVER period END AS price_cv
    FROM live WINDOW period AS (PARTITION BY product_id ORDER BY minute RANGE INTERVAL 59 MINUTE PRECEDING)"""


@query
def price_jumps(
    spark: SparkSession, data_dir: str, percent: Decimal = Decimal(5)
) -> DataFrame:
    """Return trades whose price differs from the same asset's previous trade by more than ``percent`` percent."""
    return prices.price_jumps(load_trades(spark, data_dir), percent)


PRICE_JUMPS_SQL = f"""{sql.WITH_TRADES}
    SELECT customer_id, product_id, event_time, amount::DOUBLE AS amount, price::DOUBLE AS price,
        before::DOUBLE AS previous_price, (price - before) / before AS change_ratio
    FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_time, customer_id, amount) AS before
        FROM clean)
    WHERE abs(price - before) * 20 > before"""


@query
def arbitrage_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's best intraday buy-then-sell gain and maximum intraday drawdown."""
    return prices.arbitrage_and_drawdown(load_trades(spark, data_dir))


ARBITRAGE_AND_DRAWDOWN_SQL = f"""{sql.WITH_TRADES}
    SELECT buy.product_id, buy.event_date, count(DISTINCT (buy.customer_id, buy.event_time, buy.amount)) AS n_events,
        greatest(max(sell.price - buy.price), 0)::DOUBLE AS best_gain,
        greatest(max((buy.price - sell.price) / buy.price), 0) AS max_drawdown
    FROM live buy LEFT JOIN live sell
        ON sell.product_id = buy.product_id AND sell.event_date = buy.event_date AND sell.event_time > buy.event_time
    GROUP BY buy.product_id, buy.event_date"""


@query
def product_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of the assets' daily returns."""
    return correlation.return_correlation(load_trades(spark, data_dir))


PRODUCT_RETURN_CORRELATION_SQL = f"""{sql.WITH_TRADES},
    levels AS (SELECT product_id, event_date, median(price * 2) AS level FROM live GROUP BY ALL),
    returns AS (
        SELECT today.product_id, today.event_date, ln(today.level / before.level) AS change
        FROM levels today JOIN levels before
            ON before.product_id = today.product_id AND before.event_date = today.event_date - 1)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_days,
        CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change)
            END AS correlation
    FROM returns a JOIN returns b ON a.event_date = b.event_date AND a.product_id < b.product_id
    GROUP BY product_a, product_b HAVING n_days >= 5"""


@query
def robust_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's price statistics, iteratively removing outliers to exclude mistyped prices."""
    return prices.robust_price_bands(load_trades(spark, data_dir))
