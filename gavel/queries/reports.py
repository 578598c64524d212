"""Queries for the business reports, the market and operations dashboards, and the activity reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gavel.operators import activity, cleaning, dashboards, enrichment, marts, reports
from gavel.operators.dashboards import MarketFilters, OperationsFilters
from gavel.queries import shared_sql as sql
from gavel.queries.base import (
    instruments,
    product_mart,
    query,
    raw,
    load_trade_keys,
    load_trades,
    load_trades_with_sector,
)
from gavel.sources import dataset

# Default filters for the price volatility and minute series dashboard tiles.
WATCHED_SECTORS = MarketFilters(
    sector=("Logistica", "Robotica", enrichment.UNCLASSIFIED)
)
CARDS_AFTER_NOON = OperationsFilters(
    payment_method=("Credito", "Debito"), day_part=("Tarde", "Noche")
)


def _load_live_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.live_operations(
        raw(spark, data_dir), instruments(spark, data_dir)
    )


@query
def top_products_by_revenue(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Which products move the most money, and at what mean price?"""
    return reports.top_products_by_revenue(product_mart(spark, data_dir), k)


TOP_PRODUCTS_BY_REVENUE_SQL = f"""{sql.WITH_TRADES}
    SELECT product, sector, n_events, units, total_amount, avg_price
    FROM product_mart ORDER BY total_amount DESC, product LIMIT 10"""


@query
def top_volatile_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by price range, among those that meet the minimum trade count."""
    return reports.top_volatile_products(product_mart(spark, data_dir), k=k)


TOP_VOLATILE_PRODUCTS_SQL = f"""{sql.WITH_TRADES}
    SELECT product, sector, min_price, max_price, avg_price, price_range, price_cv
    FROM product_mart WHERE n_events >= 5 ORDER BY price_range DESC, product LIMIT 10"""


@query
def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range and coefficient of variation per product."""
    return marts.price_statistics(load_trades(spark, data_dir), ["product"]).select(
        "product", "price_range", "price_cv"
    )


PRICE_VOLATILITY_SQL = (
    f"{sql.WITH_TRADES} SELECT product, price_range, price_cv FROM product_mart"
)


@query
def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's share of revenue."""
    return reports.payment_share(marts.payment_mart(load_trades(spark, data_dir)))


PAYMENT_SHARE_SQL = f"""{sql.WITH_TRADES}
    SELECT payment_method, {sql.TOTALS},
        {sql.rounded_ratio("100 * sum(amount)", "sum(sum(amount)) OVER ()")} AS amount_pct,
        {sql.rounded_ratio("sum(amount)", "count(*)")} AS avg_ticket
    FROM clean GROUP BY payment_method ORDER BY total_amount DESC"""


@query
def revenue_pulse(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return trade count and revenue per minute, starting one hour before ``as_of`` (default: latest trade time)."""
    if as_of is None:
        start = (
            cleaning.get_valid_keys(raw(spark, data_dir))
            .agg(reports.pulse_start(F.max("event_time")))
            .scalar()
        )
    else:
        start = reports.pulse_start(as_of)
    recent_df = dataset.read(spark, data_dir, "raw_trades").filter(
        col("event_time") >= start
    )
    return reports.revenue_since(
        marts.minute_mart(cleaning.clean_trades(recent_df)), start
    )


REVENUE_PULSE_SQL = f"""{sql.WITH_TRADES}
    SELECT minute, {sql.TOTALS} FROM live
    WHERE minute >= (SELECT max(event_time) FROM clean) - INTERVAL 60 MINUTE GROUP BY minute ORDER BY minute"""


@query
def dashboard_revenue_ranking(
    spark: SparkSession, data_dir: str, filters: MarketFilters | None = None
) -> DataFrame:
    """Market dashboard: products ranked by revenue, overall and within each sector."""
    return dashboards.revenue_ranking(_load_live_operations(spark, data_dir), filters)


DASHBOARD_REVENUE_RANKING_SQL = f"""{sql.WITH_TRADES}
    SELECT product, sector, n_events, total_amount,
        row_number() OVER (ORDER BY total_amount DESC, product) AS overall_rank,
        row_number() OVER (PARTITION BY sector ORDER BY total_amount DESC, product) AS sector_rank
    FROM product_mart"""


@query
def dashboard_price_volatility(
    spark: SparkSession, data_dir: str, filters: MarketFilters | None = WATCHED_SECTORS
) -> DataFrame:
    """Market dashboard: price range and coefficient of variation per product."""
    return dashboards.price_volatility(_load_live_operations(spark, data_dir), filters)


DASHBOARD_PRICE_VOLATILITY_SQL = f"""{sql.WITH_TRADES}
    SELECT product, sector, n_events, price_range, price_cv
    FROM product_mart WHERE sector IN ('Logistica', 'Robotica', 'Sin clasificar')"""


@query
def dashboard_revenue_scorecard(
    spark: SparkSession, data_dir: str, filters: MarketFilters | None = None
) -> DataFrame:
    """Market dashboard: revenue scorecard rolled up by product, by sector and overall."""
    return dashboards.revenue_scorecard(_load_live_operations(spark, data_dir), filters)


DASHBOARD_REVENUE_SCORECARD_SQL = f"""{sql.WITH_TRADES}
    SELECT 'product' AS level, sector, product, {sql.TOTALS} FROM live GROUP BY sector, product
    UNION ALL SELECT 'sector', sector, NULL, {sql.TOTALS} FROM live GROUP BY sector
    UNION ALL SELECT 'all', NULL, NULL, count(*), coalesce(sum(amount), 0)::DOUBLE FROM live"""


@query
def dashboard_minute_series(
    spark: SparkSession,
    data_dir: str,
    filters: OperationsFilters | None = CARDS_AFTER_NOON,
) -> DataFrame:
    """Operations dashboard: trade count and revenue per minute."""
    return dashboards.minute_series(_load_live_operations(spark, data_dir), filters)


DASHBOARD_MINUTE_SERIES_SQL = f"""{sql.WITH_TRADES}
    SELECT minute, {sql.TOTALS} FROM live
    WHERE payment_method IN ('Credito', 'Debito') AND day_part IN ('Tarde', 'Noche') GROUP BY minute ORDER BY minute"""


@query
def dashboard_payment_mix(
    spark: SparkSession, data_dir: str, filters: OperationsFilters | None = None
) -> DataFrame:
    """Operations dashboard: payment method breakdown rolled up by hour, by day part and overall."""
    return dashboards.payment_mix(_load_live_operations(spark, data_dir), filters)


DASHBOARD_PAYMENT_MIX_SQL = f"""{sql.WITH_TRADES},
    settings AS (
        SELECT 'hour' AS level, day_part, hour, payment_method, amount FROM live
        UNION ALL SELECT 'day_part', day_part, NULL, payment_method, amount FROM live
        UNION ALL SELECT 'all', NULL, NULL, payment_method, amount FROM live)
    SELECT level, day_part, hour, payment_method, {sql.TOTALS},
        {sql.rounded_ratio("sum(amount)", "count(*)")} AS avg_ticket,
        {sql.rounded_ratio("100 * sum(amount)", "sum(sum(amount)) OVER setting")} AS amount_pct
    FROM settings GROUP BY level, day_part, hour, payment_method
    WINDOW setting AS (PARTITION BY level, day_part, hour)"""


@query
def dashboard_gender_mix(
    spark: SparkSession, data_dir: str, filters: OperationsFilters | None = None
) -> DataFrame:
    """Operations dashboard: trade count and revenue by gender, as a cube over payment method and day part."""
    return dashboards.gender_mix(_load_live_operations(spark, data_dir), filters)


DASHBOARD_GENDER_MIX_SQL = f"""{sql.WITH_TRADES}
    SELECT 'both' AS level, payment_method, day_part, gender, {sql.TOTALS} FROM live GROUP BY ALL
    UNION ALL SELECT 'payment_method', payment_method, NULL, gender, {sql.TOTALS} FROM live GROUP BY ALL
    UNION ALL SELECT 'day_part', NULL, day_part, gender, {sql.TOTALS} FROM live GROUP BY ALL
    UNION ALL SELECT 'all', NULL, NULL, gender, {sql.TOTALS} FROM live GROUP BY ALL"""


@query
def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade count, distinct customers and revenue by weekday and hour, for an auction activity heat map."""
    return activity.weekday_hour_activity(load_trade_keys(spark, data_dir))


WEEKDAY_HOUR_ACTIVITY_SQL = f"""{sql.WITH_TRADES},
    cells AS (SELECT dayname(DATE '2024-01-01' + (n // 24)::INT) AS weekday, n % 24 AS hour FROM range(168) cell(n))
    SELECT weekday, hour, count(amount) AS n_events, count(DISTINCT customer_id) AS n_customers,
        coalesce(sum(amount), 0)::DOUBLE AS total_amount
    FROM cells LEFT JOIN live USING (weekday, hour) GROUP BY weekday, hour"""


@query
def sector_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, market share and day-over-day growth per sector."""
    return activity.sector_daily_revenue(load_trades_with_sector(spark, data_dir))


SECTOR_DAILY_REVENUE_SQL = f"""{sql.WITH_TRADES},
    days AS (SELECT event_date, sector, count(*) AS n_events, sum(amount) AS total FROM live GROUP BY ALL)
    SELECT today.event_date, today.sector, today.n_events, today.total::DOUBLE AS total_amount,
        today.total / sum(today.total) OVER (PARTITION BY today.event_date) AS day_share,
        (today.total - before.total) / before.total AS growth
    FROM days today
    LEFT JOIN days before ON before.sector = today.sector AND before.event_date = today.event_date - 1"""


@query
def gapless_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled minute series over all trading days, with rolling one-hour and cumulative revenue."""
    return activity.gapless_minute_series(load_trade_keys(spark, data_dir))


GAPLESS_MINUTE_SERIES_SQL = f"""{sql.WITH_TRADES},
    calendar AS (
        SELECT unnest(range(event_date::TIMESTAMP, event_date + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS minute
        FROM (SELECT DISTINCT event_date FROM live)),
    minutes AS (
        SELECT minute, count(amount) AS n_events, coalesce(sum(amount), 0) AS total
        FROM calendar LEFT JOIN live USING (minute) GROUP BY minute)
    SELECT minute, n_events, total::DOUBLE AS total_amount,
        (sum(total) OVER (ORDER BY minute RANGE INTERVAL 59 MINUTE PRECEDING))::DOUBLE AS trailing_amount,
        (sum(total) OVER (ORDER BY minute))::DOUBLE AS running_amount
    FROM minutes"""
