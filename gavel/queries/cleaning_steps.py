"""Individual raw-to-curated steps, exposed as queries for tracing a trade through the pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import cleaning, enrichment, integration
from gavel.queries import shared_sql as sql
from gavel.queries.base import (
    history,
    instruments,
    query,
    raw,
    load_trade_keys,
    load_trades,
    load_trades_with_sector,
)
from gavel.schemas import BUSINESS_KEY
from gavel.sources import dataset


@query
def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full raw table with the declared schema."""
    return dataset.read(spark, data_dir, "raw_trades")


RAW_SCAN_SQL = (
    f"SELECT * REPLACE ({sql.utc('event_time')} AS event_time) FROM raw_trades"
)


@query
def normalize_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw spelling of a payment method with its normalized value and row count."""
    spelling_counts_df = (
        dataset.read(spark, data_dir, "raw_trades").groupBy("payment_method").count()
    )
    return cleaning.normalize_payment_method(
        spelling_counts_df.selectExpr(
            "payment_method AS spelling", "payment_method", "count AS n_rows"
        )
    )


NORMALIZE_PAYMENT_METHOD_SQL = f"""
    SELECT payment_method AS spelling, {sql.NORMALIZED_PAYMENT}, count(*) AS n_rows FROM raw_trades GROUP BY 1"""


@query
def filter_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep normalized raw rows with a non-null customer id, product id and event time."""
    return cleaning.filter_required_keys(
        cleaning.normalize_for_validation(raw(spark, data_dir))
    ).select(*BUSINESS_KEY)


FILTER_REQUIRED_KEYS_SQL = f"""{sql.WITH_TRADES}
    SELECT {sql.KEY_OUTPUT_COLUMNS}
    FROM normal WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL"""


@query
def filter_positive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep normalized raw rows with a positive price, quantity and amount."""
    positive_df = cleaning.filter_positive_measures(
        cleaning.normalize_for_validation(raw(spark, data_dir))
    )
    return positive_df.select(*BUSINESS_KEY, "price", "quantity")


FILTER_POSITIVE_MEASURES_SQL = f"""{sql.WITH_TRADES}
    SELECT {sql.KEY_OUTPUT_COLUMNS}, price::DOUBLE AS price, quantity
    FROM normal WHERE price > 0 AND quantity > 0 AND amount > 0"""


@query
def filter_gender_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep normalized raw rows with a recognized gender code."""
    return cleaning.filter_gender_domain(
        cleaning.normalize_for_validation(raw(spark, data_dir))
    ).select(*BUSINESS_KEY, "gender")


FILTER_GENDER_DOMAIN_SQL = f"""{sql.WITH_TRADES}
    SELECT {sql.KEY_OUTPUT_COLUMNS}, gender FROM normal WHERE gender IN ('H', 'M')"""


@query
def dedup_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate batch history by business key. History is already normalized, which isolates this step."""
    return cleaning.dedup_business_key(history(spark, data_dir))


DEDUP_BUSINESS_KEY_SQL = (
    f"{sql.WITH_INTEGRATED} SELECT {sql.TRADE_OUTPUT_COLUMNS} FROM history"
)


@query
def enrich_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trade's UTC date, hour and weekday."""
    return enrichment.with_derived_columns(
        load_trade_keys(spark, data_dir), "event_date", "hour", "weekday"
    )


ENRICH_CALENDAR_SQL = f"{sql.WITH_TRADES} SELECT {sql.KEY_OUTPUT_COLUMNS}, event_date, hour, weekday FROM live"


@query
def enrich_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trade's time-of-day bucket."""
    return enrichment.with_derived_columns(load_trade_keys(spark, data_dir), "day_part")


ENRICH_DAY_PART_SQL = (
    f"{sql.WITH_TRADES} SELECT {sql.KEY_OUTPUT_COLUMNS}, day_part FROM live"
)


@query
def minute_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trade's one-minute bucket."""
    return enrichment.with_derived_columns(load_trade_keys(spark, data_dir), "minute")


MINUTE_BUCKET_SQL = (
    f"{sql.WITH_TRADES} SELECT {sql.KEY_OUTPUT_COLUMNS}, minute FROM live"
)


@query
def enrich_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's product and sector."""
    return load_trades_with_sector(spark, data_dir).select(
        *BUSINESS_KEY, "product", "sector"
    )


ENRICH_SECTOR_SQL = (
    f"{sql.WITH_TRADES} SELECT {sql.KEY_OUTPUT_COLUMNS}, product, sector FROM live"
)


@query
def computed_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's price times quantity with exact arithmetic, rounded to cents."""
    trades_df = load_trades(spark, data_dir).select(*BUSINESS_KEY, "price", "quantity")
    return enrichment.with_derived_columns(trades_df, "computed_amount")


COMPUTED_AMOUNT_SQL = f"""{sql.WITH_TRADES}
    SELECT {sql.KEY_OUTPUT_COLUMNS}, price::DOUBLE AS price, quantity, computed_amount::DOUBLE AS computed_amount
    FROM live"""


@query
def amount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's price times quantity and flag whether the declared amount is consistent with it."""
    computed_df = enrichment.with_derived_columns(
        load_trades(spark, data_dir), "computed_amount"
    )
    return enrichment.with_amount_consistency(
        computed_df.select(*BUSINESS_KEY, "computed_amount")
    )


AMOUNT_CONSISTENCY_SQL = f"""{sql.WITH_TRADES}
    SELECT {sql.KEY_OUTPUT_COLUMNS}, computed_amount::DOUBLE AS computed_amount, amount_consistent FROM curated"""


@query
def lineage_columns(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Add each trade's origin and load time (``as_of``, which defaults to now)."""
    return enrichment.with_lineage(load_trade_keys(spark, data_dir), as_of=as_of)


@query
def curated_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a rebuild would write to the curated table now, with their origin and load time."""
    return enrichment.curated_operations(
        raw(spark, data_dir), instruments(spark, data_dir)
    )


@query
def union_batch_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union clean real-time trades with all batch history, tagging each row with its origin."""
    return integration.union_sources(
        load_trades(spark, data_dir), history(spark, data_dir)
    )


UNION_BATCH_REALTIME_SQL = f"""{sql.WITH_TRADES}
    SELECT {sql.TRADE_OUTPUT_COLUMNS}, 'REALTIME' AS origin FROM clean
    UNION ALL SELECT * REPLACE ({sql.MONEY_AS_DOUBLES}, {sql.utc("event_time")} AS event_time), 'BATCH'
    FROM batch_trades"""


@query
def dedup_source_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority source for each business key."""
    combined_df = integration.union_sources(
        cleaning.get_valid_trades(raw(spark, data_dir)), history(spark, data_dir)
    )
    return integration.dedup_source_priority(combined_df).select(
        *BUSINESS_KEY, "origin"
    )


DEDUP_SOURCE_PRIORITY_SQL = (
    f"{sql.WITH_INTEGRATED} SELECT {sql.KEY_OUTPUT_COLUMNS}, origin FROM integrated"
)
