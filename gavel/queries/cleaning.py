"""Clean layer queries: normalization, trade cleaning and integration with batch history."""

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import cleaning, integration
from gavel.queries import shared_sql as sql
from gavel.queries.base import history, query, raw, load_trades
from gavel.sources import dataset


@query
def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the all-string landing table to ids, decimals and timestamps; unparseable values become null."""
    typed_df = cleaning.normalize_types(
        dataset.read_for_parsing(spark, data_dir, "raw_trades_text")
    )
    return typed_df.select(*cleaning.TEXT_CONVERSIONS)


NORMALIZE_TYPES_SQL = f"""{sql.WITH_TEXT_TRADES}
    SELECT customer_id, product_id, price::DOUBLE AS price, quantity, amount::DOUBLE AS amount, event_time FROM typed"""


@query
def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the names, gender and payment method of every raw row."""
    normalized_df = cleaning.normalize_text(raw(spark, data_dir))
    return normalized_df.select(
        "customer_id",
        "event_time",
        "customer_name",
        "gender",
        "product",
        "payment_method",
    )


NORMALIZE_TEXT_SQL = f"SELECT customer_id, {sql.utc('event_time')} AS event_time, {sql.NORMALIZED_TEXT} FROM raw_trades"


@query
def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid, normalized row per business key. All reports build on this result."""
    return load_trades(spark, data_dir)


CLEAN_TRADES_SQL = f"{sql.WITH_TRADES} SELECT {sql.TRADE_OUTPUT_COLUMNS} FROM clean"


@query
def integrated_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate batch history and real-time trades, giving history precedence."""
    return integration.integrated_sources(
        cleaning.get_valid_trades(raw(spark, data_dir)), history(spark, data_dir)
    )


INTEGRATED_SOURCES_SQL = (
    f"{sql.WITH_INTEGRATED} SELECT {sql.TRADE_OUTPUT_COLUMNS} FROM integrated"
)


@query
def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, conflicting, batch-only and real-time-only trades per day."""
    return integration.source_reconciliation(
        cleaning.get_valid_trades(raw(spark, data_dir)), history(spark, data_dir)
    )


SOURCE_RECONCILIATION_SQL = f"""{sql.WITH_INTEGRATED},
    sides AS (
        SELECT {sql.KEY_COLUMNS}, ({sql.SURVIVOR_ORDER}) AS batch FROM history
        UNION ALL BY NAME SELECT {sql.KEY_COLUMNS}, ({sql.SURVIVOR_ORDER}) AS realtime FROM clean),
    keys AS (
        SELECT event_time, any_value(batch) AS batch, any_value(realtime) AS realtime FROM sides GROUP BY {sql.KEY_COLUMNS})
    SELECT event_time::DATE AS event_date, count(*) FILTER (realtime IS NULL) AS batch_only,
        count(*) FILTER (batch IS NULL) AS realtime_only, count(*) FILTER (batch = realtime) AS matching,
        count(*) FILTER (batch != realtime) AS conflicting
    FROM keys GROUP BY event_date"""
