"""Queries that build or update stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, zeroifnull

from gavel.operators import cleaning, enrichment, marts
from gavel.operators import landing as decoding
from gavel.operators.refreshes import OK
from gavel.plans import incremental, refresh, run_log
from gavel.queries import shared_sql as sql
from gavel.queries.base import (
    load_queue_messages,
    instruments,
    product_mart,
    query,
    load_trade_keys,
    load_trades,
)
from gavel.sources import dataset
from gavel.sources.store import Store
from gavel.sources.tables import VersionedTable


def _write_and_read(table: VersionedTable, df: DataFrame) -> DataFrame:
    table.replace(df)
    return table.read()


def _build_store(spark: SparkSession, data_dir: str, raw_table: str) -> Store:
    store = Store.scratch(spark)
    refresh.refresh_curated(
        dataset.read_for_parsing(spark, data_dir, raw_table),
        instruments(spark, data_dir),
        store,
    )
    return store


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.to_raw_rows(
        decoding.decode_typed(load_queue_messages(spark, data_dir))
    )


@query
def refresh_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date-partitioned curated table and the three marts, and return the curated table."""
    return _build_store(spark, data_dir, "raw_trades").curated.read()


@query
def refresh_curated_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the curated table and marts from the all-string landing table; type errors are caught during cleaning."""
    return _build_store(spark, data_dir, "raw_trades_text").curated.read()


_CURATED_ROWS = f"SELECT * REPLACE ({sql.MONEY_AS_DOUBLES}, computed_amount::DOUBLE AS computed_amount) FROM curated"
CURATED_WITHOUT_LOAD_TIME_SQL = f"{sql.WITH_TRADES} {_CURATED_ROWS}"
CURATED_FROM_TEXT_WITHOUT_LOAD_TIME_SQL = f"{sql.WITH_TEXT_TRADES} {_CURATED_ROWS}"


@query
def write_curated_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the curated table, and return the trade count and revenue per partition."""
    curated_df = enrichment.curate(
        load_trades(spark, data_dir), instruments(spark, data_dir)
    )
    return marts.aggregate_totals(
        _write_and_read(Store.scratch(spark).curated, curated_df), "event_date"
    )


WRITE_CURATED_PARTITIONED_SQL = f"{sql.WITH_TRADES} SELECT event_date, {sql.TOTALS} FROM curated GROUP BY event_date"


@query
def write_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all tables and return row, trade and revenue totals per mart; the last two must match across marts."""
    store = _build_store(spark, data_dir, "raw_trades")
    mart_tables = {
        "product": store.product_mart,
        "payment_method": store.payment_mart,
        "minute_flow": store.minute_mart,
    }
    return marts.grand_totals(
        {name: table.read() for name, table in mart_tables.items()}
    )


_GRAINS = {
    "product": "product",
    "payment_method": "payment_method",
    "minute_flow": "minute, product",
}

WRITE_MARTS_SQL = sql.WITH_TRADES + " UNION ALL ".join(
    f"SELECT '{name}' AS mart, count(DISTINCT row({grain})) AS n_rows, {sql.TOTALS} FROM live GROUP BY mart"
    for name, grain in _GRAINS.items()
)


@query
def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw and clean rows without rebuilding any table, and return the run log with that dry run appended."""
    log_table = Store.scratch(spark).run_log
    log_table.append(dataset.read(spark, data_dir, "run_log"))
    counts = (
        dataset.read(spark, data_dir, "raw_trades").count(),
        load_trade_keys(spark, data_dir).count(),
    )
    run_log.append_run(
        log_table,
        run_log.RunResult(OK, "No table was written.", *counts, process="dry_run"),
    )
    return log_table.read()


@query
def run_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all tables unless raw is empty, log the run, create the five views, and return the quality summary."""
    raw_table = dataset.table(spark, data_dir, "raw_trades")
    return refresh.run_transform(
        raw_table, instruments(spark, data_dir), Store.scratch(spark)
    )


RUN_TRANSFORM_SQL = f"{sql.WITH_TRADES} {sql.QUALITY_ROW} WHERE raw_rows > 0"


@query
def mart_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product mart: volume, revenue and price volatility per traded product."""
    return _write_and_read(
        Store.scratch(spark).product_mart, product_mart(spark, data_dir)
    )


MART_PRODUCT_SQL = f"{sql.WITH_TRADES} FROM product_mart"


@query
def mart_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the payment mart: trade count, revenue and average ticket size per payment method."""
    return _write_and_read(
        Store.scratch(spark).payment_mart,
        marts.payment_mart(load_trades(spark, data_dir)),
    )


MART_PAYMENT_METHOD_SQL = f"""{sql.WITH_TRADES}
    SELECT payment_method, {sql.TOTALS}, {sql.rounded_ratio("sum(amount)", "count(*)")} AS avg_ticket
    FROM clean GROUP BY payment_method"""


@query
def mart_minute_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the minute mart: trade count, revenue and average price per minute and product."""
    return _write_and_read(
        Store.scratch(spark).minute_mart,
        marts.minute_mart(load_trades(spark, data_dir)),
    )


MART_MINUTE_FLOW_SQL = f"""{sql.WITH_TRADES}
    SELECT minute, product, {sql.TOTALS}, {sql.rounded_ratio("sum(price)", "count(*)")} AS avg_price
    FROM live GROUP BY minute, product"""


@query
def merge_new_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trades, upsert queued trades by business key, and return every row with its change type."""
    store = Store.scratch(spark)
    incremental.merge_into_clean(store, load_trades(spark, data_dir))
    return incremental.merge_into_clean(
        store, cleaning.clean_trades(_arrivals(spark, data_dir))
    )


MERGE_NEW_TRADES_SQL = f"""{sql.WITH_BEFORE_AND_AFTER}
    SELECT clean.* EXCLUDE (is_new) REPLACE ({sql.MONEY_AS_DOUBLES}), CASE
        WHEN former IS NULL THEN 'inserted'
        WHEN former IS DISTINCT FROM ({sql.SURVIVOR_ORDER}) THEN 'updated'
        ELSE 'unchanged' END AS change
    FROM clean LEFT JOIN (SELECT {sql.KEY_COLUMNS}, ({sql.SURVIVOR_ORDER}) AS former FROM before) USING ({sql.KEY_COLUMNS})"""


@query
def rebuild_touched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables, ingest queued trades, overwrite only the affected date partitions, and summarize every day."""
    store = Store.scratch(spark)
    instruments_df = instruments(spark, data_dir)
    raw_table = store.landing().raw
    raw_table.append(dataset.read_for_parsing(spark, data_dir, "raw_trades"))
    refresh.refresh_curated(raw_table, instruments_df, store)
    counts_before_df = store.curated.read().groupBy("event_date").count()

    raw_table.append(_arrivals(spark, data_dir))
    rebuilt_dates = incremental.rebuild_touched_days(store, instruments_df)
    return (
        marts.aggregate_totals(store.curated.read(), "event_date")
        .join(counts_before_df, "event_date", "left")
        .select(
            "event_date",
            expr(enrichment.is_in_dates("event_date", rebuilt_dates)).alias("rebuilt"),
            zeroifnull("count").alias("rows_before"),
            col("n_events").alias("rows_after"),
            "total_amount",
        )
    )


REBUILD_TOUCHED_DAYS_SQL = f"""{sql.WITH_BEFORE_AND_AFTER},
    days AS (SELECT event_time::DATE AS event_date, {sql.TOTALS} FROM clean GROUP BY event_date)
    SELECT event_date, event_date IN (SELECT event_time::DATE FROM valid WHERE is_new) AS rebuilt,
        (SELECT count(*) FROM before WHERE event_time::DATE = event_date) AS rows_before,
        n_events AS rows_after, total_amount
    FROM days"""
