"""Serving-layer queries that expose a store to consumers and report on data freshness and restatements."""

from pyspark.sql import DataFrame, SparkSession

from gavel import schemas
from gavel.functions import clock, money
from gavel.functions.sql import literal
from gavel.operators import landing as decoding
from gavel.operators import marts, refreshes
from gavel.operators.enrichment import derived_column
from gavel.plans import refresh, run_log, views
from gavel.queries import shared_sql as sql
from gavel.queries.base import load_queue_messages, instruments, query
from gavel.schemas import LONG, STRING, TIMESTAMP
from gavel.sources import dataset
from gavel.sources.scans import empty_dataframe
from gavel.sources.store import Store
from gavel.sources.tables import AppendOnlyTable

_READING = schemas.schema(
    stage=STRING,
    raw_rows=LONG,
    clean_rows=LONG,
    last_event_time=TIMESTAMP,
    duplicate_keys=LONG,
    integrated_rows=LONG,
    live_rows=LONG,
)
_COUNTED = dict(
    duplicate_keys="duplicate_audit",
    integrated_rows="integrated_sources",
    live_rows="live_operations",
)

# Example ad hoc Spark SQL query: compare each product's daily totals with the marts, and count failed runs per day.
PRODUCT_DAYS = f"""
    WITH days AS (
        SELECT event_date, product, count(*) AS n_events, sum(amount) AS total_amount,
            count_if(amount > avg_ticket) AS n_above_ticket
        FROM curated JOIN mart_payment_method AS methods ON curated.payment_method <=> methods.payment_method
        GROUP BY ALL),
    peaks AS (
        SELECT {clock.utc_date("minute")} AS event_date, product, max(total_amount) AS peak_minute_amount
        FROM mart_minute_flow GROUP BY ALL),
    failures AS (
        SELECT {clock.utc_date("run_at")} AS event_date, count(*) AS n FROM run_log WHERE status = 'ERROR' GROUP BY ALL)
    SELECT days.event_date, days.product, days.n_events, days.total_amount,
        {money.ratio("days.total_amount", "products.total_amount")} AS product_share,
        peak_minute_amount, n_above_ticket, zeroifnull(failures.n) AS failed_runs
    FROM days
    JOIN mart_product AS products ON days.product <=> products.product
    JOIN peaks ON days.event_date = peaks.event_date AND days.product <=> peaks.product
    LEFT JOIN failures ON days.event_date = failures.event_date"""


@query
def publish_views(
    spark: SparkSession, data_dir: str, database: str = "gavel_scratch"
) -> DataFrame:
    """Publish the views to a database, and query them from another session after publishing, ingestion and refresh."""
    store = Store.scratch(spark)
    reader_session = spark.newSession()
    raw_table = store.landing().raw
    metrics = AppendOnlyTable(spark, store.path("readings"), _READING)
    raw_table.append(dataset.read_for_parsing(spark, data_dir, "raw_trades"))
    refresh.run_transform(raw_table, instruments(spark, data_dir), store)
    if not store.curated.exists():
        return metrics.read_or_empty()

    def record_metrics(stage: str) -> None:
        counts = ", ".join(
            f"(SELECT count(*) FROM {database}.{view}) AS {name}"
            for name, view in _COUNTED.items()
        )
        latest_time = (
            f"(SELECT last_event_time FROM {database}.flow_monitor) AS last_event_time"
        )
        metrics.append(
            reader_session.sql(
                f"SELECT {literal(stage)} AS stage, *, {latest_time}, {counts} FROM {database}.quality"
            )
        )

    views.publish_views(store, database)
    record_metrics("published")
    raw_table.append(
        decoding.to_raw_rows(
            decoding.decode_typed(load_queue_messages(spark, data_dir))
        )
    )
    record_metrics("landed")
    refresh.refresh_curated(raw_table, store.instruments.read(), store)
    record_metrics("refreshed")
    return metrics.read()


PUBLISH_VIEWS_SQL = f"""{sql.WITH_BEFORE_AND_AFTER},
    stages(stage, landed, refreshed) AS (
        VALUES ('published', false, false), ('landed', true, false), ('refreshed', true, true))
    SELECT stage, (SELECT count(*) FROM everything WHERE landed OR NOT is_new) AS raw_rows,
        (SELECT count(DISTINCT ({sql.KEY_COLUMNS})) FROM valid WHERE refreshed OR NOT is_new) AS clean_rows,
        (SELECT max(event_time) FROM valid WHERE refreshed OR NOT is_new) AS last_event_time,
        (SELECT count(*) FROM (SELECT 1 FROM everything WHERE landed OR NOT is_new
            GROUP BY {sql.KEY_COLUMNS} HAVING count(*) > 1)) AS duplicate_keys,
        (SELECT count(DISTINCT ({sql.KEY_COLUMNS})) FROM valid WHERE refreshed OR NOT is_new) AS integrated_rows,
        (SELECT count(DISTINCT ({sql.KEY_COLUMNS})) FROM valid WHERE landed OR NOT is_new) AS live_rows
    FROM stages WHERE EXISTS (FROM raw_trades)"""


@query
def sql_by_name(
    spark: SparkSession, data_dir: str, statement: str = PRODUCT_DAYS
) -> DataFrame:
    """Run a SQL statement that references the stored tables by name; defaults to ``PRODUCT_DAYS``."""
    store = Store.scratch(spark)
    raw_table = dataset.table(spark, data_dir, "raw_trades")
    store.run_log.append(dataset.read(spark, data_dir, "run_log"))
    refresh.run_transform(raw_table, instruments(spark, data_dir), store)
    return views.query_store(raw_table, store, statement)


SQL_BY_NAME_SQL = f"""{sql.WITH_TRADES},
    compared AS (
        SELECT *, sum(amount) OVER (PARTITION BY product) AS product_amount,
            sum(amount) OVER (PARTITION BY product, minute) AS minute_amount,
            {sql.rounded_ratio("sum(amount) OVER by_method", "count(*) OVER by_method")} AS avg_ticket
        FROM live WINDOW by_method AS (PARTITION BY payment_method))
    SELECT event_date, product, {sql.TOTALS}, sum(amount)::DOUBLE / max(product_amount)::DOUBLE AS product_share,
        max(minute_amount)::DOUBLE AS peak_minute_amount,
        count(*) FILTER (amount > avg_ticket::DECIMAL(27, 2)) AS n_above_ticket,
        (SELECT count(*) FROM run_log WHERE status = 'ERROR' AND {sql.utc("run_at")}::DATE = event_date) AS failed_runs
    FROM compared GROUP BY event_date, product"""


@query
def attach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach batch history to a transformed store, and return its integrated view's totals by day and origin."""
    store = Store.scratch(spark)
    raw_table = dataset.table(spark, data_dir, "raw_trades")
    refresh.run_transform(raw_table, instruments(spark, data_dir), store)
    views.attach_history(dataset.read(spark, data_dir, "batch_trades"), store)
    if store.curated.exists():
        integrated_df = views.query_views(
            raw_table, store, "SELECT * FROM integrated_sources"
        )
    else:
        integrated_df = empty_dataframe(
            spark, schemas.schema(schemas.CLEAN, origin=STRING)
        )
    return marts.aggregate_totals(integrated_df, derived_column("event_date"), "origin")


ATTACH_HISTORY_SQL = f"""{sql.WITH_INTEGRATED}
    SELECT event_time::DATE AS event_date, origin, {sql.TOTALS}
    FROM integrated WHERE EXISTS (FROM raw_trades) GROUP BY ALL"""


@query
def refresh_incidents(
    spark: SparkSession,
    data_dir: str,
    max_gap_minutes: int = refreshes.MAX_REFRESH_GAP_MINUTES,
) -> DataFrame:
    """Return periods of failed or missed refreshes, with how long the tables were stale and why."""
    return refreshes.refresh_incidents(
        dataset.read(spark, data_dir, "run_log"), max_gap_minutes
    )


REFRESH_INCIDENTS_SQL = f"""
    WITH log AS (SELECT * REPLACE ({sql.utc("run_at")} AS run_at) FROM run_log),
    openings AS (
        SELECT DISTINCT process, run_at AS last_ok_at FROM log WHERE status = 'OK' UNION SELECT process, NULL FROM log),
    periods AS (
        SELECT *, lead(last_ok_at) OVER (PARTITION BY process ORDER BY last_ok_at NULLS FIRST) AS next_ok_at
        FROM openings)
    SELECT periods.*, date_sub('minute', last_ok_at, next_ok_at) AS minutes_stale,
        count(*) FILTER (status = 'ERROR') AS n_errors, count(*) FILTER (status = 'SIN_DATOS') AS n_no_data,
        first(message ORDER BY run_at DESC, job_id) FILTER (status = 'ERROR') AS last_error
    FROM periods JOIN log ON periods.process = log.process
        AND (run_at >= last_ok_at) IS NOT FALSE AND (run_at < next_ok_at) IS NOT FALSE
    GROUP BY periods.process, last_ok_at, next_ok_at
    HAVING n_errors > 0 OR epoch_us(next_ok_at) - epoch_us(last_ok_at) > 1200000000"""


@query
def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much late-arriving trades changed each hour's first published revenue, and when it became final."""
    runs_df = run_log.successful_refreshes(dataset.read(spark, data_dir, "run_log"))
    return refreshes.revenue_restatements(
        dataset.read_for_parsing(spark, data_dir, "landed_trades"), runs_df
    )


REVENUE_RESTATEMENTS_SQL = f"""WITH {sql.cleaning_ctes("landed_trades")},
    runs AS (SELECT {sql.utc("run_at")} AS run_at FROM run_log WHERE process = 'etl_limpia' AND status = 'OK'),
    trades AS (
        SELECT date_trunc('hour', event_time) AS hour_start, amount, {sql.utc("min(landed_at)")} AS known_at
        FROM valid GROUP BY {sql.KEY_COLUMNS}),
    hours AS (
        SELECT hour_start, min(run_at) AS published_at, min(run_at) FILTER (run_at >= complete_at) AS settled_at
        FROM (SELECT hour_start, max(known_at) AS complete_at FROM trades GROUP BY hour_start)
        LEFT JOIN runs ON run_at >= hour_start + INTERVAL 1 HOUR GROUP BY hour_start)
    SELECT hour_start, {sql.TOTALS}, published_at, sum((known_at > published_at)::INT)::BIGINT AS late_events,
        sum(amount * (known_at > published_at)::INT)::DOUBLE AS late_amount, settled_at
    FROM trades JOIN hours USING (hour_start) GROUP BY hour_start, published_at, settled_at"""
