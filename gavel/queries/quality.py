"""Data quality checks on the raw table and the cleaning step."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import cleaning, quality, spelling
from gavel.plans import recovery
from gavel.queries import shared_sql as sql
from gavel.queries.base import instruments, query, raw, load_trade_keys, load_trades
from gavel.sources import dataset

# Datasets are static snapshots, so freshness is checked against a fixed timestamp instead of the current time.
MONITORED_AT = datetime(2025, 3, 29, 0, 5, 30)

log = logging.getLogger(__name__)


@query
def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many raw rows are dropped during cleaning."""
    return quality.quality_summary(
        dataset.read(spark, data_dir, "raw_trades"), load_trade_keys(spark, data_dir)
    )


QUALITY_SUMMARY_SQL = f"{sql.WITH_TRADES} {sql.QUALITY_ROW}"


@query
def landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw and dead-letter tables, treating a missing table as empty."""
    tables = (
        dataset.table(spark, data_dir, name).read_or_empty()
        for name in ("raw_trades", "dead_letters")
    )
    return quality.landing_counts(*tables).drop("needs_reset")


LANDING_COUNTS_SQL = """
    SELECT count(*) AS raw_rows, (SELECT count(*) FROM dead_letters) AS dead_letter_rows FROM raw_trades"""


@query
def landing_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed rows and rows rejected for type errors, flag whether a reset is needed, and log the latest rows."""
    diagnosis = recovery.diagnose_landing(
        *(
            dataset.table(spark, data_dir, name)
            for name in ("raw_trades", "dead_letters")
        )
    )
    if log.isEnabledFor(logging.INFO):
        log.info("Newest raw rows: %s", diagnosis.newest_rows.collect())
    return diagnosis.counts


LANDING_DIAGNOSIS_SQL = f"SELECT *, dead_letter_rows > 0 OR raw_rows = 0 AS needs_reset FROM ({LANDING_COUNTS_SQL})"


@query
def latest_raw_records(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the latest ``k`` raw rows for spot-checking ingestion."""
    return quality.latest_raw_records(dataset.read(spark, data_dir, "raw_trades"), k)


LATEST_RAW_RECORDS_SQL = f"""
    SELECT customer_id, product, price, amount, {sql.utc("event_time")} AS event_time
    FROM raw_trades ORDER BY event_time DESC, customer_id, product, price, amount LIMIT 5"""


@query
def flow_monitor(
    spark: SparkSession, data_dir: str, as_of: datetime | None = MONITORED_AT
) -> DataFrame:
    """Report an alert if the latest clean trade is more than five minutes older than ``as_of`` (now, if None)."""
    return quality.flow_monitor(cleaning.get_valid_keys(raw(spark, data_dir)), as_of)


FLOW_MONITOR_SQL = f"""{sql.WITH_TRADES}
    SELECT max(event_time) AS last_event_time,
        date_sub('minute', last_event_time, TIMESTAMP '{MONITORED_AT}') AS minutes_idle,
        if(minutes_idle > 5, 'ALERTA: flujo detenido', 'OK: flujo activo') AS flow_status
    FROM clean"""


@query
def flow_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all gaps of more than five minutes between consecutive valid trades."""
    return quality.flow_gaps(cleaning.get_valid_keys(raw(spark, data_dir)))


FLOW_GAPS_SQL = f"""{sql.WITH_TRADES}
    SELECT *, date_sub('minute', gap_start, gap_end) AS minutes_idle
    FROM (SELECT event_time AS gap_start, lead(event_time) OVER (ORDER BY event_time) AS gap_end FROM clean)
    WHERE minutes_idle > 5"""


@query
def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the raw table."""
    return quality.duplicate_audit(dataset.read(spark, data_dir, "raw_trades"))


DUPLICATE_AUDIT_SQL = f"""
    SELECT customer_id, product_id, {sql.utc("event_time")} AS event_time, amount, count(*) AS repetitions
    FROM raw_trades GROUP BY ALL HAVING count(*) > 1"""


@query
def discard_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped per day by each validation rule and by deduplication."""
    return quality.discard_reasons(raw(spark, data_dir))


DISCARD_REASONS_SQL = f"""{sql.WITH_TRADES},
    outcomes AS (
        SELECT event_time::DATE AS event_date, CASE
            WHEN customer_id IS NULL THEN 'no_customer_id'
            WHEN product_id IS NULL THEN 'no_product_id'
            WHEN event_time IS NULL THEN 'no_event_time'
            WHEN coalesce(price, 0) <= 0 THEN 'bad_price'
            WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
            WHEN coalesce(amount, 0) <= 0 THEN 'bad_amount'
            WHEN coalesce(gender, '') NOT IN ('H', 'M') THEN 'bad_gender'
            WHEN row_number() OVER (PARTITION BY {sql.KEY_COLUMNS}, {sql.IS_VALID}) = 1 THEN 'kept'
            ELSE 'duplicate' END AS outcome
        FROM normal)
    SELECT event_date, outcome, count(*) AS n_rows FROM outcomes GROUP BY ALL"""


@query
def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys with conflicting duplicates, where the row kept by deduplication affects the reports."""
    return quality.conflicting_duplicates(raw(spark, data_dir))


_DIFFERING = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in sql.SURVIVOR_ORDER.split(", ")
)

CONFLICTING_DUPLICATES_SQL = f"""{sql.WITH_TRADES}
    SELECT customer_id, product_id, event_time, amount::DOUBLE AS amount, count(*) AS n_rows,
        count(DISTINCT ({sql.SURVIVOR_ORDER})) AS n_variants, concat_ws(',', {_DIFFERING}) AS differing_columns
    FROM valid GROUP BY {sql.KEY_COLUMNS} HAVING n_variants > 1"""


@query
def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile declared amounts against price times quantity, per day and payment method."""
    return quality.amount_mismatches(load_trades(spark, data_dir))


AMOUNT_MISMATCHES_SQL = f"""{sql.WITH_TRADES}
    SELECT event_date, payment_method, count(*) AS n_events, count(*) FILTER (abs(gap) > 0.5) AS n_inconsistent,
        coalesce(sum(gap) FILTER (gap > 0.5), 0)::DOUBLE AS overpaid,
        coalesce(sum(-gap) FILTER (gap < -0.5), 0)::DOUBLE AS underpaid
    FROM (SELECT *, amount - computed_amount AS gap FROM live) GROUP BY event_date, payment_method"""


@query
def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed product with its sector and trade count, including products with no trades."""
    return spelling.instrument_trade_counts(
        load_trades(spark, data_dir), instruments(spark, data_dir)
    )


PRODUCT_DIMENSION_SQL = f"""{sql.WITH_TRADES}
    SELECT instruments.product, sector, count(amount) AS n_events
    FROM instruments LEFT JOIN clean ON upper(clean.product) = upper(instruments.product) GROUP BY ALL"""


@query
def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product IDs with multiple names, and the revenue that the marts misattribute as a result."""
    return spelling.name_conflicts(load_trades(spark, data_dir))


PRODUCT_NAME_CONFLICTS_SQL = f"""{sql.WITH_TRADES},
    names AS (
        SELECT product_id, product, count(*) AS n, sum(amount) AS total,
            row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, product) AS place
        FROM clean GROUP BY product_id, product)
    SELECT product_id, first(product ORDER BY place) AS main_product, count(*) AS n_names, sum(n)::BIGINT AS n_events,
        (sum(n) FILTER (place > 1))::BIGINT AS stray_events, (sum(total) FILTER (place > 1))::DOUBLE AS stray_amount
    FROM names GROUP BY product_id HAVING n_names > 1"""


@query
def unclassified_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traded products missing from the dimension table, with their revenue and closest fuzzy match, if any."""
    return spelling.unclassified_products(
        load_trades(spark, data_dir), instruments(spark, data_dir)
    )


# DuckDB measures edit distance in bytes, so each code point in both names is first mapped to one ASCII character.
UNCLASSIFIED_PRODUCTS_SQL = f"""{sql.WITH_TRADES},
    unknown AS (
        SELECT product, {sql.TOTALS}
        FROM clean ANTI JOIN instruments ON upper(clean.product) = upper(instruments.product) GROUP BY product),
    pairs AS (
        SELECT unknown.product, instruments.product AS listed,
            array_to_string(list_distinct(string_split(upper(unknown.product || listed), '')), '') AS letters,
            array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
        FROM unknown JOIN instruments ON unknown.product != ''
            AND abs(length(unknown.product) - length(instruments.product)) <= 2),
    nearest AS (
        SELECT product, listed AS suggested_product,
            levenshtein(translate(upper(product), letters, bytes), translate(upper(listed), letters, bytes)) AS distance
        FROM pairs WHERE distance <= 2 QUALIFY row_number() OVER (PARTITION BY product ORDER BY distance, listed) = 1)
    FROM unknown LEFT JOIN nearest USING (product)"""


@query
def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the all-string landing table to identify columns that cannot be cast to the typed schema."""
    return quality.column_profile(
        dataset.read_for_parsing(spark, data_dir, "raw_trades_text")
    )


_CONVERSIONS = {
    "customer_id": sql.integer,
    "product_id": sql.integer,
    "price": sql.decimal,
    "quantity": sql.integer,
    "amount": sql.decimal,
    "event_time": sql.timestamp,
}

RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
        count(*) FILTER ({sql.trim(name)} = '') AS n_blank, count(DISTINCT {name}) AS n_distinct,
        max(length({name})) AS max_length, count({name}) - count({_CONVERSIONS.get(name, str)(name)}) AS n_unconvertible
    FROM raw_trades_text"""
    for name in sql.TRADE_COLUMNS.split(", ")
)
